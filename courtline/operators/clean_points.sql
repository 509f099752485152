-- Clean point table: lets removed, one row per distinct point, earliest load.
SELECT match_id, pt, set1, set2, gm1, gm2, pts, game_no, tb_set, server,
       replace(first_serve, 'c', '') AS first_serve,
       replace(second_serve, 'c', '') AS second_serve,
       notes, point_winner, min(loaded_at) AS first_loaded_at
FROM points
WHERE match_id IS NOT NULL
GROUP BY ALL
