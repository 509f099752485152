"""DuckDB statements stating what the jobs over scored points return."""

from __future__ import annotations

from courtline.operators.points_sql import PARSE_MATCH_IDS

BREAK_POINTS_SAVED = f"""
WITH ids AS ({PARSE_MATCH_IDS.replace("FROM points", "FROM scored_points")}),
b AS (
  SELECT DISTINCT s.*, i.player1, i.player2 FROM scored_points s JOIN ids i USING (match_id)
  WHERE i.status = 'ok' AND server IN ('1', '2') AND point_winner IN ('1', '2')
    AND pts IN ('0-40', '15-40', '30-40', '40-AD')),
e AS (
  SELECT CASE server WHEN '1' THEN player1 ELSE player2 END AS player, 1 AS faced,
         CAST(server = point_winner AS INT) AS saved, 0 AS chances, 0 AS converted FROM b
  UNION ALL
  SELECT CASE server WHEN '1' THEN player2 ELSE player1 END, 0, 0, 1, CAST(server <> point_winner AS INT) FROM b)
SELECT player, CAST(sum(faced) AS BIGINT) AS faced, CAST(sum(saved) AS BIGINT) AS saved,
       CASE WHEN sum(faced) > 0 THEN sum(saved) / sum(faced) END AS saved_share,
       CAST(sum(chances) AS BIGINT) AS chances, CAST(sum(converted) AS BIGINT) AS converted,
       CASE WHEN sum(chances) > 0 THEN sum(converted) / sum(chances) END AS converted_share
FROM e GROUP BY player
"""

CHECK_MATCH_ENDINGS = """
WITH d AS (SELECT DISTINCT * FROM scored_points),
k AS (
  SELECT *, count(*) OVER (PARTITION BY match_id) AS n, row_number() OVER (
    PARTITION BY match_id
    ORDER BY length(ltrim(nullif(regexp_extract(pt, '^([0-9]+)', 1), ''), '0')) NULLS FIRST,
             CASE WHEN regexp_extract(pt, '^([0-9]+)', 1) = '' THEN NULL
                  ELSE coalesce(nullif(ltrim(regexp_extract(pt, '^([0-9]+)', 1), '0'), ''), '0') END NULLS FIRST,
             pt NULLS FIRST, point_winner NULLS FIRST, set1 NULLS FIRST, set2 NULLS FIRST, gm1 NULLS FIRST,
             gm2 NULLS FIRST, pts NULLS FIRST, game_no NULLS FIRST, server NULLS FIRST) AS seq
  FROM d),
l AS (
  SELECT match_id, n, pt, server, pts, point_winner,
         CAST(CASE point_winner WHEN '1' THEN set1 WHEN '2' THEN set2 END AS INT) AS sets,
         CAST(CASE point_winner WHEN '1' THEN gm1 WHEN '2' THEN gm2 END AS INT) AS games,
         CAST(CASE point_winner WHEN '1' THEN gm2 WHEN '2' THEN gm1 END AS INT) AS against,
         split_part(pts, '-', CASE WHEN server = point_winner THEN 1 ELSE 2 END) AS own,
         split_part(pts, '-', CASE WHEN server = point_winner THEN 2 ELSE 1 END) AS other
  FROM k WHERE seq = n)
SELECT match_id, n AS n_points, pt AS last_pt,
       CASE WHEN server IS NOT NULL AND pts IS NOT NULL AND point_winner IS NOT NULL THEN coalesce(
         sets = 1 AND server IN ('1', '2') AND ((games = 5 AND against <= 4) OR games = 6)
         AND CASE WHEN games = 6 AND against = 6
                  THEN TRY_CAST(own AS INT) >= 6 AND TRY_CAST(own AS INT) > TRY_CAST(other AS INT)
                  ELSE own = 'AD' OR (own = '40' AND other IN ('0', '15', '30')) END, false) END AS finished
FROM l
"""
