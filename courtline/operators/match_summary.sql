-- Usable matches with winner, loser and per-side serve measures.
WITH clean AS (
  SELECT DISTINCT match_id, pt, set1, set2, gm1, gm2, pts, game_no, tb_set, server,
         replace(first_serve, 'c', '') AS first_serve,
         replace(second_serve, 'c', '') AS second_serve,
         notes, point_winner
  FROM points WHERE match_id IS NOT NULL
), flagged AS (
  SELECT *, second_serve IS NOT NULL AS ff,
         coalesce(substr(replace(second_serve, '+', ''), 2, 1) IN ('n','w','d','x','!','e'), false) AS sf,
         row_number() OVER (
           PARTITION BY match_id
           ORDER BY length(ltrim(nullif(regexp_extract(pt, '^([0-9]+)', 1), ''), '0')) NULLS FIRST,
                    CASE WHEN regexp_extract(pt, '^([0-9]+)', 1) = '' THEN NULL
                         ELSE coalesce(nullif(ltrim(regexp_extract(pt, '^([0-9]+)', 1), '0'), ''), '0') END NULLS FIRST,
                    pt NULLS FIRST, point_winner NULLS FIRST, set1 NULLS FIRST, set2 NULLS FIRST,
                    gm1 NULLS FIRST, gm2 NULLS FIRST, pts NULLS FIRST, game_no NULLS FIRST,
                    CAST(tb_set AS VARCHAR) NULLS FIRST, server NULLS FIRST, first_serve NULLS FIRST,
                    second_serve NULLS FIRST, notes NULLS FIRST) AS rn
  FROM clean
), stats AS (
  SELECT match_id,
         count(*) FILTER (WHERE server = '1') AS n1,
         count(*) FILTER (WHERE server = '1' AND ff) AS f1,
         count(*) FILTER (WHERE server = '1' AND ff AND sf) AS d1,
         count(*) FILTER (WHERE server = '2') AS n2,
         count(*) FILTER (WHERE server = '2' AND ff) AS f2,
         count(*) FILTER (WHERE server = '2' AND ff AND sf) AS d2,
         max(rn) AS n
  FROM flagged GROUP BY match_id
), last AS (
  SELECT f.match_id, f.point_winner AS lw FROM flagged f JOIN stats s ON f.match_id = s.match_id AND f.rn = s.n
), parsed AS (
  SELECT s.*, l.lw,
         regexp_matches(s.match_id, '([0-9]{8})-M-([^-]+)-([^-]+)-([^-]+)-([^-]+)$') AS ok_id,
         try_strptime(regexp_extract(s.match_id, '([0-9]{8})-M-([^-]+)-([^-]+)-([^-]+)-([^-]+)$', 1), '%Y%m%d')::DATE AS d,
         replace(regexp_extract(s.match_id, '([0-9]{8})-M-([^-]+)-([^-]+)-([^-]+)-([^-]+)$', 2), '_', ' ') AS tournament,
         replace(regexp_extract(s.match_id, '([0-9]{8})-M-([^-]+)-([^-]+)-([^-]+)-([^-]+)$', 3), '_', ' ') AS round,
         replace(regexp_extract(s.match_id, '([0-9]{8})-M-([^-]+)-([^-]+)-([^-]+)-([^-]+)$', 4), '_', ' ') AS player1,
         replace(regexp_extract(s.match_id, '([0-9]{8})-M-([^-]+)-([^-]+)-([^-]+)-([^-]+)$', 5), '_', ' ') AS player2
  FROM stats s JOIN last l USING (match_id)
)
SELECT match_id, d AS match_date, CAST(year(d) AS INTEGER) AS year, tournament, round, player1, player2,
       CASE WHEN contains(lw, '2') THEN player2 ELSE player1 END AS winner,
       CASE WHEN contains(lw, '2') THEN player1 ELSE player2 END AS loser,
       round_even((n1 - f1) / n1 * 100, 1) AS p1_first_serve_pctg,
       CASE WHEN f1 = 0 THEN 100.0 ELSE round_even((f1 - d1) / f1 * 100, 1) END AS p1_second_serve_pctg,
       d1 AS p1_double_faults,
       round_even((n2 - f2) / n2 * 100, 1) AS p2_first_serve_pctg,
       CASE WHEN f2 = 0 THEN 100.0 ELSE round_even((f2 - d2) / f2 * 100, 1) END AS p2_second_serve_pctg,
       d2 AS p2_double_faults
FROM parsed
WHERE ok_id AND d IS NOT NULL
  AND (contains(lw, '1') OR contains(lw, '2'))
  AND n1 > 0 AND n2 > 0
  AND player1 <> player2
