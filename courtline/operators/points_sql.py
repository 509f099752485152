"""DuckDB statements stating what the point-level jobs return.

Each is a whole query over the raw tables (registered as views under their
names); tests compare the Spark jobs with them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent
CLEAN_POINTS = (_HERE / "clean_points.sql").read_text()
MATCH_SUMMARY = (_HERE / "match_summary.sql").read_text()

INGEST_POINTS = CLEAN_POINTS

COUNT_MATCHES = f"""
SELECT (SELECT count(DISTINCT match_id) FROM points) AS n_match_ids,
       (SELECT count(*) FROM points) AS n_rows,
       (SELECT count(*) FROM ({CLEAN_POINTS})) AS n_points
"""

_ID = "'([0-9]{8})-M-([^-]+)-([^-]+)-([^-]+)-([^-]+)$'"

PARSE_MATCH_IDS = f"""
WITH ids AS (SELECT DISTINCT match_id FROM points WHERE match_id IS NOT NULL),
p AS (
  SELECT match_id, regexp_matches(match_id, {_ID}) AS ok,
         try_strptime(regexp_extract(match_id, {_ID}, 1), '%Y%m%d')::DATE AS d
  FROM ids)
SELECT match_id,
       CASE WHEN NOT ok THEN 'bad_match_id' WHEN d IS NULL THEN 'bad_date' ELSE 'ok' END AS status,
       CASE WHEN ok THEN d END AS match_date, CASE WHEN ok THEN CAST(year(d) AS INTEGER) END AS year,
       CASE WHEN ok AND d IS NOT NULL THEN replace(regexp_extract(match_id, {_ID}, 2), '_', ' ') END AS tournament,
       CASE WHEN ok AND d IS NOT NULL THEN replace(regexp_extract(match_id, {_ID}, 3), '_', ' ') END AS round,
       CASE WHEN ok AND d IS NOT NULL THEN replace(regexp_extract(match_id, {_ID}, 4), '_', ' ') END AS player1,
       CASE WHEN ok AND d IS NOT NULL THEN replace(regexp_extract(match_id, {_ID}, 5), '_', ' ') END AS player2
FROM p
"""

SERVE_FEATURES = f"""
SELECT match_id, pt, point_winner, first_serve, second_serve,
       coalesce(CASE substr(first_serve, 1, 1) WHEN '4' THEN 'W' WHEN '5' THEN 'B' WHEN '6' THEN 'T'
                WHEN 'u' THEN 'Underhand' END, 'Not Found') AS first_direction,
       nullif(substr(second_serve, 1, 1), '') AS second_direction,
       coalesce(substr(first_serve, 2, 1) IN ('+', '-', '=', '^'), false) AS first_snv,
       coalesce(substr(second_serve, 2, 1) IN ('+', '-', '=', '^'), false) AS second_snv,
       second_serve IS NOT NULL AS first_fault,
       coalesce(substr(replace(second_serve, '+', ''), 2, 1) IN ('n','w','d','x','!','e'), false) AS second_fault,
       nullif(substr(first_serve, 2, 1), '') = '*' AS first_ace,
       nullif(substr(second_serve, 2, 1), '') = '*' AS second_ace
FROM ({CLEAN_POINTS})
"""

# Shot letters of the rally notation, as in points.SHOT_LETTERS.
_SHOT = "fbrsvzuylmhijkopqt"

RALLY_SHOTS = f"""
WITH r AS (
  SELECT match_id, pt,
         regexp_extract_all(substr(coalesce(second_serve, first_serve), 2), '[{_SHOT}][^{_SHOT}]*') AS toks
  FROM ({CLEAN_POINTS})),
s AS (SELECT match_id, pt, unnest(toks) AS tok, unnest(generate_series(1, len(toks))) AS shot_no FROM r)
SELECT match_id, pt, CAST(shot_no AS INTEGER) AS shot_no, substr(tok, 1, 1) AS shot,
       nullif(regexp_extract(tok, '[123]'), '') AS direction,
       nullif(regexp_extract(tok, '[7890]'), '') AS depth,
       nullif(regexp_extract(tok, '[+\\-=^]'), '') AS modifier,
       nullif(regexp_extract(tok, '[@#*]'), '') AS ending,
       nullif(regexp_extract(tok, '[nwdx!e]'), '') AS error
FROM s
"""

_MISS = ("CASE substr({c}, 2, 1) WHEN 'n' THEN 'net' WHEN 'w' THEN 'wide' WHEN 'd' THEN 'deep' "
         "WHEN 'x' THEN 'wide and deep' WHEN '!' THEN 'shank' WHEN 'e' THEN 'unknown' END")

SERVE_MISS_TYPES = f"""
SELECT match_id, pt, first_serve, second_serve,
       {_MISS.format(c='first_serve')} AS first_miss_type, {_MISS.format(c='second_serve')} AS second_miss_type
FROM ({CLEAN_POINTS})
"""

_DIR = ("CASE substr({c}, 1, 1) WHEN '4' THEN 'W' WHEN '5' THEN 'B' WHEN '6' THEN 'T' "
        "WHEN 'u' THEN 'Underhand' END")
_OUT = ("CASE substr({c}, 2, 1) WHEN '@' THEN 'unforced error' WHEN '#' THEN 'forced error' "
        "WHEN '*' THEN 'winner' WHEN 'n' THEN 'net' WHEN 'w' THEN 'wide' WHEN 'd' THEN 'deep' "
        "WHEN 'x' THEN 'wide and deep' WHEN '!' THEN 'shank' WHEN 'e' THEN 'unknown' "
        "WHEN '+' THEN 'approach shot' WHEN '-' THEN 'net' WHEN '=' THEN 'baseline' "
        "WHEN '^' THEN 'drop volley' END")

DECODE_NOTATION_CODES = f"""
SELECT match_id, pt, first_serve, second_serve,
       {_DIR.format(c='first_serve')} AS first_direction, {_DIR.format(c='second_serve')} AS second_direction,
       {_OUT.format(c='first_serve')} AS first_outcome, {_OUT.format(c='second_serve')} AS second_outcome
FROM ({CLEAN_POINTS})
"""

MATCH_REJECTS = f"""
WITH c AS ({CLEAN_POINTS}),
ids AS (SELECT match_id, count(*) AS n_points FROM c GROUP BY match_id),
ok AS (SELECT match_id FROM ({MATCH_SUMMARY})),
parsed AS ({PARSE_MATCH_IDS}),
stats AS (
  SELECT match_id, count(*) FILTER (WHERE server = '1') AS n1, count(*) FILTER (WHERE server = '2') AS n2
  FROM c GROUP BY match_id)
SELECT i.match_id,
       CASE WHEN p.status <> 'ok' THEN p.status
            WHEN NOT (coalesce(contains(l.lw, '1'), false) OR coalesce(contains(l.lw, '2'), false)) THEN 'no_winner'
            WHEN s.n1 = 0 OR s.n2 = 0 THEN 'no_service_points'
            ELSE 'same_players' END AS reason,
       i.n_points
FROM ids i JOIN parsed p USING (match_id) JOIN stats s USING (match_id)
JOIN (SELECT match_id, point_winner AS lw FROM (
        SELECT match_id, point_winner, count(*) OVER (PARTITION BY match_id) AS n, row_number() OVER (
           PARTITION BY match_id
           ORDER BY length(ltrim(nullif(regexp_extract(pt, '^([0-9]+)', 1), ''), '0')) NULLS FIRST,
                    CASE WHEN regexp_extract(pt, '^([0-9]+)', 1) = '' THEN NULL
                         ELSE coalesce(nullif(ltrim(regexp_extract(pt, '^([0-9]+)', 1), '0'), ''), '0') END NULLS FIRST,
                    pt NULLS FIRST, point_winner NULLS FIRST, set1 NULLS FIRST, set2 NULLS FIRST,
                    gm1 NULLS FIRST, gm2 NULLS FIRST, pts NULLS FIRST, game_no NULLS FIRST,
                    CAST(tb_set AS VARCHAR) NULLS FIRST, server NULLS FIRST, first_serve NULLS FIRST,
                    second_serve NULLS FIRST, notes NULLS FIRST) AS k FROM c) x
      WHERE k = n) l USING (match_id)
WHERE i.match_id NOT IN (SELECT match_id FROM ok)
"""

POINT_ORDER = f"""
SELECT match_id, pt, point_winner, server, row_number() OVER (
           PARTITION BY match_id
           ORDER BY length(ltrim(nullif(regexp_extract(pt, '^([0-9]+)', 1), ''), '0')) NULLS FIRST,
                    CASE WHEN regexp_extract(pt, '^([0-9]+)', 1) = '' THEN NULL
                         ELSE coalesce(nullif(ltrim(regexp_extract(pt, '^([0-9]+)', 1), '0'), ''), '0') END NULLS FIRST,
                    pt NULLS FIRST, point_winner NULLS FIRST, set1 NULLS FIRST, set2 NULLS FIRST,
                    gm1 NULLS FIRST, gm2 NULLS FIRST, pts NULLS FIRST, game_no NULLS FIRST,
                    CAST(tb_set AS VARCHAR) NULLS FIRST, server NULLS FIRST, first_serve NULLS FIRST,
                    second_serve NULLS FIRST, notes NULLS FIRST) AS seq
FROM ({CLEAN_POINTS})
"""

REDELIVERED_POINTS = """
WITH r AS (
  SELECT *, row_number() OVER (
    PARTITION BY match_id, pt, set1, set2, gm1, gm2, pts, game_no, tb_set, server,
                 first_serve, second_serve, notes, point_winner
    ORDER BY loaded_at, source_file) AS k
  FROM points)
SELECT source_file, min(loaded_at) AS loaded_at, count(*) AS n_rows, count(*) FILTER (WHERE k > 1) AS n_repeats,
       count(DISTINCT match_id) AS n_matches
FROM r GROUP BY source_file
"""

LATE_POINTS = f"""
WITH c AS ({CLEAN_POINTS}),
m AS (SELECT match_id, min(first_loaded_at) AS f, max(first_loaded_at) AS l FROM c GROUP BY match_id)
SELECT m.match_id, m.f AS first_load, m.l AS last_load, count(*) FILTER (WHERE c.first_loaded_at > m.f) AS late_points,
       CAST(floor((epoch_us(m.l) - epoch_us(m.f)) / 86400000000) AS INTEGER) AS lag_days
FROM m JOIN c USING (match_id)
WHERE m.l > m.f
GROUP BY m.match_id, m.f, m.l
"""
