"""DuckDB statements stating what the serve analytics return.

Each is a whole query over the raw tables (registered as views under
their names), built on the match summary statement beside
``matches.py``.  Tests compare the Spark jobs with them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent
MATCH_SUMMARY = (_HERE / "match_summary.sql").read_text()
CLEAN_POINTS = (_HERE / "clean_points.sql").read_text()

_ENTRIES = f"""
WITH ms AS ({MATCH_SUMMARY}),
entries AS (
  SELECT match_id, year, tournament, player1 AS player, winner = player1 AS win,
         p1_first_serve_pctg AS fs, p1_second_serve_pctg AS ss, p1_double_faults AS df FROM ms
  UNION ALL
  SELECT match_id, year, tournament, player2, winner = player2,
         p2_first_serve_pctg, p2_second_serve_pctg, p2_double_faults FROM ms
)"""

TOP_FIRST_SERVE_BY_YEAR = _ENTRIES + """
SELECT year, rank, player, matches, avg_first_serve_pctg FROM (
  SELECT year, player, count(*) AS matches, (CAST(sum(CAST(fs AS DECIMAL(38,1))) AS DOUBLE) / count(fs)) AS avg_first_serve_pctg,
         row_number() OVER (PARTITION BY year ORDER BY (CAST(sum(CAST(fs AS DECIMAL(38,1))) AS DOUBLE) / count(fs)) DESC, player) AS rank
  FROM entries GROUP BY year, player HAVING count(*) >= 5)
WHERE rank <= 10
"""

PLAYER_YEAR_SERVE_TREND = _ENTRIES + """, py AS (
  SELECT player, year, count(*) AS matches, count(*) FILTER (WHERE win) AS wins, (CAST(sum(CAST(fs AS DECIMAL(38,1))) AS DOUBLE) / count(fs)) AS a
  FROM entries GROUP BY player, year)
SELECT player, year, matches, wins, a AS avg_first_serve_pctg,
       lag(year) OVER w AS prev_year, a - lag(a) OVER w AS change
FROM py WINDOW w AS (PARTITION BY player ORDER BY year)
"""

PLAYER_CAREER_SERVE_STATS = _ENTRIES + """
SELECT player, count(*) AS matches, count(*) FILTER (WHERE win) AS wins, (CAST(sum(CAST(fs AS DECIMAL(38,1))) AS DOUBLE) / count(fs)) AS avg_first_serve_pctg,
       (CAST(sum(CAST(ss AS DECIMAL(38,1))) AS DOUBLE) / count(ss)) AS avg_second_serve_pctg, sum(df) AS double_faults, min(year) AS first_year, max(year) AS last_year
FROM entries GROUP BY player
"""

HEAD_TO_HEAD = f"""
WITH ms AS ({MATCH_SUMMARY})
SELECT least(player1, player2) AS player_a, greatest(player1, player2) AS player_b, count(*) AS matches,
       count(*) FILTER (WHERE winner = least(player1, player2)) AS wins_a,
       count(*) FILTER (WHERE winner = greatest(player1, player2)) AS wins_b
FROM ms GROUP BY player_a, player_b
"""

TOURNAMENT_YEAR_SERVE_STATS = _ENTRIES + """
SELECT tournament, year, count(DISTINCT match_id) AS matches, (CAST(sum(CAST(fs AS DECIMAL(38,1))) AS DOUBLE) / count(fs)) AS avg_first_serve_pctg,
       (CAST(sum(CAST(ss AS DECIMAL(38,1))) AS DOUBLE) / count(ss)) AS avg_second_serve_pctg, sum(df) AS double_faults
FROM entries GROUP BY tournament, year
"""

_SERVED = f"""
WITH ms AS ({MATCH_SUMMARY}),
c AS ({CLEAN_POINTS}),
sp AS (
  SELECT CASE WHEN c.server = '1' THEN ms.player1 ELSE ms.player2 END AS player,
         coalesce(CASE substr(c.first_serve, 1, 1) WHEN '4' THEN 'W' WHEN '5' THEN 'B'
                  WHEN '6' THEN 'T' WHEN 'u' THEN 'Underhand' END, 'Not Found') AS first_direction,
         c.second_serve IS NOT NULL AS ff,
         coalesce(substr(replace(c.second_serve, '+', ''), 2, 1) IN ('n','w','d','x','!','e'), false) AS sf,
         substr(c.first_serve, 2, 1) = '*' AS fa, substr(c.second_serve, 2, 1) = '*' AS sa,
         coalesce(substr(c.first_serve, 2, 1) IN ('+','-','=','^'), false) AS fv,
         coalesce(substr(c.second_serve, 2, 1) IN ('+','-','=','^'), false) AS sv,
         coalesce(c.point_winner = c.server, false) AS won
  FROM c JOIN ms ON c.match_id = ms.match_id
  WHERE c.server IN ('1', '2'))"""

SERVE_DIRECTION_MIX = _SERVED + """
SELECT player, first_direction, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY player) AS share
FROM sp GROUP BY player, first_direction
"""

ACE_AND_VOLLEY_RATES = _SERVED + """
SELECT player, count(*) AS served,
       count(*) FILTER (WHERE coalesce(fa, false) OR (ff AND coalesce(sa, false))) AS aces,
       count(*) FILTER (WHERE (fv AND NOT ff) OR (ff AND sv)) AS snv,
       count(*) FILTER (WHERE ff AND sf) AS double_faults,
       count(*) FILTER (WHERE coalesce(fa, false) OR (ff AND coalesce(sa, false))) / count(*) AS ace_rate
FROM sp GROUP BY player
"""

SERVE_POINTS_WON = _SERVED + """
SELECT player, count(*) AS served,
       count(*) FILTER (WHERE NOT ff) AS first_in,
       count(*) FILTER (WHERE NOT ff AND won) AS first_won,
       count(*) FILTER (WHERE ff) AS second_played,
       count(*) FILTER (WHERE ff AND won) AS second_won,
       CAST(count(*) FILTER (WHERE NOT ff AND won) AS DOUBLE) / nullif(count(*) FILTER (WHERE NOT ff), 0) AS first_won_pct,
       CAST(count(*) FILTER (WHERE ff AND won) AS DOUBLE) / nullif(count(*) FILTER (WHERE ff), 0) AS second_won_pct
FROM sp GROUP BY player
"""

RETURN_POINTS_WON = f"""
WITH ms AS ({MATCH_SUMMARY}),
c AS ({CLEAN_POINTS}),
rp AS (
  SELECT CASE WHEN c.server = '1' THEN ms.player2 ELSE ms.player1 END AS player,
         c.second_serve IS NOT NULL AS ff,
         coalesce(c.point_winner = CASE WHEN c.server = '1' THEN '2' ELSE '1' END, false) AS won
  FROM c JOIN ms ON c.match_id = ms.match_id
  WHERE c.server IN ('1', '2'))
SELECT player, count(*) AS received,
       count(*) FILTER (WHERE NOT ff) AS first_faced,
       count(*) FILTER (WHERE NOT ff AND won) AS first_won,
       count(*) FILTER (WHERE ff) AS second_faced,
       count(*) FILTER (WHERE ff AND won) AS second_won,
       CAST(count(*) FILTER (WHERE won) AS DOUBLE) / count(*) AS won_pct,
       CAST(count(*) FILTER (WHERE NOT ff AND won) AS DOUBLE) / nullif(count(*) FILTER (WHERE NOT ff), 0) AS first_won_pct,
       CAST(count(*) FILTER (WHERE ff AND won) AS DOUBLE) / nullif(count(*) FILTER (WHERE ff), 0) AS second_won_pct
FROM rp GROUP BY player
"""

# Every level is its own aggregation here.
SERVE_STATS_ROLLUP = _ENTRIES + " UNION ALL ".join(f"""
SELECT '{", ".join(level)}' AS level, {", ".join(c if c in level else f"NULL AS {c}" for c in ("player", "tournament", "year"))},
       count(*) AS entries, count(*) FILTER (win) AS wins, CAST(sum(CAST(fs AS DECIMAL(38,1))) AS DOUBLE) / count(fs) AS avg_first_serve_pctg,
       CAST(sum(CAST(ss AS DECIMAL(38,1))) AS DOUBLE) / count(ss) AS avg_second_serve_pctg, sum(df) AS double_faults
FROM entries GROUP BY {", ".join(level) or "()"}
""" for level in (["player", "tournament", "year"], ["player", "year"], ["player", "tournament"], ["player"],
                  ["tournament", "year"], ["tournament"], ["year"], []))
