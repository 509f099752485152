"""DuckDB statements stating what the stored-table and feature-file jobs return."""

from __future__ import annotations

from courtline.operators.points_sql import MATCH_SUMMARY

VALIDATE_MATCHES = """
WITH k AS (SELECT player1_id, player2_id, tournament_id FROM match_store GROUP BY ALL HAVING count(*) > 1),
m AS (
  SELECT s.id, s.match_id,
    list_filter([
      CASE WHEN s.player1_id = s.player2_id THEN 'same_players' END,
      CASE WHEN s.winner_id NOT IN (s.player1_id, s.player2_id) THEN 'winner_not_player' END,
      CASE WHEN s.loser_id NOT IN (s.player1_id, s.player2_id) THEN 'loser_not_player' END,
      CASE WHEN s.winner_id = s.loser_id THEN 'winner_is_loser' END,
      CASE WHEN s.player1_id NOT IN (SELECT player_id FROM player_store)
             OR s.player2_id NOT IN (SELECT player_id FROM player_store)
             OR s.winner_id NOT IN (SELECT player_id FROM player_store)
             OR s.loser_id NOT IN (SELECT player_id FROM player_store) THEN 'unknown_player' END,
      CASE WHEN s.tournament_id NOT IN (SELECT tournament_id FROM tournament_store) THEN 'unknown_tournament' END,
      CASE WHEN k.player1_id IS NOT NULL THEN 'duplicate_key' END], lambda x: x IS NOT NULL) AS problems
  FROM match_store s LEFT JOIN k USING (player1_id, player2_id, tournament_id))
SELECT id, match_id, problems FROM m WHERE len(problems) > 0
"""

DENORMALIZED_MATCHES = """
SELECT m.id, m.match_id, a.name AS player1, b.name AS player2, w.name AS winner, l.name AS loser,
       t.name AS tournament, t.year, m.round
FROM match_store m
JOIN player_store a ON a.player_id = m.player1_id
JOIN player_store b ON b.player_id = m.player2_id
JOIN player_store w ON w.player_id = m.winner_id
JOIN player_store l ON l.player_id = m.loser_id
JOIN tournament_store t ON t.tournament_id = m.tournament_id
"""

_WS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"

DUPLICATE_PLAYER_NAMES = f"""
WITH k AS (
  SELECT player_id, name,
         lower(regexp_replace(regexp_replace(name, '^{_WS}+|{_WS}+$', '', 'g'), '{_WS}+', ' ', 'g')) AS name_key
  FROM player_store)
SELECT name_key, count(*) AS n_ids, list_sort(list(player_id)) AS player_ids,
       list_sort(list(DISTINCT name)) AS names
FROM k GROUP BY name_key HAVING count(*) >= 2
"""

PLAYER_VIEW_ROWS = """
WITH c AS (SELECT player, count(*) AS n, count(*) FILTER (WHERE win) AS w FROM match_features GROUP BY player)
SELECT v.view_id, v.player_id, p.name, CASE WHEN p.name IS NULL THEN 'unknown_player' ELSE 'ok' END AS status,
       coalesce(c.n, 0) AS n_rows, coalesce(c.w, 0) AS n_wins
FROM player_views v LEFT JOIN player_store p USING (player_id) LEFT JOIN c ON c.player = p.name
"""

APPLY_DELETIONS = """
WITH dp AS (SELECT DISTINCT player_id AS id FROM player_store
            WHERE player_id IN (SELECT player_id FROM delete_requests WHERE player_id IS NOT NULL)),
dt AS (SELECT DISTINCT tournament_id AS id FROM tournament_store
       WHERE tournament_id IN (SELECT tournament_id FROM delete_requests WHERE tournament_id IS NOT NULL))
SELECT 'player' AS kind, id FROM dp
UNION ALL SELECT 'tournament', id FROM dt
UNION ALL SELECT 'match', id FROM match_store
  WHERE tournament_id IN (SELECT id FROM dt) OR player1_id IN (SELECT id FROM dp) OR player2_id IN (SELECT id FROM dp)
     OR winner_id IN (SELECT id FROM dp) OR loser_id IN (SELECT id FROM dp)
"""

SEARCH_PLAYERS = f"""
WITH s AS (
  SELECT search_id, lower(regexp_replace(query, '^{_WS}+|{_WS}+$', '', 'g')) AS q FROM search_log),
hits AS (
  SELECT s.search_id, p.player_id, p.name,
         row_number() OVER (PARTITION BY s.search_id ORDER BY p.name, p.player_id) AS rank
  FROM s JOIN player_store p ON contains(lower(p.name), s.q)
  WHERE s.q <> '')
SELECT search_id, CAST(rank AS INTEGER) AS rank, player_id, name FROM hits WHERE rank <= 20
"""

LOAD_MATCH_FEATURES = """
SELECT player, match_id, first_serve_pctg, second_serve_pctg, double_faults, win,
  CASE WHEN win IS NULL THEN 'null_label'
       WHEN first_serve_pctg IS NULL OR double_faults IS NULL THEN 'null_feature'
       WHEN coalesce(first_serve_pctg < 0 OR first_serve_pctg > 100 OR isnan(first_serve_pctg), false)
         OR coalesce(second_serve_pctg < 0 OR second_serve_pctg > 100 OR isnan(second_serve_pctg), false)
         OR double_faults < 0 THEN 'out_of_range' END AS problem
FROM match_features
"""

_TRAINING = """(SELECT * FROM match_features
  WHERE first_serve_pctg IS NOT NULL AND double_faults IS NOT NULL AND win IS NOT NULL)"""

ELIGIBLE_PLAYERS = f"""
SELECT player, count(*) AS n_rows, count(*) FILTER (WHERE win) AS n_wins, count(*) FILTER (WHERE NOT win) AS n_losses,
       CASE WHEN count(*) <= 10 THEN 'too_few_matches'
            WHEN count(*) FILTER (WHERE win) < 2 OR count(*) FILTER (WHERE NOT win) < 2 THEN 'too_few_per_class'
            ELSE 'ok' END AS status
FROM {_TRAINING} GROUP BY player
"""

FEATURE_BOUNDS = f"""
SELECT min(first_serve_pctg) AS min_first_serve_pctg, max(first_serve_pctg) AS max_first_serve_pctg,
       min(double_faults) AS min_double_faults, max(double_faults) AS max_double_faults, count(*) AS n_rows
FROM {_TRAINING}
"""

STANDARDIZE_FEATURES = f"""
WITH s AS (SELECT avg(first_serve_pctg) AS m1, stddev_pop(first_serve_pctg) AS s1,
                  avg(double_faults) AS m2, stddev_pop(double_faults) AS s2 FROM {_TRAINING})
SELECT player, match_id, first_serve_pctg, double_faults, win,
       (first_serve_pctg - m1) / CASE WHEN s1 = 0 THEN 1 ELSE s1 END AS z_first_serve,
       (double_faults - m2) / CASE WHEN s2 = 0 THEN 1 ELSE s2 END AS z_double_faults,
       m1 AS mean_first_serve, CASE WHEN s1 = 0 THEN 1 ELSE s1 END AS scale_first_serve,
       m2 AS mean_double_faults, CASE WHEN s2 = 0 THEN 1 ELSE s2 END AS scale_double_faults
FROM {_TRAINING}, s
"""

# Loaded winners (greatest match_id per ordered name pair and tournament-year)
# with the stored ids their names resolve to; each replaces every stored row
# of its id key, or stands alone when there is none.
_MERGED_SIDES = f"""
WITH ms AS ({MATCH_SUMMARY}),
pl AS (SELECT name, min(player_id) AS pid FROM player_store GROUP BY name),
tn AS (SELECT name, year, min(tournament_id) AS tid FROM tournament_store GROUP BY name, year),
lw AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY player1, player2, tournament, year
                                                   ORDER BY match_id DESC) AS rn FROM ms) WHERE rn = 1),
lk AS (SELECT lw.*, a.pid AS p1, b.pid AS p2, t.tid AS t FROM lw
       LEFT JOIN pl a ON a.name = lw.player1 LEFT JOIN pl b ON b.name = lw.player2
       LEFT JOIN tn t ON t.name = lw.tournament AND t.year = lw.year),
loaded AS (SELECT lk.* FROM lk LEFT JOIN match_store s
           ON s.player1_id = lk.p1 AND s.player2_id = lk.p2 AND s.tournament_id = lk.t),
kept AS (SELECT s.* FROM match_store s
         WHERE NOT EXISTS (SELECT 1 FROM lk WHERE lk.p1 = s.player1_id AND lk.p2 = s.player2_id
                                              AND lk.t = s.tournament_id)),
names AS (SELECT player_id, name FROM player_store)"""

EXPORT_PLAYER_MATCH_FEATURES = _MERGED_SIDES + """
SELECT player1 AS player, match_id, p1_first_serve_pctg AS first_serve_pctg,
       p1_second_serve_pctg AS second_serve_pctg, CAST(p1_double_faults AS BIGINT) AS double_faults,
       winner = player1 AS win FROM loaded
UNION ALL
SELECT player2, match_id, p2_first_serve_pctg, p2_second_serve_pctg, CAST(p2_double_faults AS BIGINT),
       NOT (winner = player1) FROM loaded
UNION ALL
SELECT n.name, k.match_id, k.p1_first_serve_pctg, k.p1_second_serve_pctg, CAST(k.p1_double_faults AS BIGINT),
       k.winner_id = k.player1_id FROM kept k LEFT JOIN names n ON n.player_id = k.player1_id
UNION ALL
SELECT n.name, k.match_id, k.p2_first_serve_pctg, k.p2_second_serve_pctg, CAST(k.p2_double_faults AS BIGINT),
       NOT (k.winner_id = k.player1_id) FROM kept k LEFT JOIN names n ON n.player_id = k.player2_id
"""

OVERWRITTEN_MATCHES = _MERGED_SIDES + """
SELECT 'loaded' AS origin, match_id, replaced_by FROM (
  SELECT match_id, max(match_id) OVER (PARTITION BY player1, player2, tournament, year) AS replaced_by FROM ms)
WHERE match_id <> replaced_by
UNION ALL
SELECT 'stored', s.match_id, lk.match_id FROM match_store s
JOIN lk ON s.player1_id = lk.p1 AND s.player2_id = lk.p2 AND s.tournament_id = lk.t
"""

MERGE_DUPLICATE_PLAYERS = f"""
WITH k AS (
  SELECT player_id, min(player_id) OVER (PARTITION BY
         lower(regexp_replace(regexp_replace(name, '^{_WS}+|{_WS}+$', '', 'g'), '{_WS}+', ' ', 'g'))) AS stays
  FROM joined_player_store),
m AS (
  SELECT s.* REPLACE (coalesce(a.stays, s.player1_id) AS player1_id, coalesce(b.stays, s.player2_id) AS player2_id,
                      coalesce(w.stays, s.winner_id) AS winner_id, coalesce(l.stays, s.loser_id) AS loser_id)
  FROM joined_match_store s
  LEFT JOIN k a ON a.player_id = s.player1_id LEFT JOIN k b ON b.player_id = s.player2_id
  LEFT JOIN k w ON w.player_id = s.winner_id LEFT JOIN k l ON l.player_id = s.loser_id),
r AS (
  SELECT *, min(id) OVER key AS first_id, row_number() OVER (
    PARTITION BY player1_id, player2_id, tournament_id ORDER BY match_id DESC, id DESC) AS place
  FROM m WINDOW key AS (PARTITION BY player1_id, player2_id, tournament_id))
SELECT first_id AS id, match_id, player1_id, player2_id, winner_id, loser_id, tournament_id, round,
       p1_first_serve_pctg, p2_first_serve_pctg, p1_second_serve_pctg, p2_second_serve_pctg,
       p1_double_faults, p2_double_faults
FROM r WHERE place = 1
"""
