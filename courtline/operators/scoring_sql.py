"""DuckDB statements stating what the model-document jobs return."""

from __future__ import annotations

_NUM = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"

IMPORT_MODEL_DOCS = f"""
WITH p AS (
  SELECT doc_name, is_obj, CASE WHEN is_obj THEN payload ELSE '{{}}' END AS payload
  FROM (SELECT doc_name, payload,
               coalesce(json_valid(payload), false)
               AND coalesce(json_type(CASE WHEN json_valid(payload) THEN payload ELSE '{{}}' END) = 'OBJECT', false)
               AS is_obj
        FROM model_docs)),
t AS (
  SELECT doc_name, payload, is_obj,
         CASE WHEN is_obj THEN json_type(payload, '$.intercept') END AS it,
         CASE WHEN is_obj THEN json_type(payload, '$.coef') END AS ct,
         CASE WHEN is_obj THEN json_type(payload, '$.feature_order') END AS ft
  FROM p),
v AS (
  SELECT doc_name, payload, is_obj, it, ct, ft,
         CASE WHEN ct = 'ARRAY' THEN CAST(json_extract(payload, '$.coef') AS DOUBLE[]) END AS coef,
         CASE WHEN ct = 'ARRAY' THEN coalesce(list_bool_and(list_transform(json_extract(payload, '$.coef[*]'),
              lambda x: json_type(x) IN {_NUM})), false) END AS coef_nums,
         CASE WHEN ft = 'ARRAY' THEN CAST(json_extract(payload, '$.feature_order') AS VARCHAR[]) END AS fo,
         CASE WHEN ft = 'ARRAY' THEN coalesce(list_bool_and(list_transform(json_extract(payload, '$.feature_order[*]'),
              lambda x: json_type(x) = 'VARCHAR')), false) END AS fo_strs
  FROM t),
r AS (
  SELECT doc_name, payload, coef, fo,
    CASE WHEN NOT is_obj THEN 'not_json'
         WHEN it IS NULL OR it NOT IN {_NUM} THEN 'bad_intercept'
         WHEN ct IS NULL OR ct <> 'ARRAY' OR NOT coef_nums THEN 'bad_coef'
         WHEN ft IS NULL AND len(coef) <> 2 THEN 'bad_feature_order'
         WHEN ft IS NOT NULL AND NOT (ft = 'ARRAY' AND fo_strs AND len(fo) = 2
              AND list_sort(fo) = ['double_faults', 'first_serve_pctg'] AND len(coef) = len(fo))
           THEN 'bad_feature_order'
    END AS reason
  FROM v)
SELECT doc_name, reason IS NULL AS valid, reason, reason IS NOT NULL AS is_fallback,
  CASE WHEN reason IS NULL THEN CAST(json_extract(payload, '$.intercept') AS DOUBLE) ELSE 0.0 END AS intercept,
  CASE WHEN reason IS NULL THEN coef[coalesce(list_position(fo, 'first_serve_pctg'), 1)] ELSE 0.02 END
    AS coef_first_serve,
  CASE WHEN reason IS NULL THEN coef[coalesce(list_position(fo, 'double_faults'), 2)] ELSE -0.15 END
    AS coef_double_faults
FROM r
"""

_MODEL = f"""
WITH docs AS ({IMPORT_MODEL_DOCS}),
m AS (
  SELECT coalesce((SELECT intercept FROM docs WHERE doc_name = 'win_model_v3'), 0.0) AS b0,
         coalesce((SELECT coef_first_serve FROM docs WHERE doc_name = 'win_model_v3'), 0.02) AS b1,
         coalesce((SELECT coef_double_faults FROM docs WHERE doc_name = 'win_model_v3'), -0.15) AS b2)"""

SCORE_MATCH_FEATURES = _MODEL + """
SELECT f.player, f.match_id, f.win,
       1 / (1 + exp(-(m.b0 + m.b1 * coalesce(f.first_serve_pctg, 0) + m.b2 * coalesce(f.double_faults, 0))))
         AS probability,
       1 / (1 + exp(-(m.b0 + m.b1 * coalesce(f.first_serve_pctg, 0) + m.b2 * coalesce(f.double_faults, 0)))) > 0.5
         AS predicted_win
FROM match_features f, m
"""

EVALUATE_EXPORTED_MODEL = _MODEL + """,
s AS (
  SELECT win, 1 / (1 + exp(-(m.b0 + m.b1 * first_serve_pctg + m.b2 * double_faults))) AS p
  FROM match_features, m
  WHERE first_serve_pctg IS NOT NULL AND double_faults IS NOT NULL AND win IS NOT NULL),
c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE NOT win AND p <= 0.5) AS tn, count(*) FILTER (WHERE NOT win AND p > 0.5) AS fp,
         count(*) FILTER (WHERE win AND p <= 0.5) AS fn, count(*) FILTER (WHERE win AND p > 0.5) AS tp
  FROM s),
r AS (
  SELECT win, rank() OVER (ORDER BY p) + (count(*) OVER (PARTITION BY p) - 1) / 2.0 AS avg_rank FROM s),
a AS (
  SELECT (sum(avg_rank) FILTER (WHERE win) - count(*) FILTER (WHERE win) * (count(*) FILTER (WHERE win) + 1) / 2.0)
         / nullif(count(*) FILTER (WHERE win) * count(*) FILTER (WHERE NOT win), 0) AS auc
  FROM r)
SELECT 'win_model_v3' AS doc_name, n, tn, fp, fn, tp, (tn + tp) / n AS accuracy, auc FROM c, a
"""

# White space trimmed from typed numbers (Java white space, Unicode separators, U+001C-U+001F, U+0085).
_WS = r"[\t\n\x0B\f\r \p{Z}\x{1C}-\x{1F}\x{85}]"


def _typed_number(col: str) -> str:
    t = f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"
    return (f"CASE WHEN {t} IS NULL OR {t} = '' THEN 0.0 "
            f"WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"OR regexp_full_match({t}, '[+-]?Infinity') THEN TRY_CAST({t} AS DOUBLE) END")


SCORE_WITH_EXPORTED_MODEL = f"""
WITH docs AS ({IMPORT_MODEL_DOCS}),
r AS (
  SELECT q.request_id, q.doc_name, coalesce(d.is_fallback, true) AS is_fallback,
         {_typed_number('q.first_serve_input')} AS first_serve,
         {_typed_number('q.double_faults_input')} AS double_faults,
         coalesce(d.intercept, 0.0) AS b0, coalesce(d.coef_first_serve, 0.02) AS b1,
         coalesce(d.coef_double_faults, -0.15) AS b2
  FROM score_requests q LEFT JOIN docs d ON q.doc_name = d.doc_name),
z AS (SELECT *, b0 + b1 * first_serve + b2 * double_faults AS z FROM r),
p AS (
  SELECT request_id, doc_name, is_fallback, first_serve, double_faults,
         CASE WHEN z >= 0 THEN 1 / (1 + exp(-z)) ELSE exp(z) / (1 + exp(z)) END AS probability
  FROM z)
SELECT *, CASE WHEN NOT isnan(probability) THEN
         printf('%.1f%%', CAST(round(CAST(CAST(probability * 100 AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE))
       END AS display
FROM p
"""
