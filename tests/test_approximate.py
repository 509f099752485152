"""Approximate aggregates stay within their stated error against exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from courtline.operators import points_sql
from courtline.operators.sketches import QUARTILES, merged_figures
from courtline.plans import points_jobs
from helpers import duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quartiles_hold_an_allowed_rank(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    con = duck(base)
    entries = con.execute(f"""
        WITH ms AS ({points_sql.MATCH_SUMMARY})
        SELECT player1, p1_first_serve_pctg FROM ms UNION ALL SELECT player2, p2_first_serve_pctg FROM ms""").fetchall()
    values = {}
    for p, v in entries:
        values.setdefault(p, []).append(v)
    got = {r["player"]: r for r in points_jobs.approx_first_serve_quantiles(spark, base).collect()}
    assert set(got) == set(values)
    for p, vs in values.items():
        vs = sorted(vs)
        n = len(vs)
        assert got[p]["n"] == n
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got[p][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n, (p, q)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_players_within_five_percent(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    exact = dict(duck(base).execute(f"""
        WITH ms AS ({points_sql.MATCH_SUMMARY})
        SELECT year, count(DISTINCT p) FROM (SELECT year, player1 AS p FROM ms UNION ALL SELECT year, player2 FROM ms)
        GROUP BY year""").fetchall())
    matches = dict(duck(base).execute(f"SELECT year, count(*) FROM ({points_sql.MATCH_SUMMARY}) GROUP BY year").fetchall())
    got = {r["year"]: r for r in points_jobs.approx_distinct_players_per_year(spark, base).collect()}
    assert set(got) == set(exact)
    for y, n in exact.items():
        assert got[y]["matches"] == matches[y]
        assert abs(got[y]["players"] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_merged_sketches_stay_close(spark, data_dir, tmp_path, scale):
    base = f"{data_dir}/{scale}"
    entries = duck(base).execute(f"""
        WITH ms AS ({points_sql.MATCH_SUMMARY})
        SELECT year, player1, p1_first_serve_pctg FROM ms UNION ALL SELECT year, player2, p2_first_serve_pctg FROM ms""").fetchall()
    years = {r["period"]: r for r in points_jobs.merged_serve_sketches(spark, base, f"{tmp_path}/months").collect()}
    overall = merged_figures(spark.read.parquet(f"{tmp_path}/months"), F.lit("all")).first()
    assert set(years) == {e[0] for e in entries}
    for got, own in [(overall, entries), *[(r, [e for e in entries if e[0] == y]) for y, r in years.items()]]:
        values, players = [float(e[2]) for e in own], len({e[1] for e in own})
        assert got["entries"] == len(values) and abs(got["players"] - players) <= 0.03 * players
        for name, q in QUARTILES.items():
            below, upto = (sum(v < got[name] for v in values), sum(v <= got[name] for v in values))
            assert below - 0.03 * len(values) - 1 <= q * len(values) <= upto + 0.03 * len(values) + 1
