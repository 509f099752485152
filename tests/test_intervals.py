"""Intervals of the AUC against plain redraws of the matches."""

import random

import numpy as np
import pytest

from courtline.operators.intervals import auc_intervals, draws

ROWS = "player string, match_id string, first_serve_pctg double, double_faults bigint, win boolean"
MODELS = "doc_name string, valid boolean, intercept double, coef_first_serve double, coef_double_faults double"
# No two different rows score alike, so rounding cannot make or break ties.
DOCS = [("a", True, 0.0, 0.02, -0.1517), ("b", True, 1.0, 0.0, -0.1), ("twin", True, 0.5, 0.02, -0.1517), ("bad", False, 0.0, 1.0, 1.0)]


def some_rows(matches=90):
    rng = random.Random(6)
    rows = []
    for i in range(matches):
        won = rng.random() < 0.5
        for side in (won, not won):
            rows.append((f"p{rng.randrange(9)}", f"m{i}", round(rng.gauss(62 if side else 59, 6), 1), rng.randrange(5 if side else 6), side))
    return rows + rows[:10]


def auc(rows, doc):
    score = {k: np.array([doc[3] * r[2] + doc[4] * r[3] for r in rows if r[4] == k]) for k in (True, False)}
    gap = score[True][:, None] - score[False][None, :]
    return np.mean((gap > 1e-9) + 0.5 * (np.abs(gap) <= 1e-9))


def test_intervals_match_plain_redraws(spark):
    rows = some_rows()
    got = {r.doc_name: r for r in auc_intervals(spark.createDataFrame(rows, ROWS), spark.createDataFrame(DOCS, MODELS)).collect()}
    assert set(got) == {"a", "b", "twin"}
    by_match = {m: [r for r in rows if r[1] == m] for m in {r[1] for r in rows}}
    rng, names = random.Random(1), sorted(by_match)
    redrawn = [[r for m in rng.choices(names, k=len(names)) for r in by_match[m]] for _ in range(2000)]
    plain = {d[0]: np.array([auc(r, d) for r in redrawn]) for d in DOCS[:2]}
    for d in DOCS[:2]:
        r, (low, high) = got[d[0]], np.quantile(plain[d[0]], [0.025, 0.975])
        assert r.auc == pytest.approx(auc(rows, d), abs=1e-9)
        assert [r.low, r.high] == pytest.approx([low, high], abs=(high - low) / 10)
    first = np.mean(plain["a"] > plain["b"]) + np.mean(plain["a"] == plain["b"]) * 2 / 3
    assert got["a"].best_share + got["twin"].best_share == pytest.approx(first, abs=0.05)
    assert got["a"].best_share == pytest.approx(got["twin"].best_share, abs=0.01)
    assert sum(r.best_share for r in got.values()) == pytest.approx(1)


def test_row_order_does_not_matter(spark):
    rows, models = some_rows(30), spark.createDataFrame(DOCS, MODELS)
    first = auc_intervals(spark.createDataFrame(rows, ROWS), models, redraws=100).collect()
    second = auc_intervals(spark.createDataFrame(rows[::-1], ROWS).repartition(5), models, redraws=100).collect()
    assert sorted(first) == sorted(second)


@pytest.mark.parametrize("rows", [[], [r for r in some_rows(9) if r[4]]])
def test_one_class_has_no_interval(spark, rows):
    got = auc_intervals(spark.createDataFrame(rows, ROWS), spark.createDataFrame(DOCS, MODELS), redraws=50).collect()
    assert len(got) == 3 and all(tuple(r)[1:] == (None,) * 4 for r in got)


def test_draws_have_mean_and_variance_one():
    n = draws(np.random.default_rng(1).integers(-2**63, 2**63 - 1, 2000), np.arange(500))
    assert n.mean() == pytest.approx(1, abs=0.005) and n.var() == pytest.approx(1, abs=0.01)
