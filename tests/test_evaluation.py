"""Metric tables on a fixed scored set with known answers."""

import math

import pytest
from pyspark.sql import functions as F

from courtline.operators import evaluation as ev

# (label, probability): TN 1, FP 1, FN 1, TP 2 at a 0.5 threshold.
SCORED = [(1, 0.9), (1, 0.6), (0, 0.6), (1, 0.4), (0, 0.2)]


@pytest.fixture
def scored(spark):
    rows = [("g", y, p, int(p > 0.5), 1) for y, p in SCORED]
    return spark.createDataFrame(rows, "grp string, label int, probability double, predicted int, w bigint")


def test_confusion_and_report(scored):
    counts = ev.confusion_counts(scored, [], "w")
    cm = {(r["actual"], r["predicted"]): r["count"] for r in ev.confusion_matrix(counts, []).collect()}
    assert cm == {("loss", "loss"): 1, ("loss", "win"): 1, ("win", "loss"): 1, ("win", "win"): 2}
    rep = {r["label"]: r for r in ev.classification_report(counts, []).collect()}
    assert rep["accuracy"]["f1"] == pytest.approx(0.6)
    assert rep["loss"]["precision"] == pytest.approx(0.5) and rep["loss"]["recall"] == pytest.approx(0.5)
    assert rep["win"]["precision"] == pytest.approx(2 / 3) and rep["win"]["f1"] == pytest.approx(2 / 3)
    assert rep["macro avg"]["precision"] == pytest.approx((0.5 + 2 / 3) / 2)
    assert rep["weighted avg"]["recall"] == pytest.approx((0.5 * 2 + 2 / 3 * 3) / 5)
    assert rep["accuracy"]["support"] == 5


def test_roc_and_auc(scored):
    roc = [v for r in ev.roc_curve(scored, [], "w").orderBy("seq").collect() for v in (r["fpr"], r["tpr"])]
    assert roc == pytest.approx([0, 0, 0, 1 / 3, 0.5, 2 / 3, 0.5, 1, 1, 1])
    auc = ev.roc_auc(scored, [], "w").first()
    assert auc["auc"] == pytest.approx(0.75)
    assert (auc["n_pos"], auc["n_neg"]) == (3, 2)


def plain_roc(rows):
    """ROC points of (label, probability, weight) rows by the definition."""
    scores = sorted({p for _, p, _ in rows}, reverse=True)
    steps = [tuple(sum(w for y, p, w in rows if p == s and y == label) for label in (0, 1)) for s in scores]
    total = [sum(k[i] for k in steps) for i in (0, 1)]
    points, at = [(0.0, 0.0)], [0, 0]
    for i, step in enumerate(steps):
        at = [a + b for a, b in zip(at, step)]
        if i in (0, len(steps) - 1) or step != steps[i + 1]:
            points.append(tuple(a / n if n else None for a, n in zip(at, total)))
    return points


@pytest.mark.parametrize("steps", [
    # Losses and wins at each score, from the highest.
    [(1, 0), (1, 0), (2, 0), (0, 1), (0, 1), (0, 1), (0, 3), (1, 1)],
    [(2, 1), (2, 1), (2, 1), (1, 2), (4, 2), (4, 2)],
    [(1, 0), (1, 0), (1, 0)], [(0, 2), (0, 1)], [(1, 1)],
])
def test_only_points_between_equal_steps_are_dropped(spark, steps):
    rows = [(y, 1 - i / 10, n) for i, step in enumerate(steps) for y, n in enumerate(step) if n]
    scored = spark.createDataFrame(rows, "label int, probability double, w long").withColumn("predicted", F.lit(1))
    assert [(r.fpr, r.tpr) for r in ev.roc_curve(scored, [], "w").orderBy("seq").collect()] == plain_roc(rows)


def test_grouped_roc_matches_pairwise_auc(spark):
    import random
    rnd = random.Random(3)
    rows = []
    for g in ("a", "b"):
        for _ in range(200):
            y = rnd.random() < 0.5
            p = float(round(min(max(rnd.gauss(0.6 if y else 0.4, 0.2), 0.0), 1.0), 2))
            rows.append((g, int(y), p, int(p > 0.5), rnd.randint(1, 3)))
    df = spark.createDataFrame(rows, "grp string, label int, probability double, predicted int, w bigint")
    got = {r["grp"]: r["auc"] for r in ev.roc_auc(df, ["grp"], "w").collect()}
    for g in ("a", "b"):
        pos = [(p, w) for gg, y, p, _, w in rows if gg == g and y == 1]
        neg = [(p, w) for gg, y, p, _, w in rows if gg == g and y == 0]
        s = sum(wp * wn * (1.0 if a > b else 0.5 if a == b else 0.0) for a, wp in pos for b, wn in neg)
        assert got[g] == pytest.approx(s / (sum(w for _, w in pos) * sum(w for _, w in neg)))
    roc = ev.roc_curve(df, ["grp"], "w").collect()
    for g in ("a", "b"):
        pts = sorted((r["seq"], r["fpr"], r["tpr"]) for r in roc if r["grp"] == g)
        assert pts[0][1:] == (0.0, 0.0) and pts[-1][1:] == (1.0, 1.0)
        assert all(a[1] <= b[1] and a[2] <= b[2] for a, b in zip(pts, pts[1:]))
        area = sum((b[1] - a[1]) * (a[2] + b[2]) / 2 for a, b in zip(pts, pts[1:]))
        assert area == pytest.approx(got[g])


def test_auc_is_null_with_one_class(spark):
    df = spark.createDataFrame([("g", 1, 0.7, 1, 1), ("g", 1, 0.2, 0, 1)],
                               "grp string, label int, probability double, predicted int, w bigint")
    assert ev.roc_auc(df, [], "w").first()["auc"] is None


def test_grids(spark):
    c = ev.curve(spark, 400, 10.0, 20.0, "x", 0.0, 0.0).orderBy("step").collect()
    assert len(c) == 400 and c[0]["x"] == 10.0 and c[-1]["x"] == pytest.approx(20.0)
    s = ev.surface(spark, 300, 0.0, 1.0, 0.0, 2.0, 0.0, 1.0, -1.0)
    assert s.count() == 90_000
    last = s.where("i = 299 and j = 299").first()
    assert (last["x1"], last["x2"]) == pytest.approx((1.0, 2.0))
    x1 = ev.even_steps(spark, 300, 0.0, 1.0, "x1")
    con = ev.contours(spark, s, x1, 0.0, 1.0, -1.0).collect()
    assert sum(r["n"] for r in con if r["kind"] == "band") == 90_000
    half = [r for r in con if r["kind"] == "line" and r["level"] == 0.5]
    assert len(half) == 300 and all(math.isclose(r["x2"], r["x1"], abs_tol=1e-12) for r in half)
