"""Model scoring and evaluation tables: confusion counts, report, ROC, AUC, grids.

Scored rows carry a weight (how many identical test rows they stand for),
so counts are sums of weights.  The ROC curve and AUC need running totals
in score order; they come from :func:`prefix_before`, which spreads each
group over score-range buckets instead of sorting it in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.frames import join_one_row
from courtline.operators.modeling import sigmoid
from courtline.operators.ranking import DEFAULT_BUCKETS, prefix_before
from courtline.session import reliable_checkpoint

LABELS = {0: "loss", 1: "win"}


def linear_score(intercept: Column, coefs: list[Column], features: list[Column]) -> Column:
    return intercept + sum((c * x for c, x in zip(coefs, features)), F.lit(0.0))


def score_rows(rows: DataFrame, intercept, c1, c2, label: str = "win") -> DataFrame:
    """Add ``label`` (0/1), ``probability`` and ``predicted`` (linear score above 0)."""
    z = linear_score(F.lit(intercept) if not isinstance(intercept, Column) else intercept,
                     [F.lit(c1) if not isinstance(c1, Column) else c1, F.lit(c2) if not isinstance(c2, Column) else c2],
                     [F.col("first_serve_pctg").cast("double"), F.col("double_faults").cast("double")])
    return rows.withColumns({
        "label": F.col(label).cast("int"),
        "probability": sigmoid(z),
        "predicted": (z > 0).cast("int"),
    })


def confusion_counts(scored: DataFrame, by: list[str], weight: str) -> DataFrame:
    """Per group: tn, fp, fn, tp (sums of ``weight``)."""
    w = F.col(weight)
    y, p = F.col("label"), F.col("predicted")

    def cnt(a, b):
        return F.coalesce(F.sum(F.when((y == a) & (p == b), w).otherwise(F.lit(0))), F.lit(0)).cast("bigint")

    return scored.groupBy(*by).agg(cnt(0, 0).alias("tn"), cnt(0, 1).alias("fp"),
                                   cnt(1, 0).alias("fn"), cnt(1, 1).alias("tp"))


def confusion_matrix(counts: DataFrame, by: list[str]) -> DataFrame:
    """Four rows per group: actual, predicted and count; empty cells count 0."""
    cells = [("loss", "loss", "tn"), ("loss", "win", "fp"), ("win", "loss", "fn"), ("win", "win", "tp")]
    return counts.select(*by, F.inline(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(c).alias("count"))
        for a, p, c in cells])))


def _div(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def classification_report(counts: DataFrame, by: list[str]) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp

    def cls(name, right, wrong_pred, wrong_act):
        prec = _div(right, right + wrong_pred)
        rec = _div(right, right + wrong_act)
        f1 = _div(2 * prec * rec, prec + rec)
        return prec, rec, f1, (right + wrong_act)

    lp, lr, lf, ls = cls("loss", tn, fn, fp)
    wp, wr, wf, ws = cls("win", tp, fp, fn)
    acc = _div(tn + tp, n)

    def row(label, p, r, f, s):
        return F.struct(F.lit(label).alias("label"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("bigint").alias("support"))

    return counts.select(*by, F.inline(F.array(
        row("loss", lp, lr, lf, ls),
        row("win", wp, wr, wf, ws),
        row("accuracy", acc, acc, acc, n),
        row("macro avg", (lp + wp) / 2, (lr + wr) / 2, (lf + wf) / 2, n),
        row("weighted avg", _div(lp * ls + wp * ws, n), _div(lr * ls + wr * ws, n), _div(lf * ls + wf * ws, n), n),
    )))


def _by_score(scored: DataFrame, by: list[str], weight: str) -> DataFrame:
    w = F.col(weight)
    return (scored.where(w > 0).groupBy(*by, "probability")
            .agg(F.sum(F.when(F.col("label") == 1, w).otherwise(0)).cast("bigint").alias("pos"),
                 F.sum(F.when(F.col("label") == 0, w).otherwise(0)).cast("bigint").alias("neg")))


def _score_bucket(p: Column, descending: bool, buckets: int = DEFAULT_BUCKETS) -> Column:
    b = F.least(F.greatest(F.floor(p * buckets), F.lit(0)), F.lit(buckets - 1))
    return (F.lit(buckets - 1) - b) if descending else b


def roc_auc(scored: DataFrame, by: list[str], weight: str) -> DataFrame:
    """Per group: AUC (share of win/loss pairs ranked right, ties half), n_pos, n_neg."""
    g = _by_score(scored, by, weight)
    asc = prefix_before(g, by, [F.col("probability").asc()], _score_bucket(F.col("probability"), False),
                        "neg", "neg_below")
    res = asc.groupBy(*by).agg(
        F.sum(F.col("pos").cast("double") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("__s"),
        F.sum("pos").cast("bigint").alias("n_pos"), F.sum("neg").cast("bigint").alias("n_neg"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("__s") / (F.col("n_pos").cast("double") * F.col("n_neg")))
    return res.select(*by, auc.alias("auc"), "n_pos", "n_neg")


def roc_curve(scored: DataFrame, by: list[str], weight: str, drop_intermediate: bool = True) -> DataFrame:
    """ROC points per group: origin first, then one point per distinct score, descending.

    An interior point is dropped when the steps into and out of it are equal:
    they add the same number of false positives and of true positives.  A
    rate is null where its class has no rows.
    """
    g = reliable_checkpoint(_by_score(scored, by, weight).withColumn("one", F.lit(1)))
    order = [F.col("probability").desc()]
    bucket = _score_bucket(F.col("probability"), True)
    d = prefix_before(g, by, order, bucket, ["pos", "neg", "one"], ["pos_before", "neg_before", "idx"])
    d = reliable_checkpoint(d)
    tot = d.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.count(F.lit(1)).alias("K"))
    nxt = d.select(*by, (F.col("idx") - 1).alias("idx"), F.col("pos").alias("next_pos"), F.col("neg").alias("next_neg"))
    d = d.join(nxt, [*by, "idx"], "left").join(tot, by) if by else join_one_row(d.join(nxt, "idx", "left"), tot)
    interior = (F.col("idx") > 0) & (F.col("idx") < F.col("K") - 1)
    same_step = F.col("pos").eqNullSafe(F.col("next_pos")) & F.col("neg").eqNullSafe(F.col("next_neg"))
    if drop_intermediate:
        d = d.where(~(interior & same_step))
    pts = d.select(*by, "probability", "one", "P", "N",
                   _rate(F.col("neg_before") + F.col("neg"), F.col("N")).alias("fpr"),
                   _rate(F.col("pos_before") + F.col("pos"), F.col("P")).alias("tpr"))
    pts = prefix_before(pts, by, order, bucket, "one", "__k")
    origin = tot.select(*by, F.lit(0).alias("seq"), F.lit(math.inf).alias("threshold"),
                        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(pts.select(*by, (F.col("__k") + 1).cast("int").alias("seq"),
                                         F.col("probability").alias("threshold"), "fpr", "tpr"))


def _rate(k: Column, n: Column) -> Column:
    return F.when(n > 0, k.cast("double") / n)


def even_steps(spark, n: int, lo: float, hi: float, name: str) -> DataFrame:
    """``n`` evenly spaced values from ``lo`` to ``hi``, ends included, with their step."""
    step = F.col("id").cast("double")
    value = F.lit(lo) + step * F.lit(hi - lo) / F.lit(float(n - 1)) if n > 1 else F.lit(lo)
    return spark.range(n).select(F.col("id").cast("int").alias("step"), value.alias(name))


def curve(spark, n: int, lo: float, hi: float, name: str, intercept: float, coef: float) -> DataFrame:
    """Win probability of a one-feature model at ``n`` values over ``[lo, hi]``."""
    steps = even_steps(spark, n, lo, hi, name)
    return steps.withColumn("probability", sigmoid(F.lit(intercept) + F.lit(coef) * F.col(name)))


def surface(spark, n: int, lo1: float, hi1: float, lo2: float, hi2: float,
            intercept: float, c1: float, c2: float) -> DataFrame:
    """Probabilities on an ``n`` x ``n`` grid, generated from one range (no join)."""
    g = spark.range(n * n).select((F.col("id") / n).cast("int").alias("i"), (F.col("id") % n).cast("int").alias("j"))
    d = F.lit(float(n - 1))
    g = g.withColumns({"x1": F.lit(lo1) + F.col("i").cast("double") * F.lit(hi1 - lo1) / d,
                       "x2": F.lit(lo2) + F.col("j").cast("double") * F.lit(hi2 - lo2) / d})
    return g.withColumn("probability", sigmoid(F.lit(intercept) + F.lit(c1) * F.col("x1") + F.lit(c2) * F.col("x2")))


def contours(spark, grid: DataFrame, x1_values: DataFrame, intercept: float, c1: float, c2: float,
             levels=(0.25, 0.5, 0.75), n_bands: int = 10) -> DataFrame:
    """Probability bands over the grid and the lines where the model hits each level."""
    band = F.least(F.floor(F.col("probability") * n_bands), F.lit(n_bands - 1)).cast("int")
    counts = grid.groupBy(band.alias("b")).agg(F.count(F.lit(1)).alias("n"))
    bands = (spark.range(n_bands).select(F.col("id").cast("int").alias("b"))
             .join(F.broadcast(counts), "b", "left")
             .select(F.lit("band").alias("kind"), F.col("b").cast("double").alias("level"),
                     F.lit(None).cast("double").alias("x1"), F.lit(None).cast("double").alias("x2"),
                     F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))
    lines = None
    for lv in levels:
        logit = math.log(lv / (1 - lv))
        x2 = F.lit(None).cast("double") if c2 == 0 else (F.lit(logit - intercept) - F.lit(c1) * F.col("x1")) / F.lit(c2)
        part = x1_values.select(F.lit("line").alias("kind"), F.lit(lv).alias("level"), "x1",
                                x2.alias("x2"), F.lit(None).cast("bigint").alias("n"))
        lines = part if lines is None else lines.unionByName(part)
    return bands.unionByName(lines)
