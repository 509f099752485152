"""How sure the measured AUC of a model is, by redrawing matches.

A redraw takes matches at random with replacement, each with all its rows.
How often a match is drawn follows a Poisson law of mean 1, from a hash of
seed, match and redraw: every task can tell the draws of its own rows,
whatever their order.  Rows with equal features and outcome are then added
up per redraw, so the AUCs need only the distinct values, which percentages
of one decimal and small counts keep few.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.operators.modeling import FEATURES, sigmoid
from courtline.session import reliable_checkpoint

# Python workers get the draws by value, so executors need no installed
# copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK = 50
VALUE = [*FEATURES, "win"]
ROWS_AT_ONCE = 4096
# How often a match is drawn, for each value of 16 random bits.
DRAWS = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]), (np.arange(1 << 16) + 0.5) / (1 << 16))


def draws(matches: np.ndarray, redraws: np.ndarray) -> np.ndarray:
    """How often each match (a 64-bit hash) is drawn in each redraw."""
    with np.errstate(over="ignore"):
        bits = matches.astype(np.uint64)[:, None] + (redraws.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            bits = (bits ^ (bits >> np.uint64(shift))) * np.uint64(factor)
    return DRAWS[bits >> np.uint64(48)]


def _redrawn(rows: DataFrame, redraws: int, seed: int) -> DataFrame:
    """Per block of redraws and distinct value: its rows as given (``w``) and in each redraw (``c0``, ``c1``, ...)."""
    counts = [f"c{i}" for i in range(BLOCK)]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[start:start + ROWS_AT_ONCE].sort_values(VALUE)
                first = np.flatnonzero(~part.duplicated(VALUE).to_numpy())
                w = part["w"].to_numpy()
                for block in range(0, redraws, BLOCK):
                    drawn = draws(part["match"].to_numpy(), np.arange(block, block + BLOCK)) * w[:, None]
                    out = pd.DataFrame(np.add.reduceat(drawn, first), columns=counts)
                    out.insert(0, "w", np.add.reduceat(w, first))
                    for c in reversed(VALUE):
                        out.insert(0, c, part[c].to_numpy()[first])
                    out.insert(0, "block", block)
                    yield out

    # Equal rows of a match are drawn together.
    weighted = (rows.groupBy(F.xxhash64(F.lit(seed), "match_id").alias("match"), *[F.col(c).cast("double").alias(c) for c in FEATURES],
                             F.col("win").cast("int").alias("win")).agg(F.count(F.lit(1)).alias("w")))
    kinds = "block int, first_serve_pctg double, double_faults double, win int, " + ", ".join(f"{c} bigint" for c in ["w", *counts])
    return weighted.mapInPandas(count, kinds).groupBy("block", *VALUE).agg(*[F.sum(c).alias(c) for c in ["w", *counts]])


def weighted_auc(score: np.ndarray, win: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The AUC of scores for each column of weights; not a number where a class has no weight."""
    order = np.argsort(score, kind="stable")
    first = np.flatnonzero(np.r_[True, np.diff(score[order]) != 0])
    won, lost = (np.add.reduceat(np.where((win == k)[order, None], weights[order], 0.0), first) for k in (1, 0))
    below = np.cumsum(lost, axis=0) - lost / 2.0
    with np.errstate(invalid="ignore", divide="ignore"):
        return (won * below).sum(axis=0) / (won.sum(axis=0) * lost.sum(axis=0))


def auc_intervals(rows: DataFrame, models: DataFrame, redraws: int = 2000, seed: int = 42) -> DataFrame:
    """Per valid model: ``doc_name, auc, low, high, best_share``.

    ``low`` and ``high`` hold the middle 95% of the AUCs over all redraws, and
    ``best_share`` is the share of redraws in which the model has the highest
    one; equal models share it.  Redraws with wins or losses only are left
    out.  All are null when the rows have one class.  Models are
    documents exported by hand, so there are few; their coefficients reach
    every task.
    """
    valid = models.where("valid").orderBy("doc_name").collect()
    names = [m["doc_name"] for m in valid]
    scores = [sigmoid(F.lit(m["intercept"]) + F.lit(m["coef_first_serve"]) * F.col("first_serve_pctg")
                      + F.lit(m["coef_double_faults"]) * F.col("double_faults")).alias(f"s{i}") for i, m in enumerate(valid)]

    def measure(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(VALUE)
        weights = part[["w", *[f"c{i}" for i in range(BLOCK)]]].to_numpy(dtype=float)
        found = [weighted_auc(part[f"s{i}"].to_numpy(), part["win"].to_numpy(), weights) for i in range(len(names))]
        # The rows as given count as redraw -1.
        redraw = np.r_[-1, part["block"].iloc[0] + np.arange(BLOCK)]
        return pd.concat([pd.DataFrame({"doc_name": n, "redraw": redraw, "auc": a}) for n, a in zip(names, found)])

    spark = rows.sparkSession
    every = spark.createDataFrame([(n,) for n in names], "doc_name string")
    if not names:
        return every.select("doc_name", *[F.lit(None).cast("double").alias(c) for c in ("auc", "low", "high", "best_share")])
    measured = reliable_checkpoint(
        _redrawn(rows, -(-redraws // BLOCK) * BLOCK, seed).select("*", *scores)
        .groupBy("block").applyInPandas(measure, "doc_name string, redraw int, auc double").where("NOT isnan(auc)"))
    # Sums in another order may differ in the last digits.
    level = F.round("auc", 12)
    redraw = Window.partitionBy("redraw")
    best = (level == F.max(level).over(redraw)).cast("double")
    drawn = measured.where("redraw >= 0").withColumn("best", best)
    shared = drawn.withColumn("share", F.col("best") / F.sum("best").over(redraw)).groupBy("doc_name").agg(
        F.percentile("auc", F.lit(0.025)).alias("low"), F.percentile("auc", F.lit(0.975)).alias("high"), F.avg("share").alias("best_share"))
    given = measured.where("redraw < 0").groupBy("doc_name").agg(F.max("auc").alias("auc"))
    return every.join(given, "doc_name", "left").join(shared, "doc_name", "left").select("doc_name", "auc", "low", "high", "best_share")
