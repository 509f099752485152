"""Penalised logistic win models over weighted distinct rows.

The objective of every fit is the summed log loss plus half the squared
coefficients, intercept unpenalised, minimised with damped Newton steps.
Rows are first collapsed to distinct (group, features, label) with a weight.
Models of the whole field take each step as one aggregation over these rows,
several models together, and bring back one row of sums.  A model for each
player is fitted whole in one grouped pass: percentages of one decimal and
small counts leave a player few distinct rows, however many matches there
are.  :func:`fit_logistic_jointly` takes the steps of all players together
instead, as a second way to the same models.

Rows are split 80/20 per class with exact quotas: each row gets a seeded
hash, rows are ranked within (group, class) by the hash using distributed
running totals, and identical rows are handled as one weighted row.
"""

from __future__ import annotations

import sys
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions.frames import join_one_row
from courtline.operators.ranking import hash_bucket, prefix_before
from courtline.session import reliable_checkpoint

# Python workers get the per-group update by value, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURES = ["first_serve_pctg", "double_faults"]
ROW_COLS = ["player", "match_id", "first_serve_pctg", "double_faults", "win"]
EXPAND_CHUNK = 100_000
HASH_RANGES = 1 << 14


def weighted_rows(rows: DataFrame, cols: list[str] = ROW_COLS) -> DataFrame:
    """Collapse identical rows into one row with weight ``w``."""
    return rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("w"))


def expand(weighted: DataFrame, weight: str) -> DataFrame:
    """Repeat each row ``weight`` times, in bounded chunks spread over tasks."""
    n = F.col(weight)
    chunks = (weighted.where(n > 0)
              .withColumn("__c", F.explode(F.sequence(F.lit(0), ((n - 1) / EXPAND_CHUNK).cast("bigint"))))
              .withColumn("__k", F.least(F.lit(EXPAND_CHUNK).cast("bigint"), n - F.col("__c") * EXPAND_CHUNK)))
    return (chunks.repartition(F.col("__c"), *[F.col(c) for c in weighted.columns if c != weight][:2])
            .withColumn("__i", F.explode(F.sequence(F.lit(1), F.col("__k"))))
            .drop("__c", "__k", "__i", weight))


def class_quotas(weighted: DataFrame, by: list[str], label: str = "win", train_frac: float = 0.8) -> DataFrame:
    """Train seats per (group, class): floor share, then largest remainder, ties to the 0 class."""
    frac = Fraction(train_frac).limit_denominator(1_000_000)
    num, den = frac.numerator, frac.denominator
    per = weighted.groupBy(*by, label).agg(F.sum("w").alias("n_c"))
    base = F.floor(F.col("n_c") * num / den)
    rem = (F.col("n_c") * num) % den
    per = per.withColumn("base", base).withColumn("rem", rem)
    tot = per.groupBy(*by).agg(
        F.floor(F.sum("n_c") * num / den).alias("seats"), F.sum("base").alias("given"),
        F.max_by(F.col(label), F.struct(F.col("rem"), (~F.col(label).cast("boolean")).alias("neg"))).alias("extra_to"))
    j = per.join(tot, by) if by else join_one_row(per, tot)
    extra = F.when(F.col(label) == F.col("extra_to"), F.col("seats") - F.col("given")).otherwise(F.lit(0))
    return j.select(*by, label, "n_c", (F.col("base") + extra).cast("bigint").alias("quota"))


def stratified_split(weighted: DataFrame, by: list[str], seed: int = 42, train_frac: float = 0.8,
                     label: str = "win", ranges: int = HASH_RANGES) -> DataFrame:
    """Weighted rows with ``train_w`` and ``test_w``: exact per-class train quotas.

    Membership depends only on the seed and the row values (a seeded 64-bit
    hash ranks the rows of a class), never on row order, partitioning or the
    number of hash ``ranges``.
    """
    id_cols = [c for c in weighted.columns if c != "w"]
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in id_cols])
    d = weighted.withColumn("__h", h)
    order = [F.col("__h")] + [F.col(c).asc_nulls_first() for c in id_cols]
    if not by:
        return _split_field(d, order, class_quotas(weighted, by, label, train_frac), label, ranges).drop("__h")
    ranked = prefix_before(d, [*by, label], order, hash_bucket(F.col("__h")), "w", "__before")
    q = class_quotas(weighted, by, label, train_frac)
    ranked = ranked.join(q.select(*by, label, "quota"), [*by, label])
    train = F.least(F.greatest(F.col("quota") - F.col("__before"), F.lit(0)), F.col("w"))
    return (ranked.withColumn("train_w", train.cast("bigint"))
            .withColumn("test_w", (F.col("w") - F.col("train_w")).cast("bigint"))
            .drop("__h", "__before", "quota"))


def _split_field(d: DataFrame, order: list[Column], quotas: DataFrame, label: str, ranges: int) -> DataFrame:
    """Split all rows as one group, ranking only the rows near the cut.

    Rows are totalled per class and hash range.  Ranges before the one in
    which the class reaches its quota train, those after it test, and the
    rows of that range alone are put in order.  Only the quota and the cut
    of the two classes come to the driver.
    """
    d = d.withColumn("__b", hash_bucket(F.col("__h"), ranges))
    quota = {True: 0, False: 0} | {bool(r[label]): r["quota"] for r in quotas.collect()}

    def per_class(values: dict) -> Column:
        return F.when(F.col(label).cast("boolean"), F.lit(values[True])).otherwise(F.lit(values[False]))

    along = Window.partitionBy(label).orderBy("__b")
    reached = (d.groupBy(label, "__b").agg(F.sum("w").alias("n")).withColumn("upto", F.sum("n").over(along))
               .withColumn("left", per_class(quota) - (F.col("upto") - F.col("n"))))
    found = reached.where((F.col("left") >= 0) & (F.col("left") < F.col("n"))).collect()
    # A class that trains whole has no cut; its cut lies beyond every range.
    cut = {True: ranges, False: ranges} | {bool(r[label]): r["__b"] for r in found}
    left = {True: 0, False: 0} | {bool(r[label]): r["left"] for r in found}
    clear = (d.where(F.col("__b") != per_class(cut))
             .withColumn("train_w", F.when(F.col("__b") < per_class(cut), F.col("w")).otherwise(F.lit(0))))
    ranked = Window.partitionBy(label).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rest = per_class(left) - F.coalesce(F.sum("w").over(ranked), F.lit(0))
    near = (d.where(F.col("__b") == per_class(cut))
            .withColumn("train_w", F.least(F.greatest(rest, F.lit(0)), F.col("w"))))
    return (clear.unionByName(near).drop("__b").withColumn("train_w", F.col("train_w").cast("bigint"))
            .withColumn("test_w", (F.col("w") - F.col("train_w")).cast("bigint")))


def split_rows(split: DataFrame) -> DataFrame:
    """One row per training row with ``split`` train or test."""
    cols = [c for c in split.columns if c not in ("w", "train_w", "test_w")]
    tr = split.select(*cols, F.lit("train").alias("split"), F.col("train_w").alias("n"))
    te = split.select(*cols, F.lit("test").alias("split"), F.col("test_w").alias("n"))
    return expand(tr.unionByName(te), "n")


# ---------------------------------------------------------------------------
# Grouped Newton solver


def log1pexp(z: Column) -> Column:
    """``ln(1 + exp(z))`` without overflow."""
    return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))


def _sigmoid(z: Column) -> Column:
    return F.when(z >= 0, F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).otherwise(F.exp(z) / (F.lit(1.0) + F.exp(z)))


def sigmoid(z: Column) -> Column:
    """Numerically stable logistic function."""
    return _sigmoid(z)


STATE_FIELDS = [
    ("beta", T.ArrayType(T.DoubleType())),
    ("acc_beta", T.ArrayType(T.DoubleType())),
    ("acc_obj", T.DoubleType()),
    ("step", T.ArrayType(T.DoubleType())),
    ("scale", T.DoubleType()),
    ("done", T.BooleanType()),
    ("iters", T.IntegerType()),
]


def _update(pdf: pd.DataFrame, d: int, tol: float) -> pd.DataFrame:
    """One damped Newton update for every group in ``pdf``.

    A step is accepted when it does not increase the objective; otherwise
    it is halved from the last accepted point.  A group is done when the
    Newton decrement falls below ``tol`` (relative).
    """
    k = d + 1
    cols = {c: [] for c in ("beta", "acc_beta", "acc_obj", "step", "scale", "done", "iters")}
    for r in pdf.itertuples(index=False):
        beta = np.asarray(r.beta, dtype=float)
        obj = float(r.obj)
        acc_obj = r.acc_obj
        first = acc_obj is None or np.isnan(acc_obj)
        if first or obj <= acc_obj + 1e-13 * abs(acc_obj):
            g = np.asarray(r.g, dtype=float)
            h = np.asarray(r.h, dtype=float).reshape(k, k)
            try:
                step = -np.linalg.solve(h, g)
            except np.linalg.LinAlgError:
                step = -np.linalg.lstsq(h, g, rcond=None)[0]
            done = float(-g @ step) <= tol * max(1.0, abs(obj))
            cols["acc_beta"].append(beta.tolist())
            cols["acc_obj"].append(obj)
            cols["step"].append(step.tolist())
            cols["scale"].append(1.0)
            cols["done"].append(bool(done))
            cols["beta"].append(beta.tolist() if done else (beta + step).tolist())
        else:
            scale = float(r.scale) / 2.0
            acc = np.asarray(r.acc_beta, dtype=float)
            step = np.asarray(r.step, dtype=float)
            stop = scale < 1e-12
            cols["acc_beta"].append(acc.tolist())
            cols["acc_obj"].append(float(acc_obj))
            cols["step"].append(step.tolist())
            cols["scale"].append(scale)
            cols["done"].append(bool(stop))
            cols["beta"].append(acc.tolist() if stop else (acc + scale * step).tolist())
        cols["iters"].append(int(r.iters) + 1)
    out = pdf.drop(columns=["obj", "g", "h"]).copy()
    for c, v in cols.items():
        out[c] = pd.Series(v, index=out.index, dtype=object if c in ("beta", "acc_beta", "step") else None)
    return out


def _distinct_rows(rows: DataFrame, by: list[str], features: list[str], label: str, weight: str | None) -> DataFrame:
    """Distinct rows ``by, __x0, __x1, .., __y`` with their summed weight ``__w``."""
    w = F.col(weight) if weight else F.lit(1)
    xs = [f"__x{i}" for i in range(len(features))]
    return (rows.select(*by, *[F.col(f).cast("double").alias(x) for f, x in zip(features, xs)],
                        F.col(label).cast("double").alias("__y"), w.cast("double").alias("__w"))
            .where(F.col("__w") > 0).groupBy(*by, *xs, "__y").agg(F.sum("__w").alias("__w")))


def fit_logistic(rows: DataFrame, by: list[str], features: list[str], label: str, weight: str | None = None,
                 max_iter: int = 100, tol: float = 1e-16) -> DataFrame:
    """Fit one penalised logistic model per group of ``by``, or one over all rows where it is empty.

    Minimises ``sum(w * logloss) + 0.5 * |coef|^2`` (intercept free).  The
    work depends on distinct values, not on the row count.  Returns ``by``
    columns, ``intercept``, ``coef`` (in ``features`` order), ``n_rows``
    (total weight) and ``iterations``.
    """
    data = _distinct_rows(rows, by, features, label, weight)
    if by:
        return _fit_each_group(data, by, len(features), max_iter, tol)
    x = [F.col(f"__x{i}") for i in range(len(features))]
    fits = fit_models(reliable_checkpoint(data), {"all": (x, F.col("__w"))}, F.col("__y"), max_iter, tol)
    return data.sparkSession.createDataFrame(
        [(m["intercept"], m["coef"], m["n_rows"], m["iterations"]) for m in fits.values()],
        "intercept double, coef array<double>, n_rows bigint, iterations int")


def fit_logistic_jointly(rows: DataFrame, by: list[str], features: list[str], label: str, weight: str | None = None,
                         max_iter: int = 100, tol: float = 1e-16) -> DataFrame:
    """As :func:`fit_logistic` with groups, but all groups take their Newton steps together, each one aggregation.

    No group is ever in one task, so groups may have any number of distinct rows.
    """
    data = reliable_checkpoint(_distinct_rows(rows, by, features, label, weight))
    fits = _newton_steps(data, by, len(features), max_iter, tol)
    return fits.withColumn("n_rows", F.col("n_rows").cast("bigint"))


def minimise(x: np.ndarray, y: np.ndarray, w: np.ndarray, max_iter: int = 100, tol: float = 1e-16) -> tuple[np.ndarray, int]:
    """Intercept and coefficients of one model on rows held in memory, and the Newton steps taken."""
    x = np.column_stack([np.ones(len(y)), x])
    penalty = np.array([0.0, *[1.0] * (x.shape[1] - 1)])

    def loss(beta: np.ndarray) -> float:
        z = x @ beta
        return float(w @ (np.logaddexp(0.0, z) - y * z) + 0.5 * penalty @ beta ** 2)

    beta = np.zeros(x.shape[1])
    now = loss(beta)
    for steps in range(1, max_iter + 1):
        p = 0.5 * (1.0 + np.tanh(0.5 * (x @ beta)))
        gradient = x.T @ (w * (p - y)) + penalty * beta
        hessian = (x * (w * p * (1.0 - p))[:, None]).T @ x + np.diag(penalty)
        step = -np.linalg.lstsq(hessian, gradient, rcond=None)[0]
        if -gradient @ step <= tol * max(1.0, abs(now)):
            break
        share, after = 1.0, loss(beta + step)
        while after > now + 1e-13 * abs(now) and share > 1e-12:
            share /= 2.0
            after = loss(beta + share * step)
        beta, now = beta + share * step, after
    return beta, steps


def _fit_each_group(data: DataFrame, by: list[str], d: int, max_iter: int, tol: float) -> DataFrame:
    xs = [f"__x{i}" for i in range(d)]

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        beta, steps = minimise(rows[xs].to_numpy(), rows["__y"].to_numpy(), rows["__w"].to_numpy(), max_iter, tol)
        return rows[by].head(1).assign(intercept=beta[0], coef=[beta[1:]], n_rows=int(rows["__w"].sum()), iterations=steps)

    kinds = ", ".join(f"`{c}` {data.schema[c].dataType.simpleString()}" for c in by)
    return data.groupBy(*by).applyInPandas(fit, f"{kinds}, intercept double, coef array<double>, n_rows bigint, iterations int")


def _step_sums(x: list[Column], y: Column, w: Column, z: Column, name: str = "") -> list[Column]:
    """Loss, gradient and Hessian sums over rows with features ``x``, weight ``w`` and score ``z``."""
    k = len(x)
    p = _sigmoid(z)
    r = w * (p - y)
    v = w * p * (F.lit(1.0) - p)
    return [F.sum(w * (log1pexp(z) - y * z)).alias(f"{name}__loss"),
            *[F.sum(r * x[i]).alias(f"{name}__g{i}") for i in range(k)],
            *[F.sum(v * x[i] * x[m]).alias(f"{name}__h{i}_{m}") for i in range(k) for m in range(i, k)]]


def fit_models(data: DataFrame, models: dict[str, tuple[list[Column], Column]], y: Column,
               max_iter: int = 100, tol: float = 1e-16, intercept: bool = True) -> dict[str, dict]:
    """Fit several models over all rows of ``data``, each given as its features and its weight.

    All models take their Newton steps in the same pass, which brings back
    one row of sums.  Models without any weight are left out.  Without
    ``intercept`` it is 0 in every model.
    """
    free = int(intercept)
    totals = data.agg(*[F.sum(w.cast("double")).alias(name) for name, (_, w) in models.items()]).first()
    states, sizes = {}, {name: len(x) + free for name, (x, _) in models.items()}
    for name, k in sizes.items():
        if totals[name]:
            zero = [0.0] * k
            states[name] = pd.DataFrame([{"beta": zero, "acc_beta": zero, "acc_obj": np.nan, "step": zero, "scale": 1.0,
                                          "done": False, "iters": 0}])
    while active := [n for n, s in states.items() if not s["done"][0] and s["iters"][0] < max_iter]:
        sums = []
        for name in active:
            x, w = [*[F.lit(1.0)] * free, *[c.cast("double") for c in models[name][0]]], models[name][1].cast("double")
            z = sum((F.lit(float(b)) * c for b, c in zip(states[name]["beta"][0], x)), F.lit(0.0))
            sums += _step_sums(x, y.cast("double"), w, z, name)
        s = data.agg(*sums).first()
        for name in active:
            k, state = sizes[name], states[name]
            pen = [*[0.0] * free, *state["beta"][0][free:]]
            state["obj"] = s[f"{name}__loss"] + 0.5 * sum(b * b for b in pen)
            state["g"] = [[s[f"{name}__g{i}"] + pen[i] for i in range(k)]]
            state["h"] = [[s[f"{name}__h{min(i, m)}_{max(i, m)}"] + float(i == m >= free) for i in range(k) for m in range(k)]]
            states[name] = _update(state, k - 1, tol)
    return {name: {"intercept": float(s["acc_beta"][0][0]) if free else 0.0, "coef": [float(b) for b in s["acc_beta"][0][free:]],
                   "n_rows": int(totals[name]), "iterations": int(s["iters"][0])} for name, s in states.items()}


def _newton_steps(data: DataFrame, groups: list[str], d: int, max_iter: int, tol: float) -> DataFrame:
    """Newton steps as grouped aggregations, until every group is done."""
    k = d + 1
    state = data.groupBy(*groups).agg(F.sum("__w").alias("n_rows")).select(
        *groups, "n_rows",
        F.array(*[F.lit(0.0)] * k).alias("beta"), F.array(*[F.lit(0.0)] * k).alias("acc_beta"),
        F.lit(None).cast("double").alias("acc_obj"), F.array(*[F.lit(0.0)] * k).alias("step"),
        F.lit(1.0).alias("scale"), F.lit(False).alias("done"), F.lit(0).alias("iters"))
    state = reliable_checkpoint(state)
    x = [F.lit(1.0)] + [F.col(f"__x{i}") for i in range(d)]
    out_schema = state.schema
    for _ in range(max_iter):
        active = state.where(~F.col("done"))
        j = data.join(active.select(*groups, "beta"), groups)
        z = sum((F.col("beta")[i] * x[i] for i in range(k)), F.lit(0.0))
        s = j.groupBy(*groups).agg(*_step_sums(x, F.col("__y"), F.col("__w"), z))
        pen = [F.lit(0.0)] + [F.col("beta")[i] for i in range(1, k)]
        stats = active.join(s, groups).select(
            *groups, *[c for c in out_schema.names if c not in groups],
            (F.col("__loss") + 0.5 * sum((p * p for p in pen), F.lit(0.0))).alias("obj"),
            F.array(*[F.col(f"__g{i}") + pen[i] for i in range(k)]).alias("g"),
            F.array(*[F.col(f"__h{min(i, m)}_{max(i, m)}") + (F.lit(1.0) if (i == m and i > 0) else F.lit(0.0))
                      for i in range(k) for m in range(k)]).alias("h"))
        updated = stats.mapInPandas(lambda it: (_update(p, d, tol) for p in it), out_schema)
        state = reliable_checkpoint(state.where(F.col("done")).unionByName(updated))
        if state.where(~F.col("done")).limit(1).count() == 0:
            break
    return state.select(*groups, F.col("acc_beta")[0].alias("intercept"),
                        F.slice("acc_beta", 2, d).alias("coef"), F.col("n_rows").cast("double").alias("n_rows"),
                        F.col("iters").alias("iterations"))


def objective(rows: DataFrame, intercept: float, coef: list[float], features: list[str], label: str,
              weight: str | None = None) -> float:
    """The penalised objective of one model on ``rows`` (for checks)."""
    z = F.lit(intercept) + sum((F.lit(c) * F.col(f).cast("double") for c, f in zip(coef, features)), F.lit(0.0))
    w = F.col(weight) if weight else F.lit(1.0)
    loss = rows.select(F.sum(w * (log1pexp(z) - F.col(label).cast("double") * z))).first()[0] or 0.0
    return float(loss) + 0.5 * float(sum(c * c for c in coef))
