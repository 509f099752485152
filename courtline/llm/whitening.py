"""Whitened leading components of embedding vectors.

Sums and products of all vectors are added up on the executors; only their
totals, whose size depends on the number of dimensions alone, reach the
driver.  There the leading components come from the covariance by spectrum
slicing, and every vector is projected on them in one more pass.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.spectrum import leading_eigenpairs
from courtline.session import reliable_checkpoint

STEPS = 1024
RAISED = 100_000
LARGEST = float(1 << 40)


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return F.coalesce(vector.isNotNull() & F.forall(
        vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False))


def fixed_point(vector: Column) -> Column:
    """Entries as whole steps of 1/1,024, raised by 100,000; steps beyond 2^40 count as 2^40."""
    return F.transform(vector, lambda c: F.floor(
        F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), c.cast("double") * STEPS))) + RAISED)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy())


def _sums(rows: DataFrame, column: str) -> list[int]:
    """Exact sum of each dimension of whole-number vectors."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(_matrix(b[column]).sum(axis=0).astype(object) for b in batches if len(b))
        if not isinstance(total, int):
            yield pd.DataFrame({"at": range(len(total)), "part": [Decimal(t) for t in total]})

    parts = rows.select(column).mapInPandas(run, "at int, part decimal(38,0)")
    return [int(r.total) for r in parts.groupBy("at").agg(F.sum("part").alias("total")).orderBy("at").collect()]


def covariance(rows: DataFrame, column: str, mean: np.ndarray, n: int) -> np.ndarray:
    """Covariance (divisor ``n``) of the vectors of a column, centred before they are multiplied.

    Every task adds up its own products; then each row of the matrix is
    added up over the tasks, in their order.
    """
    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(mean), len(mean)))
        for b in batches:
            if len(b):
                x = _matrix(b[column]) - mean
                total += x.T @ x
        yield pd.DataFrame({"at": range(len(mean)), "task": TaskContext.get().partitionId(), "part": list(total)})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        whole = _matrix(parts.sort_values("task")["part"]).sum(axis=0)
        return pd.DataFrame({"at": parts["at"].iloc[:1], "part": [whole]})

    parts = rows.select(column).mapInPandas(multiply, "at int, task int, part array<double>")
    found = parts.groupBy("at").applyInPandas(add, "at int, part array<double>").orderBy("at").collect()
    return np.array([r.part for r in found]) / n


def whiten(vectors: DataFrame, components: int = 8, column: str = "embedding") -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for every usable vector and component.

    Components are the eigenvectors of the covariance of all ``n`` usable
    vectors, in the fixed-point form, numbered from 1 by falling eigenvalue.
    ``whitened`` has mean 0 and variance 1 over all vectors, and its
    components do not correlate; ``identity_error`` is how far its measured
    covariance is from that at most.  ``explained`` is the component's share
    of the whole variance.  ``deviation`` is the exact squared distance of a
    vector from the mean, times the square of ``n`` (null beyond 38 digits).

    Null vectors and those with null, infinite or undefined entries are left
    out, and so are vectors that do not have the most common number of
    dimensions (the larger in a tie).  Repeated rows count each time.  A
    component needs some variance: equal vectors, or a single one, have none
    and give no rows, as does an empty table.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()
    coded = vectors.where(usable(F.col(column)) & (F.size(column) > 0)).select("vec_id", fixed_point(F.col(column)).alias("x"))
    common = coded.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    schema = f"vec_id {kind}, deviation decimal(38,0), whitened array<double>"
    n, values, shares = 0, np.zeros(0), []
    if common:
        n, coded = common["count"], coded.where(F.size("x") == common["dims"])
        total = _sums(coded, "x")
        mean, exact = np.array([t / n for t in total]), np.array(total, dtype=object)
        spread = covariance(coded, "x", mean, n)
        values, axes = leading_eigenpairs(spread, components)
        shares = [float(v / np.trace(spread)) for v in values]
    if not len(values):
        return vectors.sparkSession.createDataFrame([], f"vec_id {kind}, component int, n bigint, deviation decimal(38,0), "
                                                    "whitened double, explained double, identity_error double")
    scaled = axes / np.sqrt(values)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in itertools.filterfalse(lambda b: b.empty, batches):
            x = _matrix(b["x"])
            far = ((x.astype(object) * n - exact) ** 2).sum(axis=1)
            yield pd.DataFrame({"vec_id": b["vec_id"].array, "deviation": [Decimal(f) if f < 10 ** 38 else None for f in far],
                                "whitened": list((x - mean) @ scaled)})

    done = reliable_checkpoint(coded.mapInPandas(project, schema))
    centre = done.select(*[F.avg(F.col("whitened")[i]) for i in range(len(values))]).first()
    error = float(np.abs(covariance(done, "whitened", np.array(centre), n) - np.eye(len(values))).max())
    return (done.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
                    F.array(*map(F.lit, shares))[F.col("at")].alias("explained"), F.lit(error).alias("identity_error")))
