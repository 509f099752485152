"""Distributed numbering and running totals without a single-partition window.

A global ``row_number()`` or running sum puts every row in one task.  These
helpers split each group into ``buckets`` hash- or range-buckets, number or
total rows inside each bucket, and add per-bucket offsets computed from a
table of bucket totals (at most ``buckets`` rows per group).  Work is spread
over all buckets, so a group holding a large share of the rows is still
processed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.session import reliable_checkpoint

DEFAULT_BUCKETS = 256
# Rows numbered by one task in dense_ids, at most (the bucket count grows past DEFAULT_BUCKETS).
ROWS_PER_BUCKET = 1 << 20


def dense_ids(df: DataFrame, key_cols: list[str], base: int, id_col: str, buckets: int | None = None) -> DataFrame:
    """Give every row of ``df`` (distinct on ``key_cols``) an id ``base, base+1, ...``.

    Ids are deterministic for the same rows, dense and unique; the order of
    ids follows hash bucket, then key, not the key alone.  The rows to
    number are materialised once, so the bucket totals and the numbering
    read the same data.  Without ``buckets``, the count of the materialised
    rows sets it: at least ``DEFAULT_BUCKETS``, and enough that no bucket
    expects more than ``ROWS_PER_BUCKET`` rows.  The offsets table has one
    row per bucket, so it stays small enough to broadcast.
    """
    d = reliable_checkpoint(df.withColumn("__h", F.xxhash64(*[F.col(c) for c in key_cols])))
    if buckets is None:
        need = -(-d.count() // ROWS_PER_BUCKET)
        buckets = max(DEFAULT_BUCKETS, 1 << max(0, need - 1).bit_length())
    d = d.withColumn("__b", F.pmod(F.col("__h"), F.lit(buckets))).drop("__h")
    local = F.row_number().over(Window.partitionBy("__b").orderBy(*key_cols)) - 1
    d = d.withColumn("__local", local)
    totals = d.groupBy("__b").agg(F.count(F.lit(1)).alias("__n"))
    offsets = totals.withColumn(
        "__off",
        F.coalesce(F.sum("__n").over(Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("__b", "__off")
    return (d.join(F.broadcast(offsets), "__b")
            .withColumn(id_col, (F.lit(base) + F.col("__off") + F.col("__local")).cast("bigint"))
            .drop("__b", "__local", "__off"))


def hash_bucket(h: Column, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Range bucket of a signed 64-bit hash that preserves its order."""
    bits = max(1, (buckets - 1).bit_length())
    return F.shiftright(h, 64 - bits)


def prefix_before(df: DataFrame, by: list[str], order: list[Column], bucket: Column,
                  weight: str | list[str], out: str | list[str]) -> DataFrame:
    """Add ``out``: the total ``weight`` of rows before each row within ``by``.

    ``weight`` and ``out`` may be lists to total several columns in one
    pass.  ``order`` must totally order the rows of a group and ``bucket``
    must not decrease along that order.  Rows are totalled inside their
    bucket and shifted by the totals of the earlier buckets of the same
    group.
    """
    weights = [weight] if isinstance(weight, str) else list(weight)
    outs = [out] if isinstance(out, str) else list(out)
    b = df.withColumn("__b", bucket)
    totals = b.groupBy(*by, "__b").agg(*[F.sum(w).alias(f"__t{i}") for i, w in enumerate(weights)])
    w_in = Window.partitionBy(*by, "__b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = b.withColumns({f"__l{i}": F.coalesce(F.sum(w).over(w_in), F.lit(0)) for i, w in enumerate(weights)})
    w_b = Window.partitionBy(*by).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "__b", *[F.coalesce(F.sum(f"__t{i}").over(w_b), F.lit(0)).alias(f"__o{i}")
                                          for i in range(len(weights))])
    if not by:
        offsets = F.broadcast(offsets)
    j = d.join(offsets, [*by, "__b"])
    j = j.withColumns({o: F.col(f"__o{i}") + F.col(f"__l{i}") for i, o in enumerate(outs)})
    return j.drop("__b", *[f"__l{i}" for i in range(len(weights))], *[f"__o{i}" for i in range(len(weights))])


def top_k(df: DataFrame, by: list[str], order: list[Column], k: int, rank_col: str = "rank",
          salts: int = 64) -> DataFrame:
    """The first ``k`` rows of each group of ``by`` in ``order``, numbered 1..k.

    Two stages: each group is first cut to ``k`` rows per salt (a hash of
    the row), then the at most ``k * salts`` survivors are ranked, so a group
    holding a large share of the rows is reduced by many tasks.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salts))
    first = (df.withColumn("__s", salt)
             .withColumn("__r", F.row_number().over(Window.partitionBy(*by, "__s").orderBy(*order)))
             .where(F.col("__r") <= k).drop("__s", "__r"))
    return (first.withColumn(rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("int"))
            .where(F.col(rank_col) <= k))
