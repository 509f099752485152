"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a single-row DataFrame to every row of ``df``.

    The one-row side is broadcast (its size is one row by construction) and
    joined on a constant key; its columns already present in ``df`` are
    left out.
    """
    k = "__one"
    cols = [c for c in one_row.columns if c not in df.columns]
    return df.withColumn(k, F.lit(1)).join(F.broadcast(one_row.select(F.lit(1).alias(k), *cols)), k).drop(k)
