"""What changed between two snapshots of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """Rows of ``new`` that ``old`` lacks or has otherwise, and keys that only ``old`` has.

    ``change`` is ``added``, ``removed`` or ``changed``, with the names of the
    differing columns for the last.  Other columns hold the new row and are
    null for removed keys.
    """
    values = [c for c in new.columns if c != key]
    both = old.select(key, F.struct(*values).alias("was")).join(new.select(key, F.struct(*values).alias("now")), key, "full")
    differ = F.array_compact(F.array(*[F.when(~F.col(f"was.{c}").eqNullSafe(F.col(f"now.{c}")), F.lit(c)) for c in values]))
    change = F.when(F.col("was").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("changed")
    found = both.where(~F.col("was").eqNullSafe(F.col("now"))).withColumn("change", change)
    return found.select(key, "change", F.when(F.col("change") == "changed", differ).alias("changed_columns"),
                        *[F.col(f"now.{c}").alias(c) for c in values])
