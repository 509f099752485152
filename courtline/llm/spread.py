"""Joins that give every row the values of its group, however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARES = 64


def join_group_values(rows: DataFrame, groups: DataFrame, key: str, spread_by: str = "doc_id") -> DataFrame:
    """``rows`` with the columns of ``groups``, which has one row per value of ``key``.

    The rows of each group are dealt into ``SHARES`` shares by a hash of
    ``spread_by``.  Group values go to the shares first, at most ``SHARES``
    rows a group, and the rows then meet their share, so no task reads all
    rows of a large group.  Rows whose key is null or has no group are left out.
    """
    dealt = rows.withColumn("__share", F.pmod(F.xxhash64(spread_by), F.lit(SHARES)))
    shares = dealt.select(key, "__share").distinct().join(groups, key)
    return dealt.join(shares, [key, "__share"]).drop("__share")
