"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.spread import join_group_values
from courtline.session import reliable_checkpoint


def _link_to_smallest(links: DataFrame, include_self: bool) -> DataFrame:
    """Link the ``b`` of every ``a`` to the smallest of them, and ``a`` too where ``include_self``."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    if include_self:
        return join_group_values(links, least, "a", spread_by="b").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
    least = least.select("a", F.least("a", "m").alias("m"))
    return join_group_values(links, least, "a", spread_by="b").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a, b``); a component is its smallest node.

    Each round first links the larger neighbours of every node to its
    smallest one, then the smaller neighbours, which at least halves long
    chains.  Links are only ever grouped by node and summed up to a minimum,
    and those of a node with many links are dealt over many tasks.
    Rounds are written out and end when nothing changes.
    """
    def directed(d: DataFrame) -> DataFrame:
        return d.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    now, before = reliable_checkpoint(directed(links)), None
    while True:
        mark = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select("b", "b").toDF("node", "component").distinct())
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = directed(_link_to_smallest(both, include_self=False))
        now, before = reliable_checkpoint(directed(_link_to_smallest(large, include_self=True))), mark
