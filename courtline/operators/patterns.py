"""Sequences of shots that recur across rallies.

Patterns grow by one shot at a time.  A pattern can only be frequent if the
one without its last shot is, so each round counts few candidates.  There are
never more frequent patterns of one length than rallies have shots on average
times the inverse of the least share, which keeps the table of them small
enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.operators.points import shot_tokens
from courtline.session import reliable_checkpoint


def frequent_patterns(points: DataFrame, one_in: int = 1000) -> DataFrame:
    """Runs of two or more consecutive shots found in at least one of ``one_in`` rallies.

    A rally is a point with shots, a known server and a known winner.  A shot
    is written as its letter and direction.  A pattern counts once per rally;
    it is ``won`` where the player who hit the last shot of its first
    occurrence won the point.  The receiver hits the first shot.
    """
    shots = F.transform(shot_tokens(), lambda t: F.concat(F.substring(t, 1, 1), F.regexp_extract(t, "[123]", 0)))
    known = F.col("server").isin("1", "2") & F.col("point_winner").isin("1", "2")
    rallies = reliable_checkpoint(
        points.where(known).select(shots.alias("shots"), (F.col("server") == F.col("point_winner")).alias("held"))
        .where(F.size("shots") > 0).groupBy("shots", "held").agg(F.count(F.lit(1)).alias("n")))
    total = rallies.agg(F.sum("n")).first()[0] or 0
    levels, size = [], 2
    while True:
        parts = F.transform(F.sequence(F.lit(1), F.size("shots") - (size - 1)), lambda i: F.array_join(F.slice("shots", i, size), " "))
        found = (rallies.where(F.size("shots") >= size).select("held", "n", parts.alias("parts"))
                 .select("held", "n", "parts", F.explode(F.array_distinct("parts")).alias("pattern")))
        if levels:
            shorter = levels[-1].select(F.col("pattern").alias("start"))
            found = found.withColumn("start", F.regexp_replace("pattern", " [^ ]+$", "")).join(F.broadcast(shorter), "start", "left_semi")
        last = F.array_position("parts", F.col("pattern")) + (size - 1)
        by_server = last % 2 == 0
        level = reliable_checkpoint(
            found.withColumn("won", F.when(by_server == F.col("held"), F.col("n")).otherwise(0))
            .groupBy("pattern").agg(F.sum("n").alias("rallies"), F.sum("won").alias("won"))
            .where(F.col("rallies") * one_in >= total)
            .select("pattern", F.lit(size).alias("n_shots"), "rallies", "won", (F.col("won") / F.col("rallies")).alias("won_share")))
        levels.append(level)
        if level.isEmpty():
            break
        size += 1
    everything = levels[0]
    for level in levels[1:]:
        everything = everything.unionByName(level)
    return everything
