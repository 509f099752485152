"""Keep the chances of every match current while its points arrive.

Each arriving point gets the chance that its score and winner give, from a
table of chances by score made before.  Spark keeps the last point of every
match as streaming state, and each batch appends the new last points of the
matches it touched.  The last point is the greatest in the order of the match,
so neither the order of arrival, nor repeated points, nor a batch written twice
after a failure changes the current chances.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtline.functions import match_ids
from courtline.operators.win_chance import SCORE, used_points
from courtline.schemas import SCORED_POINTS

# Points of one number are told apart by their winner, then by the other columns.
TIES = ["point_winner", "set1", "set2", "gm1", "gm2", "pts", "game_no", "server"]


def last_points(scored: DataFrame, chances: DataFrame) -> DataFrame:
    """``match_id, last``: the last point of every match, with player1's chance after it."""
    after = F.when(F.col("server") == F.col("point_winner"), F.col("chance_if_won")).otherwise(F.col("chance_if_lost"))
    chance1 = F.when(F.col("server") == "1", after).otherwise(1.0 - after)
    # One row per score, so the table of chances is small.
    known = used_points(scored).join(F.broadcast(chances.select(*SCORE, "chance_if_won", "chance_if_lost")), SCORE, "left")
    last = F.struct(match_ids.natural_order_key(F.col("pt")).alias("place"), *TIES, chance1.alias("chance1"))
    return known.groupBy("match_id").agg(F.max(last).alias("last"))


def start(spark: SparkSession, source: str, chances: DataFrame, state: str, files_per_batch: int = 1,
          available_now: bool = True) -> StreamingQuery:
    """Start the stream over the scored points in ``source``; rows and progress live in ``state``.

    ``chances`` is the result of ``win_chance_by_score``, written before.
    """
    stream = (spark.readStream.schema(SCORED_POINTS).option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", "true").parquet(source))

    def append(batch: DataFrame, _: int) -> None:
        batch.write.mode("append").parquet(f"{state}/matches")

    writer = (last_points(stream, chances).writeStream.outputMode("update").foreachBatch(append)
              .option("checkpointLocation", f"{state}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current(spark: SparkSession, state: str) -> DataFrame:
    """``match_id, player1, player2, pt, chance1`` of every match that has a used point."""
    last = spark.read.parquet(f"{state}/matches").groupBy("match_id").agg(F.max("last").alias("last"))
    return last.withColumn("p", match_ids.parse_match_id(F.col("match_id"))).select(
        "match_id", "p.player1", "p.player2", F.col("last.place.pt").alias("pt"), "last.chance1")
