"""Score calculator requests continuously as they arrive.

A file-source stream of requests is joined to the validated model
documents (a static table, re-read at each micro-batch) and appended to a
Parquet sink.  The sink and the checkpoint together make the output
exactly-once: after any number of stops and restarts every request appears
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from courtline.operators import scoring
from courtline.schemas import SCORE_REQUESTS


def start(spark: SparkSession, source: str, docs: DataFrame, sink: str, checkpoint: str,
          files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start scoring the request files in ``source`` into the Parquet folder ``sink``."""
    requests = (spark.readStream.schema(SCORE_REQUESTS)
                .option("maxFilesPerTrigger", files_per_batch)
                .option("recursiveFileLookup", "true").parquet(source))
    scored = scoring.score_requests(requests, scoring.import_model_docs(docs))
    writer = (scored.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def output(spark: SparkSession, sink: str) -> DataFrame:
    """Rows committed to the sink so far."""
    return spark.read.parquet(sink)
