"""Incremental loading of staged files with Structured Streaming.

The file source remembers in its checkpoint which files it has read, so a
stopped and restarted job loads only files it has not seen; the Parquet sink
commits each micro-batch once.  Run with ``availableNow`` for daily catch-up
or with a processing-time trigger to follow a landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kestrel.sources.staged import CSV_OPTIONS, with_lineage


def staged_stream(spark: SparkSession, landing: str, schema: StructType,
                  files_per_batch: int | None = None) -> DataFrame:
    """Streaming frame over the headerless CSV files in ``landing``, tagged
    with file name and load time."""
    reader = spark.readStream.schema(schema).options(**CSV_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return with_lineage(reader.csv(landing))


def start_staged_load(spark: SparkSession, landing: str, schema: StructType, checkpoint: str,
                      target: str, available_now: bool = True) -> StreamingQuery:
    """Start appending new files of ``landing`` to the raw table ``target``
    (Parquet, partitioned by batch)."""
    stream = staged_stream(spark, landing, schema)
    writer = (stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .option("path", target).partitionBy("batch_id").outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def load_new_files(spark: SparkSession, landing: str, schema: StructType, checkpoint: str,
                   target: str) -> None:
    """Load every file of ``landing`` not loaded before, then stop."""
    query = start_staged_load(spark, landing, schema, checkpoint, target)
    query.awaitTermination()
    if query.isActive:
        query.stop()
        raise TimeoutError("staged load did not finish in time")
    if query.exception() is not None:
        raise query.exception()
