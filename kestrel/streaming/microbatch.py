"""Idempotent micro-batch output.

``foreachBatch`` may run a micro-batch again after a failure.  Every
micro-batch therefore writes its rows into its own folder ``mb=<id>`` of a
table, replacing what a failed earlier attempt left; the table is the union
of all folders.  Reading "everything written before this micro-batch" is a
partition filter on ``mb``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from kestrel.sources.tables import read_or_empty


def write_microbatch(df: DataFrame, path: str, mb_id: int, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Replace the rows of micro-batch ``mb_id`` in the table at ``path``."""
    target = f"{path}/mb={mb_id}"
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(target)
    return df.sparkSession.read.parquet(target)


def read_all(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows of the table with their ``mb`` column (empty if none yet)."""
    return read_or_empty(spark, path, StructType([*schema.fields, StructField("mb", IntegerType())]))


def read_before(spark: SparkSession, path: str, schema: StructType, mb_id: int) -> DataFrame:
    """Rows written by micro-batches before ``mb_id``."""
    return read_all(spark, path, schema).filter(F.col("mb") < mb_id)


def run_available(query) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
