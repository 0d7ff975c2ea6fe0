"""Parquet tables by name under a root folder, and table writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table.

    Reading the written files back cuts the lineage: later steps start from
    stored files, not from a recomputation of the whole plan.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Table at ``path``, or an empty frame of ``schema`` if nothing is stored."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jvm_path):
        return spark.read.schema(schema).parquet(path)
    # The limit tells the optimizer that there are no rows, so joins with them fall away.
    return spark.createDataFrame([], schema).limit(0)
