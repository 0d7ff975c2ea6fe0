"""A table that grows by whole parts.

Each part lies in a folder of its own and counts from the moment on at which one
record with its path is written.  A run that stops before has added nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kestrel.sources.tables import read_or_empty, write_table


def read_parts(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """All rows of the parts that count."""
    paths = [r["path"] for r in read_or_empty(spark, f"{folder}/parts", "path string").collect()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def append_part(rows: DataFrame, folder: str) -> DataFrame:
    """Add ``rows`` as one part; returns them as stored."""
    path = f"{folder}/part_{uuid.uuid4().hex}"
    stored = write_table(rows, path)
    rows.sparkSession.createDataFrame([(path,)], "path string").coalesce(1).write.mode("append").parquet(f"{folder}/parts")
    return stored
