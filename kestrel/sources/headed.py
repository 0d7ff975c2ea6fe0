"""Loading CSV files that start with a header line.

Columns are found by name, so files may hold them in different orders.  Spark
matches an explicit schema by position; the files are therefore read in one go
for each order of columns that occurs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from kestrel.sources import staged

CSV_OPTIONS = {**staged.CSV_OPTIONS, "header": "true", "multiLine": "false", "emptyValue": '""'}


def header_orders(spark: SparkSession, path: str, names: list[str]) -> dict[str, list[str]]:
    """Files at ``path`` by their header line.

    A header is a line that holds just the column ``names``, in any order.  A file
    without one is an error, so that no file is left out unseen."""
    line = F.regexp_replace("value", '["\\r\\uFEFF]', "")
    is_header = F.array_sort(F.split(line, ",")) == F.array(*map(F.lit, sorted(names)))
    files = (spark.read.text(path).groupBy(F.col("_metadata.file_path").alias("file"))
             .agg(F.min(F.when(is_header, line)).alias("header")))
    orders: dict[str, list[str]] = {}
    for row in files.collect():
        if row["header"] is None:
            raise ValueError(f"no header line with the columns {names} in {row['file']}")
        orders.setdefault(row["header"], []).append(row["file"])
    return orders


def load_headed(spark: SparkSession, path: str, schema: StructType, multi_line: bool = False) -> DataFrame:
    """Typed rows of the CSV files at ``path``, which all have the columns of ``schema``.

    Large files are split over tasks unless ``multi_line`` says that texts may hold
    line breaks.  A null is the marker of the staged files, an empty text ``""``.
    """
    options = {**CSV_OPTIONS, "multiLine": str(multi_line).lower(), "emptyValue": ""}
    parts = [spark.read.schema(StructType([schema[name] for name in header.split(",")])).options(**options)
             .csv(files).select(*schema.names)
             for header, files in sorted(header_orders(spark, path, schema.names).items())]
    return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], schema))
