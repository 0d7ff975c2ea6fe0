"""Column profiles of a table: types, non-null and missing counts, and a
first-rows preview.

All counts come from one aggregate over the table (one scan, one row of
partial counts per task); the wide result row is then unpivoted into one row
per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType, FloatType


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _unpivot_counts(df: DataFrame, counts: DataFrame, value_name: str) -> DataFrame:
    return counts.unpivot([], df.columns, "column_name", value_name)


def missing_counts(df: DataFrame, value_name: str = "nulls") -> DataFrame:
    """Per column: number of rows where it is null (NaN counts as null)."""
    counts = df.agg(*[F.count_if(_missing(df, c)).alias(c) for c in df.columns])
    return _unpivot_counts(df, counts, value_name)


def table_info(df: DataFrame) -> DataFrame:
    """Per column: its type name and the number of non-missing values."""
    counts = df.agg(*[F.count_if(~_missing(df, c)).alias(c) for c in df.columns])
    types = df.sparkSession.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in df.schema.fields],
        "column_name string, data_type string")
    info = _unpivot_counts(df, counts, "non_null")
    return types.join(info, "column_name").select("column_name", "data_type", "non_null")


def missing_percent(df: DataFrame) -> DataFrame:
    """Per column with any missing value: 100 * missing / rows."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(_missing(df, c)).alias(c) for c in df.columns])
    long = counts.unpivot(["_rows"], df.columns, "column_name", "_nulls")
    return (long.filter(F.col("_nulls") > 0)
            .select("column_name", (F.col("_nulls") * 100.0 / F.col("_rows")).alias("missing_pct")))


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of a table (any n rows) for a quick look.

    ``limit`` stops each scan task after n rows, so the preview reads only the
    first rows of the first files, whatever the table size.
    """
    return df.limit(n)
