"""Top-k reports and frequency counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def top_k(df: DataFrame, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their rank 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k merged at the end
    (TakeOrderedAndProject), so only k rows per partition move; the rank window
    then runs on those k rows only.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def value_counts(df: DataFrame, cols: list[str], count_name: str = "count",
                 drop_null: bool = False) -> DataFrame:
    """Rows per distinct value of ``cols`` (null is a value unless dropped)."""
    if drop_null:
        for c in cols:
            df = df.filter(F.col(c).isNotNull())
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name))
