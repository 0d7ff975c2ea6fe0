"""Numbering copies of rows that share a key without sorting whole groups.

The jobs need, per key, which row is "copy 1" (least by a list of columns,
nulls first) and how many further copies there are.  The rows are first counted
per distinct content: exact repeats collapse in the map-side partial aggregate,
so a group of identical rows holding a large share of the data never lands in
one task as raw rows.  The distinct rows of a key are then ranked.  Downstream
rules are evaluated once per distinct row and the multiplicity is restored with
``expand_counts`` only at the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec, functions as F

COUNT = "_n"
FIRST = "_first"
_COPIES_AT_ONCE = 10_000


def per_key(*keys: str) -> WindowSpec:
    """Windows of the rows with equal ``keys``.

    A hash of the keys comes first: ids and file names often begin alike, and sorting
    them as text is slow."""
    return Window.partitionBy(F.xxhash64(*keys), *keys)


def count_copies(df: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """Distinct rows of ``df`` with ``_n`` (occurrences) and ``_first`` (true on
    the distinct row that holds copy 1 of its key).

    Copy 1 of a key is least by ``order_cols`` in the given order, nulls first.
    Keys compare null-safely: null keys form one group, as in a window.
    """
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(COUNT))
    order = per_key(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    return distinct.withColumn(FIRST, F.rank().over(order) == 1)


def expand_counts(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times (rows with 0 vanish) and drop the count.

    The repetition goes in two levels, so a row that occurs very often never
    makes one array as long as its count."""
    full = F.lit(_COPIES_AT_ONCE)
    chunks = F.sequence(F.lit(0).cast("long"), F.floor((F.col(count_col) - 1) / full))
    return (df.filter(F.col(count_col) > 0)
            .withColumn("_chunk", F.explode(chunks))
            .withColumn("_rep", F.explode(F.sequence(
                F.lit(1).cast("long"), F.least(full, F.col(count_col) - F.col("_chunk") * full))))
            .drop("_chunk", "_rep", count_col))
