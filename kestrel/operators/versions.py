"""Changes between successive versions of a whole table.

The versions of a table lie in one Parquet table, partitioned by ``version``: a
number that grows, such as the time of the copy.  A consumer asks for the changes
since the last version that it has seen and gets each change once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, functions as F

from kestrel.sources.tables import read_or_empty, write_table

VERSION = "version"
DELETED = "delete"
_COMMIT_SCHEMA = "number bigint, version bigint, path string"


def table_changes(versions: DataFrame, key: str, numbers: list[int]) -> DataFrame:
    """What each version of ``numbers`` (ascending) changed in the one before it.

    One row per version and key that differ: ``version``, the key, ``change``
    ('insert', 'update' or 'delete') and the new values, for 'delete' the old
    ones.  Null equals null.  Of several rows with one key in a version only the
    greatest counts, compared column by column; rows without a key are left out.
    The rows are shuffled once by key, whatever the number of versions.
    """
    values = [c for c in versions.columns if c not in (key, VERSION)]
    rows = (versions.filter(F.col(key).isNotNull() & F.col(VERSION).isin(numbers)).repartition(key)
            .groupBy(key, VERSION).agg(F.max(F.struct(*values)).alias("_row")))
    by_key = rows.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct(F.col(VERSION).cast("long"), "_row"))).alias("_rows"))
    # A single version is compared with itself, which gives no change.
    pairs = list(zip(numbers, numbers[1:])) or [(0, 0)]
    at = lambda number: F.try_element_at("_rows", F.lit(number).cast("long"))
    steps = F.array(*[F.struct(F.lit(new).cast("long").alias(VERSION), at(old).alias("_old"), at(new).alias("_new"))
                      for old, new in pairs])
    changed = by_key.select(key, F.explode(F.filter(steps, lambda s: ~s["_old"].eqNullSafe(s["_new"]))).alias("_step"))
    change = (F.when(F.col("_step._old").isNull(), "insert").when(F.col("_step._new").isNull(), DELETED)
              .otherwise("update"))
    return (changed.select(f"_step.{VERSION}", key, change.alias("change"),
                           F.coalesce("_step._new", "_step._old").alias("_row"))
            .select(VERSION, key, "change", "_row.*"))


def consume_changes(versions: DataFrame, key: str, folder: str) -> DataFrame:
    """The changes of all versions that this consumer has not seen, each once.

    The first version of all is the starting point and gives no change.  New changes
    are written under ``folder``, then one record says up to which version they reach.
    A run that stops before the record is written starts again from the same version.
    """
    spark = versions.sparkSession
    last = read_or_empty(spark, f"{folder}/consumed", _COMMIT_SCHEMA).orderBy(F.desc("number")).first()
    known = sorted(r[0] for r in versions.select(F.col(VERSION).cast("long")).distinct().collect())
    numbers = [n for n in known if last is None or n >= last[VERSION]]
    if last and last[VERSION] not in known:
        raise ValueError(f"version {last[VERSION]}, which was consumed last, is no longer there")
    changes = table_changes(versions, key, numbers)
    if len(numbers) < (1 if last is None else 2):
        return changes
    path = f"{folder}/changes_{uuid.uuid4().hex}"
    stored = write_table(changes, path)
    number = last["number"] + 1 if last else 0
    spark.createDataFrame([(number, numbers[-1], path)], _COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{folder}/consumed")
    return stored


def consumed_changes(versions: DataFrame, key: str, folder: str) -> DataFrame:
    """All changes that this consumer was ever given."""
    spark = versions.sparkSession
    paths = [r["path"] for r in read_or_empty(spark, f"{folder}/consumed", _COMMIT_SCHEMA).collect()]
    return spark.read.parquet(*paths) if paths else table_changes(versions, key, [])
