"""Customer history kept as a type-2 slowly changing dimension.

Every capture (one batch of the change feed) is applied in two steps that both
see the same captured rows: active rows whose customer has a captured row
differing in a tracked attribute are closed ('No'); then every captured row
of a customer left without an active row is added as active ('Yes').  A
comparison with a null on either side is not a difference, and a null
customer_id matches nothing, as in a SQL join.

All captures are applied in one pass: each customer's active rows and captured
rows meet once and are folded in time order.  Closed rows of the past and
customers without captures are only carried over.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, functions as F

from kestrel.operators.copies import COUNT, expand_counts
from kestrel.sources.tables import read_or_empty, write_table

ATTRIBUTES = ["customer_name", "home_country", "home_city", "account_type", "account_open_date"]
HISTORY_COLUMNS = ["customer_id", *ATTRIBUTES, "is_active"]
COMMIT_SCHEMA = "number bigint, captured_us bigint, path string"
TRACKED = ["customer_name", "home_country", "home_city", "account_type"]
DELETE = "delete"


def _differs(row: Column, capture: Column) -> Column:
    """True when some captured row differs from ``row`` in a tracked column,
    both sides non-null.  All captured values of a column equal the row's value
    exactly when their least and greatest both do."""
    differs = F.lit(False)
    for c in TRACKED:
        differs = differs | F.coalesce((capture[f"lo_{c}"] != row[c]) | (capture[f"hi_{c}"] != row[c]), F.lit(False))
    return differs


def _apply_one(state: Column, capture: Column) -> Column:
    """A customer's open and closed rows after one more capture."""
    closes = lambda row: capture["gone"] | _differs(row, capture)
    stay = F.filter(state["open"], lambda row: ~closes(row))
    return F.struct(F.when(F.size(stay) > 0, stay).otherwise(capture["rows"]).alias("open"),
                    F.concat(state["closed"], F.filter(state["open"], closes)).alias("closed"))


def fold_captures(history: DataFrame, changes: DataFrame) -> DataFrame:
    """History after all captures of ``changes``, in the order of ``captured_at``.

    Equal rows are kept once with their number until the end.  A row of
    ``changes`` whose column ``change`` (if there is one) says 'delete' closes its
    customer's active rows and adds none.
    """
    history = history.select(*HISTORY_COLUMNS)
    added = changes.select("captured_at", *HISTORY_COLUMNS[:-1], (
        F.coalesce(F.col("change") == DELETE, F.lit(False)) if "change" in changes.columns else F.lit(False)).alias("gone"))
    taking_part = (F.col("is_active") == "Yes") & F.col("customer_id").isNotNull()
    aside = history.filter(~F.coalesce(taking_part, F.lit(False))).unionByName(
        added.filter("customer_id is null and not gone").withColumn("is_active", F.lit("Yes")).select(*HISTORY_COLUMNS))

    # All three groupings go by customer, so the rows are shuffled once.
    active = history.filter(taking_part).withColumns({"captured_at": F.lit(None).cast("timestamp"), "gone": F.lit(False)})
    together = (active.drop("is_active").unionByName(added.filter("customer_id is not null")).repartition("customer_id")
                .groupBy("customer_id", "captured_at", "gone", *ATTRIBUTES).agg(F.count(F.lit(1)).alias(COUNT)))
    row = F.struct(*ATTRIBUTES, COUNT)
    ranges = [f(c).alias(f"{name}_{c}") for c in TRACKED for f, name in ((F.min, "lo"), (F.max, "hi"))]
    captures = together.groupBy("customer_id", "captured_at").agg(
        F.max("gone").alias("gone"), F.collect_list(F.when(~F.col("gone"), row)).alias("rows"), *ranges)
    start = F.col("captured_at").isNull()
    capture = F.struct("captured_at", "gone", "rows", *[f"{name}_{c}" for c in TRACKED for name in ("lo", "hi")])
    customers = captures.groupBy("customer_id").agg(
        F.flatten(F.collect_list(F.when(start, F.col("rows")))).alias("open"),
        F.array_sort(F.collect_list(F.when(~start, capture))).alias("captures"))
    none = F.filter("open", lambda _: F.lit(False))
    folded = customers.select("customer_id", F.aggregate(
        "captures", F.struct(F.col("open").alias("open"), none.alias("closed")), _apply_one).alias("state"))
    flagged = lambda part, flag: F.transform(f"state.{part}", lambda r: F.struct(r.alias("row"), F.lit(flag).alias("is_active")))
    rows = folded.select("customer_id", F.explode(F.concat(flagged("open", "Yes"), flagged("closed", "No"))).alias("found"))
    return aside.unionByName(expand_counts(
        rows.select("customer_id", "found.row.*", "found.is_active"), COUNT).select(*HISTORY_COLUMNS))


def apply_captures(history: DataFrame, changes: DataFrame, folder: str) -> DataFrame:
    """Apply the captures of ``changes`` that were not applied yet, each once.

    They give one new snapshot in a folder of its own, and then one record for each
    capture in ``folder/commits`` with the snapshot's path, all written together.
    The last record names the current snapshot.  A run that stops before the records
    are written has changed nothing.  Returns the current snapshot.
    """
    spark = history.sparkSession
    commits = read_or_empty(spark, f"{folder}/commits", COMMIT_SCHEMA)
    last = commits.orderBy(F.desc("number")).first()
    current = spark.read.parquet(last["path"]) if last else history
    new = changes.withColumn("captured_us", F.unix_micros("captured_at")).join(
        commits.select("captured_us"), "captured_us", "left_anti")
    if new.isEmpty():
        return current.select(*HISTORY_COLUMNS)
    path = f"{folder}/snapshot_{uuid.uuid4().hex}"
    current = write_table(fold_captures(current, new.drop("captured_us")), path)
    number = last["number"] + 1 if last else 0
    (new.select(F.lit(number).cast("long").alias("number"), "captured_us", F.lit(path).alias("path")).distinct()
     .coalesce(1).write.mode("append").parquet(f"{folder}/commits"))
    return current.select(*HISTORY_COLUMNS)
