"""Changes derived from whole versions of a table."""

import datetime as dt
import random

from pyspark.sql import functions as F

from kestrel.operators.versions import VERSION, consume_changes, consumed_changes
from kestrel.plans.history import apply_captures
from kestrel.session import work_path

SCHEMA = ("customer_id long, customer_name string, home_country string, home_city string, "
          "account_type string, account_open_date date")
OPENED = dt.date(2020, 1, 1)


def _store(spark, folder, number, customers):
    rows = [(i, *values) for i, values in customers.items()]
    spark.createDataFrame(rows, SCHEMA).write.mode("overwrite").parquet(f"{folder}/{VERSION}={number}")


def _versions(n):
    """Made-up customers who come, move, leave and come back."""
    rng, now, found = random.Random(3), {}, []
    for _ in range(n):
        for i in range(40):
            if rng.random() < .3:
                now[i] = (rng.choice("AB"), rng.choice(["X", "Y", None]), rng.choice(["u", None]), "t", OPENED)
            elif rng.random() < .1:
                now.pop(i, None)
        found.append(dict(now))
    return found


def test_changes_lead_from_version_to_version(spark):
    folder, feed, versions = work_path(spark, "customers"), work_path(spark, "feed"), _versions(5)
    for number in (0, 1, 2):
        _store(spark, folder, number, versions[number])
    read = lambda: consume_changes(spark.read.schema(f"{SCHEMA}, {VERSION} long").parquet(folder), "customer_id", feed)
    assert {r[VERSION] for r in read().collect()} == {1, 2}
    assert read().count() == 0
    for number in (3, 4):
        _store(spark, folder, number, versions[number])
    assert {r[VERSION] for r in read().collect()} == {3, 4}

    table = spark.read.schema(f"{SCHEMA}, {VERSION} long").parquet(folder)
    changes = consumed_changes(table, "customer_id", feed).orderBy(VERSION).collect()
    now = dict(versions[0])
    for number in range(1, 5):
        for row in (r for r in changes if r[VERSION] == number):
            old = now.pop(row["customer_id"], None)
            assert row["change"] == ("insert" if old is None else "update" if row["customer_id"] in versions[number] else "delete")
            assert tuple(row)[3:] != old or row["change"] == "delete"
            if row["change"] != "delete":
                now[row["customer_id"]] = tuple(row)[3:]
        assert now == versions[number]


def test_derived_feed_gives_the_same_history(spark):
    folder, versions = work_path(spark, "customers"), _versions(4)
    # Nobody leaves here: a capture can't tell of customers who are gone.
    for old, new in zip(versions, versions[1:]):
        new.update({i: row for i, row in old.items() if i not in new})
    for number, version in enumerate(versions):
        _store(spark, folder, number, version)
    time = F.timestamp_seconds(F.col(VERSION) * 86_400).alias("captured_at")
    table = spark.read.schema(f"{SCHEMA}, {VERSION} long").parquet(folder)
    feed = consume_changes(table, "customer_id", work_path(spark, "feed")).select("*", time)
    start = table.filter(f"{VERSION} = 0").drop(VERSION).withColumn("is_active", F.lit("Yes"))
    derived = apply_captures(start, feed, work_path(spark, "derived"))
    captured = apply_captures(start, table.filter(f"{VERSION} > 0").select("*", time), work_path(spark, "captured"))
    assert sorted(map(str, derived.collect())) == sorted(map(str, captured.collect()))


def test_deleted_customers_are_closed(spark):
    from kestrel.plans.history import fold_captures
    start = spark.createDataFrame([(1, "A", "X", "c", "t", OPENED, "Yes"), (2, "B", "X", "c", "t", OPENED, "Yes")],
                                  f"{SCHEMA}, is_active string")
    day = lambda n: dt.datetime(2024, 1, n)
    changes = spark.createDataFrame(
        [(day(1), "delete", 1, "A", "X", "c", "t", OPENED), (day(2), "insert", 1, "A", "Y", "c", "t", OPENED)],
        f"captured_at timestamp, change string, {SCHEMA}")
    found = {(r.customer_id, r.home_country, r.is_active) for r in fold_captures(start, changes).collect()}
    assert found == {(1, "X", "No"), (1, "Y", "Yes"), (2, "X", "Yes")}
