"""Streams over files that arrive in portions, with a stop and restart between them."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from kestrel.plans import fraud
from kestrel.session import work_path
from kestrel.sources.tables import read_table
from kestrel.streaming import jobs
from tests.compare import assert_same_rows, spark_rows

RAW = ("event_id string, customer_id string, login_time string, ip_address string, device_id string, "
       "country string, login_status string, load_time timestamp, batch_id string")


@pytest.fixture(scope="module")
def logins():
    """Made-up logins of three days, a fifth of which arrive days late, with
    repeated rows, reused ids and fields that are not valid."""
    rng, rows = random.Random(21), []
    for i in range(900):
        day, minute = rng.randrange(1, 4), rng.choice([rng.randrange(1440), rng.randrange(1430, 1440), rng.randrange(10)])
        file = min(4, day + (rng.randrange(3) if rng.random() < .2 else 0))
        rows.append((f"e{rng.randrange(850)}", rng.choice(["1", "1", "2", " 3", "x", None]),
                     f"02/0{day}/2024 {minute // 60:02d}:{minute % 60:02d}", rng.choice(["1.2.3.4"] * 9 + ["bad"]), "d",
                     rng.choice(["A", "B", "C"]), rng.choice(["FAILED", "FAILED", "SUCCESS", "odd"]),
                     dt.datetime(2024, 2, file, 23), f"file{file}"))
    return rows + rng.sample(rows, 60)


def feed(spark, rows, run):
    """Let the job run after every file, and once more when there is nothing new."""
    landing, result = work_path(spark, "landing"), None
    for name in [*sorted({r[-1] for r in rows}), None]:
        if name:
            spark.createDataFrame([r for r in rows if r[-1] == name], RAW).coalesce(1).write.mode("append").parquet(landing)
        result = run(landing)
    return spark_rows(result)


def test_burst_stream_equals_the_rule_over_all_logins(spark, logins):
    table = spark.createDataFrame(logins, RAW)
    countries = spark.createDataFrame([("A",), ("B",)], "country_name string")
    out, checkpoint = work_path(spark, "bursts"), work_path(spark, "checkpoint")
    found = feed(spark, logins, lambda landing: jobs.stream_failed_login_burst(
        spark, landing, table.schema, countries, out, checkpoint))
    curated = fraud.curated_logins(table, countries, ("batch_id", "event_id"))
    # Of an event that came in several files, the first file counts.
    first = curated.groupBy("event_id").agg(F.min(F.struct("load_time", "batch_id")).alias("f"))
    accepted = curated.join(first, "event_id").filter("load_time = f.load_time and batch_id = f.batch_id").drop("f")
    expected = fraud.failed_login_bursts(accepted).select(*jobs.FLAG_COLUMNS)
    assert len(found) > 20
    assert_same_rows(found, spark_rows(expected))


def test_travel_stream_equals_the_rule_over_all_logins(spark, logins):
    table = spark.createDataFrame(logins, RAW)
    coords = spark.createDataFrame([("A", "a", 10.0, 10.0), ("B", "b", 20.0, 10.0), ("C", "c", 10.1, 10.0)],
                                   "country string, city string, latitude double, longitude double")
    out, checkpoint = work_path(spark, "travel"), work_path(spark, "checkpoint")
    found = feed(spark, logins, lambda landing: jobs.stream_impossible_travel(
        spark, landing, table.schema, coords, out, checkpoint))
    assert len(found) > 20
    known = table.filter("customer_id is not null")
    assert_same_rows(found, spark_rows(fraud.impossible_travel(known, coords).select(*jobs.FLAG_COLUMNS)))


def test_only_days_near_new_events_are_read(spark, logins):
    table = spark.createDataFrame(logins, RAW)
    seen, out = [], work_path(spark, "days")

    def rule(events):
        seen.append({r[0] for r in events.select(F.substring("login_time", 1, 5)).distinct().collect()})
        return events.withColumns({"device_flag": F.lit("f"), "severity": F.lit("s")})
    valid = table.filter("customer_id is not null")
    time = fraud.parse_us_minute("login_time")
    for mb_id, day in enumerate(("02/01", "02/02", "02/03")):
        jobs._judge_by_day(valid.filter(F.col("login_time").startswith(day)), time, rule, out, mb_id)
    assert seen == [{"02/01"}, {"02/01", "02/02"}, {"02/02", "02/03"}]


def test_reports_in_portions_equal_full_reports(spark, odd):
    from kestrel.plans import sales
    from kestrel.streaming.reports import stream_sales_reports
    lines, customers, products = (read_table(spark, odd, t) for t in ("order_fact", "shopper_dim", "product_dim"))
    landing, out, checkpoint = (work_path(spark, n) for n in ("landing", "reports", "checkpoint"))
    portion = F.pmod(F.hash("order_number", "product_key"), F.lit(3))
    for i in range(3):
        lines.where(portion == i).coalesce(1).write.mode("append").parquet(landing)
        by_customer, by_product = stream_sales_reports(spark, landing, lines.schema, customers, products, out, checkpoint)
        if i == 1:
            assert_same_rows(spark_rows(by_customer), spark_rows(sales.customer_report(lines.where(portion < 2), customers)))
    assert_same_rows(spark_rows(by_customer), spark_rows(sales.customer_report(lines, customers)))
    assert_same_rows(spark_rows(by_product), spark_rows(sales.product_report(lines, products)))


def test_waiting_files_are_checked_for_unknown_devices_together(spark, logins):
    table = spark.createDataFrame(logins, RAW)
    landing, out = work_path(spark, "landing"), work_path(spark, "devices")
    for name in sorted({r[-1] for r in logins}):
        table.filter(F.col("batch_id") == name).coalesce(1).write.mode("append").parquet(landing)
    known = spark.createDataFrame([("1", "other")], fraud.KNOWN_DEVICE_SCHEMA)
    found = jobs.stream_unknown_device(spark, landing, table.schema, known, out, work_path(spark, "checkpoint"))
    order = lambda r: (r[7], r[8], *[(v is not None, v or "") for v in r[1:7]])
    first = {}
    for row in sorted(logins, key=lambda r: (r[7], r[8])):
        first[row[0]] = min(first.get(row[0], row), row, key=order)
    expected = {i for i, r in first.items() if r[6] == "SUCCESS" and r[1] is not None}
    assert {r["event_id"] for r in found.collect()} == expected
    assert spark.read.parquet(f"{out}/arrived").select("mb").distinct().count() == 1
