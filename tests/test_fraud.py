"""Fraud rules against reference SQL, plus the laws the rules must keep."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kestrel.plans import fraud
from kestrel.session import work_path
from kestrel.sources.tables import read_table
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import duck

CASES = [
    (fraud.run_latest_transaction_batch, fraud.LATEST_TRANSACTION_BATCH_SQL),
    (fraud.run_curate_transactions, fraud.CURATE_TRANSACTIONS_SQL),
    (fraud.run_flag_transactions, fraud.FLAG_TRANSACTIONS_SQL),
    (fraud.run_unclassified_transactions, fraud.UNCLASSIFIED_TRANSACTIONS_SQL),
    (fraud.run_transaction_flag_counts, fraud.TRANSACTION_FLAG_COUNTS_SQL),
    (fraud.run_curate_logins, fraud.CURATE_LOGINS_SQL),
    (fraud.run_flag_duplicate_logins, fraud.FLAG_DUPLICATE_LOGINS_SQL),
    (fraud.run_flag_invalid_logins, fraud.FLAG_INVALID_LOGINS_SQL),
    (fraud.run_first_known_devices, fraud.FIRST_KNOWN_DEVICES_SQL),
    (fraud.run_failed_login_burst, fraud.FAILED_LOGIN_BURST_SQL),
    (fraud.run_unknown_device_logins, fraud.UNKNOWN_DEVICE_LOGINS_SQL),
    (fraud.run_impossible_travel, fraud.IMPOSSIBLE_TRAVEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rule_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    expected = duck(root).execute(sql).fetchall()
    assert_same_rows(spark_rows(job(spark, root)), expected)


def test_rerun_of_flag_merge_adds_only_null_keys(spark, odd):
    raw = read_table(spark, odd, "txn_raw")
    countries = read_table(spark, odd, "country_list")
    table = work_path(spark, "flags")
    first = fraud.flag_transactions(raw, countries, table).count()
    second = fraud.flag_transactions(raw, countries, table)
    assert first > 0
    assert second.filter("txn_id IS NOT NULL").count() == 0


def test_rerun_of_curation_adds_nothing(spark, odd):
    raw = read_table(spark, odd, "txn_raw")
    countries = read_table(spark, odd, "country_list")
    table = work_path(spark, "curated")
    assert fraud.curate_transactions(raw, countries, table).count() > 0
    assert fraud.curate_transactions(raw, countries, table).count() == 0


def test_burst_look_back_crosses_bucket_edges(spark):
    import datetime as dt
    # Made-up failed logins: one customer, failures one minute apart around midnight.
    base = dt.datetime(2024, 2, 1, 23, 57)
    rows = [(f"e{i}", 7, base + dt.timedelta(minutes=i), "FAILED", "1.1.1.1", "d", "X",
             base, "b") for i in range(8)]
    rows.append(("late", 7, base + dt.timedelta(minutes=30), "FAILED", "1.1.1.1", "d", "X", base, "b"))
    df = spark.createDataFrame(rows, "event_id string, customer_id int, login_time timestamp, "
                                     "login_status string, ip_address string, device_id string, "
                                     "country string, load_time timestamp, batch_id string")
    got = {r.event_id for r in fraud.failed_login_bursts(df).collect()}
    assert got == {"e4", "e5", "e6", "e7"}


def _brute_force_history(history, changes):
    # A null customer_id matches no other row, as in a SQL join.
    rows = [dict(r) for r in history]
    for at in sorted({c["captured_at"] for c in changes}):
        cap = [c for c in changes if c["captured_at"] == at]
        by_cust = {}
        for c in cap:
            by_cust.setdefault(c["customer_id"], []).append(c)

        def differs(h, c):
            return any(h[k] is not None and c[k] is not None and h[k] != c[k] for k in
                       ("customer_name", "home_country", "home_city", "account_type"))
        for h in rows:
            key = h["customer_id"]
            if (h["is_active"] == "Yes" and key is not None
                    and any(differs(h, c) for c in by_cust.get(key, []))):
                h["is_active"] = "No"
        active = {h["customer_id"] for h in rows if h["is_active"] == "Yes"}
        for c in cap:
            if c["customer_id"] is None or c["customer_id"] not in active:
                rows.append({k: c[k] for k in ("customer_id", "customer_name", "home_country",
                                               "home_city", "account_type", "account_open_date")}
                            | {"is_active": "Yes"})
    cols = ["customer_id", "customer_name", "home_country", "home_city", "account_type",
            "account_open_date", "is_active"]
    return [tuple(r[c] for c in cols) for r in rows]


def test_history_matches_brute_force_and_is_not_reapplied(spark, odd):
    from kestrel.plans.history import apply_captures
    history = read_table(spark, odd, "account_history")
    changes = read_table(spark, odd, "account_changes")
    folder = work_path(spark, "history")
    got = spark_rows(apply_captures(history, changes, folder))
    want = _brute_force_history([r.asDict() for r in history.collect()],
                                [r.asDict() for r in changes.collect()])
    assert_same_rows(got, want)
    again = spark_rows(apply_captures(history, changes, folder))
    assert_same_rows(again, want)


def test_history_step_with_several_captured_versions(spark):
    from kestrel.plans.history import HISTORY_COLUMNS, fold_captures
    schema = ("customer_id int, customer_name string, home_country string, home_city string, "
              "account_type string, account_open_date date, is_active string")
    opened = dt.date(2020, 1, 1)
    # Made-up customers: several captured versions per customer, nulls on either side.
    history = [(1, "A", None, "c", "t", opened, "Yes"), (1, "A", None, "c", "t", opened, "Yes"),
               (2, "B", "X", "c", "t", opened, "Yes"), (3, None, "X", "c", "t", opened, "Yes"),
               (4, "D", "X", "c", "t", opened, "No"), (None, "E", "X", "c", "t", opened, "Yes")]
    capture = [(1, "A", "X", "c", "t", opened), (1, "A", None, "c", "t", opened),
               (2, "B", "X", "c", "t", opened), (2, "C", "X", "c", "t", opened),
               (3, "Z", "X", "c", None, opened), (4, "D", "X", "c", "t", opened),
               (None, "E", "Y", "c", "t", opened)]
    cap_schema = schema.rsplit(",", 1)[0]
    captured = spark.createDataFrame(capture, cap_schema).selectExpr("*", "timestamp'2024-01-01' as captured_at")
    got = spark_rows(fold_captures(spark.createDataFrame(history, schema), captured))
    hist_dicts = [dict(zip(HISTORY_COLUMNS, r)) for r in history]
    cap_dicts = [dict(zip(HISTORY_COLUMNS[:-1], r)) | {"captured_at": 0} for r in capture]
    assert_same_rows(got, _brute_force_history(hist_dicts, cap_dicts))


def _few_files(spark, odd, n):
    from pyspark.sql import functions as F

    def first(df):
        ids = [r.batch_id for r in df.groupBy("batch_id").agg(F.max("load_time").alias("t"))
               .orderBy("t", "batch_id").limit(n).collect()]
        return df.filter(F.col("batch_id").isin(ids))
    return (first(read_table(spark, odd, "txn_raw")), first(read_table(spark, odd, "login_raw")),
            read_table(spark, odd, "country_list"), read_table(spark, odd, "geo_coords"))


@pytest.mark.parametrize("stop_at", ["before", "after"])
def test_stopped_history_run_applies_no_capture_twice(spark, odd, monkeypatch, stop_at):
    from kestrel.plans import history as h
    start, changes = read_table(spark, odd, "account_history"), read_table(spark, odd, "account_changes")
    whole = spark_rows(h.apply_captures(start, changes, work_path(spark, "history")))
    folder, real = work_path(spark, "stopped"), h.write_table
    first = changes.selectExpr("min(captured_at)").first()[0]
    h.apply_captures(start, changes.filter(F.col("captured_at") == first), folder)

    def stops(*args):
        # The snapshot is not written, or written but not yet recorded.
        if stop_at == "after":
            real(*args)
        raise RuntimeError("stopped")
    monkeypatch.setattr(h, "write_table", stops)
    with pytest.raises(RuntimeError):
        h.apply_captures(start, changes, folder)
    monkeypatch.undo()
    assert_same_rows(spark_rows(h.apply_captures(start, changes, folder)), whole)


def test_copies_are_numbered_without_a_join(spark):
    from kestrel.operators.copies import COUNT, FIRST, count_copies
    rows = [("a", "2", "f"), ("a", "1", "f"), ("a", "1", "f"), ("b", None, "f"), ("b", "0", "f")]
    counted = count_copies(spark.createDataFrame(rows, "id string, value string, file string"), ["file", "id"], ["value"])
    assert {tuple(r) for r in counted.select("id", "value", COUNT, FIRST).collect()} == {
        ("a", "1", 2, True), ("a", "2", 1, False), ("b", None, 1, True), ("b", "0", 1, False)}
    assert "Join" not in counted._jdf.queryExecution().optimizedPlan().toString()
