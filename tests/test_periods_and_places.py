"""Rolling activity, heat map and checked files against brute-force versions."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from kestrel.plans import accidents, activity
from kestrel.session import work_path
from kestrel.sources import staged
from kestrel.sources.tables import write_table


def test_any_period_from_summaries(spark):
    rng = random.Random(2)
    # Made-up order lines with busy and missing days and lines without a date.
    lines = [(dt.date(2023, 1, 1) + dt.timedelta(int(rng.triangular(0, 500, 100))), rng.randrange(600), rng.randrange(1, 900))
             for _ in range(6000)]
    rows = [*lines, *lines[:50], (None, 1, 5)]
    days = write_table(activity.daily_summaries(spark.createDataFrame(
        rows, "order_date date, customer_key long, sales_amount long")), work_path(spark, "daily"))
    found = activity.rolling_activity(days, activity.merge_summaries(days, work_path(spark, "summaries"))).collect()
    dates = {d for d, _, _ in lines}
    assert len(found) == 3 * len(dates) and {(r.order_date, r.days) for r in found} == {(d, n) for d in dates for n in (7, 30, 365)}
    for row in found:
        own = [r for r in rows if r[0] and 0 <= (row.order_date - r[0]).days < row.days]
        assert row.lines == len(own)
        assert abs(row.customers / len({r[1] for r in own}) - 1) < .05
        amounts = [r[2] for r in own]
        assert row.median_sale in amounts
        assert sum(a <= row.median_sale for a in amounts) >= .47 * len(own) <= sum(a >= row.median_sale for a in amounts) + 1e-9


def test_heat_map_matches_a_brute_force(spark):
    rng = random.Random(4)
    points = [(rng.uniform(40, 41), rng.uniform(-100, -99)) for _ in range(150)]
    points += [points[0]] * 5 + [(89.95, 10.0), (-90.0, 0.0), (10.0, 179.99), (10.0, -180.0), (88.0, 170.0)]
    rows = [*points, (None, 1.0), (91.0, 1.0), (1.0, 200.0), (float("nan"), 1.0)]
    df = spark.createDataFrame(rows, "start_lat double, start_lng double")
    found = {(r.cell_lat, r.cell_lng): r for r in accidents.accident_heat_map(df, work_path(spark, "heat")).collect()}

    expected = {}
    for lat, lng in points:
        for i in range(max(-900, math.floor(lat * 10) - 4), min(899, math.floor(lat * 10) + 4) + 1):
            for j in range(-1800, 1800):
                a, b = math.radians((i + .5) / 10), math.radians((j + .5) / 10 - lng)
                h = math.sin((a - math.radians(lat)) / 2) ** 2 + math.cos(a) * math.cos(math.radians(lat)) * math.sin(b / 2) ** 2
                d = 2 * 6371.0088 * math.asin(min(1, math.sqrt(h)))
                if d < 25:
                    expected[i, j] = expected.get((i, j), 0) + (1 - (d / 25) ** 2) ** 2
    expected = {c: h for c, h in expected.items() if h > 1e-6}
    assert found.keys() == expected.keys()
    top = max(expected.values())
    assert all(abs(r.heat - expected[c]) < 1e-7 and abs(r.intensity - r.heat / top) < 1e-7 for c, r in found.items())


def test_records_that_cannot_be_read_are_set_aside(spark):
    # Made-up customer records, some damaged.
    lines = ['1,"A, ""b""\nc ",X,Y,t,2020-01-02', '2,B,X,t,2020-01-02', 'C3,C,X,Y,t,2020-01-02', '4,D,X,Y,t,2020-13-01',
             '5,E,\\N,"",t,2020-01-02', '5,E,\\N,"",t,2020-01-02', '6,F,X,Y,t,2020-01-02,more']
    folder = work_path(spark, "landing")
    spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(folder)
    out = work_path(spark, "customers")
    records = staged.load_checked(spark, folder, staged.CUSTOMER_SCHEMA, f"{out}/raw", f"{out}/rejected")
    assert records.count() == len(lines)
    opened = dt.date(2020, 1, 2)
    good = spark.read.parquet(f"{out}/raw").drop("file").orderBy("customer_id").collect()
    assert [tuple(r) for r in good] == [(1, 'A, "b"\nc ', "X", "Y", "t", opened), *[(5, "E", None, "", "t", opened)] * 2]
    rejected = {(r.reason, r.record[:2]) for r in spark.read.parquet(f"{out}/rejected").collect()}
    assert rejected == {("field count", "2,"), ("bad value", "C3"), ("bad value", "4,"), ("field count", "6,")}
    assert records.where("reason is not null").where("customer_id is not null or customer_name is not null").count() == 0
    assert records.where(F.col("file").isNull()).count() == 0
