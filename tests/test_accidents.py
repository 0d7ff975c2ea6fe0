"""Accident profiles against reference SQL or brute-force pandas versions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from kestrel.plans import accidents as acc
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import duck

CASES = [
    (acc.run_crash_describe, acc.CRASH_DESCRIBE_SQL),
    (acc.run_distinct_cities, acc.DISTINCT_CITIES_SQL),
    (acc.run_top_cities, acc.TOP_CITIES_SQL),
    (acc.run_city_state_counts, acc.CITY_STATE_COUNTS_SQL),
    (acc.run_top_city_state_pairs, acc.TOP_CITY_STATE_PAIRS_SQL),
    (acc.run_accidents_per_state, acc.ACCIDENTS_PER_STATE_SQL),
    (acc.run_city_count_bands, acc.CITY_COUNT_BANDS_SQL),
    (acc.run_cities_in_count_bands, acc.CITIES_IN_COUNT_BANDS_SQL),
    (acc.run_city_count_histogram, acc.CITY_COUNT_HISTOGRAM_SQL),
    (acc.run_city_count_density, acc.CITY_COUNT_DENSITY_SQL),
    (acc.run_parse_start_time, acc.PARSE_START_TIME_SQL),
    (acc.run_accidents_by_hour, acc.ACCIDENTS_BY_HOUR_SQL),
    (acc.run_hour_histogram, acc.HOUR_HISTOGRAM_SQL),
    (acc.run_hour_density, acc.HOUR_DENSITY_SQL),
    (acc.run_accidents_by_weekday, acc.ACCIDENTS_BY_WEEKDAY_SQL),
    (acc.run_weekend_by_hour, acc.WEEKEND_BY_HOUR_SQL),
    (acc.run_monday_profile, acc.MONDAY_PROFILE_SQL),
    (acc.run_accidents_by_source, acc.ACCIDENTS_BY_SOURCE_SQL),
    (acc.run_geo_density, acc.GEO_DENSITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_profile_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    expected = duck(root).execute(sql).fetchall()
    assert_same_rows(spark_rows(job(spark, root)), expected)


def _pandas(root):
    return duck(root).execute("SELECT * FROM crash_reports").df()


def test_null_counts_and_info_brute_force(spark, odd):
    pdf = _pandas(odd)
    nulls = {r.column_name: r.nulls for r in acc.run_crash_null_counts(spark, odd).collect()}
    assert nulls == {c: int(pdf[c].isna().sum()) for c in pdf.columns}
    info = {r.column_name: (r.data_type, r.non_null) for r in acc.run_crash_table_info(spark, odd).collect()}
    assert {c: v[1] for c, v in info.items()} == {c: int(pdf[c].notna().sum()) for c in pdf.columns}
    assert info["severity"][0] == "bigint" and info["city"][0] == "string"
    pct = {r.column_name: r.missing_pct for r in acc.run_crash_missing_percent(spark, odd).collect()}
    want = {c: 100.0 * pdf[c].isna().sum() / len(pdf) for c in pdf.columns if pdf[c].isna().any()}
    assert pct.keys() == want.keys()
    assert all(math.isclose(pct[c], want[c]) for c in want)


def test_approx_quantile_ranks_within_one_percent(spark, sf001):
    pdf = _pandas(sf001)
    for r in acc.run_approx_crash_quantiles(spark, sf001).collect():
        v = pdf[r.column_name].astype(float).dropna().to_numpy()
        v = v[~np.isnan(v)]
        assert r["count"] == len(v)
        for q, got in zip([0.25, 0.5, 0.75], [r.p25, r.p50, r.p75]):
            lo, hi = np.sum(v < got), np.sum(v <= got)
            target = q * len(v)
            assert lo - 0.01 * len(v) <= target <= hi + 0.01 * len(v)


@pytest.mark.parametrize("job,fraction", [(acc.run_sample_rows, 0.1), (acc.run_sample_points, 0.01)])
def test_samples_exact_size_distinct_and_repeatable(spark, odd, job, fraction):
    table = {r.id: r for r in spark.read.parquet(f"{odd}/crash_reports.parquet").collect()}
    first = job(spark, odd).collect()
    assert len(first) == math.floor(fraction * len(table))
    assert len({r.id for r in first}) == len(first)
    for r in first:
        src = table[r.id]
        assert all(getattr(src, c) == getattr(r, c) or (getattr(r, c) != getattr(r, c))
                   for c in r.asDict())
    again = job(spark, odd).collect()
    assert sorted(r.id for r in again) == sorted(r.id for r in first)


def test_exact_sample_small_table(spark):
    from kestrel.operators.sampling import exact_sample
    df = spark.createDataFrame([(f"id{i}",) for i in range(1000)], "id string")
    for n in (0, 1, 7, 100, 999, 1000):
        got = [r.id for r in exact_sample(df, n, "id", seed=3).collect()]
        assert len(got) == n == len(set(got))


def test_hour_histogram_and_density_brute_force(spark):
    # Made-up start times: repeated hours, a fractional second, a 'T'
    # separator, and rows that do not parse or are null.
    starts = (["2023-01-02 00:15:00"] * 3 + ["2023-01-02 05:00:00.250", "2023-01-03T23:59:59",
              "2023-01-04 12:30:00", "2023-01-04 12:45:10", "2023-01-05 17:00:00",
              "not a time", None])
    df = spark.createDataFrame([(s,) for s in starts], "start_time string")
    hours = np.array([0, 0, 0, 5, 23, 12, 12, 17], dtype=float)
    counts, edges = np.histogram(hours, bins=24)
    heights, _ = np.histogram(hours, bins=24, density=True)
    got = sorted(acc.hour_histogram(df).collect(), key=lambda r: r.bin)
    assert [r.accidents for r in got] == counts.tolist()
    assert np.allclose([r.lower for r in got], edges[:-1])
    assert np.allclose([r.upper for r in got], edges[1:])
    assert np.allclose([r.density for r in got], heights)
    h = hours.std(ddof=1) * len(hours) ** -0.2
    curve = sorted(acc.hour_density(df, points=50).collect(), key=lambda r: r.idx)
    grid = np.linspace(hours.min(), hours.max(), 50)
    want = (np.exp(-0.5 * ((grid[:, None] - hours[None, :]) / h) ** 2).sum(axis=1)
            / (len(hours) * h * math.sqrt(2 * math.pi)))
    assert np.allclose([r.point for r in curve], grid)
    assert np.allclose([r.density for r in curve], want)


@pytest.mark.parametrize("job,table", [(acc.run_crash_preview, "crash_reports")])
def test_preview_rows_come_from_table(spark, odd, job, table):
    from collections import Counter
    from kestrel.sources.tables import read_table
    got = Counter(tuple(r) for r in job(spark, odd).collect())
    assert sum(got.values()) == 5
    rows = Counter(tuple(r) for r in read_table(spark, odd, table).collect())
    assert all(rows[r] >= c for r, c in got.items())
