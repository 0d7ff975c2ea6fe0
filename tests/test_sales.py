"""Sales reports against their reference SQL, on regular and on odd data."""

from __future__ import annotations

import pytest

from kestrel.plans import sales
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import duck

CASES = [
    (sales.run_order_years, sales.ORDER_YEARS_SQL),
    (sales.run_sales_by_year, sales.SALES_BY_YEAR_SQL),
    (sales.run_sales_by_month, sales.SALES_BY_MONTH_SQL),
    (sales.run_running_monthly_total, sales.RUNNING_MONTHLY_TOTAL_SQL),
    (sales.run_sales_yoy, sales.SALES_YOY_SQL),
    (sales.run_product_year_trend, sales.PRODUCT_YEAR_TREND_SQL),
    (sales.run_category_share, sales.CATEGORY_SHARE_SQL),
    (sales.run_cost_brackets, sales.COST_BRACKETS_SQL),
    (sales.run_customer_sales, sales.CUSTOMER_SALES_SQL),
    (sales.run_customer_segments, sales.CUSTOMER_SEGMENTS_SQL),
    (sales.run_customer_report, sales.CUSTOMER_REPORT_SQL),
    (sales.run_product_report, sales.PRODUCT_REPORT_SQL),
    (sales.run_customer_retention, sales.CUSTOMER_RETENTION_SQL),
    (sales.run_products_bought_together, sales.PRODUCTS_BOUGHT_TOGETHER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    expected = duck(root).execute(sql).fetchall()
    assert_same_rows(spark_rows(job(spark, root)), expected)


def test_category_shares_sum_to_100(spark, sf001):
    rows = sales.run_category_share(spark, sf001).collect()
    assert abs(sum(r.percen_num for r in rows) - 100) < 0.05 * len(rows)
    assert all(r.percen.endswith("%") for r in rows)


def test_preview_rows_come_from_table(spark, odd):
    from collections import Counter
    from kestrel.sources.tables import read_table
    got = Counter(tuple(r) for r in sales.run_table_preview(spark, odd).collect())
    assert sum(got.values()) == 5
    table = Counter(tuple(r) for r in read_table(spark, odd, "order_fact").collect())
    assert all(table[r] >= c for r, c in got.items())


def test_approx_customers_within_five_percent(spark, sf001):
    exact = dict(duck(sf001).execute(
        "SELECT year(order_date), count(DISTINCT customer_key) FROM order_fact "
        "WHERE order_date IS NOT NULL GROUP BY 1").fetchall())
    for r in sales.run_approx_customers_by_year(spark, sf001).collect():
        assert abs(r.customers - exact[r.order_year]) <= 0.05 * exact[r.order_year]


def test_month_boundaries_counted(spark):
    import datetime as dt
    from kestrel.functions.dates import month_diff
    df = spark.createDataFrame([(dt.date(2024, 1, 31), dt.date(2024, 2, 1)),
                                (dt.date(2023, 12, 1), dt.date(2024, 11, 30))], "a date, b date")
    assert [r[0] for r in df.select(month_diff("a", "b")).collect()] == [1, 11]


def test_category_share_column_types(spark, sf001):
    types = dict(sales.run_category_share(spark, sf001).dtypes)
    assert types["total_sales"] == types["overall_sales"] == "decimal(28,2)"
