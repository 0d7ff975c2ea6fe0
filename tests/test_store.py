"""Star-schema build and dashboard measures against their reference SQL."""

from __future__ import annotations

import pytest

from kestrel.plans import dashboard
from tests.compare import assert_same_rows, spark_rows


def test_dashboard_measures_publish_every_table(spark, sf001):
    index = {r.measure: r for r in dashboard.run_store_dashboard_measures(spark, sf001).collect()}
    assert set(index) == {"top_products", "category_share", "recency_classes", "sales_growth",
                          "top_states", "delays_by_dimension", "delays_by_postal_code",
                          "best_product_per_month"}
    assert index["top_products"].rows == 10
    shares = spark.read.parquet(index["category_share"].path).collect()
    assert abs(sum(r.share_pct for r in shares) - 100.0) < 1e-6


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_dashboard_tables_equal_the_single_measures(spark, request, which):
    root = request.getfixturevalue(which)
    index = {r.measure: r.path for r in dashboard.run_store_dashboard_measures(spark, root).collect()}
    single = {"top_products": dashboard.run_top_products_by_sales, "category_share": dashboard.run_store_category_share,
              "recency_classes": dashboard.run_recency_classes, "sales_growth": dashboard.run_sales_growth,
              "top_states": dashboard.run_top_states_by_sales, "delays_by_dimension": dashboard.run_delays_by_dimension,
              "delays_by_postal_code": dashboard.run_delays_by_postal_code,
              "best_product_per_month": dashboard.run_best_product_per_month}
    assert set(index) == set(single)
    for name, run in single.items():
        expected = run(spark, root)
        assert_same_rows(spark_rows(spark.read.parquet(index[name]).select(*expected.columns)), spark_rows(expected))
