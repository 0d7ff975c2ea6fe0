"""Retail sales reports over an order-line fact and product/customer dimensions.

Inputs: ``order_fact`` (one row per order line, money as decimal(18,2)),
``product_dim`` and ``shopper_dim``.  Money is summed as exact decimals.
Dimension joins are left joins that keep unmatched fact lines in a null
group; Spark's adaptive planner broadcasts the dimension when its measured
size is under the broadcast threshold and falls back to a sort-merge join
otherwise.  Windows (running totals, previous year) only run on rows already
aggregated to one per period or per (product, year).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from kestrel.functions.dates import month_diff
from kestrel.functions.text import null_as_empty_concat
from kestrel.operators.profile import preview
from kestrel.sources.tables import read_table

# Fixed report date of the customer and product reports.
REPORT_AS_OF = dt.date(2024, 6, 30)


def _dated(sales: DataFrame) -> DataFrame:
    return sales.filter(F.col("order_date").isNotNull())


def order_years(sales: DataFrame) -> DataFrame:
    """Distinct order years (a null date gives a null year)."""
    return sales.select(F.year("order_date").cast("int").alias("order_year")).distinct()


def _period_totals(sales: DataFrame, period, name: str) -> DataFrame:
    return (_dated(sales).groupBy(period.cast("int").alias(name))
            .agg(F.sum("sales_amount").alias("total_sales"),
                 F.count("customer_key").alias("total_customer"),
                 F.sum("quantity").cast("long").alias("total_quantity")))


def sales_by_year(sales: DataFrame) -> DataFrame:
    """Per order year: sales, number of lines with a customer, quantity."""
    return _period_totals(sales, F.year("order_date"), "order_year")


def sales_by_month(sales: DataFrame) -> DataFrame:
    """Per calendar month number (all years pooled): sales, lines, quantity."""
    return _period_totals(sales, F.month("order_date"), "order_month")


def running_monthly_total(sales: DataFrame) -> DataFrame:
    """Monthly sales and their running total in time order."""
    monthly = (_dated(sales)
               .groupBy(F.trunc("order_date", "month").alias("month_start"))
               .agg(F.sum("sales_amount").alias("total_sale")))
    w = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("running_total", F.sum("total_sale").over(w))


def sales_yoy(sales: DataFrame) -> DataFrame:
    """Yearly sales with the previous present year's sales and the difference."""
    yearly = (_dated(sales).groupBy(F.year("order_date").cast("int").alias("order_year"))
              .agg(F.sum("sales_amount").alias("current_yr_sale")))
    prev = F.lag("current_yr_sale").over(Window.orderBy("order_year"))
    return (yearly.withColumn("previous_yr_sale", prev)
            .withColumn("diff", F.col("current_yr_sale") - F.col("previous_yr_sale")))


def product_year_trend(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per (year, product name): sales against the product's mean year and its
    previous year."""
    joined = _dated(sales).join(products.select("product_key", "product_name"), "product_key", "left")
    grouped = (joined.groupBy(F.year("order_date").cast("int").alias("order_year"),
                              F.col("product_name").alias("p_name"))
               .agg(F.sum("sales_amount").alias("sum_sales")))
    by_name = Window.partitionBy("p_name")
    avg_dec = F.avg("sum_sales").over(by_name)
    prev = F.lag("sum_sales").over(by_name.orderBy("order_year"))
    out = (grouped.withColumn("_avg", avg_dec)
           .withColumn("_diff_avg", F.col("sum_sales") - F.col("_avg"))
           .withColumn("previous_sum_sales", prev)
           .withColumn("diff_sales", F.col("sum_sales") - F.col("previous_sum_sales")))
    return out.select(
        "order_year", "p_name", "sum_sales",
        F.col("_avg").cast("double").alias("avg_sales"),
        F.col("_diff_avg").cast("double").alias("diff_avg"),
        F.when(F.col("_diff_avg") > 0, "Above avg").when(F.col("_diff_avg") < 0, "Below Avg")
         .otherwise("Same").alias("flag"),
        "previous_sum_sales", "diff_sales",
        F.when(F.col("diff_sales") > 0, "Increased").when(F.col("diff_sales") < 0, "Decreased")
         .otherwise("No change").alias("change_in_sale"))


def category_share(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: sales, overall sales and percent share ('36.60%')."""
    joined = sales.join(products.select("product_key", "category"), "product_key", "left")
    per_cat = joined.groupBy(F.col("category").alias("cat")).agg(F.sum("sales_amount").alias("total_sales"))
    overall = F.sum("total_sales").over(Window.partitionBy())
    pct = F.round(F.try_divide(F.col("total_sales") * 100, F.col("overall_sales")).cast("double"), 2)
    return (per_cat.withColumn("overall_sales", overall)
            .withColumn("percen_num", pct)
            .withColumn("overall_sales", F.col("overall_sales").cast("decimal(28,2)"))
            .withColumn("percen", F.concat(F.format_number("percen_num", 2), F.lit("%")))
            .withColumn("percen", F.regexp_replace("percen", ",", "")))


def cost_bracket(cost) -> F.Column:
    """Cost bracket label; null cost falls in 'Above 1000'."""
    c = F.col(cost) if isinstance(cost, str) else cost
    return (F.when(c < 100, "Below 100").when(c.between(100, 500), "100-500")
            .when(c.between(500, 1000), "500-1000").otherwise("Above 1000"))


def cost_brackets(products: DataFrame) -> DataFrame:
    """Number of products per cost bracket."""
    return (products.groupBy(cost_bracket("cost").alias("cost_range"))
            .agg(F.count(F.lit(1)).alias("total")))


def customer_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Every sale line with the dimension's customer key (null when unmatched)."""
    dim = customers.select(F.col("customer_key").alias("_dim_key"))
    joined = sales.join(dim, sales["customer_key"] == dim["_dim_key"], "left")
    return joined.select(F.col("_dim_key").alias("customer_key"), "sales_amount", "order_date")


def segment(span, spending) -> F.Column:
    """Customer segment: VIP / Regular by 12+ month span and spending, else New."""
    return (F.when((span >= 12) & (spending > 5000), "VIP")
            .when((span >= 12) & (spending <= 5000), "Regular").otherwise("New"))


def customer_segments(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Number of customers per segment."""
    dim = customers.select(F.col("customer_key").alias("_dim_key"))
    joined = sales.join(dim, sales["customer_key"] == dim["_dim_key"], "left")
    per_customer = (joined.groupBy("_dim_key")
                    .agg(F.sum("sales_amount").alias("total_spending"),
                         F.min("order_date").alias("_first"), F.max("order_date").alias("_last")))
    span = month_diff("_first", "_last")
    return (per_customer.groupBy(segment(span, F.col("total_spending")).alias("customer_rank"))
            .agg(F.count(F.lit(1)).alias("total_cus")))


def _age_band(age) -> F.Column:
    return (F.when(age < 20, "Under 20").when(age.between(20, 29), "20-29")
            .when(age.between(30, 39), "30-39").when(age.between(40, 49), "40-49")
            .otherwise("50 and above"))


def customer_attributes(customers: DataFrame, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """What the customer report says of a customer (``_dim_key``) besides the sales."""
    return customers.select(
        F.col("customer_key").alias("_dim_key"), "customer_number",
        null_as_empty_concat("first_name", F.lit(" "), "last_name").alias("customer_name"),
        (F.year(F.lit(as_of)) - F.year("birthdate")).cast("int").alias("age"))


def customer_report(sales: DataFrame, customers: DataFrame,
                    as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """One row per customer: age band, segment, orders, sales, recency, averages."""
    dim = customer_attributes(customers, as_of)
    facts = _dated(sales)
    joined = facts.join(dim, facts["customer_key"] == dim["_dim_key"], "left")
    grouped = (joined.groupBy("_dim_key", "customer_number", "customer_name", "age")
               .agg(F.countDistinct("order_number").alias("total_order"),
                    F.sum("sales_amount").alias("total_sales"),
                    F.sum("quantity").cast("long").alias("total_quantity"),
                    F.countDistinct("product_key").alias("total_products"),
                    F.min("order_date").alias("_first"),
                    F.max("order_date").alias("last_order")))
    return customer_report_columns(grouped, as_of)


def customer_report_columns(totals: DataFrame, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """The customer report from each customer's attributes and totals."""
    span = month_diff("_first", "last_order").cast("int")
    sales_d = F.col("total_sales").cast("double")
    return totals.select(
        F.col("_dim_key").alias("customer_key"), "customer_number", "customer_name", "age",
        _age_band(F.col("age")).alias("age_seg"),
        segment(span, F.col("total_sales")).alias("cus_seg"),
        "total_order", "total_sales", "total_quantity", "total_products", "last_order",
        month_diff("last_order", F.lit(as_of)).cast("int").alias("recency"),
        F.try_divide(sales_d, F.col("total_order")).alias("avg_sale"),
        F.when(span == 0, F.lit(0.0)).otherwise(F.try_divide(sales_d, span)).alias("avg_month_sales"),
        span.alias("cus_span"))


def product_segment(total_sales) -> F.Column:
    return (F.when(total_sales > 50000, "High performance")
            .when(total_sales >= 10000, "Mid Range").otherwise("Low Performance"))


def product_attributes(products: DataFrame) -> DataFrame:
    """What the product report says of a product (``_dim_key``) besides the sales."""
    return products.select(F.col("product_key").alias("_dim_key"), "product_name", "category", "subcategory", "cost")


def unit_price() -> F.Column:
    """Price of one piece; null where the quantity is 0."""
    return F.when(F.col("quantity") != 0, F.col("sales_amount") / F.col("quantity"))


def product_report(sales: DataFrame, products: DataFrame,
                   as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """One row per product: lifespan, recency, class, orders, customers, prices."""
    dim = product_attributes(products)
    facts = _dated(sales)
    joined = facts.join(dim, facts["product_key"] == dim["_dim_key"], "left")
    grouped = (joined.groupBy("_dim_key", "product_name", "category", "subcategory", "cost")
               .agg(F.min("order_date").alias("_first"), F.max("order_date").alias("last_order"),
                    F.countDistinct("order_number").alias("total_order"),
                    F.countDistinct("customer_key").alias("cus"),
                    F.sum("sales_amount").alias("total_sales"),
                    F.sum("quantity").cast("long").alias("quan_sold"),
                    F.avg(unit_price()).alias("_avg_price")))
    return product_report_columns(grouped, as_of)


def product_report_columns(totals: DataFrame, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """The product report from each product's attributes and totals."""
    span = month_diff("_first", "last_order").cast("int")
    sales_d = F.col("total_sales").cast("double")
    return totals.select(
        F.col("_dim_key").alias("product_key"), "product_name", "category", "subcategory",
        F.col("cost").cast("int").alias("cost"), "last_order",
        month_diff("last_order", F.lit(as_of)).cast("int").alias("recency"),
        product_segment(F.col("total_sales")).alias("prod_seg"),
        span.alias("life_span"), "total_order", "total_sales", "quan_sold", "cus",
        F.round(F.col("_avg_price"), 2).cast("double").alias("avg_selling_price"),
        F.try_divide(sales_d, F.col("total_order")).alias("avg_order_rev"),
        F.when(span == 0, F.lit(0.0)).otherwise(F.try_divide(sales_d, span)).alias("avg_month_rev"))


def approx_customers_by_year(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per order year (HyperLogLog++, bounded memory)."""
    return (_dated(sales).groupBy(F.year("order_date").cast("int").alias("order_year"))
            .agg(F.approx_count_distinct("customer_key", rsd).cast("double").alias("customers")))


def customer_retention(sales: DataFrame) -> DataFrame:
    """Per month of first purchase, how many customers order again in later months."""
    active = (_dated(sales).filter(F.col("customer_key").isNotNull())
              .select("customer_key", F.trunc("order_date", "month").alias("_month")).distinct())
    started = active.withColumn("cohort_month", F.min("_month").over(Window.partitionBy("customer_key")))
    counts = (started.groupBy("cohort_month", month_diff("cohort_month", "_month").cast("int").alias("months_since"))
              .agg(F.count(F.lit(1)).alias("customers")))
    # Every customer of a cohort ordered in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "customers",
        (100 * F.col("customers") / F.col("cohort_size")).alias("retention_pct"))


def products_bought_together(sales: DataFrame, products: DataFrame) -> DataFrame:
    """All pairs of products with an order in common, and how strongly they go together."""
    lines = sales.select("order_number", "product_key").na.drop().distinct()
    first = lines.select("order_number", F.col("product_key").alias("product_a"))
    second = lines.select("order_number", F.col("product_key").alias("product_b"))
    pairs = (first.join(second, "order_number").filter("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_both")))
    held = lines.groupBy("product_key").agg(F.count(F.lit(1)).alias("_held"))
    named = held.join(products.select("product_key", "product_name"), "product_key", "left")
    for side in "ab":
        pairs = pairs.join(named.select(F.col("product_key").alias(f"product_{side}"), F.col("_held").alias(f"_{side}"),
                                        F.col("product_name").alias(f"name_{side}")), f"product_{side}")
    total = lines.select("order_number").distinct().count()
    both = F.col("orders_both")
    return pairs.select("product_a", "product_b", "name_a", "name_b", "orders_both",
                        (both / F.col("_a")).alias("share_a"), (both / F.col("_b")).alias("share_b"),
                        (both.cast("double") * total / (F.col("_a").cast("double") * F.col("_b"))).alias("lift"))


# ---------------------------------------------------------------- entry points

def _fact(spark, root):
    return read_table(spark, root, "order_fact")


def run_order_years(spark: SparkSession, root: str) -> DataFrame:
    return order_years(_fact(spark, root))


def run_sales_by_year(spark: SparkSession, root: str) -> DataFrame:
    return sales_by_year(_fact(spark, root))


def run_sales_by_month(spark: SparkSession, root: str) -> DataFrame:
    return sales_by_month(_fact(spark, root))


def run_running_monthly_total(spark: SparkSession, root: str) -> DataFrame:
    return running_monthly_total(_fact(spark, root))


def run_sales_yoy(spark: SparkSession, root: str) -> DataFrame:
    return sales_yoy(_fact(spark, root))


def run_product_year_trend(spark: SparkSession, root: str) -> DataFrame:
    return product_year_trend(_fact(spark, root), read_table(spark, root, "product_dim"))


def run_category_share(spark: SparkSession, root: str) -> DataFrame:
    return category_share(_fact(spark, root), read_table(spark, root, "product_dim"))


def run_cost_brackets(spark: SparkSession, root: str) -> DataFrame:
    return cost_brackets(read_table(spark, root, "product_dim"))


def run_customer_sales(spark: SparkSession, root: str) -> DataFrame:
    return customer_sales(_fact(spark, root), read_table(spark, root, "shopper_dim"))


def run_customer_segments(spark: SparkSession, root: str) -> DataFrame:
    return customer_segments(_fact(spark, root), read_table(spark, root, "shopper_dim"))


def run_customer_report(spark: SparkSession, root: str) -> DataFrame:
    return customer_report(_fact(spark, root), read_table(spark, root, "shopper_dim"))


def run_product_report(spark: SparkSession, root: str) -> DataFrame:
    return product_report(_fact(spark, root), read_table(spark, root, "product_dim"))


def run_table_preview(spark: SparkSession, root: str) -> DataFrame:
    return preview(_fact(spark, root), 5)


def run_approx_customers_by_year(spark: SparkSession, root: str) -> DataFrame:
    return approx_customers_by_year(_fact(spark, root))


def run_customer_retention(spark: SparkSession, root: str) -> DataFrame:
    return customer_retention(_fact(spark, root))


def run_products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return products_bought_together(_fact(spark, root), read_table(spark, root, "product_dim"))


# ------------------------------------------------- reference SQL of each report
# Plain SQL statements of the same reports over tables named like the inputs;
# the test suite runs them on an independent engine and compares results.

ORDER_YEARS_SQL = "SELECT DISTINCT CAST(year(order_date) AS INT) AS order_year FROM order_fact"

SALES_BY_YEAR_SQL = """
SELECT CAST(year(order_date) AS INT) AS order_year, sum(sales_amount) AS total_sales,
       count(customer_key) AS total_customer, sum(quantity) AS total_quantity
FROM order_fact WHERE order_date IS NOT NULL GROUP BY 1"""

SALES_BY_MONTH_SQL = """
SELECT CAST(month(order_date) AS INT) AS order_month, sum(sales_amount) AS total_sales,
       count(customer_key) AS total_customer, sum(quantity) AS total_quantity
FROM order_fact WHERE order_date IS NOT NULL GROUP BY 1"""

RUNNING_MONTHLY_TOTAL_SQL = """
SELECT month_start, total_sale, sum(total_sale) OVER (ORDER BY month_start) AS running_total
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start,
             sum(sales_amount) AS total_sale
      FROM order_fact WHERE order_date IS NOT NULL GROUP BY 1)"""

SALES_YOY_SQL = """
SELECT order_year, current_yr_sale,
       lag(current_yr_sale) OVER (ORDER BY order_year) AS previous_yr_sale,
       current_yr_sale - lag(current_yr_sale) OVER (ORDER BY order_year) AS diff
FROM (SELECT CAST(year(order_date) AS INT) AS order_year, sum(sales_amount) AS current_yr_sale
      FROM order_fact WHERE order_date IS NOT NULL GROUP BY 1)"""

PRODUCT_YEAR_TREND_SQL = """
WITH g AS (
  SELECT CAST(year(f.order_date) AS INT) AS order_year, p.product_name AS p_name,
         sum(f.sales_amount) AS sum_sales
  FROM order_fact f LEFT JOIN product_dim p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2),
w AS (
  SELECT *, avg(sum_sales) OVER (PARTITION BY p_name) AS a,
         lag(sum_sales) OVER (PARTITION BY p_name ORDER BY order_year) AS previous_sum_sales
  FROM g)
SELECT order_year, p_name, sum_sales, CAST(a AS DOUBLE) AS avg_sales,
       CAST(sum_sales - a AS DOUBLE) AS diff_avg,
       CASE WHEN sum_sales - a > 0 THEN 'Above avg' WHEN sum_sales - a < 0 THEN 'Below Avg'
            ELSE 'Same' END AS flag,
       previous_sum_sales, sum_sales - previous_sum_sales AS diff_sales,
       CASE WHEN sum_sales - previous_sum_sales > 0 THEN 'Increased'
            WHEN sum_sales - previous_sum_sales < 0 THEN 'Decreased'
            ELSE 'No change' END AS change_in_sale
FROM w"""

CATEGORY_SHARE_SQL = """
WITH c AS (
  SELECT p.category AS cat, sum(f.sales_amount) AS total_sales
  FROM order_fact f LEFT JOIN product_dim p ON f.product_key = p.product_key GROUP BY 1)
SELECT cat, total_sales, sum(total_sales) OVER () AS overall_sales,
       round(CAST(total_sales * 100 / sum(total_sales) OVER () AS DOUBLE), 2) AS percen_num,
       printf('%.2f%%', round(CAST(total_sales * 100 / sum(total_sales) OVER () AS DOUBLE), 2)) AS percen
FROM c"""

COST_BRACKETS_SQL = """
SELECT CASE WHEN cost < 100 THEN 'Below 100' WHEN cost BETWEEN 100 AND 500 THEN '100-500'
            WHEN cost BETWEEN 500 AND 1000 THEN '500-1000' ELSE 'Above 1000' END AS cost_range,
       count(*) AS total
FROM product_dim GROUP BY 1"""

CUSTOMER_SALES_SQL = """
SELECT c.customer_key, f.sales_amount, f.order_date
FROM order_fact f LEFT JOIN shopper_dim c ON f.customer_key = c.customer_key"""

CUSTOMER_SEGMENTS_SQL = """
WITH s AS (
  SELECT c.customer_key, sum(f.sales_amount) AS spend,
         (year(max(f.order_date)) - year(min(f.order_date))) * 12
           + month(max(f.order_date)) - month(min(f.order_date)) AS span
  FROM order_fact f LEFT JOIN shopper_dim c ON f.customer_key = c.customer_key GROUP BY 1)
SELECT CASE WHEN span >= 12 AND spend > 5000 THEN 'VIP'
            WHEN span >= 12 AND spend <= 5000 THEN 'Regular' ELSE 'New' END AS customer_rank,
       count(*) AS total_cus
FROM s GROUP BY 1"""

CUSTOMER_REPORT_SQL = """
WITH b AS (
  SELECT f.*, c.customer_key AS ck, c.customer_number,
         coalesce(c.first_name, '') || ' ' || coalesce(c.last_name, '') AS customer_name,
         CAST(2024 - year(c.birthdate) AS INT) AS age
  FROM order_fact f LEFT JOIN shopper_dim c ON f.customer_key = c.customer_key
  WHERE f.order_date IS NOT NULL),
g AS (
  SELECT ck, customer_number, customer_name, age,
         count(DISTINCT order_number) AS total_order, sum(sales_amount) AS total_sales,
         sum(quantity) AS total_quantity, count(DISTINCT product_key) AS total_products,
         max(order_date) AS last_order, min(order_date) AS first_order
  FROM b GROUP BY ck, customer_number, customer_name, age)
SELECT ck AS customer_key, customer_number,
       CASE WHEN ck IS NULL THEN NULL ELSE customer_name END AS customer_name, age,
       CASE WHEN age < 20 THEN 'Under 20' WHEN age BETWEEN 20 AND 29 THEN '20-29'
            WHEN age BETWEEN 30 AND 39 THEN '30-39' WHEN age BETWEEN 40 AND 49 THEN '40-49'
            ELSE '50 and above' END AS age_seg,
       CASE WHEN span >= 12 AND total_sales > 5000 THEN 'VIP'
            WHEN span >= 12 AND total_sales <= 5000 THEN 'Regular' ELSE 'New' END AS cus_seg,
       total_order, total_sales, total_quantity, total_products, last_order,
       CAST((2024 - year(last_order)) * 12 + 6 - month(last_order) AS INT) AS recency,
       CAST(total_sales AS DOUBLE) / total_order AS avg_sale,
       CASE WHEN span = 0 THEN 0.0 ELSE CAST(total_sales AS DOUBLE) / span END AS avg_month_sales,
       CAST(span AS INT) AS cus_span
FROM (SELECT *, (year(last_order) - year(first_order)) * 12
                + month(last_order) - month(first_order) AS span FROM g)"""

PRODUCT_REPORT_SQL = """
WITH b AS (
  SELECT f.*, p.product_key AS pk, p.product_name, p.category, p.subcategory, p.cost
  FROM order_fact f LEFT JOIN product_dim p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL),
g AS (
  SELECT pk, product_name, category, subcategory, cost,
         min(order_date) AS first_order, max(order_date) AS last_order,
         count(DISTINCT order_number) AS total_order, count(DISTINCT customer_key) AS cus,
         sum(sales_amount) AS total_sales, sum(quantity) AS quan_sold,
         avg(CASE WHEN quantity <> 0 THEN sales_amount / quantity END) AS avg_price
  FROM b GROUP BY pk, product_name, category, subcategory, cost)
SELECT pk AS product_key, product_name, category, subcategory, cost, last_order,
       CAST((2024 - year(last_order)) * 12 + 6 - month(last_order) AS INT) AS recency,
       CASE WHEN total_sales > 50000 THEN 'High performance'
            WHEN total_sales >= 10000 THEN 'Mid Range' ELSE 'Low Performance' END AS prod_seg,
       CAST(span AS INT) AS life_span, total_order, total_sales, quan_sold, cus,
       round(avg_price, 2) AS avg_selling_price,
       CAST(total_sales AS DOUBLE) / total_order AS avg_order_rev,
       CASE WHEN span = 0 THEN 0.0 ELSE CAST(total_sales AS DOUBLE) / span END AS avg_month_rev
FROM (SELECT *, (year(last_order) - year(first_order)) * 12
                + month(last_order) - month(first_order) AS span FROM g)"""

CUSTOMER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month
           FROM order_fact WHERE order_date IS NOT NULL),
c AS (SELECT customer_key, min(month) AS cohort_month FROM m GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_since, cohort_size,
       count(*) AS customers, 100.0 * count(*) / cohort_size AS retention_pct
FROM m JOIN c USING (customer_key) JOIN s USING (cohort_month) GROUP BY 1, 2, 3"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH l AS (SELECT DISTINCT order_number, product_key FROM order_fact),
n AS (SELECT product_key, count(*) AS held FROM l GROUP BY 1),
p AS (SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS orders_both
      FROM l a JOIN l b ON a.order_number = b.order_number AND a.product_key < b.product_key GROUP BY 1, 2)
SELECT product_a, product_b, pa.product_name AS name_a, pb.product_name AS name_b, orders_both,
       orders_both / na.held AS share_a, orders_both / nb.held AS share_b,
       orders_both * (SELECT count(DISTINCT order_number) FROM l) / (na.held * nb.held) AS lift
FROM p JOIN n na ON na.product_key = product_a JOIN n nb ON nb.product_key = product_b
LEFT JOIN product_dim pa ON pa.product_key = product_a LEFT JOIN product_dim pb ON pb.product_key = product_b"""
