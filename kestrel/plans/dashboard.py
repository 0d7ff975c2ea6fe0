"""Store dashboard measures: best products, category shares, customer
recency, yearly growth, leading states, shipping delays, best product per
month.

Each measure is a function of the flat extract (sales value after the last
comma, dates parsed from dd-mm-yyyy), and ``dashboard_measures`` computes
them all from the star schema and writes one table per measure for a report
tool.  Top-k measures use ``orderBy().limit()`` (a per-partition top-k merged
at the end) and rank only the k rows kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from kestrel.functions.dates import month_diff, parse_dmy, weekday_name
from kestrel.functions.text import after_last_comma_number, strip_quotes
from kestrel.operators.ranking import top_k
from kestrel.plans.star import build_star_schema
from kestrel.session import work_path
from kestrel.sources.tables import read_table, write_table

# A shipment is delayed when it leaves more than this many days after the order.
DELAY_DAYS = 5


def _valued(flat: DataFrame) -> DataFrame:
    return (flat.withColumn("_value", after_last_comma_number("sales"))
            .filter(F.col("_value").isNotNull()))


def _ranked(df: DataFrame, label: str, value: str, k: int) -> DataFrame:
    order: list[Column] = [F.col(value).desc_nulls_last(), F.col(label).asc_nulls_first()]
    return top_k(df, order, k).select(label, value, "rank")


def top_products_by_sales(flat: DataFrame, k: int = 10) -> DataFrame:
    """The k products (quotes removed from names) with the greatest sales."""
    totals = (_valued(flat).groupBy(strip_quotes("product_name").alias("product_name"))
              .agg(F.sum("_value").alias("total_sales")))
    return _ranked(totals, "product_name", "total_sales", k)


def category_share(flat: DataFrame) -> DataFrame:
    """Per category: sales and percent of all sales."""
    totals = _valued(flat).groupBy("category").agg(F.sum("_value").alias("total_sales"))
    all_sales = F.sum("total_sales").over(Window.partitionBy())
    return totals.withColumn("share_pct", F.try_divide(F.col("total_sales") * 100.0, all_sales))


def recency_class(months) -> Column:
    return (F.when(months <= 3, "Regular").when(months <= 6, "Occasional").otherwise("Inactive"))


def recency_classes(flat: DataFrame) -> DataFrame:
    """Customers per class of months from their last order to the last date."""
    dated = flat.withColumn("_od", parse_dmy("order_date")).filter(F.col("_od").isNotNull())
    last = dated.groupBy("customer_id").agg(F.max("_od").alias("_last"))
    as_of = dated.agg(F.max("_od")).scalar()
    months = month_diff(F.col("_last"), as_of)
    return (last.groupBy(recency_class(months).alias("recency_class"))
            .agg(F.count(F.lit(1)).alias("customers")))


def sales_growth(flat: DataFrame) -> DataFrame:
    """Per order year: sales, previous present year's sales, growth percent."""
    dated = _valued(flat).withColumn("_od", parse_dmy("order_date")).filter(F.col("_od").isNotNull())
    yearly = dated.groupBy(F.year("_od").cast("int").alias("order_year")).agg(
        F.sum("_value").alias("total_sales"))
    prev = F.lag("total_sales").over(Window.orderBy("order_year"))
    growth = F.when(F.col("previous_sales") != 0,
                    (F.col("total_sales") - F.col("previous_sales")) * 100.0 / F.col("previous_sales"))
    return yearly.withColumn("previous_sales", prev).withColumn("growth_pct", growth)


def top_states_by_sales(flat: DataFrame, k: int = 10) -> DataFrame:
    """The k states (trimmed) with the greatest sales."""
    totals = _valued(flat).groupBy(F.trim("state").alias("state")).agg(
        F.sum("_value").alias("total_sales"))
    return _ranked(totals, "state", "total_sales", k)


def _delayed(flat: DataFrame, days: int) -> DataFrame:
    dated = (flat.withColumn("_od", parse_dmy("order_date"))
             .withColumn("_sd", parse_dmy("ship_date"))
             .filter(F.col("_od").isNotNull() & F.col("_sd").isNotNull()))
    return dated.filter(F.datediff("_sd", "_od") > days)


def delays_by_dimension(flat: DataFrame, days: int = DELAY_DAYS) -> DataFrame:
    """Delayed shipments per ship mode, per weekday of order and per region.

    Each delayed row emits three (dimension, value) pairs and one aggregate
    counts them all, so the three breakdowns cost a single shuffle.
    """
    pairs = F.array(
        F.struct(F.lit("ship_mode").alias("dimension"), F.col("ship_mode").alias("value")),
        F.struct(F.lit("weekday").alias("dimension"), weekday_name("_od").alias("value")),
        F.struct(F.lit("region").alias("dimension"), F.col("region").alias("value")))
    exploded = _delayed(flat, days).select(F.explode(pairs).alias("_p"))
    return (exploded.groupBy(F.col("_p.dimension").alias("dimension"), F.col("_p.value").alias("value"))
            .agg(F.count(F.lit(1)).alias("delayed")))


def delays_by_postal_code(flat: DataFrame, days: int = DELAY_DAYS, k: int = 10) -> DataFrame:
    """The k postal codes (trimmed) with the most delayed shipments."""
    counts = (_delayed(flat, days).withColumn("postal_code", F.trim("postal_code"))
              .filter(F.col("postal_code").isNotNull())
              .groupBy("postal_code").agg(F.count(F.lit(1)).alias("delayed")))
    return _ranked(counts, "postal_code", "delayed", k)


def best_product_per_month(flat: DataFrame) -> DataFrame:
    """Per calendar month (years pooled): the product with the greatest sales."""
    dated = _valued(flat).withColumn("_od", parse_dmy("order_date")).filter(F.col("_od").isNotNull())
    totals = (dated.groupBy(F.month("_od").cast("int").alias("order_month"),
                            strip_quotes("product_name").alias("product_name"))
              .agg(F.sum("_value").alias("total_sales")))
    w = Window.partitionBy("order_month").orderBy(F.col("total_sales").desc_nulls_last(),
                                                  F.col("product_name").asc_nulls_first())
    return (totals.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
            .select("order_month", "product_name", "total_sales"))


# Groupings of the sales totals behind the measures, and the columns they use.
_TOTAL_SETS = {
    "product": ("product_name",),
    "category": ("category",),
    "state": ("state",),
    "year": ("order_year",),
    "month_product": ("order_month", "product_name"),
}
_TOTAL_COLUMNS = ["product_name", "category", "state", "order_year", "order_month"]


def _set_id(cols: tuple[str, ...]) -> int:
    """``grouping_id()`` of the grouping set ``cols``: one bit per total column,
    set when the column is rolled up, first column in the highest bit."""
    n = len(_TOTAL_COLUMNS)
    return sum(1 << (n - 1 - i) for i, c in enumerate(_TOTAL_COLUMNS) if c not in cols)


def measured_lines(flat: DataFrame) -> DataFrame:
    """The extract's lines with the columns that the measures use, cleaned as in
    the dimensions but with their nulls and the postal code as text, so that a
    line without a dimension key still counts."""
    return flat.select(
        "customer_id", parse_dmy("order_date").alias("order_date"), parse_dmy("ship_date").alias("ship_date"),
        strip_quotes("product_name").alias("product_name"), "category", F.trim("state").alias("state"),
        F.trim("postal_code").alias("postal_code"), "ship_mode", "region",
        after_last_comma_number("sales").alias("sales_value"))


def dashboard_measures(lines: DataFrame, out: str, k: int = 10, days: int = DELAY_DAYS) -> DataFrame:
    """All measures of the ``measured_lines``, one table each under ``out``.

    Returns an index with the measure name, its path and its number of rows.
    """
    valued = lines.filter(F.col("sales_value").isNotNull())
    measures: dict[str, DataFrame] = {}

    # One scan and one shuffle give the sales totals of every grouping the
    # measures need; the result is small (about products x 13 rows) and is
    # stored once, so the measures below read it instead of the lines.
    sums = write_table(
        valued.withColumn("order_year", F.year("order_date").cast("int"))
        .withColumn("order_month", F.month("order_date").cast("int"))
        .groupingSets([[*cols] for cols in _TOTAL_SETS.values()], *_TOTAL_COLUMNS)
        .agg(F.sum("sales_value").alias("total_sales"), F.grouping_id().alias("_set")),
        f"{out}/_sales_totals")

    def totals(name: str) -> DataFrame:
        cols = _TOTAL_SETS[name]
        picked = sums.filter(F.col("_set") == _set_id(cols))
        for c in cols:
            if c in ("order_year", "order_month"):
                picked = picked.filter(F.col(c).isNotNull())
        return picked.select(*cols, "total_sales")

    measures["top_products"] = _ranked(totals("product"), "product_name", "total_sales", k)

    by_cat = totals("category")
    measures["category_share"] = by_cat.withColumn(
        "share_pct", F.try_divide(F.col("total_sales") * 100.0,
                                  F.sum("total_sales").over(Window.partitionBy())))

    as_of = lines.agg(F.max("order_date")).scalar()
    last = lines.filter(F.col("order_date").isNotNull()).groupBy("customer_id").agg(
        F.max("order_date").alias("_last"))
    measures["recency_classes"] = (last.groupBy(recency_class(month_diff(F.col("_last"), as_of))
                                                .alias("recency_class"))
                                   .agg(F.count(F.lit(1)).alias("customers")))

    yearly = totals("year")
    prev = F.lag("total_sales").over(Window.orderBy("order_year"))
    measures["sales_growth"] = (yearly.withColumn("previous_sales", prev).withColumn(
        "growth_pct", F.when(F.col("previous_sales") != 0,
                             (F.col("total_sales") - F.col("previous_sales")) * 100.0
                             / F.col("previous_sales"))))

    by_state = totals("state")
    measures["top_states"] = _ranked(by_state, "state", "total_sales", k)

    delayed = lines.filter(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull()
                              & (F.datediff("ship_date", "order_date") > days))
    pairs = F.array(
        F.struct(F.lit("ship_mode").alias("dimension"), F.col("ship_mode").alias("value")),
        F.struct(F.lit("weekday").alias("dimension"), weekday_name("order_date").alias("value")),
        F.struct(F.lit("region").alias("dimension"), F.col("region").alias("value")))
    measures["delays_by_dimension"] = (
        delayed.select(F.explode(pairs).alias("_p"))
        .groupBy(F.col("_p.dimension").alias("dimension"), F.col("_p.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("delayed")))
    by_postal = (delayed.filter(F.col("postal_code").isNotNull())
                 .groupBy(F.col("postal_code").cast("string").alias("postal_code"))
                 .agg(F.count(F.lit(1)).alias("delayed")))
    measures["delays_by_postal_code"] = _ranked(by_postal, "postal_code", "delayed", k)

    monthly = totals("month_product")
    w = Window.partitionBy("order_month").orderBy(F.col("total_sales").desc_nulls_last(),
                                                  F.col("product_name").asc_nulls_first())
    measures["best_product_per_month"] = (monthly.withColumn("_rn", F.row_number().over(w))
                                          .filter("_rn = 1").drop("_rn"))

    index = []
    for name, df in measures.items():
        path = f"{out}/{name}"
        stored = write_table(df, path)
        index.append((name, path, stored.count()))
    return lines.sparkSession.createDataFrame(index, "measure string, path string, rows bigint")


# ---------------------------------------------------------------- entry points

def _flat(spark, root):
    return read_table(spark, root, "store_flat")


def run_top_products_by_sales(spark: SparkSession, root: str) -> DataFrame:
    return top_products_by_sales(_flat(spark, root))


def run_store_category_share(spark: SparkSession, root: str) -> DataFrame:
    return category_share(_flat(spark, root))


def run_recency_classes(spark: SparkSession, root: str) -> DataFrame:
    return recency_classes(_flat(spark, root))


def run_sales_growth(spark: SparkSession, root: str) -> DataFrame:
    return sales_growth(_flat(spark, root))


def run_top_states_by_sales(spark: SparkSession, root: str) -> DataFrame:
    return top_states_by_sales(_flat(spark, root))


def run_delays_by_dimension(spark: SparkSession, root: str) -> DataFrame:
    return delays_by_dimension(_flat(spark, root))


def run_delays_by_postal_code(spark: SparkSession, root: str) -> DataFrame:
    return delays_by_postal_code(_flat(spark, root))


def run_best_product_per_month(spark: SparkSession, root: str) -> DataFrame:
    return best_product_per_month(_flat(spark, root))


def run_store_dashboard_measures(spark: SparkSession, root: str) -> DataFrame:
    out = work_path(spark, "dashboard")
    flat = _flat(spark, root)
    build_star_schema(flat, f"{out}/star")
    # The texts are parsed once; all measures read the stored values.
    return dashboard_measures(write_table(measured_lines(flat), f"{out}/lines"), f"{out}/measures")


# ------------------------------------------------ reference SQL of each measure

_VALUE = "TRY_CAST(trim(regexp_extract(sales, '[^,]*$')) AS DOUBLE)"
_DMY = ("CASE WHEN regexp_full_match({c}, '\\d{{2}}-\\d{{2}}-\\d{{4}}') "
        "THEN CAST(try_strptime({c}, '%d-%m-%Y') AS DATE) END")
_OD, _SD = _DMY.format(c="order_date"), _DMY.format(c="ship_date")

TOP_PRODUCTS_BY_SALES_SQL = f"""
SELECT product_name, total_sales,
       CAST(row_number() OVER (ORDER BY total_sales DESC, product_name NULLS FIRST) AS INT) AS rank
FROM (SELECT replace(product_name, '"', '') AS product_name, sum({_VALUE}) AS total_sales
      FROM store_flat WHERE {_VALUE} IS NOT NULL GROUP BY 1)
QUALIFY rank <= 10"""

STORE_CATEGORY_SHARE_SQL = f"""
SELECT category, total_sales, 100.0 * total_sales / sum(total_sales) OVER () AS share_pct
FROM (SELECT category, sum({_VALUE}) AS total_sales FROM store_flat
      WHERE {_VALUE} IS NOT NULL GROUP BY 1)"""

RECENCY_CLASSES_SQL = f"""
WITH d AS (SELECT customer_id, {_OD} AS od FROM store_flat WHERE {_OD} IS NOT NULL),
l AS (SELECT customer_id, max(od) AS last FROM d GROUP BY 1),
m AS (SELECT (year((SELECT max(od) FROM d)) - year(last)) * 12
             + month((SELECT max(od) FROM d)) - month(last) AS months FROM l)
SELECT CASE WHEN months <= 3 THEN 'Regular' WHEN months <= 6 THEN 'Occasional'
            ELSE 'Inactive' END AS recency_class, count(*) AS customers
FROM m GROUP BY 1"""

SALES_GROWTH_SQL = f"""
WITH y AS (SELECT CAST(year({_OD}) AS INT) AS order_year, sum({_VALUE}) AS total_sales
           FROM store_flat WHERE {_VALUE} IS NOT NULL AND {_OD} IS NOT NULL GROUP BY 1)
SELECT order_year, total_sales, lag(total_sales) OVER (ORDER BY order_year) AS previous_sales,
       CASE WHEN lag(total_sales) OVER (ORDER BY order_year) <> 0 THEN
         (total_sales - lag(total_sales) OVER (ORDER BY order_year)) * 100.0
         / lag(total_sales) OVER (ORDER BY order_year) END AS growth_pct
FROM y"""

TOP_STATES_BY_SALES_SQL = f"""
SELECT state, total_sales,
       CAST(row_number() OVER (ORDER BY total_sales DESC, state NULLS FIRST) AS INT) AS rank
FROM (SELECT trim(state) AS state, sum({_VALUE}) AS total_sales
      FROM store_flat WHERE {_VALUE} IS NOT NULL GROUP BY 1)
QUALIFY rank <= 10"""

_DELAYED = f"""
  SELECT *, {_OD} AS od FROM store_flat
  WHERE {_OD} IS NOT NULL AND {_SD} IS NOT NULL AND date_diff('day', {_OD}, {_SD}) > 5"""

DELAYS_BY_DIMENSION_SQL = f"""
WITH d AS ({_DELAYED})
SELECT 'ship_mode' AS dimension, ship_mode AS value, count(*) AS delayed FROM d GROUP BY 2
UNION ALL
SELECT 'weekday', dayname(od), count(*) FROM d GROUP BY 2
UNION ALL
SELECT 'region', region, count(*) FROM d GROUP BY 2"""

DELAYS_BY_POSTAL_CODE_SQL = f"""
SELECT postal_code, delayed,
       CAST(row_number() OVER (ORDER BY delayed DESC, postal_code) AS INT) AS rank
FROM (SELECT trim(postal_code) AS postal_code, count(*) AS delayed FROM ({_DELAYED})
      WHERE postal_code IS NOT NULL GROUP BY 1)
QUALIFY rank <= 10"""

BEST_PRODUCT_PER_MONTH_SQL = f"""
SELECT order_month, product_name, total_sales FROM (
  SELECT CAST(month({_OD}) AS INT) AS order_month, replace(product_name, '"', '') AS product_name,
         sum({_VALUE}) AS total_sales
  FROM store_flat WHERE {_VALUE} IS NOT NULL AND {_OD} IS NOT NULL GROUP BY 1, 2)
QUALIFY row_number() OVER (PARTITION BY order_month
                           ORDER BY total_sales DESC, product_name NULLS FIRST) = 1"""
