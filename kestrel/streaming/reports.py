"""Customer and product reports kept up to date while order lines arrive.

Each report rests on one row of totals per customer or product.  The totals of a
file are merged into those before it; the lines themselves are never read again.
What is counted once (orders, products, customers) is remembered as pairs with the
customer or product, and only pairs that were not there before add to a count.
Totals, pairs and reports are written for each micro-batch, so one that runs again
after a stop replaces its own rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from kestrel.plans import sales
from kestrel.streaming.jobs import file_stream, run_stream
from kestrel.streaming.microbatch import read_all, read_before, write_microbatch

_TOTALS = ("_dim_key long, total_sales decimal(28,2), quantity long, _first date, last_order date, "
           "prices decimal(38,10), priced long, orders long, others long")
_PAIRS = "_dim_key long, member string, is_order boolean"


@dataclass(frozen=True)
class _Report:
    name: str
    key: str
    other: str
    attributes: DataFrame


def _line_totals(lines: DataFrame) -> DataFrame:
    price = sales.unit_price()
    return lines.groupBy("_dim_key").agg(
        F.sum("sales_amount").alias("total_sales"), F.sum("quantity").alias("quantity"),
        F.min("order_date").alias("_first"), F.max("order_date").alias("last_order"),
        F.sum(price).alias("prices"), F.count(price).alias("priced"))


def _merged(totals: DataFrame) -> DataFrame:
    """One row per key; every total can be merged from parts."""
    least, greatest = ("_first",), ("last_order",)
    names = [c for c in totals.columns if c != "_dim_key"]
    return totals.groupBy("_dim_key").agg(*[
        (F.min if c in least else F.max if c in greatest else F.sum)(c).alias(c) for c in names])


def _typed(rows: DataFrame, schema: StructType) -> DataFrame:
    """``rows`` with the columns of ``schema``, null where there is none."""
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in schema.fields])


def _update(report: _Report, lines: DataFrame, out: str, mb_id: int) -> DataFrame:
    """Merge the lines of one micro-batch; returns all totals with the attributes."""
    spark = lines.sparkSession
    totals_schema, pairs_schema = (spark.createDataFrame([], s).schema for s in (_TOTALS, _PAIRS))
    # Lines of unknown customers or products form one group without a key.
    known = report.attributes.select("_dim_key")
    own = lines.join(known, lines[report.key] == known["_dim_key"], "left")
    members = F.explode(F.array(F.struct(F.col("order_number").cast("string").alias("member"), F.lit(True).alias("is_order")),
                                F.struct(F.col(report.other).cast("string").alias("member"), F.lit(False).alias("is_order"))))
    pairs = own.select("_dim_key", members.alias("m")).select("_dim_key", "m.*").where("member is not null").distinct()
    seen = read_before(spark, f"{out}/{report.name}_pairs", pairs_schema, mb_id).select(
        F.col("_dim_key").alias("_key"), F.col("member").alias("_member"), F.col("is_order").alias("_is_order"))
    new = write_microbatch(pairs.join(seen, F.col("_dim_key").eqNullSafe(F.col("_key")) & (F.col("member") == F.col("_member"))
                                      & (F.col("is_order") == F.col("_is_order")), "left_anti"),
                           f"{out}/{report.name}_pairs", mb_id)
    counts = new.groupBy("_dim_key").agg(F.count_if("is_order").alias("orders"), F.count_if(~F.col("is_order")).alias("others"))
    before = read_all(spark, f"{out}/{report.name}_totals", totals_schema).where(F.col("mb") == mb_id - 1)
    parts = [_typed(part, totals_schema) for part in (before, _line_totals(own), counts)]
    totals = write_microbatch(_typed(_merged(parts[0].union(parts[1]).union(parts[2])), totals_schema),
                              f"{out}/{report.name}_totals", mb_id)
    attributes = report.attributes.withColumnRenamed("_dim_key", "_key")
    return (totals.join(attributes, F.col("_dim_key") == F.col("_key"), "left").drop("_key")
            .withColumns({"total_order": F.coalesce("orders", F.lit(0)), "others": F.coalesce("others", F.lit(0))}))


def stream_sales_reports(spark: SparkSession, landing: str, schema: StructType, customers: DataFrame,
                         products: DataFrame, out: str, checkpoint: str,
                         as_of: dt.date = sales.REPORT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Take in the order lines of all new files and return the customer report and
    the product report over everything that has arrived, as after each file."""
    by_customer = _Report("customer", "customer_key", "product_key", sales.customer_attributes(customers, as_of))
    by_product = _Report("product", "product_key", "customer_key", sales.product_attributes(products))

    def customer_columns(totals: DataFrame) -> DataFrame:
        return sales.customer_report_columns(totals.withColumns(
            {"total_quantity": F.col("quantity"), "total_products": F.col("others")}), as_of)

    def product_columns(totals: DataFrame) -> DataFrame:
        return sales.product_report_columns(totals.withColumns(
            {"quan_sold": F.col("quantity"), "cus": F.col("others"), "_avg_price": F.try_divide("prices", "priced")}), as_of)

    def handle(batch: DataFrame, mb_id: int) -> None:
        lines = batch.where("order_date is not null")
        for report, columns in ((by_customer, customer_columns), (by_product, product_columns)):
            write_microbatch(columns(_update(report, lines, out, mb_id)), f"{out}/{report.name}_report", mb_id)

    run_stream(file_stream(spark, landing, schema), handle, checkpoint)

    def latest(report: _Report, empty: DataFrame) -> DataFrame:
        written = read_all(spark, f"{out}/{report.name}_report", empty.schema)
        last = written.agg(F.max("mb")).first()[0]
        return written.where(F.col("mb") == F.lit(last)).drop("mb")

    nothing = spark.createDataFrame([], schema)
    return (latest(by_customer, sales.customer_report(nothing, customers, as_of)),
            latest(by_product, sales.product_report(nothing, products, as_of)))
