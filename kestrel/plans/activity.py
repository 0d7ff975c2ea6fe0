"""Customers and typical sales of any period, from small summaries of each day.

A day's order lines are summed up once, in two sketches: one of its customers and
one of its sales amounts.  Summaries of 2, 4, 8, ... days are merged from shorter
ones.  A period is put together from at most two summaries of each length, so the
order lines are not read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from kestrel.session import work_path
from kestrel.sources.tables import read_table, write_table

PERIOD_DAYS = (7, 30, 365)
# Standard error of 0.8 % for customers; ranks of amounts to within about 1 %.
CUSTOMER_LOG_SIZE, SALES_SIZE = 14, 400
_LEVELS = 9


def daily_summaries(sales: DataFrame) -> DataFrame:
    """One row per order date: ``day`` (days since 1970), number of ``lines`` and the
    sketches ``customers`` and ``amounts``."""
    return (sales.filter("order_date is not null").groupBy(F.unix_date("order_date").cast("long").alias("day"))
            .agg(F.count(F.lit(1)).alias("lines"), F.hll_sketch_agg("customer_key", CUSTOMER_LOG_SIZE).alias("customers"),
                 F.kll_sketch_agg_double(F.col("sales_amount").cast("double"), SALES_SIZE).alias("amounts")))


def _merge(rows) -> DataFrame:
    return rows.agg(F.sum("lines").alias("lines"), F.hll_union_agg("customers").alias("customers"),
                    F.kll_merge_agg_double("amounts").alias("amounts"))


def merge_summaries(days: DataFrame, folder: str) -> DataFrame:
    """Summaries of 1, 2, 4, ... days: ``level``, ``block`` (day / 2^level), and the sums."""
    level = write_table(days.withColumnRenamed("day", "block"), f"{folder}/level=0")
    for number in range(1, _LEVELS):
        half = F.floor(F.col("block") / 2).alias("block")
        level = write_table(_merge(level.groupBy(half)), f"{folder}/level={number}")
    return days.sparkSession.read.parquet(folder)


def _blocks(first: Column, last: Column) -> Column:
    """The fewest summaries that cover the days from ``first`` to ``last``."""
    parts = []
    for level in range(_LEVELS):
        start, end = F.ceil(first / 2 ** level), F.floor((last + 1) / 2 ** level)
        block = lambda value, level=level: F.struct(F.lit(level).alias("level"), value.cast("long").alias("block"))
        if level == _LEVELS - 1:
            inside = F.when(start < end, F.sequence(start, end - 1))
            parts.append(F.transform(inside, lambda b: F.struct(F.lit(_LEVELS - 1).alias("level"), b.cast("long").alias("block"))))
        else:
            parts += [F.when((start < end) & (F.pmod(start, F.lit(2)) == 1), F.array(block(start))),
                      F.when((start < end) & (F.pmod(end, F.lit(2)) == 1), F.array(block(end - 1)))]
    return F.flatten(F.filter(F.array(*parts), lambda part: part.isNotNull()))


def rolling_activity(days: DataFrame, summaries: DataFrame, periods: tuple[int, ...] = PERIOD_DAYS) -> DataFrame:
    """For every day and the ``days`` up to it: ``lines``, estimated number of
    ``customers`` and estimated ``median_sale``."""
    asked = (days.select("day", F.explode(F.array(*map(F.lit, periods))).alias("days"))
             .select("day", "days", F.explode(_blocks(F.col("day") - F.col("days") + 1, F.col("day"))).alias("part"))
             .select("day", "days", "part.*"))
    found = _merge(asked.join(summaries, ["level", "block"]).groupBy("day", "days"))
    return found.select(F.date_from_unix_date(F.col("day").cast("int")).alias("order_date"), "days", "lines",
                        F.hll_sketch_estimate("customers").cast("double").alias("customers"),
                        F.kll_sketch_get_quantile_double("amounts", F.lit(0.5)).alias("median_sale"))


def run_rolling_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Activity in the last week, month and year before every order date."""
    days = write_table(daily_summaries(read_table(spark, root, "order_fact")), work_path(spark, "daily"))
    return rolling_activity(days, merge_summaries(days, work_path(spark, "summaries")))
