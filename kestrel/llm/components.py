"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import work_path
from kestrel.sources.tables import write_table


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
        F.struct(F.col("b").alias("node"), F.col("a").alias("other")))).alias("l")).select("l.*")


def _towards_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Hang the neighbours of every node (only the larger, or only the smaller
    ones with the node itself) on the least node of its neighbourhood."""
    ways = _both_ways(links) if larger_only else links.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    least = ways.groupBy("node").agg(F.min("other").alias("low")).select(
        "node", F.least("node", "low").alias("low"))
    hung = ways.join(least, "node")
    if larger_only:
        moved = hung.where(F.col("other") > F.col("node")).select(F.col("other").alias("a"), F.col("low").alias("b"))
    else:
        moved = (hung.select(F.col("other").alias("a"), F.col("low").alias("b"))
                 .union(least.select(F.col("node").alias("a"), F.col("low").alias("b"))))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)``, the root being
    the least node that can be reached.

    Alternates two steps that hang the larger and then the smaller neighbours
    of each node on its least neighbour, until the links are stars around the
    roots.  The number of rounds grows with the logarithm of the longest chain,
    each round's links are written to the shared checkpoint folder, and no step
    needs all neighbours of a node in one task.
    """
    spark = links.sparkSession
    folder = work_path(spark, "components")

    def stored(frame: DataFrame, step: int) -> tuple[DataFrame, tuple]:
        table = write_table(frame, f"{folder}/{step}")
        sums = table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return table, tuple(sums)

    current, seen = stored(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), 0)
    step = 0
    while seen[0]:
        step += 1
        current, now = stored(_towards_least(_towards_least(current, True), False), step)
        if now == seen:
            break
        seen = now
    nodes = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return nodes.union(roots)
