"""Mixing of sources to tempered weights.

A source's weight is its share of the tokens to the power of an exponent.  At 1
the corpus stays as it is, at 0 all sources weigh the same.  The exponent is
found by repeated section for a limit on repetition or a wanted entropy.  The
weights become whole documents by dividing every source into blocks: all blocks
are taken as often as the weight fully asks for, and a last, partial round takes
blocks in random order until the source's budget of tokens is reached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.session import work_path
from kestrel.sources.tables import read_table, write_table

MAX_REPEATS = 1.5
BLOCKS = 1000
BYTES_PER_TOKEN = 4
_POINTS, _ROUNDS = 33, 4


def find_exponent(sources: DataFrame, max_repeats: float | None = MAX_REPEATS,
                  entropy_share: float | None = None) -> float:
    """Exponent between 0 and 1 for ``sources`` (one row each, with ``tokens``).

    With ``max_repeats`` it is the smallest one at which no source is repeated
    more often than that, while the largest source is taken once.  With
    ``entropy_share`` it is the largest one at which the weights' entropy
    reaches that share of the greatest possible one.  Without any source it is 1.
    """
    if (max_repeats is None) == (entropy_share is None):
        raise ValueError("give either max_repeats or entropy_share")
    total = sources.agg(F.sum("tokens").alias("all"), F.count("*").alias("n")).first()
    if not total["n"]:
        return 1.0
    share = F.col("tokens") / F.lit(float(total["all"]))
    low, high = 0.0, 1.0
    for _ in range(_ROUNDS):
        points = [low + (high - low) * i / (_POINTS - 1) for i in range(_POINTS)]
        weight = F.pow("share", "exponent")
        at = sources.select(share.alias("share"), F.explode(F.lit(points)).alias("exponent")).groupBy("exponent").agg(
            F.sum(weight).alias("sum"), F.sum(weight * F.log("share")).alias("logs"),
            F.pow(F.max("share") / F.min("share"), 1 - F.col("exponent")).alias("repeats"))
        entropy = F.log("sum") - F.col("exponent") * F.col("logs") / F.col("sum")
        # Both quantities fall as the exponent grows.
        above = F.col("repeats") > max_repeats if max_repeats is not None else (
            entropy >= entropy_share * F.log(F.lit(float(total["n"]))))
        edge = at.agg(F.max(F.when(above, F.col("exponent"))).alias("last"),
                      F.min(F.when(~above, F.col("exponent"))).alias("next")).first()
        low, high = edge["last"] if edge["last"] is not None else low, edge["next"] if edge["next"] is not None else high
        if edge["last"] is None or edge["next"] is None:
            return low if edge["last"] is None else high
    return high if max_repeats is not None else low


def mix_sources(docs: DataFrame, max_repeats: float | None = MAX_REPEATS, entropy_share: float | None = None,
                blocks: int = BLOCKS) -> DataFrame:
    """``docs`` with a row for every time a document is to be used.

    Adds ``mix_epoch`` (from 1) and ``mix_block``, the place of the document's
    block in that epoch's order.  No document is dropped: the source with the
    lowest weight for its size is taken once, the others up to ``max_repeats``
    times, to within half a block of their budget.  Tokens are counted as four
    bytes of text each, at least one a document.  Null sources are one source.
    Columns that are already called ``mix_epoch`` or ``mix_block`` are replaced.
    """
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c not in ("mix_epoch", "mix_block")]
    tokens = F.greatest(F.ceil(F.octet_length(F.coalesce("text", F.lit(""))) / BYTES_PER_TOKEN), F.lit(1)).cast("long")
    source = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int")
    sizes = write_table(docs.groupBy(source.alias("mix_source"), block.alias("block")).agg(
        F.sum(tokens).alias("tokens")), work_path(spark, "blocks"))
    sources = sizes.groupBy("mix_source").agg(F.sum("tokens").alias("tokens"))
    exponent = find_exponent(sources, max_repeats, entropy_share)
    largest = sources.agg(F.max("tokens")).scalar()
    budgets = write_table(sources.select("mix_source", F.col("tokens").alias("size"), F.pow(
        largest / F.col("tokens"), F.lit(1 - exponent)).alias("repeats")), work_path(spark, "budgets"))
    # A block's rank in an epoch comes from a hash, so every epoch has its own order.
    last = F.ceil("repeats")
    order = F.xxhash64("block", last)
    so_far = F.sum("tokens").over(Window.partitionBy("mix_source").orderBy(order, "block"))
    left = (F.col("repeats") - last + 1) * F.col("size")
    copies = (last - F.when(so_far - F.col("tokens") / 2 <= left, 0).otherwise(1)).cast("int")
    plan = write_table(
        sizes.join(budgets, "mix_source").select("mix_source", "block", copies.alias("copies"))
        .groupBy("mix_source").agg(F.map_from_entries(F.collect_list(F.struct("block", "copies"))).alias("copies")),
        work_path(spark, "plan"))
    every = F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda b: F.coalesce(F.col("copies")[b], F.lit(0)))
    plan = write_table(plan.select(F.col("mix_source").alias("planned_source"), every.alias("planned_copies")),
                       work_path(spark, "plan"))
    plan = plan.withColumnsRenamed({"planned_source": "_planned_source", "planned_copies": "_copies"})
    planned = docs.withColumns({"_source": source, "_block": block}).join(plan, F.col("_source") == F.col("_planned_source"))
    used = F.sequence(F.lit(1), F.get("_copies", F.col("_block")))
    return planned.withColumn("mix_epoch", F.explode(used)).select(
        *columns, "mix_epoch", F.xxhash64("_block", F.col("mix_epoch").cast("long")).alias("mix_block"))


def run_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every use of every document in the mixed corpus, with its place in the order."""
    return mix_sources(read_table(spark, root, "documents")).select("doc_id", "source", "mix_epoch", "mix_block")
