"""Benchmark items leaked into documents.

A bitmap of the benchmark's five-word shingles finds the places of a document
where one of them stands.  A text that holds enough of an item holds at least
one of the item's rarest shingles, so a join on those finds every candidate, and
the shingles of all item-sized windows decide.  Everything is DataFrame work;
only the places found, never whole documents, are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.columns import bind, present
from kestrel.session import work_path
from kestrel.sources.tables import read_table, write_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
_UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
# The bitmap has a cell for each benchmark shingle, up to 2 to this power.  More
# shingles than that mark more places for nothing, but hide none.
_MAX_CELL_BITS = 20


def _word_hashes(text: Column) -> Column:
    """Hashes of the words; in scripts without spaces each character is a word."""
    spaced = F.when(F.rlike(text, F.lit(_UNSPACED)), F.regexp_replace(text, _UNSPACED, " $0 ")).otherwise(text)
    words = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(spaced, F.lit(""))), r"[^\p{L}\p{N}]+", " ")), " ")
    return F.transform(words, lambda w: F.xxhash64(w))


def _shingle_at(words: Column, i: Column) -> Column:
    return F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE_WORDS)])


def _shingles(words: Column) -> Column:
    return present(words, lambda _, i: F.when(i <= F.size(words) - SHINGLE_WORDS, _shingle_at(words, i)))


def _cell(shingle: Column, cell_bits: int) -> Column:
    return F.shiftrightunsigned(shingle, 64 - cell_bits).cast("int")


def _bit_places(shingle: Column) -> list[Column]:
    return [F.shiftrightunsigned(shingle, shift).bitwiseAND(F.lit(63)).cast("int") for shift in (0, 6)]


def _bitmap(shingles: DataFrame, cell_bits: int) -> Column:
    """A constant array of longs, in which each shingle sets two bits of one long."""
    one = F.lit(1).cast("long")
    mask = [F.call_function("shiftleft", one, p) for p in _bit_places(F.col("shingle"))]
    cells = [0] * (1 << cell_bits)
    for row in shingles.groupBy(_cell(F.col("shingle"), cell_bits).alias("cell")).agg(
            F.bit_or(mask[0].bitwiseOR(mask[1])).alias("bits")).collect():
        cells[row["cell"]] = row["bits"]
    return F.split(F.lit(" ".join(map(str, cells))), " ").cast("array<long>")


def _numbered(shingles: Column) -> Column:
    """Hashes of the shingles with the number of their occurrence, so that equal
    shingles differ and the common part of two lists counts repetitions."""
    return bind(F.sort_array(shingles), lambda ordered: F.transform(
        ordered, lambda s, i: F.xxhash64(s, i - F.array_position(ordered, s))))


def benchmark_index(benchmark: DataFrame) -> DataFrame:
    """``item``, ``item_id``, ``n_words``, ``shingles`` and ``numbered`` of the
    items.  Items of under five words say too little to be recognised and are
    left out, as are null texts."""
    return (benchmark.select("item_id", _word_hashes(F.col("text")).alias("words"))
            .withColumn("n_words", F.size("words")).where(F.col("n_words") >= SHINGLE_WORDS)
            .withColumn("shingles", _shingles(F.col("words"))).drop("words")
            .withColumn("numbered", _numbered(F.col("shingles")))
            .withColumn("item", F.xxhash64("item_id", "shingles")).dropDuplicates(["item"]))


def _rarest_shingles(items: DataFrame, min_similarity: float) -> DataFrame:
    """``shingle`` and ``item``: one shingle more of each item than a text may lack."""
    each = items.select("item", F.explode("shingles").alias("shingle"))
    common = each.groupBy("shingle").agg(F.count("*").alias("uses"))
    may_lack = F.floor((1 - min_similarity) * F.size("ordered") + 1e-6).cast("int")
    return (each.join(common, "shingle").groupBy("item")
            .agg(F.sort_array(F.collect_list(F.struct("uses", "shingle"))).alias("ordered"))
            .select("item", F.explode(F.array_distinct(F.slice("ordered.shingle", F.lit(1), may_lack + 1)))
                    .alias("shingle")))


def _marked_places(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Places of benchmark shingles in the documents, as arrays of ``at`` and ``shingle``.

    A document is cut into stretches as long as the longest item.  Each stretch
    with places gives a row, which reaches to the end of the next stretch, so
    that every window that begins in it is whole.
    """
    longest, total = (n or 1 for n in items.agg(F.max(F.size("shingles")), F.sum(F.size("shingles"))).first())
    cell_bits = min(total.bit_length(), _MAX_CELL_BITS)
    bitmap = _bitmap(items.select(F.explode("shingles").alias("shingle")), cell_bits)

    def known(bits: Column, shingle: Column) -> Column:
        return bind(F.get(bits, _cell(shingle, cell_bits)), lambda cell: (
            (F.getbit(cell, _bit_places(shingle)[0]) == 1) & (F.getbit(cell, _bit_places(shingle)[1]) == 1)))

    def places(words: Column) -> Column:
        return bind(bitmap, lambda bits: present(words, lambda _, i: F.when(
            i <= F.size(words) - SHINGLE_WORDS, bind(_shingle_at(words, i), lambda s: F.when(
                known(bits, s), F.struct(i.alias("at"), s.alias("shingle")))))))

    stretch = lambda place: (place["at"] / longest).cast("int")
    stretches = lambda found: present(found, lambda place, i: F.when(
        (i == 0) | (stretch(F.get(found, i - 1)) != stretch(place)), F.slice(found, i + 1, 2 * longest)))
    return (docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                        F.explode(bind(bind(_word_hashes(F.col("text")), places), stretches)).alias("places"))
            .withColumn("stretch", F.monotonically_increasing_id()))


def _best_window(min_similarity: float) -> Column:
    """``similarity`` and ``before`` (minus the first word) of the best window of
    the item's length among ``places``.

    A window that begins with none of the item's shingles holds no more than the
    next one that does, so only those are tried, if they hold enough places.
    """
    n = F.size("shingles")
    enough = F.ceil(min_similarity * n - 1e-6).cast("int")
    own = F.filter("places", lambda place: F.array_contains("shingles", place["shingle"]))
    share = lambda window: F.size(F.array_intersect(_numbered(window["shingle"]), "numbered")) / n
    return bind(own, lambda found: F.array_max(present(found, lambda place, i: F.when(
        F.get(found, i + enough - 1)["at"] - place["at"] < n,
        F.struct(share(F.filter(F.slice(found, i + 1, n), lambda other: other["at"] - place["at"] < n))
                 .alias("similarity"), (-place["at"]).alias("before"))))))


def leaked_items(docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """The benchmark items found in each document.

    Returns ``doc_id``, ``text_hash``, ``item_id``, ``similarity`` (share of the
    item's shingles, weighted by how often they occur, that a window of the
    item's length holds), ``start_word`` (where the first of them stands) and
    ``n_words`` for the best window of each document and item.  Case,
    punctuation and line breaks do not matter.  Null and short texts hold no
    item; repeated rows of a document give one result.
    """
    spark = docs.sparkSession
    items = write_table(benchmark_index(benchmark), work_path(spark, "benchmark"))
    rarest = write_table(_rarest_shingles(items, min_similarity), work_path(spark, "rarest"))
    marked = write_table(_marked_places(docs, items), work_path(spark, "places"))
    candidates = (marked.select("stretch", F.explode("places.shingle").alias("shingle"))
                  .join(rarest, "shingle").select("stretch", "item").distinct())
    found = (candidates.join(marked, "stretch").join(items, "item")
             .withColumn("w", _best_window(min_similarity)).where(F.col("w.similarity") >= min_similarity))
    best = F.max(F.struct("w.similarity", "w.before", "n_words")).alias("w")
    return found.groupBy("doc_id", "text_hash", "item_id").agg(best).select(
        "doc_id", "text_hash", "item_id", "w.similarity", (-F.col("w.before")).alias("start_word"), "w.n_words")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaks = write_table(leaked_items(docs, benchmark).select(
        F.col("doc_id").alias("leaked_id"), "text_hash").distinct(), work_path(docs.sparkSession, "leaks"))
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["leaked_id"])
                     & (F.xxhash64(docs["text"]) == leaks["text_hash"]), "left_anti")


def run_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the place."""
    return leaked_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark")).drop("text_hash")
