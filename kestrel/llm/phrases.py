"""Phrases whose words stand together more often than chance would have it.

Texts are parsed into chunks that end where a word's own hash says so.  The cuts
follow from the words alone, so repeated passages give the same chunks, and a
dictionary of the distinct chunks with their frequencies stands for the corpus.
A chunk also holds the first words of the next one, but owns only the phrases
that start before them: every phrase is counted in one chunk.

Phrases are counted length by length.  A longer phrase is only counted if both
phrases that it is made of, one word shorter, were frequent enough.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.batches import text_slices
from kestrel.llm.bits import HashFilter, hash_filter, hashes_in_row, sequence_hashes
from kestrel.session import work_path
from kestrel.sources.tables import read_table, write_table

MAX_WORDS = 3
MIN_COUNT = 10
CONTAINED_PERCENT = 50
TOP = 2_000
UNKNOWN = "und"
# One of so many distinct words ends a chunk.
CHUNK_WORDS = 16
_BREAKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", b"\n" * 10)
_RUN_CHARS = 4_000_000


def parse_chunks(text: str, overlap: int) -> Iterator[tuple[int, bytes]]:
    """The chunks of a text, each with the number of words that it owns."""
    for piece in text.encode("utf-8", "replace").lower().translate(_BREAKS).split(b"\n"):
        words = piece.split()
        start = 0
        # Pieces that are short anyway stay whole.
        for end, word in enumerate(words[:-1] if len(words) > CHUNK_WORDS else [], 1):
            if zlib.crc32(word) % CHUNK_WORDS == 0:
                yield end - start, b" ".join(words[start:end + overlap])
                start = end
        if words:
            yield len(words) - start, b" ".join(words[start:])


def chunk_dictionary(docs: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """Distinct chunks by language: ``lang``, ``owned`` words, ``chunk`` and ``times``."""
    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = 0
            for run in text_slices(batch["text"], _RUN_CHARS):
                langs = batch["lang"].iloc[at:at + len(run)]
                at += len(run)
                times = Counter((lang, *chunk) for lang, text in zip(langs, run)
                                for chunk in parse_chunks(text, max_words - 1))
                if not times:
                    continue
                found = pd.DataFrame(times.keys(), columns=["lang", "owned", "chunk"])
                yield found.assign(chunk=[c.decode() for c in found["chunk"]], times=list(times.values()))

    return (docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text").where("text is not null")
            .mapInPandas(parsed, "lang string, owned int, chunk string, times long")
            .groupBy("lang", "owned", "chunk").agg(F.sum("times").alias("times")))


def _word_hashes(lang: str, words: list[str]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(f"{lang} {w}") for w in words], np.uint64)


def count_in_chunks(lang: str, rows: pd.DataFrame, n: int, frequent: HashFilter | None) -> pd.DataFrame:
    """How often phrases of ``n`` words start in the owned part of some chunks."""
    words = " ".join(rows["chunk"]).split(" ")
    sizes = np.array([c.count(" ") + 1 for c in rows["chunk"]], np.int64)
    chunk = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(words)) - (np.cumsum(sizes) - sizes)[chunk]
    starts = (place < rows["owned"].to_numpy()[chunk]) & (place + n <= sizes[chunk])
    codes, distinct = pd.factorize(np.array(words, dtype=object))
    if frequent and len(words) >= n:
        parts = frequent.has(hashes_in_row(_word_hashes(lang, distinct)[codes], n - 1))
        starts[:len(parts) - 1] &= parts[:-1] & parts[1:]
    at = np.flatnonzero(starts)
    keys = codes[at]
    for i in range(1, n):
        keys = (pd.factorize(keys)[0] if i > 1 else keys) * len(distinct) + codes[at + i]
    # Equal phrases get the number of their first place.
    numbers, found = pd.factorize(keys)
    times = np.bincount(numbers, rows["times"].to_numpy()[chunk[at]], len(found)).astype(np.int64)
    first = np.empty(len(found), np.int64)
    first[numbers[::-1]] = at[::-1]
    at = first
    return pd.DataFrame({"lang": lang, "phrase": [" ".join(words[i:i + n]) for i in at.tolist()], "times": times})


def _filter_of(phrases: DataFrame, n: int) -> HashFilter:
    """Filter of the given phrases of ``n`` words."""
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                words = _word_hashes(lang, " ".join(rows["phrase"]).split(" ")).reshape(-1, n)
                yield pd.DataFrame({"hash": sequence_hashes(list(words.T)).view(np.int64)})

    return hash_filter(phrases.select("lang", "phrase").mapInPandas(hashed, "hash long"), "hash")


def frequent_phrases(chunks: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang``, ``phrase``, its number of ``words`` and its count ``a``, for all
    phrases of up to ``max_words`` words that occur ``min_count`` times or more."""
    spark = chunks.sparkSession
    levels, frequent = [], None
    for n in range(1, max_words + 1):
        def counted(batches: Iterator[pd.DataFrame], n: int = n, held=frequent) -> Iterator[pd.DataFrame]:
            def runs() -> Iterator[pd.DataFrame]:
                kept, size = [], 0
                for batch in batches:
                    kept.append(batch)
                    size += int(batch["chunk"].str.len().sum())
                    if size > 2 * _RUN_CHARS:
                        yield pd.concat(kept)
                        kept, size = [], 0
                if kept:
                    yield pd.concat(kept)

            for run in runs():
                for lang, rows in run.groupby("lang"):
                    found = count_in_chunks(lang, rows, n, held and held.value)
                    if len(found):
                        yield found

        sums = (chunks.mapInPandas(counted, "lang string, phrase string, times long")
                .groupBy("lang", "phrase").agg(F.sum("times").alias("a"))
                .where(F.col("a") >= min_count).withColumn("words", F.lit(n)))
        levels.append(write_table(sums, work_path(spark, f"phrases{n}")))
        if n < max_words:
            frequent = spark.sparkContext.broadcast(_filter_of(levels[-1], n))
    found = levels[0]
    for level in levels[1:]:
        found = found.union(level)
    return found


def score_phrases(frequent: DataFrame) -> DataFrame:
    """Candidates of two or more words with the counts ``l`` and ``r`` of the two
    parts at their weakest cut, and their score ``1000000 * a * a div (l * r)``."""
    parts = frequent.select("lang", F.col("phrase").alias("part"), F.col("a").alias("uses"))
    cuts = (frequent.where("words > 1").withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
            .withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("right", F.expr("substring_index(phrase, ' ', k - words)")))
    whole = lambda name: F.col(name).cast("decimal(19,0)")
    scored = (cuts.join(parts.select("lang", F.col("part").alias("left"), F.col("uses").alias("l")), ["lang", "left"])
              .join(parts.select("lang", F.col("part").alias("right"), F.col("uses").alias("r")), ["lang", "right"])
              .withColumns({"above": whole("a") * whole("a") * F.lit(1_000_000), "below": whole("l") * whole("r")})
              .withColumn("score", F.expr("above div below")))
    return (scored.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.score"))


def drop_contained(candidates: DataFrame, percent: int = CONTAINED_PERCENT) -> DataFrame:
    """``candidates`` without those that mostly occur as a part of a longer one."""
    inner = F.expr("""flatten(transform(sequence(2, words - 1), n -> transform(sequence(1, words - n + 1),
        i -> array_join(slice(split(phrase, ' '), i, n), ' '))))""")
    longest = (candidates.where("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
               .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    return (candidates.join(longest, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("a"))).drop("longer"))


def find_collocations(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT,
                      top: int = TOP) -> DataFrame:
    """The ``top`` collocations of each language of ``docs`` (``lang``, ``text``).

    Words are lower-cased (A-Z only) and phrases don't reach over punctuation or
    line ends.  Returns ``lang``, ``rank``, ``phrase``, its count ``a``, the counts
    ``l`` and ``r`` of its two parts, all words ``n`` of the language and ``score``.
    Documents without a language form the language ``und``; null texts hold no
    words; repeated rows count each time.
    """
    spark = docs.sparkSession
    chunks = write_table(chunk_dictionary(docs, max_words), work_path(spark, "chunks"))
    totals = chunks.groupBy("lang").agg(F.sum(F.col("owned") * F.col("times")).alias("n"))
    candidates = write_table(score_phrases(frequent_phrases(chunks, max_words, min_count)),
                             work_path(spark, "candidates"))
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The first rows of parts of a language hold its first rows.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    first = drop_contained(candidates).withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    return (first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
            .where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def run_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest collocations of two or three words in every language."""
    return find_collocations(read_table(spark, root, "documents").select("lang", "text"))
