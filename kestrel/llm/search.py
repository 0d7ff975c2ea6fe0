"""Ranked search for the documents that share the most telling terms with a text.

An index holds a Bloom signature of every document's terms.  The signatures of a
block of documents lie in slices: one row for each signature bit, with one bit for
each document.  The documents that may hold a term are those with a bit in all of
its rows; a few too many, never too few.  A term is entered again for each of some
numbers of occurrences that it reaches, so the slices also bound how often it occurs.

A search adds up the terms' weights over the slices, which gives an upper bound of
every document's score.  The best documents by bound are scored from their texts;
then all others are that may still reach these scores.  The rest can't.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.batches import text_slices
from kestrel.session import work_path
from kestrel.sources.tables import read_table, write_table

TOP = 10
_RUN_CHARS = 4_000_000
# Numbers of occurrences that have their own entry in a signature.
_LEVELS = np.array(sorted({2 ** i for i in range(31)} | {3 * 2 ** i for i in range(29)}), np.int64)
_BITS_PER_ENTRY, _ROWS_PER_ENTRY = 10, 6
_BLOCK_DOCS, _BLOCK_CELLS = 1024, 1 << 24
# Terms of the queries that are searched together.
_QUERY_TERMS = 20_000
_NO_ID = -2 ** 63 + 1
_BASE = np.uint64(0x9E3779B97F4A7C15)
_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z lower-cased."""
    return text.encode("utf-8", "replace").translate(_LETTERS).split()


def _slice_rows(terms: np.ndarray, levels: np.ndarray, height: int) -> np.ndarray:
    """The rows that an entry of each term at a level sets, row by row."""
    mixed = (terms + levels.astype(np.uint64) * _BASE) * _BASE
    mixed ^= mixed >> np.uint64(31)
    first, step = mixed >> np.uint64(32), (mixed & np.uint64(0xFFFFFFFF)) | np.uint64(1)
    return np.stack([((first + np.uint64(i) * step) % np.uint64(height)).astype(np.int64) for i in range(_ROWS_PER_ENTRY)])


def _signature_blocks(texts: list[str], ids: np.ndarray) -> tuple[pd.DataFrame, pd.DataFrame]:
    """The signatures of some documents, and the documents that hold each term."""
    words, sizes = [], []
    for text in texts:
        own = terms_of(text)
        words += own
        sizes.append(len(own))
    sizes = np.array(sizes, np.int64)
    codes, distinct = pd.factorize(np.array(words, dtype=object))
    pairs, times = np.unique(np.repeat(np.arange(len(sizes)), sizes) * max(len(distinct), 1) + codes, return_counts=True)
    doc, term = np.divmod(pairs, max(len(distinct), 1))
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in distinct], np.uint64)
    levels = np.searchsorted(_LEVELS, times, side="right")
    entries = np.bincount(doc, weights=levels, minlength=len(sizes)).astype(np.int64)
    order = np.argsort(entries, kind="stable")
    order = order[sizes[order] > 0]
    blocks = []
    while len(order):
        # Documents of similar length share a block, the longest first.
        height = max(64, int(entries[order[-1]]) * _BITS_PER_ENTRY)
        own = order[-max(8, min(_BLOCK_DOCS, _BLOCK_CELLS // height)):]
        order = order[:len(order) - len(own)]
        column = np.full(len(sizes), -1)
        column[own] = np.arange(len(own))
        inside = np.flatnonzero(column[doc] >= 0)
        reached = np.repeat(inside, levels[inside])
        level = np.arange(len(reached)) - np.repeat(np.cumsum(levels[inside]) - levels[inside], levels[inside])
        cells = np.zeros((height, -(-len(own) // 8) * 8), np.uint8)
        for rows in _slice_rows(hashes[term[reached]], level, height):
            cells[rows, column[doc[reached]]] = 1
        blocks.append((ids[own].tobytes(), sizes[own].tobytes(), height, np.packbits(cells, axis=1).tobytes(),
                       len(own), int(sizes[own].sum())))
    held = pd.DataFrame({"term": [w.decode() for w in distinct], "docs": np.bincount(term, minlength=len(distinct))})
    return pd.DataFrame(blocks, columns=["ids", "sizes", "height", "slices", "n_docs", "n_terms"]), held


def build_index(docs: DataFrame, path: str) -> DataFrame:
    """Write the index of ``docs`` (``doc_id``, ``text``) to ``path`` and return it.

    It has a row for each block of documents, with their signatures, and rows that
    say how many documents of some texts hold a term."""
    def indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = 0
            for texts in text_slices(batch["text"], _RUN_CHARS):
                ids = batch["doc_id"].to_numpy(np.int64)[at:at + len(texts)]
                at += len(texts)
                blocks, held = _signature_blocks(texts, ids)
                for i in range(len(blocks)):
                    yield blocks.iloc[i:i + 1].assign(term=None, docs=None)
                if len(held):
                    yield held.assign(**dict.fromkeys(blocks.columns))

    return write_table(_numbered(docs).mapInPandas(
        indexed, "ids binary, sizes binary, height long, slices binary, n_docs long, n_terms long, term string, docs long"), path)


def _numbered(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), "text")


@dataclass(frozen=True)
class Queries:
    """Some queries' terms with their weights, and what scores need to know of all documents."""

    items: list
    terms: list[str]
    # By query: which of the terms it has, and weight times occurrences.
    own: list[tuple[np.ndarray, np.ndarray]]
    n_docs: int
    n_terms: int

    def length_factor(self, sizes):
        return 25 + 75 * sizes * self.n_docs // self.n_terms

    def bounds(self, block) -> np.ndarray:
        """Upper bounds of the scores: query x document of a row of the index."""
        sizes = np.frombuffer(block.sizes, np.int64)
        slices = np.frombuffer(block.slices, np.uint8).reshape(block.height, -1)
        hashes = np.array([xxhash.xxh64_intdigest(t) for t in self.terms], np.uint64)
        reached = np.zeros((len(hashes), len(sizes)), np.uint8)
        left, level = np.arange(len(hashes)), 0
        while len(left):
            rows = _slice_rows(hashes[left], np.array([level]), block.height)
            bits = slices[rows[0]]
            for row in rows[1:]:
                bits &= slices[row]
            some = bits.any(axis=1)
            left, bits = left[some], bits[some]
            present = np.unpackbits(bits, axis=1, count=len(sizes))
            reached[left] += present & (reached[left] == level)
            level += 1
            if level == len(_LEVELS):
                break
        # The most occurrences below the next level, but no more than there are terms.
        most = np.minimum(np.append(_LEVELS - 1, _LEVELS[-1] * 2)[:level + 1, None], sizes)
        worth = 1_000_000_000 * most // np.maximum(1000 * most + 8 * self.length_factor(sizes), 1)
        found, column = reached.any(axis=1), np.arange(len(sizes))
        totals = np.zeros((len(self.own), len(sizes)), np.int64)
        for query, (terms, weights) in enumerate(self.own):
            kept = found[terms]
            if kept.any():
                totals[query] = (worth[reached[terms[kept]], column] * weights[kept, None]).sum(axis=0)
        return totals

    def score(self, query: int, counts: Counter, size: int) -> int:
        """The exact score of a document with these terms."""
        terms, weights = self.own[query]
        length, total = self.length_factor(size), 0
        for term, weight in zip(terms.tolist(), weights.tolist()):
            times = counts.get(self.terms[term])
            if times:
                total += weight * (1_000_000_000 * times // (1000 * times + 8 * length))
        return total


def _query_terms(queries: DataFrame, index: DataFrame, n_docs: int) -> DataFrame:
    """Terms of every query that some document holds: ``item_id``, ``term`` and ``weight``."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = (queries.select("item_id", F.explode(F.regexp_extract_all(lower, F.lit(_TERM), F.lit(0))).alias("term"))
             .groupBy("item_id", "term").agg(F.count("*").alias("times")))
    held = (index.where("term is not null").select("term", "docs").join(terms.select("term").distinct(), "term", "left_semi")
            .groupBy("term").agg(F.sum("docs").alias("docs")))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("docs") + 1)))
    return terms.join(held, "term").select("item_id", "term", (weight * F.col("times")).alias("weight"))


def _exact_scores(docs: DataFrame, chosen: DataFrame, shared) -> DataFrame:
    """``query``, ``doc_id`` and ``score`` of the chosen pairs of query and document."""
    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, own in zip(batch["doc_id"], batch["text"], batch["queries"]):
                terms = terms_of(text or "")
                counts = {t.decode(): n for t, n in Counter(terms).items()}
                rows += [(q, doc_id, shared.value.score(q, counts, len(terms))) for q in own.tolist()]
            yield pd.DataFrame(rows, columns=["query", "doc_id", "score"])

    by_doc = chosen.groupBy("doc_id").agg(F.collect_set("query").alias("queries"))
    return _numbered(docs).join(by_doc, "doc_id").mapInPandas(scored, "query int, doc_id long, score long").where("score > 0")


def _best(scores: DataFrame, value: str, top: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc(value), F.asc("doc_id"))
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _search(docs: DataFrame, index: DataFrame, queries: Queries, top: int) -> DataFrame:
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(queries)
    blocks = index.where("slices is not null").select("ids", "sizes", "height", "slices")

    def highest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = len(shared.value.own)
        best, docs = np.zeros((n, 0), np.int64), np.zeros((n, 0), np.int64)
        for batch in batches:
            for block in batch.itertuples():
                best = np.hstack([best, shared.value.bounds(block)])
                docs = np.hstack([docs, np.tile(np.frombuffer(block.ids, np.int64), (n, 1))])
                if best.shape[1] > top:
                    kept = np.argpartition(-best, top - 1, axis=1)[:, :top]
                    best, docs = np.take_along_axis(best, kept, 1), np.take_along_axis(docs, kept, 1)
        query, column = np.nonzero(best)
        yield pd.DataFrame({"query": query, "doc_id": docs[query, column], "bound": best[query, column]})

    first = write_table(_best(blocks.mapInPandas(highest, "query int, doc_id long, bound long"), "bound", top),
                        work_path(spark, "first"))
    reached = np.zeros(len(queries.own), np.int64)
    # With ``top`` scores known, a document has to reach the lowest of them.
    for row in (_best(_exact_scores(docs, first, shared), "score", top).where(F.col("rank") == top).collect()):
        reached[row["query"]] = row["score"]

    def open_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples():
                query, column = np.nonzero(shared.value.bounds(block) >= np.maximum(reached, 1)[:, None])
                yield pd.DataFrame({"query": query, "doc_id": np.frombuffer(block.ids, np.int64)[column]})

    pairs = write_table(blocks.mapInPandas(open_pairs, "query int, doc_id long"), work_path(spark, "pairs"))
    return _best(_exact_scores(docs, pairs, shared), "score", top)


def search_documents(docs: DataFrame, queries: DataFrame, index: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents for every query (``item_id``, ``text``), best first:
    ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``index`` is what ``build_index`` gave for ``docs``.  Only scores above 0 count;
    equal ones are ordered by ``doc_id``.  Query rows with the same ``item_id`` are one
    query with the terms of all.  Queries without a term that occurs have no row.
    Repeated documents each have a row, and a document without an id a null one.
    """
    spark = docs.sparkSession
    n_docs, n_terms = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    terms = write_table(_query_terms(queries, index, n_docs), work_path(spark, "terms"))
    parts = terms.count() // _QUERY_TERMS + 1
    results = []
    for part in range(parts):
        own = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).toPandas()
        codes, distinct = pd.factorize(own["term"])
        items, of_item = [], []
        for item, rows in own.assign(code=codes).groupby("item_id", dropna=False):
            items.append(None if pd.isna(item) else item)
            of_item.append((rows["code"].to_numpy(), rows["weight"].to_numpy(np.int64)))
        if not items:
            continue
        found = _search(docs, index, Queries(items, list(distinct), of_item, n_docs, n_terms), top)
        names = spark.createDataFrame([(i, None if x is None else int(x)) for i, x in enumerate(items)], "query int, item_id long")
        results.append(write_table(found.join(names, "query"), work_path(spark, f"results{part}")))
    columns = ["item_id", F.col("rank").cast("int").alias("rank"), _known_id("doc_id").alias("doc_id"), "score"]
    if not results:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    found = results[0]
    for result in results[1:]:
        found = found.union(result)
    return found.select(*columns)


def _known_id(name: str) -> Column:
    return F.when(F.col(name) != _NO_ID, F.col(name))


def run_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    index = build_index(docs, work_path(spark, "index"))
    return search_documents(docs, read_table(spark, root, "benchmark"), index)
