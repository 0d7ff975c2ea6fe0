"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Copies share a fingerprint, so only distinct fingerprints are compared.  Two
fingerprints within the bit distance agree on at least ``blocks - distance``
of their blocks; grouping by every such choice of blocks brings each pair of
neighbours together in some bucket.  Inside the buckets a binary trie is joined
with itself: pairs of nodes go down together, collect differing bits, and are
left as soon as they have more than allowed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.session import work_path
from kestrel.sources.tables import read_table, write_table

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCKS = 6
_PAIRS_AT_ONCE = 1 << 20


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a text's lower-cased word shingles.

    A bit is set if it is set in over half of the shingles' XXH64 values
    (seed 42).  Shorter texts are one shingle; a wordless text gives zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(
        starts[:last].tolist(), ends[min(shingle_words, len(words)) - 1:].tolist())], dtype="<u8")
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, column: str = "fingerprint") -> DataFrame:
    """``docs`` with the SimHash of the whole text as long ``column``."""
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(column, fingerprint("text"))


def _link(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the components of the positions ``a`` and ``b``, pair by pair."""
    while True:
        la, lb = labels[a], labels[b]
        apart = la != lb
        if not apart.any():
            return
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(labels, np.maximum(la, lb), np.minimum(la, lb))
        while not np.array_equal(labels, labels[labels]):
            labels[:] = labels[labels]


def trie_components(bucket: np.ndarray, key: np.ndarray, max_distance: int) -> np.ndarray:
    """The position of each key's component, by a trie self-join.

    ``bucket`` and ``key`` (distinct uint64 values in a bucket) are sorted
    together; keys of different buckets are never linked.  A trie node is a run
    of keys with equal leading bits.  The pairs of nodes are taken from a stack
    in bounded pieces, nearest first, and a pair is also left once its keys are
    in one component already, so a dense group of near copies does not cost a
    comparison of every pair.
    """
    labels = np.arange(len(key))
    if not len(key):
        return labels
    starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
    ends = np.append(starts[1:], len(key))
    roots = ends - starts > 1
    stack = [(BITS - 1, np.stack([starts, ends, starts, ends, np.zeros_like(starts)])[:, roots])]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > _PAIRS_AT_ONCE:
            stack += [(bit, pairs[:, at:at + _PAIRS_AT_ONCE])
                      for at in range(0, pairs.shape[1], _PAIRS_AT_ONCE)]
            continue
        changes = np.append(0, np.cumsum(labels[1:] != labels[:-1]))
        a0, a1, b0, b1, _ = pairs
        done = ((changes[a1 - 1] == changes[a0]) & (changes[b1 - 1] == changes[b0])
                & (labels[a0] == labels[b0]))
        pairs = pairs[:, ~done]
        a0, a1, b0, b1, _ = pairs
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        x, y = a0[single], b0[single]
        near = np.bitwise_count(key[x] ^ key[y]) <= max_distance
        _link(labels, x[near], y[near])
        a0, a1, b0, b1, apart = pairs[:, ~single]
        if not len(a0):
            continue
        ones = np.append(0, np.cumsum((key >> np.uint64(bit)) & np.uint64(1), dtype=np.int64))
        am, bm = a1 - ones[a1] + ones[a0], b1 - ones[b1] + ones[b0]
        below = np.concatenate([
            np.stack([a0, am, bm, b1, apart + 1]),
            np.stack([am, a1, b0, bm, apart + 1])[:, a0 != b0],
            np.stack([am, a1, bm, b1, apart]), np.stack([a0, am, b0, bm, apart])], axis=1)
        a0, a1, b0, b1, apart = below
        alive = ((a1 > a0) & (b1 > b0) & (apart <= max_distance)
                 & ~((a0 == b0) & (a1 - a0 == 1) & (b1 - b0 == 1)))
        if alive.any():
            stack.append((bit - 1, below[:, alive]))
    return labels


def _bucketed(prints: DataFrame, max_distance: int, blocks: int) -> DataFrame:
    """Every fingerprint once for each choice of agreeing blocks."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = []
    for choice in combinations(range(blocks), blocks - max_distance):
        mask = sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in choice)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return prints.select("fingerprint", F.posexplode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("choice", "mask")).select(
        "fingerprint", "choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bucket"))


def _whole_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of sorted batches in frames that never divide a bucket."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        ids = batch[["choice", "bucket"]].to_numpy()
        last = (ids == ids[-1]).all(axis=1)
        goes_on = bool(held) and (held[-1][["choice", "bucket"]].to_numpy()[-1] == ids[-1]).all()
        if goes_on:
            held.append(batch)
            continue
        if held or not last.all():
            yield pd.concat([*held, batch[~last]])
        held = [batch[last]]
    if held:
        yield pd.concat(held)


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE, blocks: int = BLOCKS) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints within the distance.

    A bucket gives one link fewer than its component has members: enough to
    keep all of them connected, without listing every pair.
    """
    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_buckets(batches):
            ids = rows[["choice", "bucket"]].to_numpy()
            group = np.append(0, np.cumsum((ids[1:] != ids[:-1]).any(axis=1)))
            prints = rows["fingerprint"].to_numpy()
            # With the sign bit turned over, signed order is the trie's order.
            labels = trie_components(group, prints.view(np.uint64) ^ np.uint64(1 << 63), max_distance)
            moved = labels != np.arange(len(labels))
            yield pd.DataFrame({"a": prints[moved], "b": prints[labels[moved]]})

    return (_bucketed(prints, max_distance, blocks).repartition("choice", "bucket")
            .sortWithinPartitions("choice", "bucket", "fingerprint")
            .mapInPandas(join, "a long, b long").distinct())


def fingerprint_groups(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The groups of two or more documents: ``fingerprint``, ``root`` (one
    fingerprint for each group) and ``component_id`` (its smallest ``doc_id``).

    ``prints`` holds ``doc_id`` and ``fingerprint`` of every document.  Copies
    are counted before anything is compared, whatever their number.
    """
    distinct = write_table(prints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")),
        work_path(prints.sparkSession, "fingerprints"))
    links = fingerprint_links(distinct.select("fingerprint"), max_distance)
    roots = connected_components(links).select(F.col("node").alias("fingerprint"), "root")
    grouped = (distinct.join(roots, "fingerprint", "left").where("copies > 1 or root is not null")
               .select("fingerprint", F.coalesce("root", "fingerprint").alias("root"), "first_id"))
    lowest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return grouped.drop("first_id").join(lowest, "root")


def near_duplicate_components(docs: DataFrame, max_distance: int = MAX_DISTANCE,
                              shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` per document.

    Documents are linked when their fingerprints differ in at most
    ``max_distance`` bits; the component id is the smallest ``doc_id`` that the
    links reach.  Wordless and null texts share fingerprint zero and are linked
    like any other.  Repeated rows each give a row.  A document without an id
    takes part in its group; a group without any id has a null component id.
    """
    spark = docs.sparkSession
    prints = write_table(with_fingerprint(docs.select("doc_id", "text"), shingle_words).drop("text"),
                         work_path(spark, "documents"))
    groups = fingerprint_groups(prints, max_distance).drop("root")
    return prints.join(groups, "fingerprint", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, max_distance: int = MAX_DISTANCE,
                         shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that with
    the smallest ``doc_id``, and one row of it where the row is repeated."""
    columns = docs.columns
    stored = write_table(
        with_fingerprint(docs, shingle_words, "_own_fingerprint"),
        work_path(docs.sparkSession, "documents"))
    prints = stored.select("doc_id", F.col("_own_fingerprint").alias("fingerprint"))
    groups = write_table(fingerprint_groups(prints, max_distance),
                         work_path(docs.sparkSession, "groups"))
    in_group = stored["_own_fingerprint"] == groups["fingerprint"]
    alone = stored.join(groups, in_group, "left_anti")
    first = (stored.join(groups.withColumnRenamed("root", "_root"),
                         in_group & stored["doc_id"].eqNullSafe(groups["component_id"])).dropDuplicates(["_root"]))
    return alone.select(columns).union(first.select([stored[c] for c in columns]))


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Component of every document by SimHash of four-word shingles, four bits apart."""
    return near_duplicate_components(read_table(spark, root, "documents"))
