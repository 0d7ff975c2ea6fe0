"""Passages that stand word for word in several places, removed after the first.

1. Every window of 20 words has an anchor: the ten words in it with the lowest
   hash.  Equal windows have equal anchors, so only windows whose anchor occurs
   twice can repeat.  Windows in a row mostly share an anchor and form a run.
2. Equal runs are found by their hashes.  All but the first go as a whole.
3. First runs can still have windows in common with other runs of the same anchor,
   where texts were edited.  Such windows are confirmed, with their first place.
4. The runs with these first places are compiled into automata, one for each group
   of anchors.  All runs of the group pass through its automaton, which finds every
   occurrence.  Large groups are divided among several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.batches import text_slices
from kestrel.llm.bits import HashFilter, hash_filter, hashes_in_row
from kestrel.session import work_path
from kestrel.sources.tables import read_table, write_table

WINDOW_WORDS = 20
_ANCHOR_WORDS = 10
_RUN_CHARS = 4_000_000
# Windows in one automaton: small ones are built and searched much faster.
_SHARD_WINDOWS = 5_000
_PLACE = "_doc long, _twin int, start int"


@dataclass(frozen=True)
class AnchoredRuns:
    """Runs of windows with a common anchor in some texts: the text, its place
    there, the number of windows and the anchor's hash; and all texts' words."""

    words: list[bytes]
    text: np.ndarray
    first: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def anchored_runs(texts: list[str], window: int = WINDOW_WORDS) -> AnchoredRuns:
    """Divide the windows of all texts into runs with a common anchor."""
    words, sizes = [], []
    for text in texts:
        own = text.encode("utf-8", "replace").split()
        words += own
        sizes.append(len(own))
    sizes = np.array(sizes, np.int64)
    none = np.zeros(0, np.int64)
    if len(words) < window:
        return AnchoredRuns(words, none, none, none, none, none)
    codes, distinct = pd.factorize(np.array(words, dtype=object))
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in distinct], np.uint64)[codes]
    length = min(_ANCHOR_WORDS, window)
    phrase = hashes_in_row(hashes, length)
    lowest, at = phrase[:len(words) - window + 1].copy(), np.arange(len(words) - window + 1)
    for i in range(1, window - length + 1):
        other = phrase[i:len(lowest) + i]
        lower = other < lowest
        lowest[lower] = other[lower]
        at[lower] = np.flatnonzero(lower) + i
    text = np.repeat(np.arange(len(sizes)), sizes)
    begin = np.cumsum(sizes) - sizes
    whole = np.flatnonzero(np.arange(len(lowest)) - begin[text[:len(lowest)]] + window <= sizes[text[:len(lowest)]])
    if not len(whole):
        return AnchoredRuns(words, none, none, none, none, none)
    new = np.append(True, (np.diff(at[whole]) != 0) | (np.diff(text[whole]) != 0))
    first = whole[new]
    return AnchoredRuns(words, text[first], first, first - begin[text[first]],
                        np.diff(np.append(np.flatnonzero(new), len(whole))), lowest[first].view(np.int64))


def _with_order(docs: DataFrame) -> DataFrame:
    """``docs`` with their order: by id, a null id first, then by a hash of the text."""
    least = F.expr("bigint(-9223372036854775807)")
    return docs.withColumns({"_doc": F.coalesce(F.col("doc_id").cast("long"), least), "_twin": F.hash("text")})


def _repeated_anchors(docs: DataFrame, window: int) -> HashFilter:
    """The anchors that occur twice or more."""
    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for texts in text_slices(batch["text"], _RUN_CHARS):
                found, times = np.unique(anchored_runs(texts, window).anchor, return_counts=True)
                yield pd.DataFrame({"anchor": found, "times": times})

    repeated = write_table(
        docs.select("text").mapInPandas(anchors, "anchor long, times long").groupBy("anchor")
        .agg(F.sum("times").alias("times")).where("times > 1").select("anchor"), work_path(docs.sparkSession, "anchors"))
    return hash_filter(repeated, "anchor")


def _spans(own: pd.DataFrame, found: AnchoredRuns, chosen: np.ndarray, window: int) -> pd.DataFrame:
    """Document, ``start`` and ``end`` of the chosen runs, those that overlap as one."""
    text, start = found.text[chosen], found.start[chosen]
    end = start + found.windows[chosen] + window - 1
    new = np.append(True, (np.diff(text) != 0) | (start[1:] > end[:-1]))
    first, last = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(new)) - 1
    docs = own[["_doc", "_twin"]].iloc[text[first]]
    return docs.assign(start=start[first], end=end[last])


def divide_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """What repeats, by document, ``start`` and ``end`` (exclusive) in words.

    Spans without a ``passage`` equal earlier ones as a whole.  The others are first
    runs of windows, with their words and ``anchor``, that may share some windows.
    """
    spark = docs.sparkSession
    ordered = _with_order(docs).select("text", "_doc", "_twin")
    repeated = spark.sparkContext.broadcast(_repeated_anchors(docs, window))

    def runs(batch: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, AnchoredRuns, np.ndarray]]:
        at = 0
        for texts in text_slices(batch["text"], _RUN_CHARS):
            found = anchored_runs(texts, window)
            chosen = np.flatnonzero(repeated.value.has(found.anchor.view(np.uint64)))
            if len(chosen):
                yield batch.iloc[at:at + len(texts)], found, chosen
            at += len(texts)

    def passages(found: AnchoredRuns, chosen: np.ndarray) -> Iterator[bytes]:
        ends = found.first[chosen] + found.windows[chosen] + window - 1
        return (b" ".join(found.words[a:b]) for a, b in zip(found.first[chosen].tolist(), ends.tolist()))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for own, found, chosen in runs(batch):
                digests = b"".join(map(xxhash.xxh3_128_digest, passages(found, chosen)))
                keys = np.frombuffer(digests, "<i8").reshape(-1, 2)
                rows = own[["_doc", "_twin"]].iloc[found.text[chosen]].assign(
                    start=found.start[chosen], anchor=found.anchor[chosen], key=keys[:, 0], check=keys[:, 1])
                yield rows.sort_values(["_doc", "_twin", "start"]).drop_duplicates(["key", "check"])

    first = write_table(ordered.mapInPandas(hashed, f"{_PLACE}, anchor long, key long, check long")
                        .groupBy("anchor", "key", "check").agg(F.min(F.struct("_doc", "_twin", "start")).alias("first"))
                        .select("anchor", "first.*"), work_path(spark, "first"))
    shared = first.groupBy("anchor").agg(F.count("*").alias("runs")).where("runs > 1").select("anchor", F.lit(True).alias("open"))
    of_doc = write_table(first.join(shared, "anchor", "left").groupBy("_doc", "_twin").agg(
        F.collect_list("start").alias("firsts"), F.collect_list(F.when(F.col("open"), F.col("start"))).alias("open")),
        work_path(spark, "first_by_document"))

    def divided(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for own, found, chosen in runs(batch):
                sizes = lambda name: np.array([0 if x is None else len(x) for x in own[name]], np.int64)
                places = lambda name: (np.repeat(np.arange(len(own)), sizes(name)) << 32) + np.concatenate(
                    [np.zeros(0, np.int64), *(x for x in own[name] if x is not None)]).astype(np.int64)
                run = (found.text[chosen] << 32) + found.start[chosen]
                copies = chosen[~np.isin(run, places("firsts"))]
                if len(copies):
                    yield _spans(own, found, copies, window).assign(anchor=None, passage=None)
                left = chosen[np.isin(run, places("open"))]
                if len(left):
                    rows = own[["_doc", "_twin"]].iloc[found.text[left]]
                    yield rows.assign(start=found.start[left], end=found.start[left] + found.windows[left] + window - 1,
                                      anchor=found.anchor[left], passage=[p.decode() for p in passages(found, left)])

    return ordered.join(of_doc, ["_doc", "_twin"], "left").mapInPandas(
        divided, f"{_PLACE}, end int, anchor long, passage string")


def confirm_windows(runs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """First places of the windows that occur twice or more: document, ``start``
    of the run and the windows' places in it, ``offsets``."""
    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # In the order of places, so that the first of equal windows is the first place.
            batch = batch.sort_values(["_doc", "_twin", "start"], ignore_index=True)
            words = [p.split(" ") for p in batch["passage"]]
            counts = np.array([len(w) - window + 1 for w in words], np.int64)
            digests = b"".join(xxhash.xxh3_128_digest(" ".join(w[i:i + window]))
                               for w in words for i in range(len(w) - window + 1))
            keys = np.frombuffer(digests, "<i8").reshape(-1, 2)
            order = np.lexsort((keys[:, 1], keys[:, 0]))
            new = np.flatnonzero(np.append(True, (np.diff(keys[order], axis=0) != 0).any(axis=1)))
            first = order[new]
            run = np.repeat(np.arange(len(batch)), counts)
            rows = batch[["_doc", "_twin", "start"]].iloc[run[first]]
            yield rows.assign(key=keys[first, 0], check=keys[first, 1], times=np.diff(np.append(new, len(order))),
                              offset=(np.arange(len(run)) - (np.cumsum(counts) - counts)[run])[first])

    return (runs.mapInPandas(windows, f"{_PLACE}, key long, check long, times long, offset int")
            .groupBy("key", "check").agg(F.sum("times").alias("times"),
                                         F.min(F.struct("_doc", "_twin", "start", "offset")).alias("first"))
            .where("times > 1").groupBy("first._doc", "first._twin", "first.start")
            .agg(F.collect_list("first.offset").alias("offsets")))


def _in_shards(runs: DataFrame, first: DataFrame) -> DataFrame:
    """The passages to compile (with ``offsets``) and the runs to search, dealt to
    ``cell``s: a group of anchors, or a part of one that is much larger than most."""
    spark = runs.sparkSession
    windows = first.agg(F.sum(F.size("offsets"))).first()[0] or 0
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), windows // _SHARD_WINDOWS + 1)
    grouped = lambda table: table.withColumn("group", F.pmod(F.xxhash64("anchor"), F.lit(groups)))
    passages = grouped(runs.join(first, ["_doc", "_twin", "start"]))
    sizes = write_table(grouped(runs).groupBy("group").agg(F.count("*").alias("runs")).join(
        passages.groupBy("group").agg(F.sum(F.size("offsets")).alias("windows")), "group"), work_path(spark, "groups"))
    mean = (sizes.agg(F.avg("runs")).first()[0] or 0) + 1
    # Every part of the passages meets every part of the runs once.
    sizes = sizes.select("group", (F.col("runs") / mean).cast("int").alias("more_runs"),
                         (F.col("windows") / (8 * _SHARD_WINDOWS)).cast("int").alias("more_windows"))
    dealt = lambda table, own, other: (
        grouped(table).join(sizes, "group")
        .withColumn(own, F.pmod(F.xxhash64("_doc", "_twin", "start"), F.col(f"more_{own}") + 1))
        .withColumn(other, F.explode(F.expr(f"sequence(0L, more_{other})")))
        .withColumn("cell", F.xxhash64("group", "runs", "windows")))
    columns = ["cell", "_doc", "_twin", "start", "passage", "offsets"]
    return (dealt(passages.drop("group"), "windows", "runs").select(columns)
            .union(dealt(runs, "runs", "windows").withColumn("offsets", F.lit(None).cast("array<int>")).select(columns)))


def later_occurrences(runs: DataFrame, first: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Words covered by windows that also stand at an earlier place: document,
    ``start`` and ``end`` (exclusive), in words."""
    def located(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell, automaton, letters, places, ready = None, None, {}, [], False
        for batch in batches:
            found = []
            for own, doc, twin, start, passage, offsets in batch.itertuples(index=False, name=None):
                if own != cell:
                    cell, letters, places, ready = own, {}, [], False
                    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
                words = passage.split(" ")
                if offsets is not None:
                    line = tuple([letters.setdefault(w, len(letters) + 1) for w in words])
                    for offset in offsets:
                        automaton.add_word(line[offset:offset + window], len(places))
                        places.append((doc, twin, start + offset))
                    continue
                if not places:
                    continue
                if not ready:
                    automaton.make_automaton()
                    ready = True
                begin = end = None
                for last, place in automaton.iter(tuple([letters.get(w, 0) for w in words])):
                    at = start + last - window + 1
                    if places[place] == (doc, twin, at):
                        continue
                    if end is not None and at <= end:
                        end = at + window
                        continue
                    if end is not None:
                        found.append((doc, twin, begin, end))
                    begin, end = at, at + window
                if end is not None:
                    found.append((doc, twin, begin, end))
            yield pd.DataFrame(found, columns=["_doc", "_twin", "start", "end"])

    return (_in_shards(runs, first).repartition("cell").sortWithinPartitions("cell", F.col("offsets").isNull())
            .mapInPandas(located, f"{_PLACE}, end int"))


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the passages of ``window`` words or more that also start
    earlier, in a document with a smaller ``doc_id`` or before in the same one.

    Adds ``kept`` (the words left, with one space between them), ``n_words`` and
    ``n_removed``; columns with these names are replaced.  What repeats is judged
    on the whole texts as they came.  Null texts have no words.  Rows without an id
    come first.  Rows with one id and different texts come in an order that
    follows from the texts; fully repeated rows are one document.
    """
    spark = docs.sparkSession
    spans = write_table(divide_repeats(docs, window), work_path(spark, "spans"))
    runs = spans.where("passage is not null").drop("end")
    first = write_table(confirm_windows(runs, window), work_path(spark, "windows"))
    later = later_occurrences(runs, first, window).union(spans.where("passage is null").drop("anchor", "passage"))
    removed = write_table(later.groupBy("_doc", "_twin").agg(
        F.collect_list("start").alias("_starts"), F.collect_list("end").alias("_ends")), work_path(spark, "repeats"))

    @F.pandas_udf("kept string, n_words long, n_removed long")
    def without(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for text, begin, end in zip(texts, starts, ends):
            words = (text or "").encode("utf-8", "replace").split()
            total = len(words)
            if begin is not None:
                gone = np.zeros(total + 1, np.int64)
                np.add.at(gone, begin, 1)
                np.add.at(gone, end, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0).tolist()]
            rows.append((b" ".join(words).decode(), total, total - len(words)))
        return pd.DataFrame(rows, columns=["kept", "n_words", "n_removed"])

    return (_with_order(docs).join(removed, ["_doc", "_twin"], "left")
            .withColumn("_left", without("text", "_starts", "_ends"))
            .withColumns({name: F.col(f"_left.{name}") for name in ("kept", "n_words", "n_removed")})
            .select([c for c in docs.columns if c not in ("kept", "n_words", "n_removed")] + ["kept", "n_words", "n_removed"]))


def run_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, those removed as repeats, and a checksum of the rest."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
