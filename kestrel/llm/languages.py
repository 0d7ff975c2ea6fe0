"""The language of texts, by word probabilities summed over all segmentations.

Every language has a probability for each piece of a fixed vocabulary.  A word
can be put together from pieces in many ways; the forward algorithm adds up the
probabilities of all of them.  The piece probabilities are learnt by expectation
maximisation: each round counts how often a piece is expected in the labelled
words, given the probabilities of the round before.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.batches import is_held_out, text_slices
from kestrel.llm.lookup import KeyTable
from kestrel.llm.words import RUN_CHARS, sums_by_text
from kestrel.session import work_path
from kestrel.sources.tables import read_table, write_table

VOCABULARY = "piece_bpe_32k.model"
UNKNOWN = "und"
MAX_TRAINING_ROWS = 5_000
ROUNDS = 3
# Longer words are judged like all others, but nothing is learnt from them.
MAX_TRAINING_CHARS = 40
_WORD_START = "▁"
_WORD = re.compile(r"[^\W\d_]+")
# Words of similar length are taken together, up to so many letters; long ones singly.
_LETTERS_AT_ONCE = 1_000_000
_LONG_WORD = 100
_BASE = np.uint64(0x100000001B3)
_UNSEEN = 1e-8
_SCALE_EVERY = 8


@dataclass(frozen=True)
class Pieces:
    """Hashes of the vocabulary's pieces of letters, and the length of the longest."""

    hashes: np.ndarray
    max_chars: int

    def table(self) -> KeyTable:
        return KeyTable(self.hashes, np.arange(len(self.hashes)))


@dataclass(frozen=True)
class LanguageModel:
    """The pieces, and their probability in each language (pieces x languages)."""

    languages: list[str]
    pieces: Pieces
    probabilities: np.ndarray


def load_pieces(path: str) -> Pieces:
    """The vocabulary's pieces of letters, in lower case."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return pieces_of(p for p in pieces if p.replace(_WORD_START, "", 1).isalpha())


def pieces_of(pieces: Iterable[str]) -> Pieces:
    pieces = list(pieces)
    return Pieces(np.unique(np.array([_hash(p) for p in pieces], np.uint64)), max(map(len, pieces), default=1))


def _hash(piece: str) -> int:
    value = 0
    for letter in piece:
        value = (value * int(_BASE) + ord(letter)) % 2 ** 64
    return value


class Segmentations:
    """All ways to put words together from pieces.

    ``steps`` holds, by end position, the words that are long enough and for
    each start position the piece's number or -1.  Words stand in falling order
    of length, so those that reach a position are the first ones.
    """

    def __init__(self, words: list[str], table: KeyTable, max_chars: int):
        self.max_chars = max_chars
        marked = [_WORD_START + w for w in words]
        lengths = np.array([len(w) for w in marked], np.int64)
        self.order = np.argsort(-lengths, kind="stable")
        self.lengths = lengths[self.order]
        letters = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32)
        starts = (np.cumsum(lengths) - lengths)[self.order]
        self.steps: list[list[tuple[int, np.ndarray]]] = []
        for end in range(1, int(self.lengths[0]) + 1 if len(words) else 1):
            reach = int(np.searchsorted(-self.lengths, -end, side="right"))
            value, power, own = np.zeros(reach, np.uint64), np.uint64(1), []
            for start in range(end - 1, max(-1, end - 1 - max_chars), -1):
                value = value + letters[starts[:reach] + start] * power
                power = np.uint64(int(power) * int(_BASE) % 2 ** 64)
                own.append((start, table.find(value)))
            self.steps.append(own)

    def _weight(self, probabilities: np.ndarray, pieces: np.ndarray, single: bool) -> np.ndarray:
        return np.where(pieces[:, None] >= 0, probabilities[pieces], _UNSEEN if single else 0.0)

    def forward(self, probabilities: np.ndarray) -> np.ndarray:
        """Probability of every beginning of every word: position x word x language."""
        reached = np.zeros((len(self.steps) + 1, len(self.order), probabilities.shape[1]))
        reached[0] = 1
        for end, own in enumerate(self.steps, 1):
            for start, pieces in own:
                some = np.arange(len(pieces)) if start == end - 1 else np.flatnonzero(pieces >= 0)
                reached[end, some] += reached[start, some] * self._weight(
                    probabilities, pieces[some], start == end - 1)
        return reached

    def log_probabilities(self, probabilities: np.ndarray) -> np.ndarray:
        """Log probability of every word in every language.

        Only the beginnings that a piece can still follow are kept, and they are
        scaled on the way, so the sums of long words don't vanish.
        """
        shape = len(self.order), probabilities.shape[1]
        kept, scale, result = [np.ones(shape)], np.zeros(shape), np.empty(shape)
        for end, own in enumerate(self.steps, 1):
            reach = len(own[0][1])
            now = np.zeros((reach, shape[1]))
            for back, (_, pieces) in enumerate(own, 1):
                some = np.arange(reach) if back == 1 else np.flatnonzero(pieces >= 0)
                now[some] += kept[-back][some] * self._weight(probabilities, pieces[some], back == 1)
            done = np.flatnonzero(self.lengths[:reach] == end)
            result[self.order[done]] = np.log(now[done]) + scale[done]
            kept = [*kept[1 - self.max_chars:], now] if self.max_chars > 1 else [now]
            if end % _SCALE_EVERY == 0:
                scale[:reach] += np.log(now)
                kept = [before[:reach] / now for before in kept]
        return result

    def expected_counts(self, probabilities: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Expected uses of each piece, if each word occurs ``times`` (word x language)."""
        before = self.forward(probabilities)
        after = np.zeros_like(before)
        rows = np.arange(len(self.order))
        after[self.lengths, rows] = times[self.order] / before[self.lengths, rows]
        counts = np.zeros_like(probabilities)
        for end in range(len(self.steps), 0, -1):
            for start, pieces in self.steps[end - 1]:
                weight = self._weight(probabilities, pieces, start == end - 1) * after[end, :len(pieces)]
                after[start, :len(pieces)] += weight
                known = pieces >= 0
                np.add.at(counts, pieces[known], (before[start, :len(pieces)] * weight)[known])
        return counts


def train_languages(docs: DataFrame, pieces: Pieces, max_rows: int = MAX_TRAINING_ROWS,
                    rounds: int = ROUNDS) -> LanguageModel:
    """Piece probabilities of every ``lang`` of ``docs`` (``doc_id``, ``text``, ``lang``).

    About ``max_rows`` documents are used, an even choice by a hash of the id.
    Rows with a null language or text are left out.  Every round counts in
    parallel over the distinct words of up to ``MAX_TRAINING_CHARS`` letters; the
    sums have one row for each piece and language.
    """
    spark = docs.sparkSession
    known = docs.where("lang is not null and text is not null")
    total = known.count()
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(total, 1))) < max_rows)
    found = F.filter(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)),
                     lambda word: F.length(word) <= MAX_TRAINING_CHARS)
    words = write_table(chosen.select("lang", F.explode(found).alias("word")).groupBy("lang", "word").agg(
        F.count("*").alias("times")), work_path(spark, "words"))
    languages = [r.lang for r in words.select("lang").distinct().orderBy("lang").collect()]
    probabilities = np.full((len(pieces.hashes), len(languages)), 1 / max(len(pieces.hashes), 1))
    for _ in range(rounds if languages else 0):
        def expected(batches: Iterator[pd.DataFrame], now: np.ndarray = probabilities) -> Iterator[pd.DataFrame]:
            table, counts = pieces.table(), np.zeros_like(now)
            for batch in batches:
                times = np.zeros((len(batch), len(languages)))
                times[np.arange(len(batch)), pd.Index(languages).get_indexer(batch["lang"])] = batch["times"]
                counts += Segmentations(list(batch["word"]), table, pieces.max_chars).expected_counts(now, times)
            piece, language = np.nonzero(counts)
            yield pd.DataFrame({"piece": piece, "language": language, "uses": counts[piece, language]})

        sums = (words.mapInPandas(expected, "piece int, language int, uses double")
                .groupBy("piece", "language").agg(F.sum("uses").alias("uses")).toPandas())
        counts = np.full_like(probabilities, 0.01)
        counts[sums["piece"], sums["language"]] += sums["uses"]
        probabilities = counts / counts.sum(axis=0)
    return LanguageModel(languages, pieces, probabilities)


def long_word_log_probability(word: str, model: LanguageModel, table: KeyTable) -> np.ndarray:
    """Log probability of one word in every language, in time proportional to its length."""
    letters = np.frombuffer((_WORD_START + word).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    pieces_to: list[list[tuple[int, int]]] = [[] for _ in range(len(letters) + 1)]
    hashes = np.zeros(len(letters) + 1, np.uint64)
    for length in range(1, min(model.pieces.max_chars, len(letters)) + 1):
        hashes = hashes[:len(letters) - length + 1] * _BASE + letters[length - 1:]
        found = table.find(hashes)
        for start in np.flatnonzero(found >= 0).tolist():
            pieces_to[start + length].append((length, found[start]))
    kept, scale = [np.ones(len(model.languages))], np.zeros(len(model.languages))
    for end, pieces in enumerate(pieces_to[1:], 1):
        now = np.zeros(len(scale)) if pieces and pieces[0][0] == 1 else kept[-1] * _UNSEEN
        for length, piece in pieces:
            now = now + kept[-length] * model.probabilities[piece]
        kept = [*kept[max(0, len(kept) + 1 - model.pieces.max_chars):], now]
        if end % _SCALE_EVERY == 0:
            scale += np.log(now)
            kept = [before / now for before in kept]
    return np.log(kept[-1]) + scale


def word_log_probabilities(words: list[str], model: LanguageModel, table: KeyTable) -> np.ndarray:
    """Log probability of every word in every language, for words of similar length together."""
    lengths = np.array([len(w) for w in words], np.int64)
    result = np.empty((len(words), len(model.languages)))
    for i in np.flatnonzero(lengths > _LONG_WORD).tolist():
        result[i] = long_word_log_probability(words[i], model, table)
    order = np.argsort(lengths, kind="stable")[:int((lengths <= _LONG_WORD).sum())]
    part = np.cumsum(lengths[order]) // _LETTERS_AT_ONCE
    for own in np.split(order, np.flatnonzero(np.diff(part)) + 1):
        if len(own):
            result[own] = Segmentations([words[i] for i in own], table, model.pieces.max_chars).log_probabilities(model.probabilities)
    return result


def language_scores(texts: list[str], model: LanguageModel, table: KeyTable) -> tuple[np.ndarray, np.ndarray]:
    """Each text's language and its probability among the learnt ones."""
    words, sizes = [], []
    for text in texts:
        own = _WORD.findall(text.lower())
        words += own
        sizes.append(len(own))
    codes, distinct = pd.factorize(np.array(words, dtype=object))
    letters = np.array([w.isalpha() or any(map(str.isalpha, w)) for w in distinct], bool)
    logs = word_log_probabilities(list(distinct), model, table)[codes]
    sizes = np.array(sizes, np.int64)
    totals = np.stack([sums_by_text(logs[:, i], sizes) for i in range(len(model.languages))], axis=1)
    best = totals.argmax(axis=1)
    share = 1 / np.exp(totals - totals.max(axis=1)[:, None]).sum(axis=1)
    judged = sums_by_text(letters[codes], sizes) > 0
    return np.where(judged, np.array(model.languages, dtype=object)[best], UNKNOWN), np.where(judged, share, 0.0)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) from the whole text.

    A null text and one without a letter are ``und`` with score 0, and so is
    every text when no language was learnt.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = model.pieces.table()
        for batch in batches:
            parts = [language_scores(run, model, table) for run in text_slices(batch, RUN_CHARS)] or [([], [])]
            yield pd.DataFrame({"lang_pred": np.concatenate([p[0] for p in parts]),
                                "score": np.concatenate([p[1] for p in parts])})

    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    return docs.withColumn("_p", predicted("text")).withColumns(
        {"lang_pred": F.col("_p.lang_pred"), "score": F.col("_p.score")}).drop("_p")


def run_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from the labelled ones that are not
    held out: ``doc_id``, ``held_out``, ``lang_pred``, ``score``."""
    docs = read_table(spark, root, "documents")
    pieces = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    model = train_languages(docs.where(~is_held_out("doc_id")), pieces)
    return with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "lang_pred", "score")
