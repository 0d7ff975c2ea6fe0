"""Token counts of texts, by byte-pair merging of many words at a time.

The distinct words of a batch are kept as one ragged array of symbols.  In each
round every word applies the merge of its lowest-ranked pair, wherever the pair
stands in the word, until no word has a pair left to merge.  What remains are
the word's tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.batches import text_slices
from kestrel.llm.lookup import KeyTable
from kestrel.llm.words import RUN_CHARS, byte_letters, divide_texts, sums_by_text
from kestrel.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
MAX_TOKENS = 512

@dataclass(frozen=True)
class MergeRules:
    """The symbols of single bytes, the merges by pair, and the special strings."""

    byte_symbols: np.ndarray
    ranks: KeyTable
    merged: np.ndarray
    specials: list[str]


@lru_cache(maxsize=2)
def load_rules(path: str) -> MergeRules:
    """Merge rules of a byte-level BPE vocabulary in the tokenizers JSON format."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    vocab = stored["model"]["vocab"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
    left, right, merged = (np.array([vocab[x] for x in xs], np.int64) for xs in (
        (a for a, _ in merges), (b for _, b in merges), (a + b for a, b in merges)))
    pairs = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
    return MergeRules(np.array([vocab[c] for c in byte_letters()], np.int64),
                      KeyTable(pairs, np.arange(len(pairs))), merged,
                      [t["content"] for t in stored["added_tokens"]])


def symbols_left(words: list[bytes], rules: MergeRules) -> np.ndarray:
    """How many tokens each word has once all its pairs are merged."""
    sizes = np.array([len(w) for w in words], np.int64)
    left = sizes.copy()
    symbols = rules.byte_symbols[np.frombuffer(b"".join(words), np.uint8)]
    owner = np.repeat(np.arange(len(words)), sizes)
    while len(symbols) > 1:
        pairs = (symbols[:-1].astype(np.uint64) << np.uint64(32)) | symbols[1:].astype(np.uint64)
        ranks = rules.ranks.find(pairs)
        ranks = np.where((owner[1:] == owner[:-1]) & (ranks >= 0), ranks, len(rules.merged))
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        lowest = np.minimum.reduceat(np.append(ranks, len(rules.merged)), starts)
        of_word = np.repeat(lowest, np.diff(np.append(starts, len(owner))))
        chosen = (ranks == of_word[:-1]) & (ranks < len(rules.merged))
        # In a run such as "aaaa" every second pair is merged, from the left.
        at = np.flatnonzero(chosen)
        if len(at):
            run = np.flatnonzero(np.append(True, np.diff(at) != 1))
            place = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
            at = at[place % 2 == 0]
        symbols[at] = rules.merged[ranks[at]]
        keep = of_word < len(rules.merged)
        keep[at + 1] = False
        left -= np.bincount(owner[at], minlength=len(left))
        symbols, owner = symbols[keep], owner[keep]
    return left


def count_tokens(texts: list[str], rules: MergeRules) -> np.ndarray:
    """Tokens of each text; a special string inside a text is one token."""
    found = divide_texts(pa.array(texts, pa.large_string()), rules.specials)
    counts = symbols_left(found.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist(), rules)
    counts[pc.is_in(found.distinct, pa.array(rules.specials, pa.large_string())).to_numpy(zero_copy_only=False)] = 1
    return sums_by_text(sums_by_text(counts[found.words], found.per_piece)[found.pieces], found.per_text)


def with_token_count(docs: DataFrame, vocabulary: str, column: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of the whole text.

    ``vocabulary`` is the path of a byte-level BPE file in the tokenizers JSON
    format, readable on every executor.  Nothing is cut off or padded and no
    begin or end token is counted.  Null and empty texts have no tokens.
    """
    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        rules = load_rules(vocabulary)
        for batch in batches:
            yield pd.Series(np.concatenate(
                [np.zeros(0, np.int64), *(count_tokens(run, rules) for run in text_slices(batch, RUN_CHARS))]))

    return docs.withColumn(column, counted("text"))


def run_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 512-token context."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    counted = with_token_count(read_table(spark, root, "documents").select("doc_id", "text"), path)
    return counted.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"))
