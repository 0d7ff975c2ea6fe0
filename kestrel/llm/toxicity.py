"""Toxicity scores from a sparse logistic regression over hashed word features.

The model is trained with FTRL-proximal updates: every weight has its own
learning rate, and the L1 term keeps all but a few thousand weights at exactly
zero, so the model is small enough to travel with every scoring task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.batches import is_held_out, text_slices
from kestrel.sources.tables import read_table

TOXIC_FROM = 0.3
MAX_TRAINING_ROWS = 20_000
HASH_BITS = 20
_LEAST_SHARE = 1e-3
# Characters whose features are made together: memory follows them, the result does not.
_RUN_CHARS = 500_000
_WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class ToxicityModel:
    """The features with a weight, their weights and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def hashed_features(texts: list[str], bits: int = HASH_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts, and the text each belongs to.

    The features are single words, pairs of neighbouring words and pairs with
    one word skipped between them, hashed into ``2**bits`` numbers.
    """
    words = [_WORD.findall(t.lower()) for t in texts]
    owner = np.repeat(np.arange(len(texts)), [len(w) for w in words])
    if not len(owner):
        return np.empty(0, np.int64), owner
    flat = np.array([w for ws in words for w in ws], dtype=object)
    word = pd.util.hash_array(flat, categorize=True)
    numbers, owners = [word], [owner]
    for gap, factor in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F)):
        same_text = owner[gap:] == owner[:-gap]
        pair = (word[:-gap] * np.uint64(factor)) ^ (word[gap:] + np.uint64(gap))
        numbers.append(pair[same_text])
        owners.append(owner[gap:][same_text])
    mixed = np.concatenate(numbers) * np.uint64(0xFF51AFD7ED558CCD)
    return (mixed >> np.uint64(64 - bits)).astype(np.int64), np.concatenate(owners)


def feature_sets(texts: list[str], bits: int = HASH_BITS) -> list[np.ndarray]:
    """Each text's distinct features, in four bytes each: one task holds those of all examples."""
    numbers, owner = hashed_features(texts, bits)
    pairs = np.unique(owner * 2 ** bits + numbers)
    cuts = np.searchsorted(pairs, np.arange(1, len(texts)) * 2 ** bits)
    return np.split((pairs % 2 ** bits).astype(np.int32), cuts)


def fit_ftrl(examples: list[np.ndarray], labels: np.ndarray, bits: int = HASH_BITS,
             alpha: float = 0.5, beta: float = 1.0, l1: float = 8.0, l2: float = 1.0,
             epochs: int = 4) -> ToxicityModel:
    """FTRL-proximal logistic regression; an example is its set of features."""
    z, n = np.zeros(2 ** bits), np.zeros(2 ** bits)
    share = min(max(float(labels.mean()) if len(labels) else 0.0, _LEAST_SHARE), 1 - _LEAST_SHARE)
    bias, bias_n = float(np.log(share / (1 - share))), 0.0

    def weights(zs, ns):
        return np.where(np.abs(zs) <= l1, 0.0,
                        -(zs - np.sign(zs) * l1) / ((beta + np.sqrt(ns)) / alpha + l2))

    for _ in range(epochs):
        for own, label in zip(examples, labels):
            zs, ns = z[own], n[own]
            w = weights(zs, ns)
            error = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -35, 35))) - label
            grown = ns + error * error
            z[own] = zs + error - (np.sqrt(grown) - np.sqrt(ns)) / alpha * w
            n[own] = grown
            bias_n += error * error
            bias -= alpha * error / (beta + np.sqrt(bias_n))
    final = weights(z, n)
    kept = np.flatnonzero(final)
    return ToxicityModel(kept, final[kept], bias)


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS,
                   bits: int = HASH_BITS) -> ToxicityModel:
    """Model learnt from ``labels`` (``doc_id``, ``toxic``) and the documents' texts.

    At most about ``max_rows`` labelled documents are used, an even choice by
    a hash of the id.  One task makes the updates, which build on each other.
    Null labels are left out; a document labelled both ways counts as toxic.
    Without any label the model is empty and takes every text for harmless.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    total = known.count()
    chosen = known
    if total > max_rows:
        chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(total)) < max_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = 0
            for run in text_slices(batch["text"], _RUN_CHARS):
                rows = batch.iloc[at:at + len(run)]
                at += len(run)
                yield pd.DataFrame({"doc_id": rows["doc_id"], "toxic": rows["toxic"],
                                    "features": feature_sets(run, bits)})

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"toxic": [], "features": []}), *batches])
        model = fit_ftrl(list(rows["features"]), rows["toxic"].to_numpy(float), bits)
        yield pd.DataFrame({"feature": np.append(model.features, -1),
                            "weight": np.append(model.weights, model.bias)})

    rows = (texts.mapInPandas(features, "doc_id long, toxic int, features array<int>")
            .repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id")
            .mapInPandas(fit, "feature long, weight double").toPandas().sort_values("feature"))
    bias = float(rows["weight"].iloc[0]) if len(rows) else float(np.log(_LEAST_SHARE / (1 - _LEAST_SHARE)))
    return ToxicityModel(rows["feature"].to_numpy()[1:], rows["weight"].to_numpy()[1:], bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "score",
                   bits: int = HASH_BITS) -> DataFrame:
    """``docs`` with the probability (0 to 1) that the text is toxic.

    Every word of the text counts, each feature once.  A null, empty or
    wordless text gets the score of the intercept alone.
    """
    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = np.zeros(2 ** bits, np.float32)
        table[model.features] = model.weights
        for batch in batches:
            scores = [np.empty(0)]
            for run in text_slices(batch, _RUN_CHARS):
                numbers, owner = hashed_features(run, bits)
                weighted = table[numbers] != 0
                pairs = np.unique(owner[weighted] * 2 ** bits + numbers[weighted])
                total = np.bincount(pairs >> bits, table[pairs % 2 ** bits], len(run)) + model.bias
                scores.append(1 / (1 + np.exp(-np.clip(total, -35, 35))))
            yield pd.Series(np.concatenate(scores))

    return docs.withColumn(column, probability("text"))


def drop_toxic(docs: DataFrame, labels: DataFrame, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """``docs`` without the documents that a model learnt from ``labels`` calls toxic."""
    columns = docs.columns
    scored = score_toxicity(docs, train_toxicity(docs, labels), "_toxic_score")
    return scored.where(F.col("_toxic_score") < toxic_from).select(columns)


def run_toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled documents that are
    not held out: ``doc_id``, ``held_out``, ``score``, ``predicted``."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").where(~is_held_out("doc_id"))
    scored = score_toxicity(docs.select("doc_id", "text"), train_toxicity(docs, labels))
    return scored.select("doc_id", is_held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
