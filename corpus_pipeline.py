"""A raw corpus made ready for training, stage by stage.

Toxic documents go, one document of each group of near duplicates stays,
documents with benchmark items go, the sources are mixed to tempered weights,
and the texts are written as token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kestrel.llm.batches import is_held_out
from kestrel.llm.decontaminate import drop_contaminated
from kestrel.llm.mixing import mix_sources
from kestrel.llm.simhash import drop_near_duplicates
from kestrel.llm.token_files import VOCABULARY, encode_corpus
from kestrel.llm.toxicity import drop_toxic
from kestrel.session import work_path
from kestrel.sources.tables import read_table, write_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model accepts; it learns from the labelled ones."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels").where(~is_held_out("doc_id")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as its source's weight asks for."""
    return mix_sources(docs).select(docs.columns)


def as_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the written token files."""
    return encode_corpus(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), work_path(spark, "tokens"))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark items", without_benchmark_items),
    ("source weights", mixed),
    ("token files", as_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each reads what the one before has written."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), work_path(spark, f"stage{number}"))
    return docs
