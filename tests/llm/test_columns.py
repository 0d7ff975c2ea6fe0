"""Operators leave alone columns that have the names they work with."""

from pyspark.sql import functions as F

from kestrel.llm import mixing, simhash, toxicity


def test_columns_with_clashing_names_stay(spark):
    own = {"fingerprint": "a", "root": "b", "component_id": "c", "first_id": "d", "toxic_score": "e", "mix_source": "f",
           "mix_block": "g", "tokens": "h", "copies": "i", "own_fingerprint": "j"}
    docs = spark.range(12).select(F.col("id").alias("doc_id"), F.concat(F.lit("some text number "), F.col("id") % 6).alias("text"),
                                  F.lit("s").alias("source"), *[F.lit(v).alias(k) for k, v in own.items()])
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    for kept in (simhash.drop_near_duplicates(docs), toxicity.drop_toxic(docs, labels)):
        assert kept.columns == docs.columns
        assert {tuple(r) for r in kept.select(*own).collect()} == {tuple(own.values())}
    mixed = mixing.mix_sources(docs)
    assert len(set(mixed.columns)) == len(mixed.columns)
    rest = [c for c in own if c != "mix_block"]
    assert {tuple(r) for r in mixed.select(*rest).collect()} == {tuple(own[c] for c in rest)}
