"""CSV files with a header line."""

from __future__ import annotations

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from kestrel.sources.headed import load_headed

SCHEMA = StructType([StructField("id", LongType()), StructField("note", StringType()),
                     StructField("zip", StringType())])


def test_columns_are_found_by_name(spark, tmp_path):
    # Made-up rows with awkward texts.
    (tmp_path / "a.csv").write_text('id,note,zip\n1," a, ""b""\nc ",00501\n2,\\N,""\n', encoding="utf-8")
    (tmp_path / "b.csv").write_text('zip,id,note\n01000,3,ö\n', encoding="utf-8")
    got = load_headed(spark, str(tmp_path), SCHEMA, multi_line=True)
    assert got.schema == SCHEMA
    assert sorted(map(tuple, got.collect())) == [(1, ' a, "b"\nc ', "00501"), (2, None, ""), (3, "ö", "01000")]


def test_files_without_line_breaks_are_split(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,note,zip\n" + "7,x,1\n" * 3, encoding="utf-8")
    assert load_headed(spark, str(tmp_path), SCHEMA).count() == 3


def test_file_with_other_columns_is_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,note,zip\n1,x,1\n", encoding="utf-8")
    (tmp_path / "b.csv").write_text("id,note\n1,x\n", encoding="utf-8")
    with pytest.raises(ValueError, match="b.csv"):
        load_headed(spark, str(tmp_path), SCHEMA)
