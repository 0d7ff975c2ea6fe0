"""Corpus operators against brute-force versions, round trips and held-out accuracy."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kestrel.llm import languages, licenses, mixing, quality, token_counts, token_files, toxicity, warc
from kestrel.session import work_path

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)
TEXTS = [None, "", " ", "\n\n", "One two.", "It's 10 km  away,\n\tisn't it?", "café 中文 \U0001F600 İ",
         "a<|endoftext|>b <|endoftext|>", "aaaa" * 300, "word " * 30_000, "x" * 50_000, "same text", "same text"]
COLUMNS = "doc_id long, text string, lang string, source string, n_words int, score string, tokens int"


def documents(spark, texts=TEXTS):
    """Made-up rows with a null id, a repeated id and columns that operators also use."""
    rows = [(i, t, None if i % 3 else "xx", None if i % 2 else "s", i, "own", i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id", None, None, 0, None, 0), rows[-1] if rows else (0, *[None] * 6)]
                                 if texts else [], COLUMNS)


def test_token_counts_are_those_of_the_library(spark):
    library = Tokenizer.from_file(VOCABULARY)
    found = token_counts.with_token_count(documents(spark), VOCABULARY, "found").select("text", "found").collect()
    assert len(found) == len(TEXTS) + 2
    assert all(r.found == len(library.encode(r.text or "", add_special_tokens=False).ids) for r in found)


def test_token_files_give_back_every_id_in_order(spark):
    library = Tokenizer.from_file(VOCABULARY)
    path = work_path(spark, "tokens")
    token_files.write_token_files(documents(spark), VOCABULARY, path)
    found = token_files.read_token_files(spark, path).orderBy("start").collect()
    ids = [np.frombuffer(r.ids, "<u4").tolist() for r in found]
    assert [r.start for r in found] == [0, *np.cumsum([len(x) for x in ids])[:-1].tolist()]
    expected = [(None, "no id"), *sorted([*enumerate(TEXTS), (len(TEXTS) - 1, TEXTS[-1])], key=lambda r: r[0])]
    assert [r.doc_id for r in found] == [i for i, _ in expected]
    assert ids == [[*library.encode(t or "", add_special_tokens=False).ids, 0] for _, t in expected]


def test_words_are_divided_and_encoded_as_by_the_library():
    library = Tokenizer.from_file(VOCABULARY)
    parts = ["a", "é", "'s", " ", "  ", "\n", "\x85", "\xa0", "\u2003", "\u3000", "\x1c", "\0", "1", "<|endoftext|>", "<|", "!", "漢"]
    rng = random.Random(2)
    texts = [None, "", "a b\0c b b\0", *("".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(2000))]
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    encoder = token_files.WordEncoder(library, max_words=50)
    for run in (texts[:900], texts[900:900], texts[900:]):
        found = [ids[end - size:end].tolist() for ids, sizes in token_files.encode_texts(pa.array(run, pa.string()), encoder)
                 for size, end in zip(sizes, np.cumsum(sizes))]
        assert found == [expected.pop(0) for _ in run]
    counts = token_counts.count_tokens([t or "" for t in texts], token_counts.load_rules(VOCABULARY))
    assert counts.tolist() == [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]


def test_encoders_of_one_process_leave_no_memory_behind():
    words = [f" {number:x}" for number in range(100_000, 140_000)]

    def used_after_another():
        token_files.WordEncoder(Tokenizer.from_file(VOCABULARY)).encode(words)
        with open("/proc/self/statm") as memory:
            return int(memory.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 2**20

    *_, settled = (used_after_another() for _ in range(4))
    *_, later = (used_after_another() for _ in range(8))
    assert later - settled < 12


def test_blocks_with_outliers_come_back():
    rng = np.random.default_rng(1)
    ids = np.concatenate([rng.integers(5, 90, 3000), [4_000_000_000, 0], np.full(1500, 7)]).astype(np.uint32)
    starts, lowest, counts, widths, data = token_files.pack_blocks(ids)
    assert counts.sum() > 0 and len(data) < 2 * len(ids)
    assert (token_files.unpack_blocks(starts, lowest, counts, widths, data, len(ids)) == ids).all()


def invented(rng, parts, n):
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(4)
    parts = {"aa": ["the", "ing", "er", "th"], "bb": ["eau", "que", "oi", "le"], "cc": ["sch", "ung", "ei", "z"]}
    rows = [(i, invented(rng, parts[lang], 30), lang) for i, lang in enumerate(list(parts) * 40)]
    pieces = languages.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], languages.VOCABULARY))
    model = languages.train_languages(spark.createDataFrame(
        [*rows, (None, None, "aa"), (900, "x", None)], "doc_id long, text string, lang string"), pieces)
    assert model.languages == ["aa", "bb", "cc"]
    unseen = [(invented(rng, parts[lang], 5), lang) for lang in list(parts) * 20]
    found = languages.with_language(spark.createDataFrame(unseen, "text string, lang string"), model).collect()
    assert all(r.lang_pred == r.lang and 0.5 < r.score <= 1 for r in found)
    odd = languages.with_language(documents(spark).drop("score"), model).collect()
    wordless = {r.text for r in odd if r.lang_pred == "und"}
    assert wordless == {t for t in TEXTS if not any(map(str.isalpha, t or ""))}
    none = languages.train_languages(spark.createDataFrame([], "doc_id long, text string, lang string"), pieces)
    assert {r.lang_pred for r in languages.with_language(documents(spark).drop("score"), none).collect()} == {"und"}


def test_word_probability_sums_all_segmentations():
    from kestrel.llm.lookup import KeyTable
    pieces = {"▁a": .2, "b": .1, "▁ab": .3, "c": .05, "bc": .15, "▁": .01, "a": .02}
    order = sorted(pieces, key=languages._hash)
    table = KeyTable(np.array([languages._hash(p) for p in order], np.uint64), np.arange(len(order)))
    chances = np.array([[pieces[p]] for p in order])

    def brute(word):
        if not word:
            return 1.0
        return sum((pieces.get(word[:i], languages._UNSEEN if i == 1 else 0)) * brute(word[i:])
                   for i in range(1, len(word) + 1))
    words = ["abc", "ab", "q", "cabcb", "abcabcabcabca"]
    logs = languages.Segmentations(words, table, 3).log_probabilities(chances)[:, 0]
    assert np.allclose(logs, [np.log(brute("▁" + w)) for w in words])


def test_long_pieces_and_long_words_count():
    pieces = languages.pieces_of(["▁", "donaudampfschiff", "a", "b"])
    chance = {"donaudampfschiff": (.5, .1), "a": (.1, .4), "b": (.1, .2), "▁": (.3, .3)}
    order = {languages._hash(p): c for p, c in chance.items()}
    model = languages.LanguageModel(["xx", "yy"], pieces, np.array([order[h] for h in pieces.hashes.tolist()]))
    words = ["donaudampfschiff", "ab" * 1000, "a" * 5000]
    logs = languages.word_log_probabilities(words, model, pieces.table())
    assert np.allclose(logs[0], np.log([.3 * .5, .3 * .1]))
    assert np.allclose(logs[1], np.log(.3) + 1000 * np.log([.1 * .1, .4 * .2]))
    assert np.allclose(logs[2], np.log(.3) + 5000 * np.log([.1, .4]))
    for word in ("q", "bdonaudampfschiffaq" * 9, "donaudampfschiff"):
        single = languages.long_word_log_probability(word, model, pieces.table())
        together = languages.Segmentations([word, "a"], pieces.table(), pieces.max_chars).log_probabilities(model.probabilities)
        assert np.allclose(single, together[0])


def test_licence_rules_suppress_what_lies_inside(spark):
    text = ("Licensed under the terms of the GNU Lesser General Public License, v 2.1 or CC-BY-NC-SA 4.0. "
            "SPDX-License-Identifier: MIT License. Released under the MIT License!")
    docs = documents(spark, [*TEXTS, text]).drop("n_words")
    found = {r.text: r for r in licenses.with_licenses(docs).collect()}
    assert [x.label for x in found[text].licenses] == ["lgpl-2.1", "cc-by-nc-sa", "mit", "mit"]
    assert [(x.label, x.start) for x in found[text].phrases] == [("cc-by-nc", 15), ("mit", 27)]
    assert all(not r.licenses for t, r in found.items() if t != text)
    words = lambda t: len(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or ""))
    assert all(r.n_words == words(t) for t, r in found.items())


def test_real_licence_statements(spark):
    expected = {
        "SPDX-License-Identifier: MIT": "mit", "Apache-2.0": "apache-2", "BSD-3-Clause": "bsd-3", "MPL-2.0": "mpl-2",
        "ISC": "isc", "It is licensed under MIT.": "mit", "Use it under Apache 2.0.": "apache-2",
        "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
        "Redistribution and use in source and binary forms, with or without": "bsd",
        "Creative Commons Attribution 4.0": "cc-by", "2-clause BSD": "bsd-2",
        "It was placed in the public\ndomain.": "public-domain", "Er kam mit dem Zug.": None}
    docs = spark.createDataFrame([(t,) for t in expected], "text string")
    found = {r.text: [x.label for x in r.licenses] for r in licenses.with_licenses(docs).collect()}
    assert found == {t: [label] if label else [] for t, label in expected.items()}


def test_text_statistics_match_a_brute_force(spark):
    rng = random.Random(2)
    passage = invented(rng, ["ab", "cd", "ef"], 12)
    texts = [*TEXTS, f"{passage} x y z {passage}\nline\nline\n \n#a $b [c]", " ".join(["a b c"] * 20)]

    def brute(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\x0b\x0c\r")]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>\[\]]", text or "")) -
                len(re.findall(r"[\[\]]", text or "")), len(lines) - len(set(lines)),
                len({j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}))
    found = quality.text_statistics(documents(spark, texts).select("doc_id", "text", F.col("text").alias("own"))).collect()
    assert all((r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute(r.own) for r in found)


def test_outliers_of_a_group_are_rejected(spark):
    rng = random.Random(3)
    clean = [(i, invented(rng, ["ab", "cde", "fg"], 80), "xx", "s") for i in range(300)]
    junk = [(1000 + i, " ".join(f"{w}$$#%" for w in invented(rng, ["ab", "cd"], 80).split()), "xx", "s") for i in range(20)]
    docs = spark.createDataFrame([*clean, *junk, (5000, None, None, None)], "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality.judge_quality(docs).where("kept").collect()}
    assert kept == {r[0] for r in clean}
    assert quality.judge_quality(docs.limit(0)).count() == 0


def test_outliers_of_small_groups_are_rejected(spark):
    rng = random.Random(8)
    text = lambda: invented(rng, ["ab", "cde", "fg"], 80)
    clean = [(i, text(), "xx" if i < 150 else f"l{i % 9}", f"s{i % 30}") for i in range(300)]
    junk = [(1000 + i, " ".join(f"{w}$$#%" for w in text().split()), lang, "s1") for i, lang in enumerate(["xx", "l1", None])]
    docs = spark.createDataFrame([*clean, *junk], "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality.judge_quality(docs).where("kept").collect()} == {r[0] for r in clean}


def test_sources_are_repeated_up_to_the_limit(spark):
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.lit("some text here").alias("text"),
        F.when(F.col("id") < 3000, "large").when(F.col("id") < 3900, "middle").alias("source"), F.lit(1).alias("block"))
    used = mixing.mix_sources(docs, max_repeats=2.0)
    counts = {r.source: (r.n, r.docs) for r in used.groupBy("source").agg(
        F.count("*").alias("n"), F.countDistinct("doc_id").alias("docs")).collect()}
    assert counts["large"] == (3000, 3000)
    assert counts[None][1] == 100 and abs(counts[None][0] - 200) <= 2
    assert counts["middle"][1] == 900 and 900 < counts["middle"][0] < 1800
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    sources = spark.createDataFrame([("a", 900), ("b", 90), ("c", 10)], "mix_source string, tokens long")
    exponent = mixing.find_exponent(sources, None, entropy_share=0.9)
    weights = np.array([0.9, 0.09, 0.01]) ** exponent
    weights /= weights.sum()
    assert abs(-(weights * np.log(weights)).sum() / np.log(3) - 0.9) < 1e-4


def test_feature_sets_are_those_of_single_texts_in_four_bytes():
    texts = ["one two one two", "", "three four five"]
    found = toxicity.feature_sets(texts)
    assert [f.tolist() for f in found] == [sorted(set(toxicity.hashed_features([t])[0].tolist())) for t in texts]
    assert all(f.itemsize == 4 for f in found)


def test_toxic_words_are_learnt(spark):
    rng = random.Random(6)
    # Made-up texts: "vile" and "scum" stand for insults.
    rows = [(i, invented(rng, ["ab", "cd", "ef"], 40) + (" you vile scum" if i % 4 == 0 else ""), int(i % 4 == 0))
            for i in range(800)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs, labels = table.select("doc_id", "text"), table.where("doc_id < 600").select("doc_id", "toxic")
    kept = {r.doc_id for r in toxicity.drop_toxic(docs, labels).collect()}
    assert kept == {i for i, _, toxic in rows if not toxic}
    assert toxicity.drop_toxic(documents(spark), labels.limit(0)).count() == len(TEXTS) + 2


def test_archives_give_back_pages_and_revisits(spark):
    long, other = "<p>" + "é long page " * 100, "<p>" + "other " * 300
    # Made-up pages; one holds what looks like the end and start of a record.
    pages = [(1, "http://a/x", long), (2, None, long), (9, "http://a/b c", long), (3, "u", "short"), (4, "u", "short"),
             (5, "u", None), (6, "u", "a\r\n\r\nWARC/1.1\r\n\r\n"), (7, "u", other), (7, "u", other)]
    path = work_path(spark, "warc")
    warc.write_captures(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    rows = warc.assemble_captures(warc.read_records(spark, path)).collect()
    assert len(rows) == len(set(pages))
    by_url = {r.response.target_uri: r for r in rows}
    assert by_url["http://a/b%20c"].response.payload.decode() == long
    assert by_url["http://a/x"].response.record_type == "revisit"
    assert by_url["http://a/x"].response.refers_to == by_url["http://a/b%20c"].response.record_id
    assert by_url["http://a/x"].response.payload_digest == hashlib.sha1(long.encode()).hexdigest()
    assert all(r.request and r.metadata for r in rows)


@pytest.mark.parametrize("operator", [
    lambda docs: licenses.with_licenses(docs), lambda docs: token_counts.with_token_count(docs, VOCABULARY),
    lambda docs: quality.text_statistics(docs)])
def test_no_documents(spark, operator):
    assert operator(documents(spark, [])).count() == 0
