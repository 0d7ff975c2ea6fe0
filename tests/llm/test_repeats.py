"""Removal of repeated passages against a brute-force version."""

import random
import re

from kestrel.llm import repeats


def brute_force(rows, window):
    """Kept words of each document, the rows being in the order of their ids."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    seen, kept = set(), []
    for own in words:
        gone = set()
        for i in range(len(own) - window + 1):
            key = tuple(own[i:i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        kept.append((len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)))
    return kept


def test_repeats_match_a_brute_force(spark):
    rng = random.Random(9)
    text = lambda n: [rng.choice(["a", "The", "of", "é", "中文", "x\xa0y", f"w{rng.randrange(400)}"]) for _ in range(n)]
    shared = [text(n) for n in (19, 20, 21, 35, 60, 200)]
    texts = [None, "", " \n ", "one", " ".join(shared[1]), "loop " * 500, "a b c " * 200]
    for i in range(120):
        parts = [text(rng.randint(0, 40)) if rng.random() < .5 else rng.choice(shared) for _ in range(rng.randint(1, 5))]
        texts.append(rng.choice([" ", "\n", " \t"]).join(w for p in parts for w in p))
    texts += texts[20:40]
    rows = [(None, "no id " + " ".join(shared[3])), *((7 * i, t) for i, t in enumerate(texts))]
    shuffled = rng.sample(rows, len(rows))
    docs = spark.createDataFrame([(*r, "own", 1, 2) for r in shuffled],
                                 "doc_id long, text string, kept string, start int, anchor int").repartition(5)
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeats.remove_repeats(docs).collect()}
    expected = brute_force(rows, 20)
    assert len(found) == len(rows)
    assert [found[i] for i, _ in rows] == expected
    assert sum(removed for _, removed, _ in expected) > 1000


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    line = " ".join(f"w{i}" for i in range(30))
    # One row given twice is one document; another text under its id is a second one.
    rows = [(1, line), (1, line), (1, "x " + line)]
    found = [(r.text, r.n_removed) for r in repeats.remove_repeats(spark.createDataFrame(rows, schema)).collect()]
    assert found[0] == found[1] and sorted(n for _, n in found) in ([0, 0, 30], [0, 30, 30])
    assert repeats.remove_repeats(spark.createDataFrame([], schema)).count() == 0
    assert repeats.remove_repeats(spark.createDataFrame([(1, "short")], schema)).first().kept == "short"
