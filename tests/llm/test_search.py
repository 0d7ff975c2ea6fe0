"""Ranked search against scores of all documents."""

import math
import random
import re
from collections import Counter

import numpy as np

from kestrel.llm import search
from kestrel.session import work_path


def brute_force(docs, items, top):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
                                 re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        scores = []
        for i, own in counts:
            m = 25 + 75 * sum(own.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (
                1_000_000_000 * own[t] // (1000 * own[t] + 8 * m)) for t in terms(text) if own[t])
            scores += [(-score, -1 if i is None else i)] if score else []
        found += [(item, rank, None if i < 0 else i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1)]
    return found


def invented(rng, n):
    return " ".join(rng.choice(["The", "of", "x-1", "É", "中文", f"w{int(rng.expovariate(.02))}"]) for _ in range(n))


def test_search_matches_scores_of_all_documents(spark):
    rng = random.Random(12)
    texts = [None, "", " -- ", "of", "The " * 5000, *(invented(rng, rng.choice([3, 40, 200, 2000])) for _ in range(400))]
    docs = [(None, invented(rng, 50)), *enumerate(texts), (9, texts[9]), (9, texts[9])]
    items = [(1, None), (2, ""), (3, "unknown words only"), (4, texts[20][:300]), (None, "w7 w9 THE the"), (7, "of")]
    items += [(100 + i, invented(rng, 30)) for i in range(40)]
    frame = spark.createDataFrame([(*d, 1, "own") for d in docs], "doc_id long, text string, height int, term string").repartition(6)
    queries = spark.createDataFrame([(*i, "own") for i in items], "item_id long, text string, docs string")
    index = search.build_index(frame, work_path(spark, "index"))
    key = lambda row: (row[0] or 0, row[1])
    for top in (10, 3):
        found = search.search_documents(frame, queries, index, top).collect()
        assert sorted(map(tuple, found), key=key) == sorted(brute_force(docs, items, top), key=key)
    assert search.search_documents(frame, queries.limit(0), index).count() == 0
    empty = search.build_index(frame.limit(0), work_path(spark, "index"))
    assert search.search_documents(frame.limit(0), queries, empty).count() == 0


def test_signatures_rule_most_documents_out():
    rng = random.Random(13)
    texts = [" ".join(f"w{rng.randrange(20_000)}" for _ in range(200)) for _ in range(800)]
    blocks, held = search._signature_blocks(texts, np.arange(800))
    text = texts[5].split()[:40]
    terms = sorted(set(text))
    queries = search.Queries([1], terms, [(np.arange(len(terms)), np.full(len(terms), 1000))], 800, 160_000)
    bounds = np.concatenate([queries.bounds(b)[0] for b in blocks.itertuples()])
    ids = np.concatenate([np.frombuffer(b.ids, np.int64) for b in blocks.itertuples()])
    exact = np.array([queries.score(0, Counter(texts[i].split()), 200) for i in ids])
    assert (bounds >= exact).all()
    assert (bounds < exact.max() / 2).sum() == 799
