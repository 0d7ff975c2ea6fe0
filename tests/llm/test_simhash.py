import numpy as np
import pytest
import xxhash

from kestrel.llm import simhash as sh


def brute_components(prints):
    parent = list(range(len(prints)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if bin((prints[i] ^ prints[j]) & (2**64 - 1)).count("1") <= 4:
                a, b = find(i), find(j)
                parent[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(prints))]


def near_copies(rng, groups, members, flips):
    keys = []
    for centre in rng.integers(0, 2**63, groups):
        for _ in range(members):
            key = int(centre)
            for bit in rng.choice(64, flips):
                key ^= 1 << int(bit)
            keys.append(key)
    return sorted(set(keys))


@pytest.mark.parametrize("groups,members,flips", [(40, 1, 0), (6, 12, 3), (2, 150, 5)])
def test_trie_join_finds_the_components_of_a_brute_force(groups, members, flips):
    keys = near_copies(np.random.default_rng(7), groups, members, flips)
    found = sh.trie_components(np.zeros(len(keys), int), np.array(keys, np.uint64), 4)
    assert found.tolist() == brute_components(keys)


def test_trie_join_in_small_pieces_gives_the_same(monkeypatch):
    keys = near_copies(np.random.default_rng(8), 3, 60, 4)
    monkeypatch.setattr(sh, "_PAIRS_AT_ONCE", 7)
    found = sh.trie_components(np.zeros(len(keys), int), np.array(keys, np.uint64), 4)
    assert found.tolist() == brute_components(keys)


def test_fingerprint_counts_repeated_shingles():
    words = "a b c d e a b c d e A b".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).lower(), 42) for i in range(9)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 9)
    assert sh.simhash("a b\nc  d e a\tb c d e A b ") % 2**64 == expected
    assert sh.simhash("One two") % 2**64 == xxhash.xxh64_intdigest("one two", 42)
    assert sh.simhash(None) == sh.simhash(" \n") == 0


def test_components_match_a_brute_force(spark):
    rng = np.random.default_rng(3)
    base = [" ".join(rng.choice(["red", "blue", "sun", "oak", "tin", "fog"], 300)) for _ in range(5)]
    texts = [None, "", "é", *base, *base, *(t + " end" for t in base), *(t.replace("sun", "moon", 1) for t in base)]
    rows = [(i + 10, t, "x") for i, t in enumerate(texts)] + [(None, base[0], "x"), (12, "é", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, root string")
    prints = [sh.simhash(r[1]) for r in rows]
    groups = brute_components(prints)
    expected = []
    for i, row in enumerate(rows):
        ids = [r[0] for r, g in zip(rows, groups) if g == groups[i] and r[0] is not None]
        expected.append((row[0], f"{prints[i] % 2**64:016x}", min(ids)))
    found = [tuple(r) for r in sh.near_duplicate_components(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)

    kept = sh.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({e[2] for e in expected})


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert sh.near_duplicate_components(empty).count() == 0
    assert sh.drop_near_duplicates(empty).count() == 0


def test_chain_of_links_is_one_component(spark):
    from kestrel.llm.components import connected_components
    links = [(i + 1, i) for i in range(50)] + [(100, 90), (90, 100), (7, 7), (200, 201), (201, 202)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(51)}, 90: 90, 100: 90, 200: 200, 201: 200, 202: 200}
