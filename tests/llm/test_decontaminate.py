import random

from kestrel.llm import decontaminate
from kestrel.llm.decontaminate import drop_contaminated, leaked_items

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so") for b in ("na", "pe", "dri", "vo", "lu", "gas")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def brute_force(text, item):
    """Largest share of the item's five-word shingles in any window of its length."""
    a, b = text.lower().split(), item.lower().split()
    shingles = lambda w: [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
    wanted = shingles(b)
    best = 0.0
    for start in range(max(1, len(a) - len(b) + 1)):
        own = shingles(a[start:start + len(b)])
        best = max(best, sum(min(own.count(s), wanted.count(s)) for s in set(wanted)) / len(wanted))
    return best


def test_leaks_match_a_brute_force(spark):
    rng = random.Random(5)
    items = [prose(rng, n) for n in (12, 20, 35, 35, 60)]
    edited = items[4].split()
    edited[30] = "changed"
    texts = [prose(rng, 200) for _ in range(6)]
    texts += [f"{prose(rng, 50)} {item} {prose(rng, 30)}" for item in items]
    texts += [items[0], f"{items[1]} {items[2]}", " ".join(edited) + " " + prose(rng, 9),
              items[3][:len(items[3]) // 2] + " " + prose(rng, 40), "", None]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)],
                                 "doc_id long, text string, item_id int, start int")
    bench = spark.createDataFrame([*enumerate(items), (90, "too short"), (91, None), (92, items[0])],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in leaked_items(docs, bench).collect()}
    expected = {(i, j) for i, t in enumerate(texts) if t for j, item in [*enumerate(items), (92, items[0])]
                if brute_force(t, item) >= 0.8}
    assert len(expected) >= 10
    assert found == expected


def compare_with_brute_force(spark, texts, items):
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in leaked_items(docs, bench).collect()}
    shares = {(i, j): brute_force(t, item) for i, t in enumerate(texts) for j, item in enumerate(items)}
    assert found == {pair: share for pair, share in shares.items() if share >= 0.8}
    return found


def test_items_edited_at_their_start_or_end(spark):
    rng = random.Random(11)
    items = [prose(rng, n) for n in (38, 50)]
    texts = []
    for words in map(str.split, items):
        for n in (1, 4, 7):
            for edited in (["new"] * n + words[n:], words[:-n] + ["new"] * n, words[n:], words[:-n]):
                item = " ".join(edited)
                texts += [item, f"{prose(rng, 60)} {item}", f"{item} {prose(rng, 60)}"]
    assert len(compare_with_brute_force(spark, texts, items)) >= 60


def test_edits_near_the_limit_match_a_brute_force(spark):
    rng = random.Random(12)
    items, texts = [prose(rng, 54) for _ in range(25)], []
    for i, item in enumerate(items):
        words, n = item.split(), 5 + i % 3
        words[20:20 + n] = prose(rng, n).split()
        texts.append(" ".join([prose(rng, 6), *words]))
    assert 16 <= len(compare_with_brute_force(spark, texts, items)) < 25


def test_overlapping_items_and_a_crowded_bitmap(spark, monkeypatch):
    rng = random.Random(13)
    first = prose(rng, 40)
    second = " ".join(first.split()[-15:]) + " " + prose(rng, 25)
    texts = [" ".join(first.split()[10:25]) + " " + second, f"{first} {second}", f"{first} {' '.join(second.split()[15:])}"]
    assert len(compare_with_brute_force(spark, texts, [first, second])) == 5
    monkeypatch.setattr(decontaminate, "_MAX_CELL_BITS", 1)
    assert len(compare_with_brute_force(spark, texts, [first, second])) == 5


def test_case_and_punctuation_do_not_hide_a_leak(spark):
    item = "The quick grey fox, having slept, jumps over nine lazy dogs again."
    text = "Before. THE QUICK GREY FOX having slept --\njumps over nine lazy dogs again! After"
    docs = spark.createDataFrame([(None, text), (None, "clean text"), (5, None), (6, text), (6, text)],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = drop_contaminated(docs, bench)
    assert kept.columns == ["doc_id", "text"]
    assert sorted(map(tuple, kept.collect()), key=str) == [(5, None), (None, "clean text")]


def test_items_in_scripts_without_spaces(spark):
    items = ["水在标准大气压下的沸点是多少度", "น้ำเดือดที่อุณหภูมิกี่องศา"]
    docs = spark.createDataFrame([(i, f"前言。{item}。完") for i, item in enumerate(items)], "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.similarity) for r in leaked_items(docs, bench).collect()} == {(0, 0, 1.0), (1, 1, 1.0)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "a b c d e f g")], "item_id long, text string")
    assert leaked_items(docs.limit(0), bench).count() == 0
    assert leaked_items(docs, bench.limit(0)).count() == 0
    assert drop_contaminated(docs, bench.limit(0)).count() == 1
