"""Collocations against a brute-force version."""

import random
import re
from collections import Counter

from kestrel.llm import phrases


def brute_force(rows, min_count, top):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.setdefault(lang, Counter()).update(
                tuple(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    found = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        kept = []
        for p, a in frequent.items():
            if any(100 * b >= 50 * a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
                   for q, b in frequent.items() if len(q) > len(p)):
                continue
            score, k = min((1_000_000 * a * a // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        found += [(lang, rank, p.decode(), -a, l, r, totals[lang], -score)
                  for rank, (score, a, p, l, r) in enumerate(sorted(kept)[:top], 1)]
    return found


def test_collocations_match_a_brute_force(spark):
    rng = random.Random(5)
    words = ["new", "york", "San", "josé", "of", "the", "İx", "a\x00b", "中文", "end.", "so,", "x;y", "u v", "lyon\n"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(60)]
    rows = [(rng.choice(["en", "fr", None]), t) for t in texts]
    rows += [("en", None), ("en", ""), (None, " \t. "), ("fr", "aa bb\tcc " * 3000), ("en", "to be or not " * 9)] + rows[:5]
    docs = spark.createDataFrame([(*r, 1, "own") for r in rows], "lang string, text string, times int, phrase string")
    for top in (2000, 7):
        found = phrases.find_collocations(docs, min_count=4, top=top).collect()
        assert sorted(map(tuple, found)) == sorted(brute_force(rows, 4, top))
    assert phrases.find_collocations(docs.limit(0)).count() == 0


def test_repeated_passages_share_chunks():
    passage = " ".join(f"word{i * i}" for i in range(300)) + " "
    inside = Counter(phrases.parse_chunks("before it " + passage + "after", 2))
    assert len(inside & Counter(phrases.parse_chunks(passage, 2))) >= len(inside) / 2
