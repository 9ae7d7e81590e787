"""Phrase mining against counts of every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from shelfwise.llm import phrases

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(rows, least, best):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(_LOWER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for k in range(1, 6):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    result = []
    for lang, f in counts.items():
        phrases_found = {p for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p[i:j] for p in phrases_found for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and f[p[i:j]] == f[p]}
        scored = []
        for p in phrases_found - covered:
            score, cut = min((1000 * f[p] * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        result += [(lang, rank, text.decode(), -a, left, right, totals[lang], -score)
                   for rank, (score, a, text, left, right) in enumerate(sorted(scored)[:best], 1)]
    return sorted(result)


def mined(spark, rows, least, best):
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    return sorted(tuple(r) for r in phrases.collocations(docs, least, best).collect())


def invented(rng, words, documents):
    vocabulary = [f"w{i}" for i in range(words)] + ["É", "Zz", "a\0b", "𝄞"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    fixed = [" ".join(rng.choices(vocabulary, k=rng.randrange(2, 9))) for _ in range(12)]
    return [("".join(rng.choice([" ", "  ", "\t", ", ", "\n"]) + (rng.choice(fixed) if rng.random() < 0.2 else rng.choices(vocabulary, weights)[0])
                     for _ in range(rng.randrange(60))), rng.choice(["en", "de", None])) for _ in range(documents)]


def test_equals_full_counts_with_ties_and_many_rounds(spark):
    rows = invented(random.Random(3), 60, 500) + [(None, "en"), ("", None), ("und und und", "und"), ("Aa aA aa AA, aa", "xx")] * 3
    for least, best in ((3, 15), (2, 10_000)):
        assert mined(spark, rows, least, best) == plain_collocations(rows, least, best)


def test_rare_first_words_settle_a_language_early(spark, monkeypatch):
    rounds = []
    leaders = phrases._leaders
    monkeypatch.setattr(phrases, "_leaders", lambda *a: rounds.append(1) or leaders(*a))
    rows = [("rare pair of words", "en")] * 5 + [("common " * 3000, "en")] * 4
    assert mined(spark, rows, 3, 1) == plain_collocations(rows, 3, 1)
    assert len(rounds) == 1  # "common" alone is never grown


def test_no_rows_and_no_frequent_words(spark):
    assert mined(spark, [("a b c", "en")], 2, 5) == []
    docs = spark.createDataFrame([("a b", "en", 1)], "text string, lang string, n int")
    assert phrases.collocations(docs.limit(0), 2, 5).count() == 0
