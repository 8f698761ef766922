"""Phrases against a plain count of all word sequences. All texts are made up for these tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from reelbase.llm import collocations

ODD = [None, "", " \t ", ".", "a", "New\tYork  City, new york. NEW YORK", "É é", "a\x1cb \x1c \x85", "x" * 3000,
       "so it goes\rso it goes\x0bso it goes"]


def plain(rows, least, share, best):
    """Counts every sequence of up to five words and applies the definitions one by one."""
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        own = counts.setdefault(lang, Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            own.update(tuple(words[i:j]) for i in range(len(words))
                       for j in range(i + 1, min(i + 5, len(words)) + 1))
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p[i:j] for p, a in phrases.items() for i in range(len(p))
                   for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * a >= share * phrases[p[i:j]]}
        scored = []
        for p in phrases.keys() - covered:
            score, k = min((1000 * f[p] * totals[lang] // (f[p[:k]] * f[p[k:]]), k)
                           for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -score)
                for i, (score, a, p, l, r) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


@pytest.mark.parametrize("sorted_rows", [1 << 20, 500])
def test_phrases_equal_plain_counts(spark, monkeypatch, sorted_rows):
    """Also with so few rows a task that most phrases lie across the edges of tasks."""
    monkeypatch.setattr(collocations, "SORTED_ROWS", sorted_rows)
    rng = random.Random(5)
    stock = ["the", "The", "of", "is", "a.", "b,", "über", "c"] + [f"w{i}" for i in range(60)]
    rows = [(rng.choice(["en", "en", "de", None]), " ".join(
        rng.choice(stock[:rng.choice([4, 68])]) for _ in range(rng.randrange(80)))) for _ in range(300)]
    # A third of all rows are one phrase.
    rows += [("en", "once upon a time there was")] * 150 + [("en", text) for text in ODD] * 6
    docs = spark.createDataFrame(
        [(*row, "x", i) for i, row in enumerate(rows)], "lang string, text string, phrase string, N long")
    got = collocations.collocations(docs.repartition(5), least=6, share=90, best=40)
    assert sorted(map(tuple, got.collect())) == plain(rows, 6, 90, 40)
    assert collocations.collocations(docs.limit(0), least=6).collect() == []


def test_few_tasks_write_each_suffix(spark, monkeypatch):
    """However many parts the texts come in; sums that a task can't hold are written early."""
    docs = spark.createDataFrame([("en", "so it goes")] * 400, "lang string, text string").repartition(100)
    every_slot = np.full(collocations.SLOTS // 8, 255, np.uint8)
    for held in (collocations.HELD_ROWS, 0):
        monkeypatch.setattr(collocations, "HELD_ROWS", held)
        rows = collocations.frequent_suffixes(docs, every_slot).collect()
        assert len(rows) <= 3 * spark.sparkContext.defaultParallelism
        assert sum(row.n for row in rows) == 1200


def test_equal_parts_are_leading_phrases():
    rng = np.random.default_rng(2)
    keys, weights = rng.integers(0, 3, (500, 4)), rng.integers(1, 5, 500)
    expected = Counter()
    for row, weight in zip(keys.tolist(), weights.tolist()):
        for depth in range(1, 5):
            expected[tuple(row[:depth])] += weight
    got = {tuple(keys[row, :depth].tolist()): n
           for row, depth, n in collocations.equal_parts(keys, weights, 20)}
    assert got == {p: n for p, n in expected.items() if n >= 20}
