"""Periodic runs against a plain search of all lags. All texts are made up for these tests."""

import hashlib
import random

import pytest

from reelbase.llm import periodic_runs, queries

ODD = [None, "", "  \t ", "a", "b b b b b", "b b b b b b", "x\tx\nx x x x x", "a\x1c a\x1c a\x1c a\x1c a\x1c a\x1c",
       "é ü é ü é ü é ü z", "long " * 20_000]


def all_runs(words):
    """(start, length, period) of every run, by start and period, trying every lag everywhere."""
    found = {}
    for lag in range(1, len(words) // 4 + 1):
        at = 0
        while at + lag < len(words):
            end = at
            while end + lag < len(words) and words[end] == words[end + lag]:
                end += 1
            if end - at + lag >= max(6, 4 * lag) and end > at:
                found.setdefault((at, end - at + lag), lag)
            at = end + 1
    return sorted(((s, n, lag) for (s, n), lag in found.items()), key=lambda r: (r[0], r[2]))


def without_repeats(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


@pytest.mark.parametrize("stock", [1, 2, 3, 30])
def test_runs_equal_a_search_of_all_lags(stock):
    rng = random.Random(stock)
    texts = []
    for _ in range(150):
        words = [str(rng.randrange(stock)) for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(3)):
            unit = [str(rng.randrange(stock)) for _ in range(rng.randrange(1, 9))]
            at = rng.randrange(len(words) + 1)
            words[at:at] = (unit * 12)[:rng.randrange(1, 70)]
        texts.append(words)
    runs, collapsed = periodic_runs.collapse([" ".join(words).encode() for words in texts])
    for words, got, rest in zip(texts, runs, collapsed):
        assert got == all_runs(words)
        assert rest.decode() == without_repeats(words, got)


def test_odd_rows_keep_their_columns_and_have_digests(spark):
    docs = spark.createDataFrame(
        [(i, t, "kept", "old") for i, t in enumerate(ODD + ODD)],
        "doc_id long, text string, size string, RUNS string")
    rows = sorted(periodic_runs.with_runs(docs).collect(), key=lambda r: r["doc_id"])
    digests = sorted(queries.run_digests(docs).collect(), key=lambda r: r["doc_id"])
    assert len(rows) == 2 * len(ODD) and {r["size"] for r in rows} == {"kept"}
    for row, digest, text in zip(rows, digests, ODD + ODD):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [(0, 20_000, 1)] if len(words) == 20_000 else all_runs(words)
        assert [tuple(run) for run in row["runs"]] == runs
        assert row["collapsed"] == without_repeats(words, runs)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        assert tuple(digest)[1:5] == (len(runs), *longest)
        assert digest["exponent_milli"] == (1000 * longest[1] // longest[2] if runs else None)
        assert digest["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        assert digest["collapsed_sha256"] == hashlib.sha256(row["collapsed"].encode()).hexdigest()
    assert periodic_runs.with_runs(docs.limit(0)).collect() == []
