"""Periodic runs: stretches of a text that repeat a word sequence over and over.

A run is a stretch of consecutive words with smallest period ``p`` (words ``p`` apart are
equal) that no neighbouring word extends and that repeats its period at least ``REPEATS``
times. Every word of a run therefore occurs that often inside it, so a word that is rarer
within a segment is in no run and splits the segment. Counting anew inside the parts splits
them further, until every word of a segment is frequent there. Ordinary prose falls apart
completely in a few rounds; only what survives is scanned for words that recur at a lag.

Defined results: a text that is null or has no words has no runs and collapses to the empty
text; words are compared byte by byte; repeated rows are separate documents; an empty table
gives an empty table; other columns pass through, but for columns named like the added ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reelbase.llm.batches import with_columns

# Times that a run repeats its period, at least, and its least number of words.
REPEATS = 4
SHORTEST = 6
# Multiplier of the sequence hashes, odd so that powers never vanish. Equal words always have
# equal hashes, and every match of hashes is checked word by word.
HASH_BASE = 0x9E3779B97F4A7C15

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def frequent_segments(words: np.ndarray, segments: np.ndarray) -> list[tuple[int, int]]:
    """(first, end) places of the stretches in which each word occurs ``REPEATS`` times or more.

    ``words`` numbers the words of several texts end to end, ``segments`` numbers the texts.
    All segments of a round are counted and split together.
    """
    places, done = np.arange(len(words)), []
    segments = segments.astype(np.int64)
    while len(places):
        keys = segments * (int(words.max()) + 1) + words[places]
        _, kinds, counts = np.unique(keys, return_inverse=True, return_counts=True)
        rare = counts[kinds] < REPEATS
        starts = np.flatnonzero(np.diff(segments, prepend=-1))
        split = np.logical_or.reduceat(rare, starts)
        ends = np.append(starts[1:], len(places))
        for start, end in zip(starts[~split], ends[~split]):
            if end - start >= SHORTEST:
                done.append((int(places[start]), int(places[start]) + int(end - start)))
        left = np.repeat(split, ends - starts) & ~rare
        places, segments = places[left], segments[left]
        new = (np.diff(places, prepend=-2) != 1) | (np.diff(segments, prepend=-1) != 0)
        segments = np.cumsum(new) - 1
        long_enough = (np.bincount(segments) >= SHORTEST)[segments] if len(places) else left[:0]
        places, segments = places[long_enough], segments[long_enough]
    return done


def _agree(words: np.ndarray, place: int, lag: int) -> tuple[int, int]:
    """The stretch around ``place`` whose words all equal the word ``lag`` places later."""
    later, last = place, len(words) - lag
    size = 64
    while later < last:
        end = min(later + size, last)
        differ = np.flatnonzero(words[later:end] != words[later + lag:end + lag])
        if len(differ):
            later += int(differ[0])
            break
        later, size = end, 2 * size
    earlier, size = place, 64
    while earlier > 0:
        start = max(earlier - size, 0)
        differ = np.flatnonzero(words[start:earlier] != words[start + lag:earlier + lag])
        if len(differ):
            earlier = start + int(differ[-1]) + 1
            break
        earlier, size = start, 2 * size
    return earlier, later


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of one segment, by rising period.

    A run of period ``p`` fills ``REPEATS - 1`` neighbouring blocks of ``p`` words wherever the
    blocks begin. So only blocks at multiples of ``p`` are compared, by their hashes, which takes
    ``n / p`` steps for a lag and not ``n``.
    """
    n, found = len(words), []
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(n + 1, HASH_BASE, np.uint64))
        sums = np.concatenate([np.zeros(1, np.uint64),
                               np.cumsum((words.astype(np.uint64) + np.uint64(1)) * powers[:n])])
    # The end of the run that reaches farthest among those that hold a place.
    reach = np.zeros(n + 1, np.int64)
    for period in range(1, n // REPEATS + 1):
        blocks = np.diff(sums[::period])
        same = blocks[:-1] * powers[period - 1] == blocks[1:]
        hits = np.flatnonzero(same[:-1] & same[1:]) * period
        # What lies inside a run of a smaller period is that run again.
        hits = hits[reach[hits] < hits + (REPEATS - 1) * period]
        at = 0
        while at < len(hits):
            start, end = _agree(words, int(hits[at]), period)
            length = end - start + period
            if length >= max(SHORTEST, REPEATS * period) and reach[start] < start + length:
                found.append((start, length, period))
                np.maximum(reach[start:start + length], start + length,
                           out=reach[start:start + length])
            at = max(at + 1, int(np.searchsorted(hits, end - period, "right")))
    return found


def collapse(texts: list[bytes | None]) -> tuple[list[list[tuple[int, int, int]]], list[bytes]]:
    """The runs of each text, and its words with every run cut down to one period."""
    split = [text.split() if text else [] for text in texts]
    sizes = np.array([len(words) for words in split], np.int64)
    first = np.concatenate([[0], np.cumsum(sizes)])
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if first[-1]:
        flat = pa.array([word for words in split for word in words], pa.large_binary())
        codes = flat.dictionary_encode().indices.to_numpy().astype(np.int64)
        for start, end in frequent_segments(codes, np.repeat(np.arange(len(texts)), sizes)):
            row = int(np.searchsorted(first, start, "right")) - 1
            runs[row] += [(start - int(first[row]) + s, length, period)
                          for s, length, period in runs_of(codes[start:end])]
    collapsed = []
    for words, own in zip(split, runs):
        if own:
            own.sort(key=lambda run: (run[0], run[2]))
            kept = np.ones(len(words), bool)
            for start, length, period in own:
                kept[start + period:start + length] = False
            words = [words[i] for i in np.flatnonzero(kept)]
        collapsed.append(b" ".join(words))
    return runs, collapsed


def with_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``runs`` (start, length, period; by start, then period) and ``collapsed``.

    ``start`` numbers words from 0. ``collapsed`` joins the words that are left by one blank;
    of each run, only its first period is left.
    """
    def compute(texts: pa.Array) -> list[pa.Array]:
        # bytes.split() parts at exactly the ASCII blanks, so other blanks stay inside words.
        runs, collapsed = collapse(texts.cast(pa.large_binary()).to_pylist())
        flat = np.array([run for own in runs for run in own], np.int64).reshape(-1, len(RUN))
        offsets = np.concatenate([[0], np.cumsum([len(own) for own in runs])]).astype(np.int32)
        structs = pa.StructArray.from_arrays(
            [pa.array(flat[:, i]) for i in range(len(RUN))], names=RUN.names)
        return [pa.ListArray.from_arrays(pa.array(offsets), structs),
                pa.array(collapsed, pa.binary()).cast(pa.string())]

    return with_columns(docs, text_col, [
        T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())], compute)
