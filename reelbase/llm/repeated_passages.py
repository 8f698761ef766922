"""Removal of long passages that occur more than once, found by sorting.

A byte is removed if a string of ``length`` bytes that covers it starts anywhere else too, in
the same or another document. Matches are judged on the input and never cross documents.

Finding what can match: every string of that length has an anchor, its 160-byte substring of
smallest hash. Equal strings have equal anchors, so only contexts (the strings that share an
anchor in one place) whose anchor occurs again can hold a match. Equal contexts count as one
text with a number of copies, however many documents hold them.

Matching: the remaining contexts meet by anchor, in groups of bounded size, where all their
strings are ranked and equal ranks are matches. An anchor with very many different contexts is
the one case that no group could hold; its strings meet one by one through their hashes.

Defined results: a null text is empty; texts shorter than ``length`` keep every byte; an empty
table gives an empty result; repeated rows match each other and are both removed; rows without
an id take part like all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbase.llm.batches import column, slices
from reelbase.operators.common import cut_lineage

ANCHOR_BYTES = 160
# Different contexts of one anchor beyond which they meet string by string.
GROUP_CONTEXTS = 4000
# Context bytes that are indexed together.
INDEX_BYTES = 3 << 20
BASE = 0x5851F42D4C957F2D
INVERSE = pow(BASE, -1, 1 << 64)
CLASS = ["anchor", "context"]
ROW = ["doc_id", "text_hash"]


def spread(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


class RollingHash:
    """Hashes of any substring of a text, from prefix sums."""

    def __init__(self, data: np.ndarray):
        power = lambda base: np.multiply.accumulate(
            np.append(np.uint64(1), np.full(len(data), base, np.uint64)))
        self.sums = np.append(np.uint64(0), np.cumsum(
            (data.astype(np.uint64) + np.uint64(1)) * power(BASE)[:-1], dtype=np.uint64))
        self.back = power(INVERSE)

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return spread((self.sums[stop] - self.sums[start]) * self.back[start])


def contexts(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """(text number, first string, strings, anchor, context hash) of every context."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([*map(len, texts)])
    ends = np.cumsum(sizes)
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    rolling = RollingHash(data)
    at = np.arange(len(data) - ANCHOR_BYTES + 1)
    hashes = rolling.of(at, at + ANCHOR_BYTES)
    # The smallest hash of each window, with its place in the low half: leftmost on ties.
    least = hashes >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64)
    window, width = length - ANCHOR_BYTES + 1, 1
    while width * 2 <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(least) - (window - width)], least[window - width:])
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)[:len(place)]
    inside = np.arange(len(place)) + length <= ends[owner]
    new = np.append(True, (place[1:] != place[:-1]) | (owner[1:] != owner[:-1]))
    first = np.flatnonzero(new & inside)
    cuts = np.flatnonzero(new | np.append(False, inside[:-1] & ~inside[1:]))
    stop = np.append(cuts, len(place))[np.searchsorted(cuts, first, "right")]
    context = rolling.of(first, stop - 1 + length) ^ (place[first] - first).astype(np.uint64)
    text = owner[first]
    return text, first - (ends - sizes)[text], stop - first, hashes[place[first]], context


def string_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """The order of the strings of ``length`` bytes at every place; equal strings are equal."""
    padded = np.append(data, np.zeros(length + 8, np.uint8)).astype(np.uint64)
    n, key = len(data), np.zeros(len(data), np.uint64)
    for i in range(8):
        key = key << np.uint64(8) | padded[i:i + n]
    rank, width = np.unique(key, return_inverse=True)[1].astype(np.uint64), 8
    while width < length:
        step = min(width, length - width)
        after = np.append(rank[step:], np.zeros(step, np.uint64))[:n]
        rank = np.unique(rank << np.uint64(32) | after, return_inverse=True)[1].astype(np.uint64)
        width += step
    return rank


def index_matches(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the strings that start at ``starts`` (ascending) equal another one of them."""
    _, rank, count = np.unique(string_ranks(data, length)[starts], return_inverse=True, return_counts=True)
    return count[rank] > 1


def runs(matched: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of matched strings with one owner."""
    linked = matched[1:] & matched[:-1] & (owner[1:] == owner[:-1])
    first = np.flatnonzero(matched & ~np.append(False, linked))
    last = np.flatnonzero(matched & ~np.append(linked, False))
    return first, last


def scan(length: int):
    """Documents to their contexts, without text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [t or b"" for t in part.column(2).cast(pa.binary()).to_pylist()]
                text, first, strings, anchor, context = contexts(texts, length)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(text)), part.column(1).take(pa.array(text)),
                     pa.array(first), pa.array(strings), pa.array(anchor.view(np.int64)),
                     pa.array(context.view(np.int64))],
                    names=[*ROW, "first", "strings", *CLASS])
    return run


def cut_out(length: int):
    """Documents with the places of contexts to the contexts' texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, places in zip(batch.column(0).cast(pa.binary()), batch.column(1)):
                text, rows = text.as_py(), places.as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[c] for r in rows], pa.int64())
                     for c in ("anchor", "context", "strings", "copies")]
                    + [pa.array([text[r["first"]:r["first"] + r["strings"] - 1 + length] for r in rows], pa.binary())],
                    names=[*CLASS, "strings", "copies", "bytes"])
    return run


def matched_strings(length: int):
    """Contexts sorted by anchor to the runs of their strings that occur again."""
    def indexed(rows: pa.Table) -> pa.RecordBatch:
        texts = rows["bytes"].to_pylist()
        strings, copies = rows["strings"].to_numpy(), rows["copies"].to_numpy()
        sizes = np.array([*map(len, texts)])
        begin = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(texts)), strings)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
        matched = index_matches(np.frombuffer(b"".join(texts), np.uint8), begin[owner] + offset, length)
        first, last = runs(matched | (copies[owner] > 1), owner)
        at = pa.array(owner[first])
        return pa.RecordBatch.from_arrays(
            [*(rows[c].combine_chunks().take(at) for c in CLASS),
             pa.array(offset[first]), pa.array(offset[last])], names=[*CLASS, "low", "high"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            for part in batch_parts(batch):
                held.append(part)
                size += part.nbytes
                if size >= INDEX_BYTES:
                    rows = pa.Table.from_batches(held)
                    anchors = rows["anchor"].to_numpy()
                    # The last anchor may go on in the next rows.
                    whole = int(np.searchsorted(anchors, anchors[-1]))
                    if whole:
                        yield indexed(rows.slice(0, whole))
                    held = rows.slice(whole).to_batches()
                    size = sum(h.nbytes for h in held)
        if held:
            yield indexed(pa.Table.from_batches(held))

    def batch_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for at in range(0, batch.num_rows, 1000):
            yield batch.slice(at, 1000)

    return run


def string_hashes(length: int):
    """Contexts to a hash of each of their strings."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(column(batch, "bytes").to_pylist()):
                start = np.arange(len(text) - length + 1)
                hashes = RollingHash(np.frombuffer(text, np.uint8)).of(start, start + length)
                at = pa.array(np.full(len(start), i))
                yield pa.RecordBatch.from_arrays(
                    [*(column(batch, c).take(at) for c in (*CLASS, "copies")),
                     pa.array(hashes.view(np.int64)), pa.array(start)],
                    names=[*CLASS, "copies", "string", "low"])
    return run


def kept_bytes(length: int):
    """Documents with matched runs to what is left of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                out = []
                for text, found in zip(part.column(1).cast(pa.binary()).to_pylist(), part.column(2)):
                    text, at, kept, spans = text or b"", 0, [], 0
                    end = -1
                    for low, high in sorted((r["low"], r["high"]) for r in found.as_py() or []):
                        if low > end:
                            kept.append(text[at:low])
                            spans += 1
                        end = at = max(end, high + length)
                    kept.append(text[at:])
                    out.append((len(text), b"".join(kept), spans))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([n for n, _, _ in out], pa.int64()),
                     pa.array([n - len(k) for n, k, _ in out], pa.int64()),
                     pa.array([s for _, _, s in out], pa.int64()),
                     pa.array([k for _, k, _ in out], pa.binary())],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return run


def without_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per document ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes left."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
                        F.col(text_col).alias("text"))
    found = cut_lineage(texts.mapInArrow(
        scan(length), "doc_id long, text_hash long, first long, strings long, anchor long, context long"))
    again = found.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"), (F.min("context") != F.max("context")).alias("mixed")).where("n > 1")
    live = cut_lineage(found.join(again.select("anchor", "mixed"), "anchor"))

    classes = live.where("mixed").groupBy(*CLASS).agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct(*ROW, "first", "strings")).alias("row"))
    places = classes.groupBy(F.col("row.doc_id").alias("_id"), F.col("row.text_hash").alias("_hash")).agg(
        F.collect_list(F.struct(*CLASS, "row.first", "row.strings", "copies")).alias("places"))
    same_row = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    held = cut_lineage(
        texts.join(places, same_row).dropDuplicates(ROW).select("text", "places")
        .mapInArrow(cut_out(length), "anchor long, context long, strings long, copies long, bytes binary"))
    crowded = held.groupBy("anchor").count().where(F.col("count") > GROUP_CONTEXTS).select("anchor")
    matches = (
        held.join(crowded, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(matched_strings(length), "anchor long, context long, low long, high long")
    )
    single = held.join(crowded, "anchor", "left_semi").mapInArrow(
        string_hashes(length), "anchor long, context long, copies long, string long, low long")
    repeated = single.groupBy("string").agg(F.sum("copies").alias("n")).where("n > 1")
    matches = matches.unionByName(single.join(repeated, "string", "left_semi").select(
        *CLASS, "low", F.col("low").alias("high")))

    in_documents = live.join(matches, CLASS).select(
        *ROW, (F.col("first") + F.col("low")).alias("low"), (F.col("first") + F.col("high")).alias("high"))
    whole = live.where("NOT mixed").select(
        *ROW, F.col("first").alias("low"), (F.col("first") + F.col("strings") - 1).alias("high"))
    removed = in_documents.unionByName(whole).groupBy(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.collect_set(F.struct("low", "high")).alias("found"))
    return (
        texts.join(removed, same_row, "left")
        .select("doc_id", "text", "found")
        .mapInArrow(kept_bytes(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )
