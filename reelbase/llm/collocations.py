"""Phrases whose words stand together more often than chance, per language.

Every word of a text is a pointer to the suffix that starts there, cut off after the longest
phrase of interest or at punctuation. Sorted by their leading words, suffixes that begin with
the same phrase are neighbours, and their number is the phrase's frequency.

1. A first pass adds up how often phrases of one to three words occur, in a hashed table of
   fixed size. A slot that stays below the least frequency shows that its phrases are too rare,
   so no suffix needs to go on across them. A full table rules out less; results don't change.
2. A second pass writes the suffixes that are left, equal ones of a task as one row. Few tasks,
   each with a large share of the texts, add up more than many small ones.
3. They are dealt to tasks by ranges of their leading words. Each task sorts its pointers by
   multikey three-way quicksort: the part that equals the pivot is one phrase, its size is the
   frequency, and parts that are too small are abandoned. Only phrases at the edges of a range
   can go on in the next task, so these are passed on whatever their count and added up.

No word, phrase or language ever lies in one task as a whole: a range holds equally many rows,
however often a phrase occurs.

Defined results: a null text has no words; documents without a language belong to ``und``;
repeated rows count each time; an empty table gives an empty result; columns other than text
and language play no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelbase.llm.batches import column, slices
from reelbase.operators.common import cut_lineage

LONGEST = 5
NO_LANGUAGE = "und"
# Punctuation and line breaks end a piece; no phrase goes across. 0xFF occurs in no UTF-8 text.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
PIECE_END = b"\xff"
_MARKED = bytes.maketrans(b"\t" + PIECE_ENDS, b" " + PIECE_END * len(PIECE_ENDS))
# Phrases of up to so many words are counted in the table first.
SHORT = 3
# Slots of that table (one bit each is sent to every executor) and of a block of it.
SLOTS = 1 << 25
BLOCK = 1 << 16
# New suffixes that a task gathers before it adds up equal ones, and sums that it holds.
GATHERED_ROWS = 1 << 18
HELD_ROWS = 1 << 20
# Suffixes that one task sorts.
SORTED_ROWS = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The words of some texts end to end, numbered, with their pieces and languages."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        self.words: list[bytes] = []
        sizes = []
        for text in texts.cast(pa.large_binary()).to_pylist():
            before = len(self.words)
            if text:
                # Only A-Z are lower-cased.
                marked = text.lower().translate(_MARKED)
                self.words += marked.replace(PIECE_END, b" " + PIECE_END + b" ").split()
            self.words.append(PIECE_END)
            sizes.append(len(self.words) - before)
        encoded = pa.array(self.words, pa.large_binary()).dictionary_encode()
        self.codes = encoded.indices.to_numpy().astype(np.int64)
        self.stock = encoded.dictionary.to_pylist()
        named = pc.fill_null(langs, NO_LANGUAGE).dictionary_encode()
        self.lang_names = named.dictionary.to_pylist()
        self.langs = np.repeat(named.indices.to_numpy().astype(np.int64), np.array(sizes, np.int64))
        self.is_word = self.codes != self.stock.index(PIECE_END) if self.stock else self.codes > 0

    def short_phrases(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each size up to ``SHORT``: table slots by first word, and where there is a phrase."""
        hashes = pd.util.hash_array(np.array(self.stock, object), categorize=False)[self.codes]
        own = pd.util.hash_array(np.array(self.lang_names, object), categorize=False)[self.langs]
        shift = np.uint64(64 - (SLOTS.bit_length() - 1))
        phrases, joined, whole = [], hashes ^ own, self.is_word
        for size in range(1, SHORT + 1):
            if size > 1:
                joined = joined[:-1] * _MIX + hashes[size - 1:]
                whole = whole[:-1] & self.is_word[size - 1:]
            phrases.append(((joined * _MIX) >> shift, whole))
        return phrases


def _word_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    for batch in batches:
        for part in slices(batch, "text"):
            yield Words(column(part, "text"), column(part, "lang"))


def frequent_slots(docs: DataFrame, least: int) -> tuple[DataFrame, np.ndarray]:
    """(lang, n), the words of each language, and one bit for each slot that reaches ``least``."""
    # A task's count beyond ``least`` decides the slot already, so small numbers will do.
    counter = np.min_scalar_type(least)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, totals = np.zeros(SLOTS, counter), {}
        for text in _word_slices(batches):
            used, counts = np.unique(np.concatenate(
                [places[whole] for places, whole in text.short_phrases()]), return_counts=True)
            slots[used] = np.minimum(slots[used] + counts, least)
            found = np.bincount(text.langs[text.is_word], minlength=len(text.lang_names))
            for name, n in zip(text.lang_names, found.tolist()):
                totals[name] = totals.get(name, 0) + n
        blocks = slots.reshape(-1, BLOCK)
        used = np.flatnonzero(blocks.any(axis=1))
        packed = [pa.compress(blocks[i].tobytes(), "zstd", asbytes=True) for i in used]
        yield _sums(totals, used.tolist(), packed)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, int] = {}
        blocks: dict[int, np.ndarray] = {}
        for batch in batches:
            for lang, n, block, packed in zip(*(column.to_pylist() for column in batch.columns)):
                if lang is not None:
                    totals[lang] = totals.get(lang, 0) + n
                    continue
                size = BLOCK * np.dtype(counter).itemsize
                counts = np.frombuffer(pa.decompress(packed, size, "zstd"), counter)
                so_far = blocks.setdefault(block, np.zeros(BLOCK, np.int64))
                np.minimum(so_far + counts, least, out=so_far)
        yield _sums(totals, list(blocks), [np.packbits(n >= least).tobytes() for n in blocks.values()])

    schema = "lang string, n long, block int, slots binary"
    sums = cut_lineage(
        docs.mapInArrow(count, schema).repartition("lang", "block").mapInArrow(add_up, schema))
    reached = np.zeros((SLOTS // BLOCK, BLOCK // 8), np.uint8)
    # One bit a slot reaches the driver.
    for block, bits in sums.where("lang is null").select("block", "slots").collect():
        reached[block] = np.frombuffer(bits, np.uint8)
    return sums.where("lang is not null").select("lang", "n"), reached.ravel()


def _sums(totals: dict[str, int], blocks: list[int], slots: list[bytes]) -> pa.RecordBatch:
    """Word totals by language, then blocks of the table."""
    no_lang, no_block = [None] * len(blocks), [None] * len(totals)
    return pa.RecordBatch.from_arrays([
        pa.array([*totals, *no_lang], pa.string()), pa.array([*totals.values(), *no_lang], pa.int64()),
        pa.array([*no_block, *blocks], pa.int32()), pa.array([*no_block, *slots], pa.binary()),
    ], names=["lang", "n", "block", "slots"])


def frequent_suffixes(docs: DataFrame, reached: np.ndarray) -> DataFrame:
    """(lang, suffix, n): up to ``LONGEST`` words from every frequent word on.

    A suffix ends before the first word that makes a rare phrase with the one or two words
    before it. Each of its words is followed by a blank, so that equal leading words are equal
    leading bytes.
    """
    shared = docs.sparkSession.sparkContext.broadcast(reached)

    def reaches(slots: np.ndarray) -> np.ndarray:
        return (shared.value[slots >> np.uint64(3)] >> (7 - (slots & np.uint64(7)).astype(np.uint8))) & 1 > 0

    def of_slice(text: Words) -> pa.Table:
        frequent: list[np.ndarray] = []
        for slots, whole in text.short_phrases():
            if frequent:  # a phrase is no more frequent than its parts
                whole = whole & frequent[-1][:-1] & frequent[-1][1:]
            hit = np.flatnonzero(whole)
            frequent.append(np.zeros(len(whole), bool))
            frequent[-1][hit[reaches(slots[hit])]] = True
        places = np.flatnonzero(frequent[0])
        # Equal suffixes get equal numbers. Those that go on get new ones with every word.
        group, size = np.zeros(len(places), np.int64), np.zeros(len(places), np.int64)
        going, numbers = np.arange(len(places)), 0
        before = text.langs[places]
        for depth in range(LONGEST):
            if depth:
                first = max(depth + 1 - SHORT, 0)
                at = places[going] + first
                phrases = frequent[depth - first]
                goes_on = at < len(phrases)
                goes_on[goes_on] = phrases[at[goes_on]]
                going = going[goes_on]
                before = group[going]
            values, own = np.unique(
                before * len(text.stock) + text.codes[places[going] + depth], return_inverse=True)
            group[going] = numbers + own
            numbers += len(values)
            size[going] += 1
        _, some, counts = np.unique(group, return_index=True, return_counts=True)
        words = [b" ".join(text.words[i:i + n]) + b" "
                 for i, n in zip(places[some].tolist(), size[some].tolist())]
        return pa.table({
            "lang": pa.array(text.lang_names, pa.string()).take(pa.array(text.langs[places[some]])),
            "suffix": pa.array(words, pa.binary()).cast(pa.string()), "n": pa.array(counts, pa.int64())})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, gathered, new = None, [], 0
        for text in _word_slices(batches):
            gathered.append(of_slice(text))
            new += gathered[-1].num_rows
            if new > max(GATHERED_ROWS, held.num_rows if held else 0):
                held, gathered, new = _added_up(held, gathered), [], 0
                if held.num_rows > HELD_ROWS:
                    yield from held.to_batches()
                    held = None
        if held is not None or gathered:
            yield from _added_up(held, gathered).to_batches()

    # Every task writes its own sum of a frequent phrase. With one task for each part of the files
    # the rows would grow with the parts times the phrases; so each task takes as many parts as
    # leave all cores at work.
    return docs.coalesce(docs.sparkSession.sparkContext.defaultParallelism).mapInArrow(
        write, "lang string, suffix string, n long")


def _added_up(held: pa.Table | None, gathered: list[pa.Table]) -> pa.Table:
    tables = gathered if held is None else [held, *gathered]
    sums = pa.concat_tables(tables).group_by(["lang", "suffix"]).aggregate([("n", "sum")])
    return sums.select(["lang", "suffix", "n_sum"]).rename_columns(["lang", "suffix", "n"])


def equal_parts(keys: np.ndarray, weights: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(a row, number of leading keys, weight) of all equal leading keys that weigh ``least``.

    Multikey three-way quicksort: pointers to rows are parted by one key into smaller, equal
    and larger ones, and the equal ones go on with the next key. -1 ends a row.
    """
    open_ = [(np.arange(len(keys)), 0)]
    while open_:
        rows, depth = open_.pop()
        if not len(rows) or weights[rows].sum() < least:
            continue
        own = keys[rows, depth]
        pivot = own[len(own) // 2]
        open_.append((rows[own < pivot], depth))
        open_.append((rows[own > pivot], depth))
        equal = rows[own == pivot]
        weight = int(weights[equal].sum())
        if pivot >= 0 and weight >= least:
            yield int(equal[0]), depth + 1, weight
            if depth + 1 < keys.shape[1]:
                open_.append((equal, depth + 1))


def phrase_counts(suffixes: DataFrame, least: int) -> DataFrame:
    """(lang, phrase, size, a) of all phrases of up to ``LONGEST`` words with a >= ``least``."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch for batch in batches if batch.num_rows]
        if not parts:
            return
        rows = pa.Table.from_batches(parts)
        suffix, weights = rows["suffix"].combine_chunks(), rows["n"].to_numpy()
        split = pc.split_pattern(suffix, " ")
        offsets = split.offsets.to_numpy().astype(np.int64)
        offsets -= offsets[0]
        encoded = split.flatten().dictionary_encode()
        codes, stock = encoded.indices.to_numpy(), encoded.dictionary
        langs = rows["lang"].combine_chunks().dictionary_encode()
        keys = np.full((len(suffix), LONGEST + 1), -1, np.int64)
        keys[:, 0] = langs.indices.to_numpy()
        sizes = np.diff(offsets) - 1  # the last blank is followed by nothing
        for depth in range(LONGEST):
            has = sizes > depth
            keys[has, depth + 1] = codes[offsets[:-1][has] + depth]
        # Phrases that the first or the last suffix begins with may go on in other tasks.
        ends = pc.min_max(suffix).as_py()
        edges = {tuple(end.split(" ")[:size]) for end in ends.values()
                 for size in range(1, end.count(" ") + 1)}
        found = []
        for edge in edges:
            row = keys[:, 1:len(edge) + 1] == np.array(
                [stock.index(word).as_py() for word in edge])
            for lang, n in enumerate(np.bincount(keys[:, 0], weights * row.all(axis=1))):
                found.append((langs.dictionary[lang].as_py(), " ".join(edge), len(edge), int(n)))
        for row, depth, weight in equal_parts(keys, weights, least):
            words = tuple(stock[i].as_py() for i in keys[row, 1:depth])
            if words and words not in edges:
                found.append((langs.dictionary[keys[row, 0]].as_py(), " ".join(words), len(words), weight))
        columns = list(zip(*found))
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()),
             pa.array(columns[2], pa.int32()), pa.array(columns[3], pa.int64())],
            names=["lang", "phrase", "size", "a"])

    tasks = -(-suffixes.count() // SORTED_ROWS) or 1
    return (
        suffixes.repartitionByRange(tasks, "suffix")
        .mapInArrow(sort, "lang string, phrase string, size int, a long")
        .groupBy("lang", "phrase", "size").agg(F.sum("a").alias("a")).where(F.col("a") >= least)
    )


def _part(start: Column | int, size: Column) -> Column:
    return F.array_join(F.slice("_words", start, size), " ")


def collocations(docs: DataFrame, least: int = 100, share: int = 100, best: int = 2000,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``best`` phrases of two to five words of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` is the phrase's frequency, at least ``least``, and ``n`` the words of the language. A
    cut into a first part of frequency l and a rest of frequency r scores floor(1000 a n / (l r));
    the lowest score counts, which tells how tightly the loosest joint holds. A phrase inside a
    longer one that occurs at least ``share`` percent as often is dropped.
    """
    texts = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    totals, reached = frequent_slots(texts, least)
    counts = cut_lineage(phrase_counts(cut_lineage(frequent_suffixes(texts, reached)), least))
    phrases = counts.where("size > 1").withColumn("_words", F.split("phrase", " "))

    inner = phrases.where("size > 2").withColumn(
        "_size", F.explode(F.sequence(F.lit(2), F.col("size") - 1))
    ).withColumn("_start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("_size") + 1)))
    covered = inner.groupBy("lang", _part(F.col("_start"), F.col("_size")).alias("phrase")).agg(
        F.max("a").alias("_longer"))
    whole = phrases.join(covered, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("_longer") < share * F.col("a"), F.lit(True)))

    cuts = whole.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k", _part(1, F.col("k")).alias("_first"),
        _part(F.col("k") + 1, F.col("size") - F.col("k")).alias("_rest"))
    first = counts.select("lang", F.col("phrase").alias("_first"), F.col("a").alias("l"))
    rest = counts.select("lang", F.col("phrase").alias("_rest"), F.col("a").alias("r"))
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    scored = (
        cuts.join(first, ["lang", "_first"]).join(rest, ["lang", "_rest"]).join(totals, "lang")
        .withColumn("_joint", exact("a") * 1000 * exact("n"))
        .withColumn("_apart", exact("l") * exact("r"))
        .withColumn("score", F.expr("_joint div _apart"))
        .groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("_cut"))
        .select("lang", "phrase", "_cut.*")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
