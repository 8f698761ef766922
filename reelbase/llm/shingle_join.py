"""Similarity join of documents on the Jaccard index of their word n-grams.

Documents whose sets of n-grams are similar enough are linked. The n-grams of a document are
ordered rarest first, and two similar sets must share one in their short prefixes, so only
prefixes are joined. Candidates pass filters on set length, on the position of the shared
n-grams and on the distribution of the rest of the set before their texts are fetched, and
each pair is verified once.

Groups of near copies would make all their pairs candidates. The join therefore runs in two
steps. First every document meets its neighbour in the sorted list of each shared n-gram, and
then the document of that list with the fewest rarer n-grams: copies of one text with edits of
their own resemble each other less than they resemble the least edited one. This connects a
group with a few pairs per document. Then all remaining candidates between different groups are
joined, so no link between two groups is lost. Equal sets are one node.

Two filters hold inside that join. Nothing before the first n-gram in common is shared, so a
similar pair always meets at a place with enough n-grams after it on both sides. And each
document carries the parities of its n-gram counts in 256 classes: every class whose parity
differs holds an n-gram that only one of the two has.

N-grams are 64-bit hashes. Their frequencies are counted over all documents in a table of
65,536 counters, which tells common n-grams from rare ones.

Defined results: words are separated by white space (blank, tab to carriage return), letters
A-Z count as a-z; a text with fewer words than an n-gram has one n-gram, all its words; null
texts and texts without words have no n-gram and no link. Repeated rows are linked. Rows with
equal ids and different texts are compared as separate documents. Rows without an id take part
like all others; a group's id is the smallest that is not null, and null if it has none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelbase.llm.batches import slices
from reelbase.llm.components import connected_components
from reelbase.operators.common import cut_lineage

COUNTERS = 1 << 16
# Classes of n-grams whose counts bound how much two sets can share.
CLASSES = 64
# Classes of n-grams whose parities bound how much two sets differ, 64 to a column.
PARITIES = 256
ODD = [f"odd{i}" for i in range(PARITIES // 64)]
# Least edited documents that a document meets in the first step. They only spare the second
# step work, which compares whatever is left.
CENTRES = 2
# Bits that tell which texts a comparison may need; they bound what is broadcast.
SLOTS = 1 << 24
LOWER = np.arange(256, dtype=np.uint64)
LOWER[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ x >> np.uint64(33)) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ x >> np.uint64(33)) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ x >> np.uint64(33)


def powers(factor: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(max(n - 1, 0), factor, np.uint64)))


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its word n-grams."""
    parts = [(t or "").encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n" + b"\n".join(parts) + b"\n", np.uint8)
    blank = SPACE[data]
    starts = np.flatnonzero(~blank[1:] & blank[:-1]) + 1
    empty = np.zeros(0, np.uint64)
    if not len(starts):
        return [empty] * len(texts)
    lengths = np.diff(np.append(starts, len(data)))
    inside = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    value = np.where(blank, np.uint64(0), LOWER[data] + np.uint64(1))[starts[0]:]
    word = mix(np.add.reduceat(value * powers(0x100000001B3, int(lengths.max()))[inside],
                               starts - starts[0]))
    factor = powers(0x9E3779B97F4A7C15, words)
    gram = np.zeros(max(len(word) - words + 1, 0), np.uint64)
    for i in range(words):
        gram += word[i:i + len(gram)] * factor[i]
    gram = mix(gram)
    ends = np.searchsorted(starts, np.cumsum([len(p) + 1 for p in parts]) + 1)
    out, first = [], 0
    for end in ends.tolist():
        n = end - first
        if n >= words:
            out.append(np.unique(gram[first:end - words + 1]))
        elif n:
            out.append(mix((word[first:end] * factor[:n]).sum(keepdims=True) + np.uint64(n)))
        else:
            out.append(empty)
        first = end
    return out


def node_of(own: np.ndarray) -> int:
    """One signed 64-bit number for a whole set."""
    return int(mix(mix(own).sum(keepdims=True) + np.uint64(len(own))).view(np.int64)[0])


@contextmanager
def short_batches(spark: SparkSession, rows: int = 256) -> Iterator[None]:
    """Few rows per Arrow batch while jobs run whose rows hold two texts each."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def rarity(texts: DataFrame, words: int) -> np.ndarray:
    """The rank of each counter, lightest first, over all n-grams of all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                grams = np.concatenate(shingle_sets(part.column(0).to_pylist(), words))
                total += np.bincount((grams % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["slot", "n"])

    counted = texts.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    total = np.zeros(COUNTERS, np.int64)
    for slot, n in counted.collect():  # at most COUNTERS rows
        total[slot] = n
    rank = np.empty(COUNTERS, np.uint64)
    rank[np.argsort(total, kind="stable")] = np.arange(COUNTERS, dtype=np.uint64)
    return rank


def set_rows(rank: np.ndarray, words: int, percent: int) -> Callable:
    """Documents to set size, node, rarest n-grams, counts by class and parities."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, nodes, prefixes, classes, odd = [], [], [], [], []
                for own in shingle_sets(part.column(2).to_pylist(), words):
                    n = len(own)
                    # The counter's rank leads, the other bits follow: sorted is rarest first.
                    ordered = np.sort(rank[(own % np.uint64(COUNTERS)).astype(np.int64)] << np.uint64(48)
                                      | own >> np.uint64(16))
                    sizes.append(n)
                    nodes.append(node_of(own) if n else None)
                    prefixes.append(ordered[:n - -(-n * percent // 100) + 1 if n else 0].view(np.int64))
                    classes.append(np.bincount((own >> np.uint64(58)).astype(np.int64), minlength=CLASSES))
                    of_class = (own >> np.uint64(40)) % np.uint64(PARITIES)
                    odd.append(np.packbits(np.bincount(of_class.astype(np.int64), minlength=PARITIES) & 1))
                parities = np.concatenate(odd).view(np.int64).reshape(-1, len(ODD))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(sizes, pa.int64()),
                     pa.array(nodes, pa.int64()), pa.array(prefixes, pa.list_(pa.int64())),
                     pa.array(classes, pa.list_(pa.int64())), *(pa.array(column) for column in parities.T)],
                    names=["doc_id", "text_hash", "n", "node", "prefix", "classes", *ODD])
    return run


def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted postings of n-grams that occur again, each with the node of the one before.

    The first and last posting of a partition always stay: their n-gram may go on elsewhere.
    """
    def settled(rows: np.ndarray, start: int, stop: int, edges: tuple[int, ...]) -> pa.RecordBatch:
        again = np.concatenate([[False], rows[1:, 0] == rows[:-1, 0], [False]])
        keep = again[:-1] | again[1:]
        keep[list(edges)] = True
        at = start + np.flatnonzero(keep[start:stop])
        before = rows[np.maximum(at - 1, 0), 1]
        return pa.RecordBatch.from_arrays(
            [*(pa.array(rows[at, i]) for i in range(4)), pa.array(before, mask=~again[at])],
            names=["token", "node", "n", "place", "before"])

    # Held back: the last posting, whose successor is unknown, and the settled one before it.
    held, start, opening = np.zeros((0, 4), np.int64), 0, (0,)
    for batch in batches:
        if batch.num_rows:
            rows = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns], 1)])
            yield settled(rows, start, len(rows) - 1, opening if len(rows) > 1 else ())
            if len(rows) > 1:
                opening = ()
            held, start = rows[-2:], len(rows[-2:]) - 1
    if len(held):
        yield settled(held, start, len(held), (start,))


def perhaps_wanted(texts: DataFrame, named: DataFrame) -> DataFrame:
    """The rows of ``texts`` that ``named`` may hold, so that few other texts are shuffled.

    Each row of ``named`` sets one of ``SLOTS`` bits, which every executor gets in words of 64.
    A full table rules out less; no row of ``named`` is ever missed.
    """
    def slot(doc_id: str, text_hash: str) -> Column:
        return F.pmod(F.xxhash64(F.col(doc_id).cast("long"), text_hash), F.lit(SLOTS))

    bit = F.expr("shiftleft(1L, cast(_slot % 64 as int))")
    words = named.select(slot("_id", "_hash").alias("_slot")).groupBy(
        F.expr("_slot div 64").alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    return (
        texts.withColumn("_slot", slot("doc_id", "text_hash")).withColumn("_word", F.expr("_slot div 64"))
        .join(F.broadcast(words), "_word").where(F.col("_bits").bitwiseAND(bit) != 0).select(*texts.columns)
    )


def similar(percent: int, words: int) -> Callable:
    """Pairs of documents with their texts to the pairs that are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            texts = [*zip(a, batch.column(2).to_pylist()), *zip(b, batch.column(3).to_pylist())]
            distinct = [*dict(texts).items()]
            sets = {}
            for at in range(0, len(distinct), 64):
                some = distinct[at:at + 64]
                sets.update(zip((k for k, _ in some), shingle_sets([t for _, t in some], words)))
            linked = []
            for x, y in zip(a, b):
                shared = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                linked.append(100 * shared >= percent * (len(sets[x]) + len(sets[y]) - shared))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(linked)], names=["a", "b", "linked"])
    return run


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Groups of documents linked by a Jaccard index of ``percent`` hundredths or more.

    Returns for each row its ``doc_id``, ``text_hash`` (``xxhash64`` of the text), ``n_shingles``,
    ``component`` (a number for the group) and ``component_id``, the smallest id in the group.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
                        F.col(text_col).alias("text"))
    rank = spark.sparkContext.broadcast(rarity(texts.select("text"), words))

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from set_rows(rank.value, words, percent)(batches)

    sets = cut_lineage(texts.mapInArrow(
        to_sets, "doc_id long, text_hash long, n long, node long, prefix array<long>, classes array<long>, "
        + ", ".join(f"{name} long" for name in ODD)
    ).withColumn("row", F.monotonically_increasing_id()))
    # One row stands for all documents with an equal set, if possible one with an id.
    chosen = cut_lineage(sets.where("n > 0").groupBy("node").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash", "row")).alias("least")
    ).select("node", "least.doc_id", "least.text_hash", "least.row"))
    postings = (
        sets.select("row", "n", "prefix").join(chosen.select("row", "node"), "row")
        .select("node", "n", F.posexplode("prefix").alias("place", "token"))
        .select("token", "node", "n", F.col("place").cast("long").alias("place"))
    )
    kinds = sets.select("row", "n", "classes").join(chosen.select("row", "node"), "row").drop("row")
    enough = lambda most: most * (100 + percent) >= percent * (F.col("n_a") + F.col("n_b"))

    def possible(pairs: DataFrame) -> DataFrame:
        """Pairs (a, b) whose counts by class allow enough n-grams in common."""
        for side in "ab":
            pairs = pairs.join(kinds.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"),
                                            F.col("classes").alias(f"classes_{side}")), side)
        common = F.aggregate(F.zip_with("classes_a", "classes_b", lambda x, y: F.least(x, y)),
                             F.lit(0).cast("long"), lambda total, x: total + x)
        return pairs.where(enough(common)).drop("n_a", "n_b", "classes_a", "classes_b")

    def pairs_of(rows: DataFrame, most: int) -> DataFrame:
        """Each node with the possible neighbours that it shares most n-grams with."""
        best = Window.partitionBy("b").orderBy(F.desc("count"), F.xxhash64("a", "b"))
        met = rows.where("before <> node").groupBy(
            F.col("before").alias("a"), F.col("node").alias("b")).count()
        return (
            possible(met).withColumn("k", F.row_number().over(best)).where(F.col("k") <= most)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        )

    # Each posting with the node before it in the sorted list of its n-gram.
    order = ["token", "n", "node"]
    shared = cut_lineage(postings.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        neighbours, "token long, node long, n long, place long, before long"))

    def undecided(tried: DataFrame) -> DataFrame:
        """Postings of the n-grams that documents of different groups share."""
        groups = cut_lineage(connected_components(tried.where("linked").select("a", "b")))
        placed = shared.join(groups, "node", "left").select(
            "token", "node", "n", "place", F.coalesce("component", "node").alias("component"))
        mixed = placed.groupBy("token").agg(
            F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        return cut_lineage(placed.join(mixed.select("token"), "token"))

    def verified(pairs: DataFrame) -> DataFrame:
        """Compare each pair of nodes (a, b) once."""
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        named = cut_lineage(wanted.join(chosen, "node").select(
            "node", F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")))
        own = perhaps_wanted(texts, named).join(named, F.col("_id").eqNullSafe(F.col("doc_id")) & (
            F.col("_hash") == F.col("text_hash"))).dropDuplicates(["node"]).select("node", "text")
        own = cut_lineage(own)
        both = (
            pairs.select("a", "b")
            .join(own.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
            .join(own.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b")
        )
        with short_batches(spark):
            return cut_lineage(both.mapInArrow(similar(percent, words), "a long, b long, linked boolean"))

    # First step: each node meets the neighbour with which it shares most n-grams, then, in
    # lists that still hold several groups, the nodes with the fewest rarer n-grams.
    tried = verified(pairs_of(shared, 1))
    mixed = undecided(tried)
    centres = mixed.groupBy("token").agg(F.min(F.struct("place", "node")).alias("first")).select(
        "token", F.col("first.node").alias("before"))
    tried = tried.unionByName(verified(cut_lineage(
        pairs_of(mixed.join(centres, "token"), CENTRES).join(tried, ["a", "b"], "left_anti"))))

    # Second step: all candidates that the first step left in different groups. Two documents that
    # share a run of n-grams meet at its first one only: there the n-grams before differ.
    parities = sets.select("row", *ODD).join(chosen.select("row", "node"), "row").drop("row")
    open_ = undecided(tried).withColumn(
        "previous", F.lag("token").over(Window.partitionBy("node").orderBy("place"))).join(parities, "node")
    left, right = (open_.select("token", *(F.col(c).alias(f"{c}_{side}") for c in
                                           ("node", "n", "place", "component", "previous", *ODD))) for side in "ab")
    run_start = F.coalesce(F.col("previous_a") != F.col("previous_b"), F.lit(True))
    shorter = (F.col("n_a") < F.col("n_b")) | ((F.col("n_a") == F.col("n_b")) & (F.col("node_a") < F.col("node_b")))
    # A similar pair passes at its first n-gram in common, before which nothing is shared.
    after = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    apart = sum((F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in ODD), F.lit(0))
    candidates = (
        left.join(right, "token")
        .where(shorter & run_start & (F.col("component_a") != F.col("component_b"))
               & (F.col("n_a") * 100 >= F.col("n_b") * percent) & enough(after)
               & enough((F.col("n_a") + F.col("n_b") - apart) / 2))
        .select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b"))
        .distinct().join(tried, ["a", "b"], "left_anti")
    )
    later = verified(cut_lineage(possible(candidates)))
    links = tried.unionByName(later).where("linked").select("a", "b")
    final = cut_lineage(connected_components(links))
    # Nodes without a link go by themselves; ids are compared only within a component.
    named = sets.select("doc_id", "text_hash", "n", "node").join(final, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    least = named.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "component", "left").select(
        "doc_id", "text_hash", F.col("n").alias("n_shingles"), "component",
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near copies, the one of smallest id.

    A document without an id stays if its group has no id at all. Of rows with equal ids, or
    without ids, that have the same text, one stays.
    """
    groups = similar_documents(docs, words, percent, id_col, text_col)
    # Equal ids and copies of whole rows can leave several rows of smallest id: one stays.
    alone = F.col("n_shingles") == 0
    leaders = (
        groups.where(~alone & F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy("component", "component_id").agg(F.min("text_hash").alias("_hash"))
        .select(F.col("component_id").alias("_id"), "_hash")
        .unionByName(groups.where(alone).select(
            F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")))
        .select(F.struct("_id", "_hash").alias("_leader")).distinct()
    )
    # One key for both steps, in which nulls are equal: the texts are shuffled once.
    same_row = Window.partitionBy("_row").orderBy(F.lit(0))
    # Columns go by number meanwhile, so that none can clash with the added ones.
    numbered = {name: f"_column{i}" for i, name in enumerate(docs.columns)}
    return (
        docs.select(F.struct(F.col(id_col), F.xxhash64(text_col)).cast(leaders.schema["_leader"].dataType).alias("_row"),
                    *[F.col(name).alias(number) for name, number in numbered.items()])
        .join(leaders, F.col("_row") == F.col("_leader"), "left_semi")
        .withColumn("_copy", F.row_number().over(same_row)).where("_copy = 1")
        .select(*[F.col(number).alias(name) for name, number in numbered.items()])
    )
