"""Mixing sources to target weights by a low-discrepancy schedule.

Each source's documents are laid end to end in a shuffled order and cut into blocks of
equally many words. The schedule is one sequence of slots: the golden-ratio point of a slot,
looked up in the cumulated targets, names the slot's source, and the r-th slot of a source
takes its r-th block. Every stretch of the schedule so holds the sources in nearly their
target shares. A source whose target exceeds its size starts a second pass.

Defined results: a null text has size 0 and is never taken; a null source is a source of its
own, sorted last; repeated rows are separate documents; an empty table gives an empty mix;
other columns pass through.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelbase.operators.common import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
# Words of a block: small against any source worth a weight, large against a slot's cost.
BLOCK_WORDS = 128
GOLDEN = 0.6180339887498949
# A source's documents are summed in this many hash ranges, so no task orders a whole source.
RANGES = 4096
SLOT_CHUNK = 1 << 16


def targets(sizes: list[tuple[str | None, int]], weights: tuple[float, ...], share: float,
            most: float) -> list[float]:
    """Words to take of each source: by weight, at most ``most`` times its size.

    What a full source can't take is shared anew among the others until none is above.
    """
    left, open_ = share * sum(n for _, n in sizes), list(range(len(sizes)))
    out = [0.0] * len(sizes)
    while open_:
        total = sum(weights[i % len(weights)] for i in open_)
        part = {i: left * weights[i % len(weights)] / total for i in open_}
        full = [i for i in open_ if part[i] >= most * sizes[i][1]]
        for i in full or open_:
            out[i] = most * sizes[i][1] if full else part[i]
        left -= sum(out[i] for i in full)
        open_ = [i for i in open_ if i not in full] if full else []
    return out


def word_count(text_col: str) -> Column:
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")


def measured(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``size``, its number of words, and ``_hash``, its place in the shuffle."""
    return docs.withColumns({
        "size": word_count(text_col),
        "_hash": F.xxhash64(id_col, text_col),
    })


def lay_out(docs: DataFrame, source_col: str = "source", id_col: str = "doc_id",
            weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
            ) -> tuple[DataFrame, list[float]]:
    """Measured documents with their places, and the target of each source by its number.

    Added columns: ``source_size``, ``target``, ``_source`` (the source's number), ``_first``
    (words before the document in its source's order) and ``_row`` (distinct per row).
    """
    sized = docs.withColumn("_range", F.pmod("_hash", F.lit(RANGES)))
    sums = cut_lineage(sized.groupBy(F.col(source_col).alias("_name"), "_range").agg(
        F.sum("size").alias("_words")))
    # One row per source; the list of sources and their weights is set by hand, not by data.
    sizes = sorted(((r[0], r[1]) for r in sums.groupBy("_name").agg(F.sum("_words")).collect()),
                   key=lambda s: (s[0] is None, s[0] or ""))
    wanted = targets(sizes, weights, share, most)
    spark = docs.sparkSession
    table = spark.createDataFrame(
        [(i, name, n, t) for i, ((name, n), t) in enumerate(zip(sizes, wanted))],
        "_source int, _listed string, source_size long, target double")
    before = Window.partitionBy("_name").orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1)
    ranges = (
        sums.withColumn("_before", F.coalesce(F.sum("_words").over(before), F.lit(0)))
        .join(table, F.col("_name").eqNullSafe(F.col("_listed")))
        .select(F.col("_name"), F.col("_range").alias("_r"), "_before", "_source",
                "source_size", "target")
    )
    order = Window.partitionBy(source_col, "_range").orderBy("_hash", id_col)
    placed = sized.withColumns({
        "_in_range": F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)),
        "_number": F.row_number().over(order),
    })
    laid = (
        placed.join(ranges, F.col(source_col).eqNullSafe(F.col("_name"))
                    & (F.col("_range") == F.col("_r")))
        .withColumns({
            "_first": F.col("_before") + F.col("_in_range") - F.col("size"),
            "_row": F.struct("_range", "_number"),
        })
        .drop("_hash", "_range", "_r", "_name", "_before", "_in_range", "_number")
    )
    return laid, wanted


def schedule(spark: SparkSession, wanted: list[float]) -> DataFrame:
    """The slots: ``slot``, ``_source`` and ``_block``, the block that the slot takes.

    Slots go on a little past the total so that sources find their blocks. Blocks that still
    have none, mostly of sources that are tiny beside the others, get one slot each at the end.
    """
    total = sum(wanted)
    slots = int(total / BLOCK_WORDS * 1.02) + 64 * len(wanted) if total else 0
    edges = np.cumsum(wanted)[:-1] / (total or 1)
    point = F.col("slot") * GOLDEN - F.floor(F.col("slot") * GOLDEN)
    place = F.size(F.filter(F.lit(edges.tolist()), lambda edge: edge <= point)) if len(edges) else F.lit(0)
    named = spark.range(slots).withColumnRenamed("id", "slot").select(
        "slot", place.alias("_source"), F.floor(F.col("slot") / SLOT_CHUNK).alias("_chunk"))
    counts = named.groupBy("_source", "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.withColumn("_start", F.sum("_n").over(
        Window.partitionBy("_source").orderBy("_chunk")) - F.col("_n")).drop("_n")
    inside = Window.partitionBy("_source", "_chunk").orderBy("slot")
    regular = (
        named.withColumn("_k", F.row_number().over(inside) - 1).join(starts, ["_source", "_chunk"])
        .select("slot", "_source", (F.col("_start") + F.col("_k")).alias("_block"))
    )
    blocks = [-(-int(words + 0.5) // BLOCK_WORDS) for words in wanted]
    # Each source has its own range of slot numbers after the regular ones.
    needed = spark.createDataFrame(
        [(i, n, slots + sum(blocks[:i])) for i, n in enumerate(blocks)],
        "_source int, _blocks long, _after long")
    had = F.coalesce("_had", F.lit(0))
    late = (
        needed.join(counts.groupBy("_source").agg(F.sum("_n").alias("_had")), "_source", "left")
        .where(had < F.col("_blocks"))
        .select("_source", "_after", F.explode(F.sequence(had, F.col("_blocks") - 1)).alias("_block"))
        .select((F.col("_after") + F.col("_block")).alias("slot"), "_source", "_block")
    )
    return regular.unionByName(late)


def taken_words(laid: DataFrame, wanted: list[float]) -> DataFrame:
    """Pieces of documents that the mix takes: the laid-out row, ``slot`` and ``words``.

    Documents that no slot takes keep one row with a null slot and 0 words.
    """
    quota = F.round("target").cast("long")
    passes = laid.withColumn(
        "_from", F.explode(F.array("_first", F.col("_first") + F.col("source_size"))))
    until = F.least(F.col("_from") + F.col("size"), quota)
    pieces = passes.withColumn("_until", until).withColumn("_block", F.explode_outer(F.when(
        F.col("_until") > F.col("_from"),
        F.sequence(F.floor(F.col("_from") / BLOCK_WORDS),
                   F.floor((F.col("_until") - 1) / BLOCK_WORDS)))))
    words = (F.least("_until", (F.col("_block") + 1) * BLOCK_WORDS)
             - F.greatest("_from", F.col("_block") * BLOCK_WORDS))
    return (
        pieces.join(schedule(laid.sparkSession, wanted), ["_source", "_block"], "left")
        .withColumn("words", F.when(F.col("slot").isNotNull(), words).otherwise(0))
        .drop("_from", "_until")
    )


def mixed_documents(docs: DataFrame, text_col: str = "text", source_col: str = "source",
                    id_col: str = "doc_id", **options) -> DataFrame:
    """Whole documents, as often as their first word is taken; returns the columns of ``docs``.

    Only ids, sources and sizes are laid out. Texts are shuffled once, to join them with their
    slots. Each partition is a random part of the documents in the order of the schedule, so
    every stretch of an output file holds the sources in nearly their target shares.
    """
    # Ids may be missing or repeated. Rows that are equal in all columns stand for each other.
    key = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    row = F.xxhash64(*docs.columns)
    sized = cut_lineage(docs.select(
        key.alias("doc_id"), row.alias("_hash"), F.col(source_col).alias("source"),
        word_count(text_col).alias("size")))
    laid, wanted = lay_out(sized.withColumn("_key", F.col("_hash")), **options)
    passes = laid.withColumn(
        "_from", F.explode(F.array("_first", F.col("_first") + F.col("source_size"))))
    begun = passes.where((F.col("size") > 0) & (F.col("_from") < F.round("target"))).withColumn(
        "_block", F.floor(F.col("_from") / BLOCK_WORDS))
    taken = begun.join(schedule(docs.sparkSession, wanted), ["_source", "_block"]).select(
        "doc_id", "_key", "slot", "_from")
    texts = docs.select(key.alias("doc_id"), row.alias("_key"), F.struct(*docs.columns).alias("_row"))
    return (
        texts.dropDuplicates(["doc_id", "_key"]).join(taken, ["doc_id", "_key"])
        .sortWithinPartitions("slot", "_from").select("_row.*")
    )
