"""Near copies among embeddings, by Euclidean p-stable hashing.

Normalised vectors are projected on random directions; each projection is shifted, divided
by a width and rounded down, and the rounded values of one table form a bucket key. Vectors
of high cosine are close and share a bucket in at least one table nearly always. All pairs
inside a bucket are compared exactly, in double precision.

The number of projections grows with the logarithm of the rows, which keeps chance meetings
per vector level; the number of tables follows, so that a pair right at the threshold is
missed with a chance of ``MISS`` at most, and closer pairs far more rarely.

Equal vectors are one node with a count, so large groups of copies cost one row per table.
Buckets beyond ``BLOCK_ROWS`` are split into blocks that meet pair by pair in separate
groups. A pair counts only in the first table where it meets, so links are summed where they
are found and no list of pairs is made.

Defined results: vectors that are null or zero or hold null or non-finite components have no
links and are their own component; repeated rows link with one another.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbase.llm.components import connected_components
from reelbase.llm.vectors import comparable, matrix
from reelbase.operators.common import cut_lineage

WIDTH = 2.0
MISS = 0.02
BLOCK_ROWS = 2048
# Buckets up to this size are compared together, larger ones each by a matrix product.
SMALL_BUCKET = 24


def collision_chance(distance: float) -> float:
    """Chance that one rounded projection of two vectors at this distance is equal."""
    t = WIDTH / distance
    return (math.erf(t / math.sqrt(2))
            - 2 / (math.sqrt(2 * math.pi) * t) * (1 - math.exp(-t * t / 2)))


def table_plan(rows: int, threshold: float) -> tuple[int, int]:
    """(projections per table, tables) for a number of rows."""
    projections = max(4, math.ceil(math.log(max(rows, 2))))
    chance = collision_chance(math.sqrt(2 - 2 * threshold)) ** projections
    return projections, math.ceil(math.log(MISS) / math.log1p(-chance))


def bucket_keys(vectors: np.ndarray, projections: int, tables: int) -> np.ndarray:
    """A 32-bit bucket key per vector and table; the directions depend on the sizes alone."""
    rng = np.random.default_rng(7)
    directions = rng.standard_normal((vectors.shape[1], tables * projections))
    shift = rng.uniform(0, WIDTH, tables * projections)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cells = np.floor((unit @ directions + shift) / WIDTH).astype(np.int64).astype(np.uint64)
    key = np.zeros((len(vectors), tables), np.uint64)
    for i in range(projections):
        key = (key ^ cells[:, i::projections]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    return (key >> np.uint64(32)).astype(np.uint32).view(np.int32)


def close_pairs(unit: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
                threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows i < j of the same bucket whose cosine reaches the threshold."""
    left, right = [], []
    small = sizes <= SMALL_BUCKET
    room = np.repeat(np.where(small, starts + sizes, 0), sizes)
    for step in range(1, int(sizes[small].max(initial=0))):
        i = np.flatnonzero(room > np.arange(len(unit)) + step)
        near = np.einsum("ij,ij->i", unit[i], unit[i + step]) >= threshold
        left.append(i[near])
        right.append(i[near] + step)
    for start, size in zip(starts[~small], sizes[~small]):
        own = unit[start:start + size]
        i, j = np.nonzero(np.triu(own @ own.T >= threshold, 1))
        left.append(start + i)
        right.append(start + j)
    return (np.concatenate(left), np.concatenate(right)) if left else (np.zeros(0, int),) * 2


def smallest_reachable(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each row the smallest id that its pairs lead to."""
    best = ids.copy()
    while True:
        low = np.minimum(best[left], best[right])
        before = best.copy()
        np.minimum.at(best, left, low)
        np.minimum.at(best, right, low)
        if (before == best).all():
            return best


def linked_vectors(vectors: DataFrame, threshold: float = 0.9, id_col: str = "vec_id",
                   vector_col: str = "embedding") -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``."""
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"))
    usable = rows.where(comparable("vector") & F.col("vec_id").isNotNull())
    classes = cut_lineage(usable.groupBy("vector").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")))
    projections, tables = table_plan(classes.count(), threshold)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = bucket_keys(matrix(batch.column(0)), projections, tables)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.FixedSizeListArray.from_arrays(keys.reshape(-1), tables)
                     .cast(pa.list_(pa.int32()))], names=["vector", "node", "copies", "keys"])

    nodes = cut_lineage(classes.mapInArrow(
        hashed, "vector array<float>, node long, copies long, keys array<int>"))
    met = nodes.select("node", F.posexplode("keys").alias("table", "key"))
    large = met.groupBy("table", "key").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") > BLOCK_ROWS)
    split = met.join(large, ["table", "key"]).groupBy("node").agg(F.map_from_entries(
        F.collect_list(F.struct("table", F.ceil(F.col("n") / BLOCK_ROWS).cast("int")))).alias("split"))
    spread = nodes.join(split, "node", "left").select(
        "node", "copies", "vector", "keys", "split", F.posexplode("keys").alias("table", "key"))
    blocks = F.coalesce(F.col("split")[F.col("table")], F.lit(1))
    grouped = (
        spread.withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("table", "key", F.least("own", "other").alias("low"),
                F.greatest("own", "other").alias("high"), "own", "node", "copies", "vector", "keys")
        .repartition("table", "key", "low", "high")
        .sortWithinPartitions("table", "key", "low", "high")
    )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare whole buckets; the last one of a batch waits for the next batch."""
        waiting: pa.Table | None = None
        for batch in batches:
            now = pa.Table.from_batches([batch])
            now = pa.concat_tables([waiting, now]) if waiting is not None else now
            group = np.stack([now.column(i).to_numpy() for i in range(4)], 1)
            edge = np.flatnonzero((group[1:] != group[:-1]).any(1))
            whole = int(edge[-1]) + 1 if len(edge) else 0
            waiting = now.slice(whole)
            if whole:
                yield from found(now.slice(0, whole), group[:whole])
        if waiting is not None and waiting.num_rows:
            yield from found(waiting, np.stack([waiting.column(i).to_numpy() for i in range(4)], 1))

    def found(table: pa.Table, group: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.append(0, np.flatnonzero((group[1:] != group[:-1]).any(1)) + 1)
        sizes = np.diff(np.append(starts, len(group)))
        keep = np.repeat(sizes > 1, sizes)
        if not keep.any():
            return
        table, group, sizes = table.filter(pa.array(keep)).combine_chunks(), group[keep], sizes[sizes > 1]
        starts = np.cumsum(sizes) - sizes
        own, node, copies = (table.column(i).to_numpy() for i in (4, 5, 6))
        unit = matrix(table.column(7).combine_chunks())
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        keys = table.column(8).combine_chunks().flatten().to_numpy().reshape(len(unit), -1)
        i, j = close_pairs(unit, starts, sizes, threshold)
        # Two blocks meet for the pairs between them; pairs inside one have a group of their own.
        between = (group[i, 2] == group[i, 3]) | (own[i] != own[j])
        i, j = i[between], j[between]
        first = np.argmax(keys[i] == keys[j], axis=1) == group[i, 0]
        i, j = i[first], j[first]
        if len(i):
            links = np.bincount(i, copies[j], len(unit)) + np.bincount(j, copies[i], len(unit))
            at = np.flatnonzero(links)
            root = smallest_reachable(node, i, j)
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[at]), pa.array(root[at]), pa.array(links[at].astype(np.int64))],
                names=["node", "root", "links"])

    links = cut_lineage(grouped.mapInArrow(compared, "node long, root long, links long"))
    joined = connected_components(links.select("node", "root"))
    per_node = (
        classes.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(joined, "node", "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "node").alias("component_id"))
    )
    compared_rows = usable.join(per_node, "vector").select("vec_id", "n_links", "component_id")
    others = rows.where(~comparable("vector") | F.col("vec_id").isNull()).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return compared_rows.unionByName(others).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
