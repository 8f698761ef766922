"""Approximate nearest neighbours with a permutation index.

A bounded sample of vectors serves as pivots. Every vector is represented by its nearest
pivots in order, and posted with its position in each of those pivots' inverted files. A
query adds up, over the files of its own nearest pivots, how well the positions agree; that
sum ranks all vectors by the footrule distance between the pivot orders. The best
``RERANKED`` share of each block is then compared exactly. Equal vectors of a block are ranked
and compared as one, so copies don't crowd out other candidates.

The index is held in blocks of bounded size, each with its own inverted files, and the
queries in blocks too; every pair of blocks is one group of work, and the best ``k`` of
every block are merged. All vectors are indexed; only the pivots are a sample.

Nearness is the inner product. Vectors get one more component that evens out their lengths,
so that the order of pivots follows the inner product for vectors of any length.

Defined results: vectors that are null or zero or hold null or non-finite components take no
part; equal scores go to the smaller id; fewer than ``k`` others give fewer rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelbase.llm.vectors import comparable

PIVOTS = 256
# Nearest pivots that represent a vector.
PLACES = 64
# Share of a block's distinct vectors that is compared exactly, and the fewest compared.
RERANKED = 0.12
LEAST_RERANKED = 1000
BLOCK_ROWS = 16384
QUERY_ROWS = 4096


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The ``PLACES`` pivots of largest inner product, nearest first."""
    near = -(vectors @ pivots.T)
    return np.argsort(near, axis=1, kind="stable")[:, :PLACES]


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 pivots: np.ndarray, longest: float, k: int) -> pd.DataFrame:
    """The best ``k`` of one block for each query."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    # Distinct vectors in the order of their smallest ids, and the ids of each, ascending.
    numbers: dict[bytes, int] = {}
    group = np.array([numbers.setdefault(v.tobytes(), len(numbers)) for v in vectors])
    members = np.argsort(group, kind="stable")
    begin = np.searchsorted(group[members], np.arange(len(numbers) + 1))
    vectors = vectors[members[begin[:-1]]]
    level = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(1), 0))
    own = nearest_pivots(np.column_stack([vectors, level]), pivots)
    places = own.shape[1]
    # Inverted files: for each pivot the vectors near it, with the worth of their position.
    by_pivot = np.argsort(own, axis=None, kind="stable")
    member, worth = by_pivot // places, (places - by_pivot % places).astype(np.int32)
    bounds = np.searchsorted(own.reshape(-1)[by_pivot], np.arange(len(pivots) + 1))
    asked = nearest_pivots(np.column_stack([queries, np.zeros(len(queries))]), pivots)
    reranked = min(len(vectors), max(LEAST_RERANKED, int(RERANKED * len(vectors)), k + 1))
    out = []
    for number, query_id in enumerate(query_ids):
        agreement = np.zeros(len(vectors), np.int64)
        for place, pivot in enumerate(asked[number]):
            a, b = bounds[pivot], bounds[pivot + 1]
            agreement[member[a:b]] += np.minimum(worth[a:b], places - place)
        # One number per vector: better agreement first, then the smaller id.
        rank = np.arange(len(vectors)) - agreement * len(vectors)
        near = np.argpartition(rank, reranked - 1)[:reranked]
        score = vectors[near] @ queries[number]
        # k + 1 vectors with k + 1 ids each are enough, as only the query itself drops out.
        top = np.lexsort((near, -score))[:k + 1]
        copies = [members[begin[v]:min(begin[v + 1], begin[v] + k + 1)] for v in near[top]]
        found, score = ids[np.concatenate(copies)], np.repeat(score[top], [*map(len, copies)])
        found, score = found[found != query_id], score[found != query_id]
        best = np.lexsort((found, -score))[:k]
        out.append(pd.DataFrame({"query_id": query_id, "vec_id": found[best], "score": score[best]}))
    return pd.concat(out)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for every query row, itself excluded."""
    rows = vectors.where(comparable(vector_col) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"),
        is_query.alias("query"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") ** 2))
    n, asked, longest = rows.agg(F.count(F.lit(1)), F.count_if("query"), F.max(length)).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if not asked:
        return vectors.sparkSession.createDataFrame([], schema)
    # Copies make no second pivot, so a few times as many rows are drawn; still bounded.
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").select("vector").limit(4 * PIVOTS).collect()
    pivots = np.array(list(dict.fromkeys(tuple(r[0]) for r in drawn))[:PIVOTS], np.float64)
    pivots = np.column_stack(
        [pivots, np.sqrt(np.maximum(longest ** 2 - (pivots ** 2).sum(1), 0))])
    blocks, query_blocks = -(-n // BLOCK_ROWS), -(-asked // QUERY_ROWS)
    spread = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    stored = rows.select("vec_id", "vector", spread(blocks).alias("block"),
                         every(query_blocks).alias("query_block"))
    queries = rows.where("query").select("vec_id", "vector", spread(query_blocks).alias("query_block"),
                                         every(blocks).alias("block"))

    def search(block: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if block.empty or asking.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(
            block["vec_id"].to_numpy(), np.stack(block["vector"]).astype(np.float64),
            asking["vec_id"].to_numpy(), np.stack(asking["vector"]).astype(np.float64),
            pivots, longest, k)

    found = stored.groupBy("block", "query_block").cogroup(
        queries.groupBy("block", "query_block")).applyInPandas(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
