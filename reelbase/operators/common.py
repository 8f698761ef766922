"""Shared plan fragments: keep-latest per key, dense numbering, lineage cuts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelbase.session import scratch_path

# Number of hash buckets used to number rows densely without a one-partition window.
INDEX_BUCKETS = 4096


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first row under ``order``.

    Planned as a shuffle on the keys with a per-partition group limit before the
    shuffle, so repeated keys are thinned map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_per_key(df: DataFrame, keys: list[str], time_col: str = "fetched_at",
                   tie_col: str = "request_id") -> DataFrame:
    """One row per key: the latest ``time_col``, ties to the larger ``tie_col``."""
    return first_per_key(df, keys, [F.col(time_col).desc(), F.col(tie_col).desc()])


def dense_index(df: DataFrame, order_col: str, out_col: str = "idx",
                buckets: int = INDEX_BUCKETS) -> DataFrame:
    """Number the rows 0..n-1 without funnelling them through one partition.

    Rows are hashed into ``buckets`` buckets; a tiny per-bucket count table (at most
    ``buckets`` rows, so its broadcast is bounded) gives each bucket its starting
    offset, and rows are numbered inside their bucket by ``order_col``.
    """
    bucketed = df.withColumn("_bucket", F.pmod(F.xxhash64(order_col), F.lit(buckets)))
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket")) - F.col("_n")).alias("_offset"),
    )
    within = Window.partitionBy("_bucket").orderBy(order_col)
    return (
        bucketed.join(F.broadcast(offsets), "_bucket")
        .withColumn(out_col, F.col("_offset") + F.row_number().over(within) - 1)
        .drop("_bucket", "_offset")
    )


def written_table(df: DataFrame, label: str = "table") -> tuple[DataFrame, str]:
    """Write ``df`` as parquet under the shared checkpoint folder; (read-back, path)."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a parquet table in the shared checkpoint folder and read it back.

    Used by iterative plans so their lineage stays short and a lost executor only
    costs the current step. A written table takes one job (an eager ``checkpoint()``
    computes the data, then recomputes its last stage to save it) and reads back
    with column pruning.
    """
    return written_table(df)[0]
