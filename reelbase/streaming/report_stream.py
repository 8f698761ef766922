"""Running catalog report by audio language over catalog rows arriving as a stream.

The stream keeps per-language partial sums (sum, min, max, count, views) in its state
store; each micro-batch writes the complete current table to a folder named by the
batch id, and readers take the newest one. Labels and means are derived from the
sums when reading, so the result over all rows equals the batch report whatever the
arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbase.operators.report import _finish
from reelbase.schemas import CATALOG_SCHEMA
from reelbase.session import scratch_path
from reelbase.sources.storage import list_children, path_exists, stream_source


def start_report_stream(spark: SparkSession, source_dir: str, out_dir: str,
                        checkpoint_dir: str, glob: str = "*.parquet",
                        available_now: bool = True):
    """Start the running per-language aggregation; returns the StreamingQuery."""
    rows = (
        spark.readStream.schema(CATALOG_SCHEMA)
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", 64)
        .parquet(source_dir)
    )
    sums = rows.where(F.col("audio_language").isNotNull()).groupBy("audio_language").agg(
        F.sum("length_seconds").alias("sum_seconds"),
        F.min("length_seconds").alias("min_seconds"),
        F.max("length_seconds").alias("max_seconds"),
        F.count(F.lit(1)).alias("video_count"),
        F.sum("views").alias("total_views"),
    )
    out = out_dir.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id:012d}")

    writer = sums.writeStream.outputMode("complete").foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds"
    )
    return writer.start()


def newest_batch(spark: SparkSession, out_dir: str) -> DataFrame:
    """The complete table that the last committed batch wrote."""
    batches = sorted(n for n in list_children(spark, out_dir) if n.startswith("batch=")
                     and path_exists(spark, f"{out_dir.rstrip('/')}/{n}/_SUCCESS"))
    return spark.read.parquet(f"{out_dir.rstrip('/')}/{batches[-1]}")


def current_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest complete per-language table, with means and labels."""
    return _finish(newest_batch(spark, out_dir), ["audio_language"]).orderBy("audio_language")


def catalog_report_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the catalog of ``folder`` to completion; returns the report."""
    root = scratch_path(spark, "report-stream")
    source, glob = stream_source(spark, folder, "video_catalog")
    query = start_report_stream(
        spark, source, f"{root}/out", f"{root}/checkpoint", glob=glob
    )
    query.awaitTermination()
    return current_report(spark, f"{root}/out")
