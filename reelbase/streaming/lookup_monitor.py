"""Running daily count of answered and failed lookups as responses land.

Both response tables are read as streams. The state store remembers each request once, so a
response that lands again changes nothing, and keeps one row of counts per source and day. No
watermark closes a day: a response that lands late still counts on the day it was fetched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbase.operators.responses import failure_reason
from reelbase.session import scratch_path
from reelbase.sources.storage import stream_source
from reelbase.sources.tables import TABLE_SCHEMAS
from reelbase.streaming.report_stream import newest_batch

SOURCES = {"video": "video_responses", "channel": "channel_responses"}


def judged_lookups(responses: DataFrame, source: str) -> DataFrame:
    """(source, request_id, day, quota_error, failure, items) of each landed response."""
    failed = failure_reason(responses).isNotNull()
    quota = (F.col("http_status") == 403) & F.contains("body", F.lit("quotaExceeded"))
    items = F.call_function("json_array_length", F.get_json_object("body", "$.items"))
    return responses.select(
        F.lit(source).alias("source"), "request_id",
        F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int")).alias("day"),
        quota.alias("quota_error"), (failed & ~quota).alias("failure"),
        F.when(~failed, F.coalesce(items, F.lit(0))).otherwise(0).alias("items"))


def daily_counts(lookups: DataFrame) -> DataFrame:
    """Requests, failures and returned items per source and day; each request counts once."""
    return lookups.dropDuplicates(["source", "request_id"]).groupBy("source", "day").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("quota_error").alias("quota_errors"),
        F.count_if("failure").alias("other_failures"), F.sum("items").alias("returned_items"))


def start_lookup_monitor(spark: SparkSession, landed: str, out_dir: str, checkpoint_dir: str,
                         available_now: bool = True):
    """Start the monitor over a folder of landed tables; returns the StreamingQuery."""
    streams = []
    for source, table in SOURCES.items():
        path, glob = stream_source(spark, landed, table)
        rows = spark.readStream.schema(TABLE_SCHEMAS[table]).option("pathGlobFilter", glob).option(
            "maxFilesPerTrigger", 64).parquet(path)
        streams.append(judged_lookups(rows, source))
    out = out_dir.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id:012d}")

    writer = daily_counts(streams[0].union(streams[1])).writeStream.outputMode("complete").foreachBatch(
        write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def lookup_monitor_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed responses of ``folder`` to their end; returns the daily counts."""
    root = scratch_path(spark, "lookup-monitor")
    start_lookup_monitor(spark, folder, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return newest_batch(spark, f"{root}/out")
