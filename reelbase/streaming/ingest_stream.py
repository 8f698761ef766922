"""Continuous ingest of landed video responses.

Landed response files are read as a stream. Each micro-batch sets aside unusable
rows (error status, unparsable body) in a quarantine folder, flattens the items of
usable rows and appends them, with their fetch time and request id, to an arrivals
table. Both outputs are written to a folder named by the batch id with overwrite, so a
batch replayed after a restart replaces its own output instead of adding to it; the
checkpoint records which batches are done, so nothing is lost or repeated. The current
view keeps, per video id, the arrival with the latest fetch time (ties: larger
request id), so late and re-landed rows settle to the same result whatever the arrival order.

A second stream follows the arrivals and appends every new video to the catalog, once. The
ids that the catalog holds are in its state store: a batch looks up the ids that it brings
and reads nothing else. Other jobs may write to the catalog between runs of the stream,
not meanwhile; each run first learns what they added.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbase.operators.common import cut_lineage, dense_index, latest_per_key
from reelbase.operators.responses import flatten_item, is_usable, video_items
from reelbase.plans.ingest import to_stored
from reelbase.plans.workspace import Workspace
from reelbase.schemas import VIDEO_COLUMNS, VIDEO_RESPONSE_SCHEMA
from reelbase.sources import tables as tb
from reelbase.sources.storage import list_children, make_folder, path_exists, stream_source


def arrivals_of(responses: DataFrame, known_ids: DataFrame | None = None) -> DataFrame:
    """The latest item of each video among some responses, flattened, without known ones."""
    items = video_items(responses).select(
        "request_id", "fetched_at", F.col("item.id").alias("video_id"), "item")
    if known_ids is not None:
        items = items.join(known_ids, "video_id", "left_anti")
    return latest_per_key(items, ["video_id"]).select(
        "request_id", "fetched_at", *flatten_item(F.col("item")))


def _started(writer, available_now: bool):
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def start_ingest_stream(spark: SparkSession, source_dir: str, known_ids: DataFrame | None,
                        out_dir: str, checkpoint_dir: str, glob: str = "*.parquet",
                        available_now: bool = True, files_per_batch: int = 64):
    """Start the stream that writes arrivals; returns the StreamingQuery."""
    responses = (
        spark.readStream.schema(VIDEO_RESPONSE_SCHEMA)
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    out = out_dir.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.where(~is_usable(batch)).dropDuplicates(["request_id"])
         .write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}"))
        arrivals_of(batch, known_ids).write.mode("overwrite").parquet(f"{out}/arrivals/batch={batch_id}")

    return _started(responses.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint_dir), available_now)


def arrived_videos(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current view of the stream's output: one row per video id, latest fetch wins."""
    arrivals = spark.read.parquet(f"{out_dir.rstrip('/')}/arrivals")
    return latest_per_key(arrivals, ["video_id"]).select(*VIDEO_COLUMNS)


def _learnt_versions(spark: SparkSession, root: str) -> list[int]:
    """Catalog versions whose video ids the stream under ``root`` has been given."""
    return sorted(int(name) for name in list_children(spark, f"{root}/known")
                  if path_exists(spark, f"{root}/known/{name}/_SUCCESS"))


def learn_catalog(spark: SparkSession, workspace: Workspace, root: str) -> DataFrame | None:
    """Write the ids added to the catalog since the last call as a narrow table; None if none.

    The files are part of the append stream's source.
    """
    learnt, latest = _learnt_versions(spark, root), workspace.catalog.latest() or 0
    if latest in learnt:
        return None
    added = workspace.catalog.read_since(learnt[-1]) if learnt else workspace.catalog.read()
    path = f"{root}/known/{latest}"
    tb.known_video_ids(added).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def start_append_stream(spark: SparkSession, workspace: Workspace, root: str,
                        just_learnt: DataFrame | None = None, available_now: bool = True):
    """Start the stream that appends arrivals of new videos to the catalog.

    Its state store keeps every video id once. ``just_learnt`` holds ids that may reach it in
    the same batch as an arrival of theirs.
    """
    schema = arrivals_of(spark.createDataFrame([], VIDEO_RESPONSE_SCHEMA)).schema
    make_folder(spark, f"{root}/out/arrivals")

    def files(path: str, schema) -> DataFrame:
        # A replayed batch of arrivals replaces its files; the new ones are read instead.
        return spark.readStream.schema(schema).option("recursiveFileLookup", "true").option(
            "ignoreMissingFiles", "true").parquet(path)

    arrivals = files(f"{root}/out/arrivals", schema)
    known = files(f"{root}/known", "video_id string").select(
        "video_id", F.lit(None).cast(schema).alias("arrival"))
    first = known.union(arrivals.select("video_id", F.struct(*schema.names).alias("arrival"))) \
        .dropDuplicates(["video_id"])
    stream = f"{zlib.crc32(root.encode()):08x}"

    def append(batch: DataFrame, batch_id: int) -> None:
        new = batch.where("arrival is not null").select("arrival.*")
        if just_learnt is not None:
            new = new.join(just_learnt, "video_id", "left_anti")
        new = cut_lineage(new)
        if not new.isEmpty():
            # A replayed batch finds its own append by its label.
            workspace.catalog.append(to_stored(dense_index(new, "video_id").withColumn(
                "ingest_seq", F.lit(next_seq(workspace)) + F.col("idx"))), f"{stream}.{batch_id}")

    return _started(first.writeStream.foreachBatch(append).option(
        "checkpointLocation", f"{root}/append-checkpoint"), available_now)


def next_seq(workspace: Workspace) -> int:
    """The ingest_seq after the catalog's last one, which its newest rows hold."""
    versions = workspace.catalog.versions()
    newest = workspace.catalog.read_since(versions[-2]) if len(versions) > 1 else workspace.catalog.read()
    last = newest.agg(F.max("ingest_seq")).first()[0]
    return 0 if last is None else last + 1


def run_ingest_stream(spark: SparkSession, landed: str, workspace: Workspace, root: str) -> DataFrame:
    """Stream the landed video responses to their end; append new videos to the catalog.

    ``root`` keeps the state of both streams; a later call with the same folder goes on from
    there. Returns the current view of all videos that the catalog lacked when they began.
    """
    just_learnt = learn_catalog(spark, workspace, root)
    if just_learnt is not None:
        start_append_stream(spark, workspace, root, just_learnt).awaitTermination()
    source, glob = stream_source(spark, landed, "video_responses")
    start_ingest_stream(spark, source, None, f"{root}/out", f"{root}/checkpoint", glob=glob).awaitTermination()
    start_append_stream(spark, workspace, root).awaitTermination()
    before = spark.read.parquet(f"{root}/known/{_learnt_versions(spark, root)[0]}")
    return arrived_videos(spark, f"{root}/out").join(before, "video_id", "left_anti").select(*VIDEO_COLUMNS)


def ingest_videos_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed responses into a fresh workspace; returns the arrived videos."""
    workspace = Workspace.scratch(spark, folder, "ingest-stream")
    return run_ingest_stream(spark, folder, workspace, f"{workspace.root}/stream")
