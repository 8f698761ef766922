"""Quarantine: set unusable landed responses apart from the usable ones.

Rows with an error status or a body that is not one complete JSON value are written,
with their body, to a quarantine table in the workspace, where they can be inspected
or re-fetched; usable rows stay in the landing and are what every other job reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbase.operators.responses import failure_reason
from reelbase.plans.workspace import Workspace
from reelbase.sources import tables as tb


def quarantined_rows(video_responses: DataFrame,
                     channel_responses: DataFrame | None = None) -> DataFrame:
    """Unusable rows of the landings given, with source, status, reason and body."""
    def rejected(df: DataFrame, source: str) -> DataFrame:
        return df.select(
            F.lit(source).alias("source"), "request_id", "http_status",
            failure_reason(df).alias("reason"), "fetched_at", "body",
        ).where(F.col("reason").isNotNull())

    rows = rejected(video_responses, "video")
    if channel_responses is not None:
        rows = rows.unionByName(rejected(channel_responses, "channel"))
    return rows.dropDuplicates(["source", "request_id"])


def run_quarantine(spark: SparkSession, landed: str, workspace: Workspace) -> DataFrame:
    """Write the unusable landed rows to a new quarantine folder; returns them."""
    out = workspace.run_folder("quarantine")
    quarantined_rows(
        tb.read_table(spark, landed, "video_responses"),
        tb.read_table(spark, landed, "channel_responses"),
    ).write.parquet(out)
    return spark.read.parquet(out)


def malformed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the landed responses of ``folder``; returns (source, request_id,
    http_status, reason) of the quarantined rows."""
    workspace = Workspace.scratch(spark, folder, "quarantine")
    return run_quarantine(spark, folder, workspace).select(
        "source", "request_id", "http_status", "reason"
    )
