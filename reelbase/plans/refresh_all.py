"""The chained run: ingest, and only if videos arrived, report, channels, compaction.

The order matters: the report and the channel sums are computed before compaction,
so they include repeated rows; compaction runs last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelbase.plans.channel_refresh import run_refresh_channels
from reelbase.plans.compaction import run_compaction
from reelbase.plans.ingest import run_ingest
from reelbase.plans.report_job import run_catalog_report
from reelbase.plans.workspace import Workspace

RUN_LOG_SCHEMA = "step string, rows bigint"


def run_refresh_all(spark: SparkSession, landed: str, workspace: Workspace,
                    dialect: str = "legacy") -> DataFrame:
    """Run the chain once; returns one (step, rows) line per step that ran."""
    log = []
    appended = run_ingest(spark, landed, workspace, dialect).count()
    log.append(("ingest", appended))
    if appended:
        summary, sections = run_catalog_report(
            spark, workspace.catalog.read(), workspace.run_folder("reports")
        )
        log.append(("report", sections.count()))
        log.append(("channels", run_refresh_channels(spark, landed, workspace).count()))
        log.append(("compact", run_compaction(spark, workspace).count()))
    return spark.createDataFrame(log, RUN_LOG_SCHEMA)


def refresh_all(spark: SparkSession, folder: str) -> DataFrame:
    """The chained run in a fresh workspace; returns the steps that ran."""
    return run_refresh_all(spark, folder, Workspace.scratch(spark, folder, "refresh-all"))
