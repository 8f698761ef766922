"""Channel table refresh: roll up catalog channels, enrich from lookups, upsert.

By default only channels missing from the stored table get a row (stored rows are
never recomputed). ``full=True`` recomputes every catalog channel and the fresh row
replaces the stored one. The merged table is written as a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelbase.operators import channels as ch
from reelbase.operators.common import cut_lineage
from reelbase.operators.responses import flatten_channels
from reelbase.plans.workspace import Workspace
from reelbase.sources import tables as tb


def run_refresh_channels(spark: SparkSession, landed: str, workspace: Workspace,
                         full: bool = False) -> DataFrame:
    """Merge new (or, with ``full``, all) catalog channels into a new table version."""
    catalog_raw = workspace.catalog.read()
    stored = workspace.channels.read()
    lookups = flatten_channels(tb.read_table(spark, landed, "channel_responses"))
    profiles = ch.channel_profiles(catalog_raw) if full else ch.new_channels(catalog_raw, stored)
    # Written once: the merge reads the incoming rows twice.
    merged = ch.upsert_channels(stored, cut_lineage(ch.enrich_channels(profiles, lookups)))
    version = workspace.channels.write_version(merged)
    return workspace.channels.read(version)


def refresh_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Add unseen catalog channels in a fresh workspace; returns the new table."""
    return run_refresh_channels(spark, folder, Workspace.scratch(spark, folder, "channels"))


def refresh_channels_full(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute every catalog channel in a fresh workspace; returns the new table."""
    return run_refresh_channels(
        spark, folder, Workspace.scratch(spark, folder, "channels-full"), full=True
    )


def upsert_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the enriched new channels into the stored table, written as a new version
    in a fresh workspace; returns the merged table."""
    return run_refresh_channels(spark, folder, Workspace.scratch(spark, folder, "upsert"))
