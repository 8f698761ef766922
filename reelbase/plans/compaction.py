"""Compaction: replace the catalog with its keep-first deduplicated form.

The deduplicated catalog is written as a new version; the previous version stays
readable as the archive. An audit row (rows before, after, removed) is written with
each run. Compacting a compacted catalog changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelbase.operators import catalog as cat
from reelbase.plans.workspace import Workspace


def run_compaction(spark: SparkSession, workspace: Workspace) -> DataFrame:
    """Write the keep-first catalog as a new version; returns that version."""
    before = workspace.catalog.read()
    audit = cat.dedup_audit(before)
    audit.write.parquet(workspace.run_folder("compaction_audit"))
    version = workspace.catalog.write_version(cat.dedup_keep_first(before))
    return workspace.catalog.read(version)


def compact_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Compact a fresh workspace started from ``folder``; returns the new catalog."""
    return run_compaction(spark, Workspace.scratch(spark, folder, "compact"))
