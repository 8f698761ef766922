"""Ingest: seed links to new catalog rows, appended once.

Seeds are classified, expanded to candidate ids (playlists through their page
chains, channels through search hits or uploads), known ids are dropped, the rest
are looked up in the landed video responses (latest usable response per id) and
appended to the catalog with fresh ingest_seq values. Rejected seeds are written
beside the catalog with a reason. Because known ids are dropped first, a rerun or a
restart after a committed append adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbase.functions.lists import join_list, list_literal
from reelbase.functions.timestamps import utc_text
from reelbase.operators import candidates as cand
from reelbase.operators import catalog as cat
from reelbase.operators.common import cut_lineage, dense_index
from reelbase.operators.responses import flatten_channels, latest_video_items
from reelbase.plans.quarantine import quarantined_rows
from reelbase.plans.workspace import Workspace
from reelbase.schemas import CATALOG_COLUMNS, VIDEO_COLUMNS
from reelbase.sources import tables as tb


def to_stored(rows: DataFrame, dialect: str = "current") -> DataFrame:
    """Typed video rows in the catalog's stored text form.

    The current and legacy ingest join lists with ", "; the extractor writes list
    literals. Published times are written as ISO text in UTC with a ``Z``.
    """
    as_text = join_list if dialect != "extractor" else list_literal
    published = utc_text(F.col("published"))
    return rows.select(*[
        as_text(F.col(c)).alias(c) if c in ("topics", "tags")
        else published.alias(c) if c == "published"
        else F.col(c)
        for c in CATALOG_COLUMNS
    ])


def new_catalog_rows(spark: SparkSession, landed: str, catalog_raw: DataFrame,
                     dialect: str = "current", seeds: DataFrame | None = None,
                     ) -> tuple[DataFrame, DataFrame]:
    """(typed new rows with ingest_seq, rejected seeds) for one ingest run.

    ``seeds`` (seed_seq, url) default to the landed seed table.
    """
    seeds = tb.load_seed_urls(spark, landed) if seeds is None else seeds
    playlist_items = tb.read_table(spark, landed, "playlist_items")
    responses = tb.read_table(spark, landed, "video_responses")
    classified = cand.classify_urls(seeds, dialect)
    known = tb.known_video_ids(catalog_raw)

    if dialect == "extractor":
        lookups = flatten_channels(tb.read_table(spark, landed, "channel_responses"))
        candidates = cand.extractor_candidates(classified, playlist_items, lookups)
        refused: tuple[str, ...] = ()
        flatten_dialect = "extractor"
    else:
        candidates = cand.candidate_video_ids(
            classified, playlist_items, tb.read_table(spark, landed, "channel_search"),
            tb.read_table(spark, landed, "handle_search"), dialect,
        )
        refused = ("video", "handle") if dialect == "current" else ()
        flatten_dialect = "current"
    candidates = cut_lineage(candidates)
    rejected = cand.rejected_inputs(seeds, classified, candidates, refused)

    wanted = cand.distinct_new_video_ids(candidates, known)
    # Written once: numbering reads its input twice, and responses are costly to parse.
    fetched = cut_lineage(latest_video_items(responses, wanted, flatten_dialect))
    last_seq = catalog_raw.agg(F.max("ingest_seq")).first()[0]
    start = (last_seq if last_seq is not None else -1) + 1
    numbered = dense_index(fetched, "video_id")
    rows = numbered.select(*VIDEO_COLUMNS, (F.lit(start) + F.col("idx")).alias("ingest_seq"))
    return rows, rejected


def run_ingest(spark: SparkSession, landed: str, workspace: Workspace,
               dialect: str = "current", seeds: DataFrame | None = None) -> DataFrame:
    """Append the new videos of the seeds to the workspace catalog.

    Returns the appended rows (typed). They are numbered from a written table, so the
    returned rows are exactly the appended ones.
    """
    catalog_raw = workspace.catalog.read()
    rows, rejected = new_catalog_rows(spark, landed, catalog_raw, dialect, seeds)
    rejected.write.parquet(workspace.run_folder("rejected_seeds"))
    quarantined_rows(tb.read_table(spark, landed, "video_responses")).write.parquet(
        workspace.run_folder("quarantine")
    )
    if not rows.isEmpty():
        workspace.catalog.append(to_stored(rows, dialect))
    return rows


def ingest_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Current-rules ingest into a fresh workspace started from ``folder``."""
    workspace = Workspace.scratch(spark, folder, "ingest")
    return run_ingest(spark, folder, workspace, "current")


def ingest_videos_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy-rules ingest (videos and handles routed too) into a fresh workspace."""
    workspace = Workspace.scratch(spark, folder, "ingest-legacy")
    return run_ingest(spark, folder, workspace, "legacy")


def run_harvest(spark: SparkSession, landed: str, workspace: Workspace,
                seeds: DataFrame | None = None) -> DataFrame:
    """Extractor-style harvest: ingest, compact the catalog, then summarise it."""
    from reelbase.plans.compaction import run_compaction

    run_ingest(spark, landed, workspace, "extractor", seeds)
    compacted = run_compaction(spark, workspace)
    return cat.harvest_summary(compacted)


def harvest_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Extractor-rules harvest into a fresh workspace; returns the summary row."""
    workspace = Workspace.scratch(spark, folder, "harvest")
    return run_harvest(spark, folder, workspace)
