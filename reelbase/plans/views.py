"""Read-only catalog queries over a folder of landed tables.

Every function takes ``(spark, folder)``, reads the tables it needs from ``folder``
with their declared schemas and returns a DataFrame. Queries that walk playlist pages or
read a costly step twice write that step to the checkpoint folder when called; all others
are lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbase.functions.categories import category_label
from reelbase.functions.durations import extractor_seconds, humanize, iso_seconds
from reelbase.operators import candidates as cand
from reelbase.operators import catalog as cat
from reelbase.operators import channels as ch
from reelbase.operators import expand as ex
from reelbase.operators import report as rep
from reelbase.operators import requests as req
from reelbase.operators import responses as resp
from reelbase.operators import upkeep
from reelbase.operators.common import cut_lineage
from reelbase.sources import tables as tb


# ----- sources ---------------------------------------------------------------------

def load_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Stored catalog with list columns as arrays and published as a timestamp."""
    return cat.typed_catalog(tb.load_raw_catalog(spark, folder))


def known_video_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct video ids already in the catalog; the ingest skips them."""
    return tb.known_video_ids(tb.load_raw_catalog(spark, folder))


def load_stored_channels(spark: SparkSession, folder: str) -> DataFrame:
    """The stored channel table, nine declared columns; a missing table is empty."""
    return tb.load_stored_channels(spark, folder)


def load_seed_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The seed list as the ingest jobs see it, urls exactly as stored."""
    return tb.load_seed_urls(spark, folder)


# ----- link rules and normalisation --------------------------------------------------

def classify_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Type and identifier of every seed under the current link rules."""
    return cand.classify_urls(tb.load_seed_urls(spark, folder), "current")


def classify_urls_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """Type and identifier under the legacy rules (short links, shorts, raw splits)."""
    return cand.classify_urls(tb.load_seed_urls(spark, folder), "legacy")


def classify_urls_extractor(spark: SparkSession, folder: str) -> DataFrame:
    """Type and identifier under the extractor rules (no fall-through)."""
    return cand.classify_urls(tb.load_seed_urls(spark, folder), "extractor")


def normalize_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct landed duration text read as ISO 8601 whole seconds."""
    texts = resp.duration_texts(tb.read_table(spark, folder, "video_responses"))
    return texts.select("duration", iso_seconds(F.col("duration")).alias("seconds"))


def normalize_durations_extractor(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct landed duration text read by its leading PT part only."""
    texts = resp.duration_texts(tb.read_table(spark, folder, "video_responses"))
    return texts.select("duration", extractor_seconds(F.col("duration")).alias("seconds"))


def label_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct landed category id with its label, Unknown if unmapped."""
    ids = resp.category_ids(tb.read_table(spark, folder, "video_responses"))
    return ids.select("category_id", category_label(F.col("category_id")).alias("category"))


def humanize_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct catalog length with its human label."""
    lengths = tb.load_raw_catalog(spark, folder).select(
        F.col("length_seconds").alias("seconds")
    ).distinct()
    return lengths.select("seconds", humanize(F.col("seconds")).alias("label"))


def flatten_videos(spark: SparkSession, folder: str) -> DataFrame:
    """One flat metadata row per landed video item, current defaults."""
    return resp.flatten_videos(tb.read_table(spark, folder, "video_responses"), "current")


def flatten_videos_extractor(spark: SparkSession, folder: str) -> DataFrame:
    """One flat row per landed video item, extractor defaults."""
    return resp.flatten_videos(tb.read_table(spark, folder, "video_responses"), "extractor")


def flatten_channels(spark: SparkSession, folder: str) -> DataFrame:
    """One row per channel from its latest usable lookup."""
    return resp.flatten_channels(tb.read_table(spark, folder, "channel_responses"))


# ----- report ------------------------------------------------------------------------

def duration_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Total, shortest, longest and mean video length, with labels."""
    return rep.duration_summary(tb.load_raw_catalog(spark, folder))


def catalog_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows and distinct channels."""
    return rep.catalog_counts(tb.load_raw_catalog(spark, folder))


def language_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Length and views per audio language, sorted by language."""
    return rep.language_distribution(tb.load_raw_catalog(spark, folder))


def category_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Length and views per category label, sorted by category."""
    return rep.category_distribution(tb.load_raw_catalog(spark, folder))


def topic_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Length and views per topic; a row counts under each of its topics."""
    return rep.topic_distribution(tb.load_raw_catalog(spark, folder))


def duplicate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows sharing their video id with another row, and how many ids."""
    return rep.duplicate_summary(tb.load_raw_catalog(spark, folder))


def explode_topics(spark: SparkSession, folder: str) -> DataFrame:
    """One row per topic piece of every catalog row."""
    return cat.explode_topics(tb.load_raw_catalog(spark, folder))


def catalog_report_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """The three report breakdowns over the first row per video id."""
    return rep.sectioned_breakdowns(cat.dedup_keep_first(tb.load_raw_catalog(spark, folder)))


def approx_catalog_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and sketch-based distinct channel and id estimates."""
    return rep.approx_catalog_counts(tb.load_raw_catalog(spark, folder))


def approx_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile length per language."""
    return rep.approx_length_quantiles(tb.load_raw_catalog(spark, folder))


# ----- deduplication -----------------------------------------------------------------

def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """The first catalog row per video id by append order."""
    return cat.dedup_keep_first(tb.load_raw_catalog(spark, folder))


def dedup_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows before, after and removed by keep-first deduplication."""
    return cat.dedup_audit(tb.load_raw_catalog(spark, folder))


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalog row whose video id occurs more than once."""
    return cat.duplicate_rows(tb.load_raw_catalog(spark, folder))


def harvest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Videos, channels and hours of the deduplicated catalog."""
    return cat.harvest_summary(cat.dedup_keep_first(tb.load_raw_catalog(spark, folder)))


# ----- channels ----------------------------------------------------------------------

def channel_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel: views, distinct videos and hours (repeats counted)."""
    return ch.channel_rollup(tb.load_raw_catalog(spark, folder))


def channel_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel: sorted sets of tag and topic pieces."""
    return ch.channel_vocabulary(tb.load_raw_catalog(spark, folder))


def new_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog channels missing from the stored channel table, rolled up."""
    return ch.new_channels(tb.load_raw_catalog(spark, folder), tb.load_stored_channels(spark, folder))


def enrich_channels(spark: SparkSession, folder: str) -> DataFrame:
    """New channels with their lookup attributes, in the channel-table columns."""
    lookups = resp.flatten_channels(tb.read_table(spark, folder, "channel_responses"))
    return ch.enrich_channels(new_channels(spark, folder), lookups)


def channel_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per looked-up channel: reported video count against catalog videos."""
    lookups = resp.flatten_channels(tb.read_table(spark, folder, "channel_responses"))
    return ch.channel_coverage(lookups, tb.load_raw_catalog(spark, folder))


# ----- expansion and candidates ------------------------------------------------------

def resolve_handles(spark: SparkSession, folder: str) -> DataFrame:
    """Channel id of the top search hit of each seeded handle."""
    classified = classify_urls(spark, folder)
    handles = classified.where(F.col("url_type") == "handle").select(
        F.col("identifier").alias("handle")
    )
    return ex.resolve_handles(handles, tb.read_table(spark, folder, "handle_search"))


def expand_playlists(spark: SparkSession, folder: str) -> DataFrame:
    """Every video of every landed playlist reachable through its page chain."""
    return ex.expand_playlists(tb.read_table(spark, folder, "playlist_items"))


def follow_page_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Per playlist: pages and items reached, completeness and orphan pages."""
    return ex.follow_page_chains(tb.read_table(spark, folder, "playlist_items"))


def expand_channels_search(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct video ids found by searching each channel."""
    return ex.expand_channels_search(tb.read_table(spark, folder, "channel_search"))


def expand_channels_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Videos of each looked-up channel through its uploads playlist."""
    lookups = resp.flatten_channels(tb.read_table(spark, folder, "channel_responses"))
    return ex.expand_channels_uploads(lookups, tb.read_table(spark, folder, "playlist_items"))


def candidate_video_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Video ids the seeds yield under the current routing, repeats kept."""
    return cand.candidate_video_ids(
        classify_urls(spark, folder),
        tb.read_table(spark, folder, "playlist_items"),
        tb.read_table(spark, folder, "channel_search"),
    )


def new_video_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate rows whose id is not in the catalog yet."""
    return cand.new_video_ids(candidate_video_ids(spark, folder), known_video_ids(spark, folder))


def distinct_new_video_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct candidate ids not in the catalog yet."""
    return cand.distinct_new_video_ids(
        candidate_video_ids(spark, folder), known_video_ids(spark, folder)
    )


def lookup_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata of the wanted new ids from their latest usable response."""
    wanted = distinct_new_video_ids(spark, folder)
    return resp.latest_video_items(tb.read_table(spark, folder, "video_responses"), wanted)


def plan_fetch_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The wanted new ids in request batches of at most fifty."""
    wanted = cut_lineage(distinct_new_video_ids(spark, folder))  # read twice by the numbering
    return cand.plan_fetch_batches(wanted)


def seed_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Per seed: candidates, new ids and ids the landed responses return."""
    return cand.seed_yield(
        classify_urls(spark, folder), candidate_video_ids(spark, folder),
        known_video_ids(spark, folder), tb.read_table(spark, folder, "video_responses"),
    )


def missing_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Wanted ids no usable response returns, with why."""
    return cand.missing_videos(
        distinct_new_video_ids(spark, folder), tb.read_table(spark, folder, "video_responses")
    )


def rejected_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Seeds the current ingest cannot use, with the reason."""
    return cand.rejected_inputs(
        tb.load_seed_urls(spark, folder), classify_urls(spark, folder),
        candidate_video_ids(spark, folder),
    )


def publish_month_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, hours and views per UTC publish month."""
    return rep.publish_month_activity(tb.load_raw_catalog(spark, folder))


def channel_upload_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Videos of each channel's uploads playlist that the catalog lacks."""
    return ch.upload_gaps(expand_channels_uploads(spark, folder), known_video_ids(spark, folder))


def language_share_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and hours of each channel by audio language."""
    return ch.language_share_by_channel(tb.load_raw_catalog(spark, folder))


def video_view_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Views that each video gained per day between its first and latest lookup."""
    return resp.video_view_growth(tb.read_table(spark, folder, "video_responses"))


def lookups_to_retry(spark: SparkSession, folder: str) -> DataFrame:
    """Video and channel ids that no landed lookup has answered yet."""
    return resp.lookups_to_retry(tb.read_table(spark, folder, "video_responses"),
                                 tb.read_table(spark, folder, "channel_responses"))


def reuploaded_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Videos uploaded again under another id, with the one published first."""
    return upkeep.reuploaded_videos(tb.load_raw_catalog(spark, folder))


def unseeded_channels(spark: SparkSession, folder: str) -> DataFrame:
    """What the catalog holds of channels that no seed harvests as a whole."""
    return req.unseeded_channels(
        tb.load_raw_catalog(spark, folder), classify_urls(spark, folder),
        tb.read_table(spark, folder, "handle_search"), tb.read_table(spark, folder, "channel_responses"))


def plan_next_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every request that the harvest of the seeds still has to send."""
    landed = {name: tb.read_table(spark, folder, name) for name in (
        "handle_search", "channel_search", "playlist_items", "video_responses", "channel_responses")}
    return req.next_requests(
        classify_urls(spark, folder), raw=tb.load_raw_catalog(spark, folder),
        stored_channels=tb.load_stored_channels(spark, folder), **landed)
