"""What is left to harvest: open requests of a stopped run, and channels that no seed covers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbase.operators.common import cut_lineage
from reelbase.operators.expand import (
    FIRST_PAGE, expand_channels_search, expand_playlists, resolve_handles, walk_page_chains,
)
from reelbase.operators.responses import flatten_channels, is_usable
from reelbase.operators.upkeep import newest_rows


def seeds_of(classified: DataFrame, url_type: str, name: str) -> DataFrame:
    """Distinct identifiers of one type of seed, in a column ``name``."""
    return classified.where(F.col("url_type") == url_type).select(F.col("identifier").alias(name)).distinct()


def seeded_channels(classified: DataFrame, handle_search: DataFrame) -> DataFrame:
    """Channels that a seed names, by id or by a handle that resolves to them."""
    resolved = resolve_handles(seeds_of(classified, "handle", "handle"), handle_search)
    return seeds_of(classified, "channel_id", "channel_id").union(
        resolved.select("channel_id").where("channel_id is not null")).distinct()


def unseeded_channels(raw: DataFrame, classified: DataFrame, handle_search: DataFrame,
                      channel_responses: DataFrame) -> DataFrame:
    """Videos, hours and views that the catalog holds of channels which no seed harvests whole.

    A playlist seed harvests a channel if it is the channel's uploads playlist.
    """
    uploads = flatten_channels(channel_responses).join(
        seeds_of(classified, "playlist", "uploads_playlist"), "uploads_playlist", "left_semi")
    seeded = seeded_channels(classified, handle_search).union(uploads.select("channel_id"))
    return (
        newest_rows(raw).where("channel_id is not null").join(seeded, "channel_id", "left_anti")
        .groupBy("channel_id").agg(
            F.count(F.lit(1)).alias("video_count"), (F.sum("length_seconds") / 3600.0).alias("total_hours"),
            F.sum("views").alias("total_views"))
    )


def _missing_pages(playlists: DataFrame, playlist_items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(playlist_id, page_token) where the page chains of playlists break off, and their videos."""
    items = playlist_items.join(playlists, "playlist_id", "left_semi")
    landed, reached = walk_page_chains(items)
    reached = cut_lineage(reached)
    broken = reached.where("next_page is not null").select(
        "playlist_id", F.col("next_page").alias("page")).join(landed, ["playlist_id", "page"], "left_anti")
    begun = landed.where(F.col("page") == FIRST_PAGE).select("playlist_id")
    unopened = playlists.join(begun, "playlist_id", "left_anti").select(
        "playlist_id", F.lit(None).cast("string").alias("page_token"))
    return broken.select("playlist_id", F.col("page").alias("page_token")).union(unopened), \
        expand_playlists(items, reached).select("video_id")


def next_requests(classified: DataFrame, handle_search: DataFrame, channel_search: DataFrame,
                  playlist_items: DataFrame, video_responses: DataFrame, channel_responses: DataFrame,
                  raw: DataFrame, stored_channels: DataFrame) -> DataFrame:
    """(request, id, page_token) of every request that the harvest of the seeds still has to send.

    A search without hits leaves no trace, so it stays listed; a lookup counts as answered
    even if it returned nothing.
    """
    def request(kind: str, ids: DataFrame) -> DataFrame:
        (name,) = ids.columns
        return ids.where(F.col(name).isNotNull()).select(
            F.lit(kind).alias("request"), F.col(name).alias("id"), F.lit(None).cast("string").alias("page_token"))

    handles = seeds_of(classified, "handle", "handle")
    channels = cut_lineage(seeded_channels(classified, handle_search))
    pages, playlist_videos = _missing_pages(seeds_of(classified, "playlist", "playlist_id"), playlist_items)
    hits = expand_channels_search(channel_search.join(channels, "channel_id", "left_semi"))
    asked = video_responses.where(is_usable(video_responses)).select(
        F.explode(F.split("requested_ids", ",")).alias("video_id"))
    videos = (
        seeds_of(classified, "video", "video_id").union(playlist_videos).union(hits.select("video_id")).distinct()
        .join(raw.select("video_id").union(asked), "video_id", "left_anti")
    )
    looked_up = channel_responses.where(is_usable(channel_responses)).select("channel_id")
    profiles = raw.select("channel_id").distinct().join(
        stored_channels.select("channel_id").union(looked_up), "channel_id", "left_anti")
    return (
        request("handle_search", handles.join(handle_search, "handle", "left_anti"))
        .union(request("channel_search", channels.join(channel_search, "channel_id", "left_anti")))
        .union(pages.select(F.lit("playlist_page"), "playlist_id", "page_token"))
        .union(request("video_lookup", videos)).union(request("channel_lookup", profiles))
    )
