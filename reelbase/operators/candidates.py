"""From classified seeds to wanted video ids, fetch batches and funnel statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbase.functions.urls import classify
from reelbase.operators.common import dense_index
from reelbase.operators.expand import (
    expand_channels_search, expand_channels_uploads, expand_playlists, resolve_handles,
)
from reelbase.operators.responses import video_items
from reelbase.schemas import FETCH_BATCH_SIZE


def classify_urls(seeds: DataFrame, dialect: str = "current") -> DataFrame:
    """(seed_seq, url_type, identifier) of every seed under one dialect's rules."""
    url_type, identifier = classify(F.col("url"), dialect)
    return seeds.select("seed_seq", url_type.alias("url_type"), identifier.alias("identifier"))


def candidate_video_ids(classified: DataFrame, playlist_items: DataFrame,
                        channel_search: DataFrame, handle_search: DataFrame | None = None,
                        dialect: str = "current", playlist_videos: DataFrame | None = None,
                        ) -> DataFrame:
    """(seed_seq, video_id) for every id a seed yields; repeats kept.

    current: playlist seeds yield their playlist's rows, channel-id seeds the distinct
    ids of their channel search. legacy additionally yields video seeds' own ids and
    expands handles through their top search hit like channel ids.
    """
    playlist_seeds = classified.where(F.col("url_type") == "playlist")
    if playlist_videos is None:
        seeded = playlist_seeds.select(F.col("identifier").alias("playlist_id")).distinct()
        playlist_videos = expand_playlists(_only_playlists(playlist_items, seeded))
    by_playlist = playlist_seeds.join(
        playlist_videos, F.col("identifier") == F.col("playlist_id")
    ).select("seed_seq", "video_id")
    channel_seeds = classified.where(F.col("url_type") == "channel_id").select(
        "seed_seq", F.col("identifier").alias("channel_id")
    )
    if dialect == "legacy":
        handles = classified.where(F.col("url_type") == "handle").select(
            "seed_seq", F.col("identifier").alias("handle")
        )
        resolved = resolve_handles(handles.select("handle"), handle_search)
        channel_seeds = channel_seeds.unionByName(
            handles.join(resolved, "handle").where(F.col("channel_id").isNotNull())
            .select("seed_seq", "channel_id")
        )
    searched = expand_channels_search(channel_search.join(
        channel_seeds.select("channel_id").distinct(), "channel_id", "left_semi"))
    by_channel = channel_seeds.join(searched, "channel_id").select("seed_seq", "video_id")
    out = by_playlist.unionByName(by_channel)
    if dialect == "legacy":
        direct = classified.where(F.col("url_type") == "video").select(
            "seed_seq", F.col("identifier").alias("video_id")
        )
        out = out.unionByName(direct)
    elif dialect != "current":
        raise ValueError("candidate_video_ids supports the current and legacy dialects")
    return out


def extractor_candidates(classified: DataFrame, playlist_items: DataFrame,
                         channels: DataFrame) -> DataFrame:
    """(seed_seq, video_id) under extractor routing: videos, playlists, channel uploads.

    ``channels`` is the flattened channel lookup table; a handle is passed on as a
    channel id unresolved, so it only yields videos if a channel has that id.
    """
    playlist_seeds = classified.where(F.col("url_type") == "playlist")
    channel_seeds = classified.where(F.col("url_type") == "channel")
    seeded_uploads = channels.join(
        channel_seeds.select(F.col("identifier").alias("channel_id")).distinct(), "channel_id",
        "left_semi",
    )
    wanted = playlist_seeds.select(F.col("identifier").alias("playlist_id")).unionByName(
        seeded_uploads.select(F.col("uploads_playlist").alias("playlist_id"))
    ).where(F.col("playlist_id").isNotNull()).distinct()
    items = _only_playlists(playlist_items, wanted)
    videos = expand_playlists(items)
    direct = classified.where(F.col("url_type") == "video").select(
        "seed_seq", F.col("identifier").alias("video_id")
    )
    by_playlist = playlist_seeds.join(
        videos, F.col("identifier") == F.col("playlist_id")
    ).select("seed_seq", "video_id")
    uploads = expand_channels_uploads(seeded_uploads, items)
    by_channel = (
        classified.where(F.col("url_type") == "channel")
        .join(uploads, F.col("identifier") == F.col("channel_id"))
        .select("seed_seq", "video_id")
    )
    return direct.unionByName(by_playlist).unionByName(by_channel)


def _only_playlists(playlist_items: DataFrame, playlist_ids: DataFrame) -> DataFrame:
    """Landed pages of the given playlists only, so the page walk skips the rest."""
    return playlist_items.join(playlist_ids, "playlist_id", "left_semi")


def new_video_ids(candidates: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Candidate rows whose id is not known; repeated candidates stay repeated."""
    return candidates.join(known_ids, "video_id", "left_anti").select("seed_seq", "video_id")


def distinct_new_video_ids(candidates: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Distinct candidate ids minus the known ids."""
    return candidates.select("video_id").where(F.col("video_id").isNotNull()).distinct() \
        .join(known_ids, "video_id", "left_anti")


def plan_fetch_batches(wanted_ids: DataFrame, batch_size: int = FETCH_BATCH_SIZE) -> DataFrame:
    """Request batches of at most ``batch_size`` ids, ids sorted and comma-joined.

    Ids get a dense number (see ``dense_index``) and consecutive numbers share a
    batch, so only the last batch can be short: ceil(n / batch_size) batches.
    """
    numbered = dense_index(wanted_ids.select("video_id"), "video_id")
    batches = numbered.withColumn("_batch", F.floor(F.col("idx") / batch_size))
    return batches.groupBy("_batch").agg(
        F.array_join(F.array_sort(F.collect_list("video_id")), ",").alias("ids"),
        F.count(F.lit(1)).cast("int").alias("id_count"),
    ).select(F.format_string("b%08d", F.col("_batch")).alias("batch_id"), "ids", "id_count")


def returned_ids(video_responses: DataFrame) -> DataFrame:
    """Distinct video ids returned as an item by some usable response."""
    return video_items(video_responses).select(F.col("item.id").alias("video_id")).distinct()


def requested_ids(video_responses: DataFrame) -> DataFrame:
    """Distinct ids named in the requested_ids text of usable responses."""
    from reelbase.operators.responses import is_usable

    usable = video_responses.where(is_usable(video_responses))
    return usable.select(
        F.explode(F.split("requested_ids", ",")).alias("video_id")
    ).distinct()


def missing_videos(wanted_ids: DataFrame, video_responses: DataFrame) -> DataFrame:
    """Wanted ids no usable response returns, as never_requested or not_returned."""
    missing = wanted_ids.join(returned_ids(video_responses), "video_id", "left_anti")
    asked = requested_ids(video_responses).withColumn("_asked", F.lit(True))
    return missing.join(asked, "video_id", "left").select(
        "video_id",
        F.when(F.col("_asked"), F.lit("not_returned")).otherwise(F.lit("never_requested"))
        .alias("reason"),
    )


def seed_yield(classified: DataFrame, candidates: DataFrame, known_ids: DataFrame,
               video_responses: DataFrame) -> DataFrame:
    """Per seed: candidates yielded, distinct new ids, and new ids some response returns."""
    counts = candidates.groupBy("seed_seq").agg(F.count(F.lit(1)).alias("candidates"))
    new = candidates.select("seed_seq", "video_id").distinct().join(known_ids, "video_id", "left_anti")
    returned = returned_ids(video_responses).withColumn("_ret", F.lit(1))
    per_seed_new = new.join(returned, "video_id", "left").groupBy("seed_seq").agg(
        F.count(F.lit(1)).alias("new_ids"),
        F.count("_ret").alias("fetched_ids"),
    )
    return classified.select("seed_seq", "url_type").join(counts, "seed_seq", "left") \
        .join(per_seed_new, "seed_seq", "left").select(
            "seed_seq", "url_type",
            F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
            F.coalesce("new_ids", F.lit(0)).cast("bigint").alias("new_ids"),
            F.coalesce("fetched_ids", F.lit(0)).cast("bigint").alias("fetched_ids"),
        )


def rejected_inputs(seeds: DataFrame, classified: DataFrame, candidates: DataFrame,
                    refused_types: tuple[str, ...] = ("video", "handle")) -> DataFrame:
    """Seeds the ingest cannot use, with a reason, instead of dropping them silently.

    ``unsupported`` when no rule matched; the type name for types the ingest refuses;
    ``no_videos`` for an accepted type that yields no video id.
    """
    yielded = candidates.select("seed_seq").distinct().withColumn("_yields", F.lit(True))
    judged = seeds.join(classified, "seed_seq").join(yielded, "seed_seq", "left")
    reason = (
        F.when(F.col("url_type").isNull(), F.lit("unsupported"))
        .when(F.col("url_type").isin(*refused_types), F.col("url_type"))
        .when(F.col("_yields").isNull(), F.lit("no_videos"))
    )
    return judged.select("seed_seq", "url", reason.alias("reason")).where(F.col("reason").isNotNull())


# ----- DuckDB SQL stating the expected result over the landed tables (for tests) -----

_TRIMMED_URL = r"regexp_replace(url, '^\s+|\s+$', '', 'g')"

CLASSIFY_URLS_SQL = rf"""
SELECT seed_seq,
  CASE WHEN regexp_matches(u, 'playlist\?list=([^&]+)') THEN 'playlist'
       WHEN regexp_matches(u, '(watch\?v=|/v/)([A-Za-z0-9_-]+)') THEN 'video'
       WHEN regexp_matches(u, '/channel/([^/]+)') THEN 'channel_id'
       WHEN regexp_matches(u, '@([^/]+)') THEN 'handle' END AS url_type,
  CASE WHEN regexp_matches(u, 'playlist\?list=([^&]+)') THEN regexp_extract(u, 'playlist\?list=([^&]+)', 1)
       WHEN regexp_matches(u, '(watch\?v=|/v/)([A-Za-z0-9_-]+)')
         THEN regexp_extract(u, '(watch\?v=|/v/)([A-Za-z0-9_-]+)', 2)
       WHEN regexp_matches(u, '/channel/([^/]+)') THEN regexp_extract(u, '/channel/([^/]+)', 1)
       WHEN regexp_matches(u, '@([^/]+)') THEN regexp_extract(u, '@([^/]+)', 1) END AS identifier
FROM (SELECT seed_seq, {_TRIMMED_URL} AS u FROM seed_urls) s
"""
