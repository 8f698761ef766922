"""Channel table work: rollups from the catalog, enrichment, upsert and coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelbase.schemas import CHANNEL_COLUMNS


def channel_rollup(raw: DataFrame) -> DataFrame:
    """Per non-null channel: view sum, distinct videos, hours. Repeats inflate sums.

    The distinct count is planned by Spark as a two-level aggregation (first on
    channel and video, then on channel), so a channel holding a large share of all
    rows is pre-aggregated before its final task.
    """
    return (
        raw.where(F.col("channel_id").isNotNull())
        .groupBy("channel_id")
        .agg(
            F.sum("views").cast("bigint").alias("total_views"),
            F.count_distinct("video_id").alias("catalog_videos"),
            (F.sum("length_seconds") / 3600.0).alias("total_hours"),
        )
    )


def _channel_pieces(raw: DataFrame) -> DataFrame:
    """(channel_id, kind, piece, _views, _seconds): distinct videos, tags and topics per channel.

    Every catalog row counts once for its video, whose sums it adds to, and once for each piece
    of its tags and topics (split on ','). The shuffle is spread over all of channel, kind and
    piece, so a channel with a large share of all rows is pre-aggregated before its final task.
    """
    def pieces(kind: str) -> Column:
        return F.transform(F.split(kind, ",", -1), lambda piece: F.struct(
            F.lit(kind).alias("kind"), piece.alias("piece"),
            F.lit(None).cast("long").alias("views"), F.lit(None).cast("long").alias("seconds")))

    video = F.array(F.struct(F.lit("video").alias("kind"), F.col("video_id").alias("piece"),
                             F.col("views").alias("views"), F.col("length_seconds").alias("seconds")))
    none = F.filter(video, lambda entry: F.lit(False))
    return (
        raw.where(F.col("channel_id").isNotNull())
        .select("channel_id", F.explode(F.concat(
            video, F.coalesce(pieces("tags"), none), F.coalesce(pieces("topics"), none))).alias("e"))
        .groupBy("channel_id", "e.kind", "e.piece")
        .agg(F.sum("e.views").alias("_views"), F.sum("e.seconds").alias("_seconds"))
    )


def _pieces_of(kind: str) -> Column:
    return F.array_sort(F.collect_list(F.when(F.col("kind") == kind, F.col("piece")))).alias(kind)


def channel_vocabulary(raw: DataFrame) -> DataFrame:
    """Per non-null channel: sorted sets of tag and topic pieces; empty without any."""
    return _channel_pieces(raw).groupBy("channel_id").agg(_pieces_of("tags"), _pieces_of("topics"))


def channel_profiles(raw: DataFrame) -> DataFrame:
    """Rollup and vocabulary of every catalog channel, from one pass over the catalog."""
    return _channel_pieces(raw).groupBy("channel_id").agg(
        F.sum("_views").cast("bigint").alias("total_views"),
        F.count(F.when(F.col("kind") == "video", F.col("piece"))).alias("catalog_videos"),
        (F.sum("_seconds") / 3600.0).alias("total_hours"), _pieces_of("tags"), _pieces_of("topics"))


def new_channels(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Catalog channel profiles whose channel is not in the stored table yet.

    Rows of stored channels are dropped before anything is aggregated.
    """
    return channel_profiles(raw.join(stored.select("channel_id"), "channel_id", "left_anti"))


def enrich_channels(profiles: DataFrame, lookups: DataFrame) -> DataFrame:
    """Channel-table rows: catalog profile plus lookup attributes (null if none)."""
    return profiles.join(
        lookups.select("channel_id", "channel_name", "subscribers", "total_videos", "created_date"),
        "channel_id", "left",
    ).select(*CHANNEL_COLUMNS)


def upsert_channels(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored rows not replaced by an incoming row, plus every incoming row whole."""
    kept = stored.join(incoming.select("channel_id"), "channel_id", "left_anti")
    return kept.select(*CHANNEL_COLUMNS).unionByName(incoming.select(*CHANNEL_COLUMNS))


def channel_coverage(lookups: DataFrame, raw: DataFrame) -> DataFrame:
    """Per looked-up channel: reported video count against distinct catalog videos."""
    held = (
        raw.where(F.col("channel_id").isNotNull())
        .groupBy("channel_id").agg(F.count_distinct("video_id").alias("catalog_videos"))
    )
    joined = lookups.select("channel_id", F.col("total_videos").alias("reported_videos")) \
        .join(held, "channel_id", "left")
    catalog_videos = F.coalesce("catalog_videos", F.lit(0)).cast("bigint")
    return joined.select(
        "channel_id", "reported_videos", catalog_videos.alias("catalog_videos"),
        F.when(F.col("reported_videos") != 0, catalog_videos / F.col("reported_videos"))
        .alias("coverage"),
    )


def language_share_by_channel(raw: DataFrame) -> DataFrame:
    """Per channel and audio language: rows, hours and their shares of the channel.

    A missing language counts as ``Unknown``. Shares are taken over the aggregated rows.
    """
    language = F.when(F.col("audio_language") != "", F.col("audio_language")).otherwise("Unknown")
    sums = raw.where(F.col("channel_id").isNotNull()).groupBy(
        "channel_id", language.alias("audio_language")).agg(
        F.count(F.lit(1)).alias("video_count"), F.sum("length_seconds").alias("_seconds"))
    channel = Window.partitionBy("channel_id")
    all_seconds = F.sum("_seconds").over(channel)
    return sums.select(
        "channel_id", "audio_language", "video_count",
        (F.col("_seconds") / 3600.0).alias("total_hours"),
        (F.col("video_count") / F.sum("video_count").over(channel)).alias("row_share"),
        F.when(all_seconds != 0, F.col("_seconds") / all_seconds).alias("hours_share"),
    )


def upload_gaps(uploads: DataFrame, known_ids: DataFrame) -> DataFrame:
    """(channel_id, video_id) of uploaded videos that the catalog lacks, to fetch them next."""
    return uploads.select("channel_id", "video_id").where(F.col("video_id").isNotNull()) \
        .distinct().join(known_ids, "video_id", "left_anti").select("channel_id", "video_id")


# ----- DuckDB SQL stating the expected result over the landed tables (for tests) -----

CHANNEL_ROLLUP_SQL = """
SELECT channel_id, CAST(sum(views) AS BIGINT) AS total_views,
       count(DISTINCT video_id) AS catalog_videos,
       CAST(sum(length_seconds) AS DOUBLE) / 3600 AS total_hours
FROM video_catalog WHERE channel_id IS NOT NULL GROUP BY channel_id
"""

LOAD_STORED_CHANNELS_SQL = "SELECT * FROM channel_catalog"

LANGUAGE_SHARE_BY_CHANNEL_SQL = """
SELECT channel_id, audio_language, video_count, seconds / 3600.0 AS total_hours,
       video_count / sum(video_count) OVER c AS row_share,
       CASE WHEN sum(seconds) OVER c <> 0 THEN seconds / sum(seconds) OVER c END AS hours_share
FROM (SELECT channel_id, coalesce(nullif(audio_language, ''), 'Unknown') AS audio_language,
             count(*) AS video_count, CAST(sum(length_seconds) AS DOUBLE) AS seconds
      FROM video_catalog WHERE channel_id IS NOT NULL GROUP BY 1, 2) s
WINDOW c AS (PARTITION BY channel_id)
"""
