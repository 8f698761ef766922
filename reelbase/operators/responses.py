"""Landed API responses: usability checks, quarantine and flattening of items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbase.functions.categories import category_label
from reelbase.functions.durations import extractor_seconds, iso_seconds
from reelbase.operators.common import latest_per_key

VIDEO_ITEM_SCHEMA = (
    "items array<struct<id:string, snippet:struct<publishedAt:string, channelId:string, "
    "title:string, description:string, channelTitle:string, tags:array<string>, "
    "categoryId:string, defaultAudioLanguage:string>, contentDetails:struct<duration:string>, "
    "statistics:struct<viewCount:string>, topicDetails:struct<topicCategories:array<string>>>>"
)

CHANNEL_ITEM_SCHEMA = (
    "items array<struct<id:string, snippet:struct<title:string, publishedAt:string>, "
    "statistics:struct<subscriberCount:string, videoCount:string>, "
    "contentDetails:struct<relatedPlaylists:struct<uploads:string>>>>"
)


def is_valid_json(body: Column) -> Column:
    """True when the text is exactly one complete JSON value.

    The array test is lenient about quoting but finds text that goes on after a value; the
    strict parser finds the rest.
    """
    one_value = F.call_function(
        "json_array_length", F.concat(F.lit("["), body, F.lit(",0]"))) == 2
    return F.coalesce(one_value & F.try_parse_json(body).isNotNull(), F.lit(False))


def is_usable(df: DataFrame) -> Column:
    """Status 200 and a body that is one complete JSON value."""
    return (F.col("http_status") == 200) & is_valid_json(F.col("body"))


def failure_reason(df: DataFrame) -> Column:
    """Why a response can't be used: error status, or a body that is not JSON; null if it can."""
    return F.when(~is_usable(df), F.when(F.col("http_status") != 200, F.lit("http_error"))
                  .otherwise(F.lit("unparsable")))


def video_items(video_responses: DataFrame, drop_copies: bool = False) -> DataFrame:
    """One row per (usable response, item): request_id, fetched_at, requested_ids, item.

    An id listed twice in one response keeps its first item (an array filter, no
    shuffle). ``drop_copies`` removes exact re-landed copies of a response first; the
    callers that keep one item per video id anyway skip that shuffle.
    """
    usable = video_responses.where(is_usable(video_responses))
    if drop_copies:
        usable = usable.distinct()
    parsed = usable.select(
        "request_id", "fetched_at", "requested_ids",
        F.from_json("body", VIDEO_ITEM_SCHEMA)["items"].alias("items"),
    )
    ids = F.transform(F.col("items"), lambda it: it["id"])
    first_of_id = F.filter(
        F.col("items"),
        lambda it, i: it["id"].isNotNull() & (F.array_position(ids, it["id"]) == i + 1),
    )
    return parsed.select(
        "request_id", "fetched_at", "requested_ids", F.explode(first_of_id).alias("item")
    )


def _empty_if_null(values: Column) -> Column:
    return F.coalesce(values, F.array().cast("array<string>"))


def flatten_item(item: Column, dialect: str = "current") -> list[Column]:
    """The twelve metadata columns of one video item under a dialect's defaults."""
    snippet = item["snippet"]
    raw_views = item["statistics"]["viewCount"].try_cast("bigint")
    duration = item["contentDetails"]["duration"]
    common = [
        item["id"].alias("video_id"),
        snippet["title"].alias("title"),
        snippet["channelId"].alias("channel_id"),
        snippet["channelTitle"].alias("author"),
    ]
    if dialect == "current":
        rest = [
            snippet["description"].alias("description"),
            category_label(snippet["categoryId"]).alias("category"),
            _empty_if_null(item["topicDetails"]["topicCategories"]).alias("topics"),
            iso_seconds(duration).alias("length_seconds"),
            snippet["publishedAt"].try_cast("timestamp").alias("published"),
            F.coalesce(snippet["defaultAudioLanguage"], F.lit("Unknown")).alias("audio_language"),
            F.coalesce(raw_views, F.lit(0).cast("bigint")).alias("views"),
            _empty_if_null(snippet["tags"]).alias("tags"),
        ]
    elif dialect == "extractor":
        rest = [
            F.coalesce(snippet["description"], F.lit("")).alias("description"),
            F.coalesce(snippet["categoryId"], F.lit("")).alias("category"),
            _empty_if_null(item["topicDetails"]["topicCategories"]).alias("topics"),
            extractor_seconds(duration).alias("length_seconds"),
            snippet["publishedAt"].try_cast("timestamp").alias("published"),
            F.coalesce(snippet["defaultAudioLanguage"], F.lit("")).alias("audio_language"),
            F.coalesce(raw_views, F.lit(0).cast("bigint")).alias("views"),
            _empty_if_null(snippet["tags"]).alias("tags"),
        ]
    else:
        raise ValueError(f"unknown flatten dialect {dialect!r}")
    return common + rest


def flatten_videos(video_responses: DataFrame, dialect: str = "current") -> DataFrame:
    """One flat metadata row per (request_id, item) of the usable video responses.

    Exact re-landed copies of a response share its request_id and count once.
    """
    items = video_items(video_responses, drop_copies=True)
    return items.select("request_id", *flatten_item(F.col("item"), dialect))


def latest_video_items(video_responses: DataFrame, wanted_ids: DataFrame | None = None,
                       dialect: str = "current") -> DataFrame:
    """Per video id, the item from the latest usable response (ties: larger request_id).

    ``wanted_ids`` (a one-column ``video_id`` table) restricts the work to those ids
    before the per-id shuffle.
    """
    items = video_items(video_responses).select(
        "request_id", "fetched_at", F.col("item.id").alias("video_id"), "item"
    )
    if wanted_ids is not None:
        items = items.join(wanted_ids, "video_id", "left_semi")
    latest = latest_per_key(items, ["video_id"])
    return latest.select(*flatten_item(F.col("item"), dialect))


def video_view_growth(video_responses: DataFrame) -> DataFrame:
    """Views gained per day between the first and the latest landed lookup of each video."""
    seen = video_items(video_responses).select(
        F.col("item.id").alias("video_id"), "fetched_at", "request_id",
        F.col("item.statistics.viewCount").try_cast("bigint").alias("views"),
    ).where(F.col("video_id").isNotNull() & F.col("views").isNotNull())
    # Of several lookups at one time, the one with the larger request id counts at both ends.
    ends = seen.groupBy("video_id").agg(
        F.min(F.struct("fetched_at", -F.col("request_id"), "views")).alias("first"),
        F.max(F.struct("fetched_at", "request_id", "views")).alias("last"))
    days = (F.unix_micros("last.fetched_at") - F.unix_micros("first.fetched_at")) / 86400e6
    return ends.where(F.col("first.fetched_at") < F.col("last.fetched_at")).select(
        "video_id",
        F.col("first.fetched_at").alias("first_seen"), F.col("last.fetched_at").alias("last_seen"),
        F.col("first.views").alias("first_views"), F.col("last.views").alias("last_views"),
        ((F.col("last.views") - F.col("first.views")) / days).alias("views_per_day"),
    )


def lookups_to_retry(video_responses: DataFrame, channel_responses: DataFrame) -> DataFrame:
    """Video and channel ids whose every landed lookup failed, with the latest reason."""
    def asked(df: DataFrame, source: str, ids: Column) -> DataFrame:
        return df.select(
            F.lit(source).alias("source"), F.explode(ids).alias("id"), "request_id", "fetched_at",
            failure_reason(df).alias("reason"))

    lookups = asked(video_responses, "video", F.split("requested_ids", ",")).unionByName(
        asked(channel_responses, "channel", F.array("channel_id")))
    failed = F.col("reason").isNotNull()
    return (
        lookups.where(F.col("id") != "").groupBy("source", "id").agg(
            F.count_distinct("request_id").alias("attempts"),
            F.max(F.struct("fetched_at", "request_id", "reason")).alias("last"),
            F.every(failed).alias("_all_failed"))
        .where("_all_failed")
        .select("source", "id", "attempts", F.col("last.fetched_at").alias("last_tried"),
                F.col("last.reason").alias("last_reason"))
    )


def flatten_channels(channel_responses: DataFrame) -> DataFrame:
    """One row per channel from its latest usable lookup with a non-empty item list."""
    usable = channel_responses.where(is_usable(channel_responses))
    parsed = usable.select(
        "channel_id", "request_id", "fetched_at",
        F.try_element_at(F.from_json("body", CHANNEL_ITEM_SCHEMA)["items"], F.lit(1)).alias("item"),
    ).where(F.col("item").isNotNull())
    latest = latest_per_key(parsed, ["channel_id"])
    item = F.col("item")
    return latest.select(
        "channel_id",
        item["snippet"]["title"].alias("channel_name"),
        F.coalesce(item["statistics"]["subscriberCount"].try_cast("bigint"), F.lit(0).cast("bigint"))
        .alias("subscribers"),
        F.coalesce(item["statistics"]["videoCount"].try_cast("bigint"), F.lit(0).cast("bigint"))
        .alias("total_videos"),
        F.substring_index(item["snippet"]["publishedAt"], "T", 1).try_cast("date").alias("created_date"),
        item["contentDetails"]["relatedPlaylists"]["uploads"].alias("uploads_playlist"),
    )


def duration_texts(video_responses: DataFrame) -> DataFrame:
    """Distinct non-null duration texts among items of usable video responses."""
    return (
        video_items(video_responses)
        .select(F.col("item.contentDetails.duration").alias("duration"))
        .where(F.col("duration").isNotNull())
        .distinct()
    )


def category_ids(video_responses: DataFrame) -> DataFrame:
    """Distinct non-null category id texts among items of usable video responses."""
    return (
        video_items(video_responses)
        .select(F.col("item.snippet.categoryId").alias("category_id"))
        .where(F.col("category_id").isNotNull())
        .distinct()
    )


# ----- DuckDB SQL stating the expected result over the landed tables (for tests) -----

MALFORMED_RESPONSES_SQL = """
SELECT DISTINCT source, request_id, http_status,
       CASE WHEN http_status <> 200 THEN 'http_error' ELSE 'unparsable' END AS reason
FROM (SELECT 'video' AS source, request_id, http_status, body FROM video_responses
      UNION ALL
      SELECT 'channel', request_id, http_status, body FROM channel_responses) r
WHERE http_status <> 200 OR NOT coalesce(json_valid(body), false)
"""
