"""Table schemas, column orders and CSV headers shared by all jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Stored catalog as landed: list columns are text (", "-joined or list literals),
# published is ISO text.
CATALOG_COLUMNS = [
    "video_id", "title", "channel_id", "author", "description", "category", "topics",
    "length_seconds", "published", "audio_language", "views", "tags", "ingest_seq",
]

CATALOG_SCHEMA = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("topics", T.StringType()),
    T.StructField("length_seconds", T.LongType()),
    T.StructField("published", T.StringType()),
    T.StructField("audio_language", T.StringType()),
    T.StructField("views", T.LongType()),
    T.StructField("tags", T.StringType()),
    T.StructField("ingest_seq", T.LongType()),
])

# Flattened video metadata (typed): lists are arrays, published is a timestamp.
VIDEO_COLUMNS = [
    "video_id", "title", "channel_id", "author", "description", "category", "topics",
    "length_seconds", "published", "audio_language", "views", "tags",
]

CHANNEL_COLUMNS = [
    "channel_id", "channel_name", "subscribers", "total_hours", "total_videos",
    "total_views", "tags", "topics", "created_date",
]

CHANNEL_SCHEMA = T.StructType([
    T.StructField("channel_id", T.StringType()),
    T.StructField("channel_name", T.StringType()),
    T.StructField("subscribers", T.LongType()),
    T.StructField("total_hours", T.DoubleType()),
    T.StructField("total_videos", T.LongType()),
    T.StructField("total_views", T.LongType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("topics", T.ArrayType(T.StringType())),
    T.StructField("created_date", T.DateType()),
])

SEED_SCHEMA = T.StructType([
    T.StructField("seed_seq", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

VIDEO_RESPONSE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("requested_ids", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

CHANNEL_RESPONSE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

PLAYLIST_ITEMS_SCHEMA = T.StructType([
    T.StructField("playlist_id", T.StringType()),
    T.StructField("page_token", T.StringType()),
    T.StructField("next_page_token", T.StringType()),
    T.StructField("position", T.LongType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

CHANNEL_SEARCH_SCHEMA = T.StructType([
    T.StructField("channel_id", T.StringType()),
    T.StructField("hit_rank", T.IntegerType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("result_kind", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

HANDLE_SEARCH_SCHEMA = T.StructType([
    T.StructField("handle", T.StringType()),
    T.StructField("hit_rank", T.IntegerType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "seed_urls": SEED_SCHEMA,
    "video_catalog": CATALOG_SCHEMA,
    "video_responses": VIDEO_RESPONSE_SCHEMA,
    "channel_responses": CHANNEL_RESPONSE_SCHEMA,
    "playlist_items": PLAYLIST_ITEMS_SCHEMA,
    "channel_search": CHANNEL_SEARCH_SCHEMA,
    "handle_search": HANDLE_SEARCH_SCHEMA,
    "channel_catalog": CHANNEL_SCHEMA,
}

# CSV headers of the catalog files, in file order (no ingest order column).
CATALOG_CSV_HEADERS = [
    "Video ID", "Title", "Channel ID", "Author", "Description", "Category", "Topics",
    "Length (Seconds)", "Published", "Audio Language", "Views", "Tags",
]

# CSV headers of the channel table file, in file order.
CHANNEL_CSV_HEADERS = [
    "Channel ID", "Channel Name", "Subscribers", "Total_Hours", "Total Videos",
    "Total_Views", "Tags", "Topics", "Created Date",
]

# Column names of a breakdown (per-key duration and view statistics).
BREAKDOWN_STATS = [
    "sum_seconds", "min_seconds", "max_seconds", "mean_seconds", "total_duration",
    "min_duration", "max_duration", "avg_duration", "video_count", "total_views",
]

# Largest number of ids the video lookup accepts in one request.
FETCH_BATCH_SIZE = 50
