"""Typed views of the stored catalog and keep-first deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbase.functions.lists import parse_list_text, split_joined
from reelbase.functions.timestamps import utc_timestamp
from reelbase.operators.common import first_per_key
from reelbase.schemas import CATALOG_COLUMNS


def typed_catalog(raw: DataFrame) -> DataFrame:
    """Catalog rows with topic and tag lists as arrays and published as a timestamp."""
    return raw.select(
        *[
            parse_list_text(F.col(c)).alias(c) if c in ("topics", "tags")
            else utc_timestamp(F.col(c)).alias(c) if c == "published"
            else F.col(c)
            for c in CATALOG_COLUMNS
        ]
    )


def explode_topics(raw: DataFrame) -> DataFrame:
    """One row per topic piece of each catalog row (split on ", ", repeats kept)."""
    return raw.select(
        "ingest_seq", "video_id", F.explode(split_joined(F.col("topics"))).alias("topic")
    )


def dedup_keep_first(raw: DataFrame, key: str = "video_id") -> DataFrame:
    """The row with the smallest ingest_seq per key; null keys form one group."""
    if key not in raw.columns:
        return raw
    return first_per_key(raw, [key], [F.col("ingest_seq")])


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Every row whose video_id occurs in two or more rows, copies included."""
    repeated = raw.groupBy("video_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return raw.join(repeated.select("video_id"), raw["video_id"].eqNullSafe(repeated["video_id"]),
                    "left_semi")


def dedup_audit(raw: DataFrame) -> DataFrame:
    """Rows before, rows after (distinct ids, null counted once) and rows removed."""
    return raw.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_distinct(F.struct("video_id")).alias("rows_after"),
    ).select(
        "rows_before", "rows_after", (F.col("rows_before") - F.col("rows_after")).alias("rows_removed")
    )


def harvest_summary(deduplicated: DataFrame) -> DataFrame:
    """Videos, channels (null counted as one) and hours of a deduplicated catalog."""
    return deduplicated.agg(
        F.count(F.lit(1)).alias("num_videos"),
        F.count_distinct(F.struct("channel_id")).alias("num_channels"),
        (F.coalesce(F.sum("length_seconds"), F.lit(0)) / 3600.0).alias("total_hours"),
    )


# ----- DuckDB SQL stating the expected result over the landed tables (for tests) -----

DEDUP_KEEP_FIRST_SQL = """
SELECT * FROM video_catalog
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY ingest_seq) = 1
"""

DEDUP_AUDIT_SQL = """
SELECT count(*) AS rows_before,
       count(DISTINCT video_id) + max(CASE WHEN video_id IS NULL THEN 1 ELSE 0 END) AS rows_after,
       count(*) - count(DISTINCT video_id) - max(CASE WHEN video_id IS NULL THEN 1 ELSE 0 END)
         AS rows_removed
FROM video_catalog
"""

DUPLICATE_ROWS_SQL = """
SELECT * FROM video_catalog
WHERE video_id IN (SELECT video_id FROM video_catalog GROUP BY video_id HAVING count(*) > 1)
"""

EXPLODE_TOPICS_SQL = """
SELECT ingest_seq, video_id, unnest(string_split(topics, ', ')) AS topic
FROM video_catalog WHERE topics IS NOT NULL AND topics <> ''
"""

HARVEST_SUMMARY_SQL = f"""
SELECT count(*) AS num_videos,
       count(DISTINCT channel_id) + max(CASE WHEN channel_id IS NULL THEN 1 ELSE 0 END)
         AS num_channels,
       CAST(sum(length_seconds) AS DOUBLE) / 3600 AS total_hours
FROM ({DEDUP_KEEP_FIRST_SQL}) t
"""
