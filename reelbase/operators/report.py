"""Catalog statistics: overall duration summary, counts and per-key breakdowns.

A breakdown is, per non-null key sorted in code-point order: sum, min, max and mean
of length_seconds, those four as human labels, the row count and the view sum. Rows
count as stored, repeats included; deduplication is a separate, explicit step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbase.functions.durations import humanize
from reelbase.functions.lists import split_joined
from reelbase.functions.timestamps import utc_text, utc_timestamp

SECTIONS = ("language", "category", "topic")


def _stat_aggs() -> list[Column]:
    return [
        F.sum("length_seconds").alias("sum_seconds"),
        F.min("length_seconds").alias("min_seconds"),
        F.max("length_seconds").alias("max_seconds"),
        F.count(F.lit(1)).alias("video_count"),
        F.sum("views").alias("total_views"),
    ]


def _finish(agg: DataFrame, keys: list[str]) -> DataFrame:
    """Add the mean and the labels, in the breakdown's column order."""
    mean = (F.col("sum_seconds") / F.col("video_count")).alias("mean_seconds")
    return agg.select(
        *keys,
        F.col("sum_seconds").cast("bigint").alias("sum_seconds"),
        F.col("min_seconds").cast("bigint").alias("min_seconds"),
        F.col("max_seconds").cast("bigint").alias("max_seconds"),
        mean,
        humanize(F.col("sum_seconds")).alias("total_duration"),
        humanize(F.col("min_seconds")).alias("min_duration"),
        humanize(F.col("max_seconds")).alias("max_duration"),
        humanize(F.col("sum_seconds") / F.col("video_count")).alias("avg_duration"),
        F.col("video_count").cast("bigint").alias("video_count"),
        F.coalesce(F.col("total_views"), F.lit(0)).cast("bigint").alias("total_views"),
    )


def breakdown(rows: DataFrame, key: Column, key_name: str) -> DataFrame:
    """Breakdown of rows by one key column; null keys form no group."""
    keyed = rows.select(key.alias(key_name), "length_seconds", "views").where(
        F.col(key_name).isNotNull()
    )
    return _finish(keyed.groupBy(key_name).agg(*_stat_aggs()), [key_name]).orderBy(key_name)


def language_distribution(raw: DataFrame) -> DataFrame:
    """Breakdown by audio language (exact text)."""
    return breakdown(raw, F.col("audio_language"), "audio_language")


def category_distribution(raw: DataFrame) -> DataFrame:
    """Breakdown by category (exact text)."""
    return breakdown(raw, F.col("category"), "category")


def topic_distribution(raw: DataFrame) -> DataFrame:
    """Breakdown by topic piece; a row counts in full under each of its pieces."""
    exploded = raw.select(
        F.explode(split_joined(F.col("topics"))).alias("topic"), "length_seconds", "views"
    )
    return breakdown(exploded, F.col("topic"), "topic")


def sectioned_breakdowns(raw: DataFrame) -> DataFrame:
    """All three breakdowns in one scan and one aggregation, stacked under ``section``.

    Each row emits one (section, key) pair per section (one per topic piece), so the
    three groupings share a single partial-then-final aggregation.
    """
    pairs = F.concat(
        F.array(
            F.struct(F.lit(0).alias("rank"), F.col("audio_language").alias("key")),
            F.struct(F.lit(1).alias("rank"), F.col("category").alias("key")),
        ),
        F.transform(split_joined(F.col("topics")),
                    lambda t: F.struct(F.lit(2).alias("rank"), t.alias("key"))),
    )
    keyed = raw.select(F.explode(pairs).alias("p"), "length_seconds", "views").select(
        F.col("p.rank").alias("_rank"), F.col("p.key").alias("key"), "length_seconds", "views"
    ).where(F.col("key").isNotNull())
    agg = keyed.groupBy("_rank", "key").agg(*_stat_aggs())
    section = F.element_at(F.array(*[F.lit(s) for s in SECTIONS]), F.col("_rank") + 1)
    return _finish(agg.withColumn("section", section), ["_rank", "section", "key"]) \
        .orderBy("_rank", "key").drop("_rank")


def duration_summary(raw: DataFrame) -> DataFrame:
    """Total, min, max and mean length over all rows, with labels."""
    agg = raw.agg(
        F.sum("length_seconds").alias("s"), F.min("length_seconds").alias("mn"),
        F.max("length_seconds").alias("mx"), F.count(F.lit(1)).alias("n"),
    )
    mean = F.col("s") / F.col("n")
    return agg.select(
        F.col("s").cast("bigint").alias("total_seconds"),
        F.col("mn").cast("bigint").alias("min_seconds"),
        F.col("mx").cast("bigint").alias("max_seconds"),
        mean.alias("mean_seconds"),
        humanize(F.col("s")).alias("total_duration"),
        humanize(F.col("mn")).alias("min_duration"),
        humanize(F.col("mx")).alias("max_duration"),
        humanize(mean).alias("avg_duration"),
    )


def catalog_counts(raw: DataFrame) -> DataFrame:
    """Row count and exact number of distinct non-null channel ids."""
    return raw.agg(
        F.count(F.lit(1)).alias("total_videos"),
        F.count_distinct("channel_id").alias("unique_channels"),
    )


def duplicate_summary(raw: DataFrame) -> DataFrame:
    """Rows in repeated-id groups (first copies counted) and the number of such ids."""
    per_id = raw.groupBy("video_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return per_id.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("duplicate_entries"),
        F.count("video_id").alias("duplicate_videos"),
    )


def summary_metrics(raw: DataFrame) -> DataFrame:
    """The report's summary block as (metric, value) text rows, in file order.

    Each one-row aggregate is unpivoted on its own and the pieces are unioned, so no
    join is needed between them.
    """
    def rows(df: DataFrame, labelled: list[tuple[int, str, Column]]) -> DataFrame:
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(i).alias("order"), F.lit(name).alias("metric"), value.alias("value"))
            for i, name, value in labelled
        ])))

    dur = rows(duration_summary(raw), [
        (0, "Total Duration of All Videos", F.col("total_duration")),
        (3, "Min Duration", F.col("min_duration")),
        (4, "Max Duration", F.col("max_duration")),
        (5, "Average Duration", F.col("avg_duration")),
    ])
    counts = rows(catalog_counts(raw), [
        (1, "Total Videos", F.col("total_videos").cast("string")),
        (2, "Unique Channels", F.col("unique_channels").cast("string")),
    ])
    dups = rows(duplicate_summary(raw), [
        (6, "Total Duplicate Entries", F.col("duplicate_entries").cast("string")),
        (7, "Unique Duplicate Videos", F.col("duplicate_videos").cast("string")),
    ])
    # Eight rows: one partition sorted locally, no range-partitioning pass.
    return dur.unionByName(counts).unionByName(dups).coalesce(1) \
        .sortWithinPartitions("order").drop("order")


def approx_catalog_counts(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog++ estimates of distinct channels and ids.

    At ``rsd`` 0.01 a 5% error is five standard errors away.
    """
    return raw.agg(
        F.count(F.lit(1)).alias("total_videos"),
        F.approx_count_distinct("channel_id", rsd).cast("double").alias("channels_est"),
        F.approx_count_distinct("video_id", rsd).cast("double").alias("ids_est"),
    )


def approx_length_quantiles(raw: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per audio language: row count and approximate median and 90th percentile length.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial sketches,
    so a dominant language costs no more memory than a small one; its rank error is at
    most n / accuracy.
    """
    return (
        raw.where(F.col("audio_language").isNotNull())
        .groupBy("audio_language")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("length_seconds", [0.5, 0.9], accuracy).alias("q"),
        )
        .select(
            "audio_language", "n",
            F.col("q")[0].cast("bigint").alias("p50_seconds"),
            F.col("q")[1].cast("bigint").alias("p90_seconds"),
        )
        .orderBy("audio_language")
    )


# ----- DuckDB SQL stating the expected result over the landed tables (for tests) -----

def _label_sql(x: str) -> str:
    """SQL text of the human label of a seconds expression."""
    v = f"CAST({x} AS DOUBLE)"
    return (
        f"CASE WHEN {v} IS NULL THEN NULL "
        f"WHEN {v} < 1 THEN printf('%.2f', {v} * 1000) || ' milliseconds' "
        f"WHEN {v} < 60 THEN printf('%.2f', {v}) || ' seconds' "
        f"WHEN {v} < 3600 THEN printf('%.2f', {v} / 60) || ' minutes' "
        f"ELSE printf('%.2f', {v} / 3600) || ' hours' END"
    )


def _breakdown_sql(key_expr: str, key_name: str, source: str) -> str:
    return f"""
SELECT {key_name},
       CAST(s AS BIGINT) AS sum_seconds, mn AS min_seconds, mx AS max_seconds,
       CAST(s AS DOUBLE) / n AS mean_seconds,
       {_label_sql('s')} AS total_duration, {_label_sql('mn')} AS min_duration,
       {_label_sql('mx')} AS max_duration, {_label_sql('CAST(s AS DOUBLE) / n')} AS avg_duration,
       n AS video_count, CAST(v AS BIGINT) AS total_views
FROM (SELECT {key_expr} AS {key_name}, sum(length_seconds) AS s, min(length_seconds) AS mn,
             max(length_seconds) AS mx, count(*) AS n, sum(views) AS v
      FROM {source} WHERE {key_expr} IS NOT NULL GROUP BY 1) t
ORDER BY {key_name}
"""


_TOPIC_PIECES = (
    "(SELECT unnest(string_split(topics, ', ')) AS topic, length_seconds, views "
    "FROM video_catalog WHERE topics IS NOT NULL AND topics <> '')"
)

LANGUAGE_DISTRIBUTION_SQL = _breakdown_sql("audio_language", "audio_language", "video_catalog")
CATEGORY_DISTRIBUTION_SQL = _breakdown_sql("category", "category", "video_catalog")
TOPIC_DISTRIBUTION_SQL = _breakdown_sql("topic", "topic", _TOPIC_PIECES)

DURATION_SUMMARY_SQL = f"""
SELECT CAST(s AS BIGINT) AS total_seconds, mn AS min_seconds, mx AS max_seconds,
       CAST(s AS DOUBLE) / n AS mean_seconds, {_label_sql('s')} AS total_duration,
       {_label_sql('mn')} AS min_duration, {_label_sql('mx')} AS max_duration,
       {_label_sql('CAST(s AS DOUBLE) / n')} AS avg_duration
FROM (SELECT sum(length_seconds) AS s, min(length_seconds) AS mn, max(length_seconds) AS mx,
             count(*) AS n FROM video_catalog) t
"""

CATALOG_COUNTS_SQL = """
SELECT count(*) AS total_videos, count(DISTINCT channel_id) AS unique_channels FROM video_catalog
"""

DUPLICATE_SUMMARY_SQL = """
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS duplicate_entries, count(video_id) AS duplicate_videos
FROM (SELECT video_id, count(*) AS n FROM video_catalog GROUP BY video_id HAVING count(*) > 1) t
"""

HUMANIZE_DURATIONS_SQL = f"""
SELECT seconds, {_label_sql('seconds')} AS label
FROM (SELECT DISTINCT length_seconds AS seconds FROM video_catalog) t
"""

_SECTION_ROWS = f"""
SELECT 0 AS r, 'language' AS section, audio_language AS key, length_seconds, views FROM {{src}}
UNION ALL SELECT 1, 'category', category, length_seconds, views FROM {{src}}
UNION ALL SELECT 2, 'topic', unnest(string_split(topics, ', ')), length_seconds, views
  FROM {{src}} WHERE topics IS NOT NULL AND topics <> ''
"""


def _report_sql(source: str) -> str:
    rows = _SECTION_ROWS.format(src=source)
    return f"""
SELECT section, key, CAST(s AS BIGINT) AS sum_seconds, mn AS min_seconds, mx AS max_seconds,
       CAST(s AS DOUBLE) / n AS mean_seconds,
       {_label_sql('s')} AS total_duration, {_label_sql('mn')} AS min_duration,
       {_label_sql('mx')} AS max_duration, {_label_sql('CAST(s AS DOUBLE) / n')} AS avg_duration,
       n AS video_count, CAST(v AS BIGINT) AS total_views
FROM (SELECT r, section, key, sum(length_seconds) AS s, min(length_seconds) AS mn,
             max(length_seconds) AS mx, count(*) AS n, sum(views) AS v
      FROM ({rows}) p WHERE key IS NOT NULL GROUP BY r, section, key) t
ORDER BY r, key
"""


_FIRST_ROWS = (
    "(SELECT * FROM video_catalog QUALIFY row_number() OVER "
    "(PARTITION BY video_id ORDER BY ingest_seq) = 1)"
)

CATALOG_REPORT_SQL = _report_sql("video_catalog")
CATALOG_REPORT_DEDUPLICATED_SQL = _report_sql(_FIRST_ROWS)


def publish_month_activity(raw: DataFrame) -> DataFrame:
    """Per publish month (UTC, ``yyyy-MM``): rows, hours and views.

    The catalog stores publish times that the breakdowns never use; this shows upload
    activity over time. Rows without a readable publish time form no group.
    """
    month = F.substring(utc_text(utc_timestamp(F.col("published"))), 1, 7)
    return (
        raw.select(month.alias("month"), "length_seconds", "views")
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("video_count"),
            (F.sum("length_seconds") / 3600.0).alias("total_hours"),
            F.sum("views").cast("bigint").alias("total_views"),
        )
        .orderBy("month")
    )


PUBLISH_MONTH_ACTIVITY_SQL = """
SELECT month, count(*) AS video_count, CAST(sum(length_seconds) AS DOUBLE) / 3600 AS total_hours,
       CAST(sum(views) AS BIGINT) AS total_views
FROM (SELECT strftime(timezone('UTC', TRY_CAST(published AS TIMESTAMPTZ)), '%Y-%m') AS month,
             length_seconds, views FROM video_catalog) t
WHERE month IS NOT NULL GROUP BY month ORDER BY month
"""
