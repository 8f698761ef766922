"""Readers for the landed input tables, always with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelbase.schemas import CATALOG_SCHEMA, CHANNEL_SCHEMA, SEED_SCHEMA, TABLE_SCHEMAS
from reelbase.sources.storage import list_files, metadata_path, path_exists


def table_path(folder: str, name: str) -> str:
    """Path of one landed table inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table from ``folder`` with its declared schema.

    A table that does not exist reads as an empty table of the same schema, which is
    what a first run sees before any catalog or channel table was written.
    """
    schema = TABLE_SCHEMAS[name]
    path = table_path(folder, name)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_path(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a parquet folder with a declared schema; a missing folder is empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def load_seed_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The seed list, one row per seed, url exactly as stored."""
    return read_table(spark, folder, "seed_urls").select("seed_seq", "url")


def load_raw_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The stored catalog rows as landed: list and time columns still text."""
    return read_table(spark, folder, "video_catalog")


def load_stored_channels(spark: SparkSession, folder: str) -> DataFrame:
    """The stored channel table with its nine declared columns; missing means empty."""
    return read_table(spark, folder, "channel_catalog").select(*CHANNEL_SCHEMA.fieldNames())


def known_video_ids(catalog: DataFrame) -> DataFrame:
    """Distinct non-null video ids of a catalog, compared exactly."""
    return catalog.select("video_id").where(F.col("video_id").isNotNull()).distinct()


__all__ = [
    "CATALOG_SCHEMA", "SEED_SCHEMA", "read_table", "read_path", "table_path",
    "load_seed_urls", "load_raw_catalog", "load_stored_channels", "known_video_ids",
]


# ----- DuckDB SQL stating the expected result over the landed tables (for tests) -----

LOAD_SEED_URLS_SQL = "SELECT seed_seq, url FROM seed_urls"

KNOWN_VIDEO_IDS_SQL = "SELECT DISTINCT video_id FROM video_catalog WHERE video_id IS NOT NULL"


def load_seed_lines(spark: SparkSession, folder: str, suffix: str = ".txt") -> DataFrame:
    """Seeds kept as text files, one url per line, as (seed_seq, url).

    seed_seq follows file names, then line order. Text files are split across tasks,
    so a line's position is counted inside its split (scan ids grow with the lines of
    a split) and shifted by the number of lines in all earlier splits, taken
    from a per-split count table (one row per split).
    """
    files = sorted(list_files(spark, folder, suffix))
    if not files:
        return spark.createDataFrame([], "seed_seq long, url string")
    lines = spark.read.text(files).select(
        F.col("value").alias("url"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
    )
    splits = lines.groupBy("file", "block").agg(
        F.min("pos").alias("first_pos"), F.count(F.lit(1)).alias("n")
    )
    ranks = spark.createDataFrame(
        [(i, metadata_path(spark, f)) for i, f in enumerate(files)], "file_rank long, file string")
    offsets = splits.join(ranks, "file").select(
        "file", "block", "first_pos",
        (F.sum("n").over(Window.orderBy("file_rank", "block")) - F.col("n")).alias("before"),
    )
    line_no = F.col("before") + F.col("pos") - F.col("first_pos")
    return lines.join(offsets, ["file", "block"]).select(
        line_no.alias("seed_seq"), "url"
    )
