"""Catalog and channel tables as CSV files: export, read-back, appends and folder scans.

CSV is the interchange format of the catalog: the twelve catalog headers in a fixed
order, lists joined by ", ", free text quoted with doubled inner quotes so that
commas, quotes and line breaks survive. Scans read a folder of such files whose
headers may be padded, reordered or incomplete: each file's header tells where its
columns stand, so reordered files never misalign.

Rows are appended to such a folder as a subfolder written by one Spark job. Readers take
it in once the job has committed, so they see all of its rows or none.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelbase.functions.lists import join_list
from reelbase.operators.common import cut_lineage
from reelbase.schemas import (
    CATALOG_COLUMNS, CATALOG_CSV_HEADERS, CHANNEL_COLUMNS, CHANNEL_CSV_HEADERS,
)
from reelbase.sources.storage import list_children, path_exists

# Read and write options shared by every CSV file of the catalog.
CSV_OPTIONS = {
    "header": "true", "multiLine": "true", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}

HEADER_TO_COLUMN = dict(zip(CATALOG_CSV_HEADERS, CATALOG_COLUMNS))
LANGUAGE_HEADER = "Audio Language"
_LONG_COLUMNS = ("length_seconds", "views")
# One CSV field after its comma: quoted with doubled quotes inside, or text that opens without
# a quote. Lenient readers take what follows a closing quote as more text of the field.
_QUOTED = r'"(?:[^"]++|"")*+"'
_PLAIN = r'[^",][^,]*+'
_RECORD = rf"(?s)\A(?:,(?:{_QUOTED}|{_PLAIN}|(?=[,\r\n]|\z)))++[\r\n]*\z"
_LENIENT_FIELD = rf"(?s),({_QUOTED}[^,]*+|{_PLAIN}|)"
_LENIENT_RECORD = rf"(?s)\A(?:,(?:{_QUOTED}[^,]*+|{_PLAIN}|))++\s*\z"
# Subfolders of appended rows.
ADDED_PREFIX = "added-"


def export_catalog_csv(raw: DataFrame, out_dir: str) -> None:
    """Write catalog rows as CSV files with the twelve headers (no ingest order)."""
    renamed = raw.select(*[F.col(c).alias(h) for c, h in zip(CATALOG_COLUMNS, CATALOG_CSV_HEADERS)])
    renamed.write.options(**CSV_OPTIONS).option("emptyValue", "").csv(out_dir)


def _long(col: str):
    """Whole numbers that may have been written as ``12.0``; junk reads as null."""
    return F.col(col).try_cast("decimal(38,6)").cast("bigint").alias(col)


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files written by ``export_catalog_csv`` (headers in the fixed order)."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in CATALOG_COLUMNS[:12]])
    df = spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)
    return df.select(*[_long(c) if c in _LONG_COLUMNS else F.col(c) for c in df.columns])


def export_channels_csv(channels: DataFrame, out_dir: str) -> None:
    """Write the channel table as one CSV file with the nine channel headers."""
    out = channels.select(*[
        (join_list(F.col(c)) if c in ("tags", "topics")
         else F.date_format(c, "yyyy-MM-dd") if c == "created_date"
         else F.col(c)).alias(h)
        for c, h in zip(CHANNEL_COLUMNS, CHANNEL_CSV_HEADERS)
    ])
    # The channel table has one row per channel; the format asks for one file.
    out.coalesce(1).write.options(**CSV_OPTIONS).option("emptyValue", "").csv(out_dir)


def read_channels_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a channel CSV written by ``export_channels_csv``."""
    schema = T.StructType([
        T.StructField("channel_id", T.StringType()),
        T.StructField("channel_name", T.StringType()),
        T.StructField("subscribers", T.LongType()),
        T.StructField("total_hours", T.DoubleType()),
        T.StructField("total_videos", T.LongType()),
        T.StructField("total_views", T.LongType()),
        T.StructField("tags", T.StringType()),
        T.StructField("topics", T.StringType()),
        T.StructField("created_date", T.StringType()),
    ])
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def _added_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the subfolders of appends, stopped ones included."""
    return sorted(name for name in list_children(spark, folder) if name.startswith(ADDED_PREFIX))


def catalog_paths(spark: SparkSession, folder: str) -> list[str]:
    """The folder and its committed appends; nothing if the folder does not exist."""
    added = [f"{folder}/{name}" for name in _added_folders(spark, folder)
             if path_exists(spark, f"{folder}/{name}/_SUCCESS")]
    return [folder, *added] if path_exists(spark, folder) else []


def append_catalog_csv(rows: DataFrame, folder: str) -> str:
    """Append catalog rows to a CSV folder, all or nothing; returns their subfolder.

    An append that stops halfway leaves a folder without Spark's commit mark, which readers
    and later appends pass over. One writer at a time is assumed.
    """
    numbers = [int(name.removeprefix(ADDED_PREFIX)) for name in _added_folders(rows.sparkSession, folder)]
    path = f"{folder}/{ADDED_PREFIX}{max(numbers, default=0) + 1:08d}"
    export_catalog_csv(rows, path)
    return path


def _layouts(spark: SparkSession, paths: list[str], require: str | None) -> tuple[DataFrame, int]:
    """Per file, its number of columns and where the catalog's columns stand; the widest header.

    Tasks find the first line of each file; only distinct headers reach the driver. Files
    without a header line, or without the column ``require``, have no row.
    """
    lines = spark.read.option("pathGlobFilter", "*.csv").text(paths).select(
        F.col("_metadata.file_path").alias("source_file"), "value",
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_line"))
    first = cut_lineage(lines.where("_block = 0").groupBy("source_file").agg(
        F.min_by("value", "_line").alias("header")))
    layouts = []
    for (line,) in first.select("header").distinct().collect():
        text = line.lstrip("\ufeff").rstrip("\r")
        names = [name.strip() for name in next(csv.reader([text]))] if text else []
        if names and (require is None or require in names):
            places = {HEADER_TO_COLUMN[h]: i for i, h in enumerate(names) if h in HEADER_TO_COLUMN}
            layouts.append((line, len(names), [places.get(c) for c in CATALOG_COLUMNS[:12]]))
    table = spark.createDataFrame(layouts, "header string, _width int, _places array<int>")
    return first.join(F.broadcast(table), "header").drop("header"), max((n for _, n, _ in layouts), default=0)


def _unquoted(field: Column) -> Column:
    """A lenient field's text; empty text reads as null."""
    inside = F.regexp_extract(field, rf"(?s)\A({_QUOTED})", 1)
    text = F.concat(F.replace(F.substring(inside, F.lit(2), F.length(inside) - 2), F.lit('""'), F.lit('"')),
                    F.substring(field, F.length(inside) + 1, F.length(field)))
    return F.nullif(F.when(inside != "", text).otherwise(field), F.lit(""))


def scan_catalog(spark: SparkSession, folder: str, require: str | None = None,
                 tolerant: bool = False, with_position: bool = False) -> DataFrame:
    """Read the ``*.csv`` files of ``folder`` and its appends into the twelve catalog columns.

    Columns are found by trimmed header name; absent ones are null. ``require`` leaves out whole
    files whose header lacks that name. ``tolerant`` leaves out whole files that fail to
    parse: a row with more fields than the header, or a quote that never closes. Text after a
    closing quote belongs to its field there, and short rows keep their missing fields
    null. A folder without files gives an empty table. Adds ``source_file``.
    """
    target = T.StructType(
        [T.StructField(c, T.StringType()) for c in CATALOG_COLUMNS[:12]]
        + [T.StructField("source_file", T.StringType()), T.StructField("_pos", T.LongType())])
    paths = catalog_paths(spark, folder)
    files, widest = _layouts(spark, paths, require) if paths else (None, 0)
    if not widest:
        rows = spark.createDataFrame([], target)
    else:
        # One column more than any header has makes every row that ends earlier keep its text.
        names = [f"_c{i}" for i in range(widest + tolerant)]
        fields = [T.StructField(name, T.StringType()) for name in names]
        reader = spark.read.options(**CSV_OPTIONS).option("pathGlobFilter", "*.csv")
        if tolerant:
            fields.append(T.StructField("_raw", T.StringType()))
            reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_raw")
        rows = reader.schema(T.StructType(fields)).csv(paths).select(
            F.array(*names).alias("_fields"), *(["_raw"] if tolerant else []),
            F.col("_metadata.file_path").alias("source_file"),
            # Taken on the scan itself: a multi-line CSV file is never split, so ids
            # grow with the line order inside each file.
            F.monotonically_increasing_id().alias("_pos"),
        ).join(F.broadcast(files), "source_file")
        if tolerant:
            rows = _parsed_files(rows)
        rows = rows.select(
            *[F.get("_fields", F.get("_places", F.lit(i))).alias(c)
              for i, c in enumerate(CATALOG_COLUMNS[:12])], "source_file", "_pos")
    return rows.select(
        *[_long(c) if c in _LONG_COLUMNS else F.col(c) for c in CATALOG_COLUMNS[:12]],
        "source_file", *(["_pos"] if with_position else []),
    )


def _parsed_files(rows: DataFrame) -> DataFrame:
    """Rows of the files that parse as a whole, read leniently where a closed quote goes on."""
    text = F.concat(F.lit(","), F.col("_raw"))
    # A row without its text fills all columns, which is more than any header has.
    broken = F.col("_raw").isNull() | ~text.rlike(_LENIENT_RECORD) | (
        F.regexp_count(text, F.lit(_LENIENT_FIELD)) > F.col("_width"))
    lenient = F.transform(F.regexp_extract_all(
        F.regexp_replace(text, r"[\r\n]+\z", ""), F.lit(_LENIENT_FIELD), F.lit(1)), _unquoted)
    read = cut_lineage(rows.withColumn("_bad", broken).withColumn(
        "_fields", F.when(text.rlike(_RECORD), F.col("_fields")).otherwise(lenient)).drop("_raw"))
    return read.join(read.where("_bad").select("source_file").distinct(), "source_file", "left_anti")


def import_catalog_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows of a CSV folder with an ingest_seq in the order they were written.

    CSV catalogs carry no append order, so "first row per video id" follows the order of file
    names and, inside a file, of lines; appended rows come after them, append by append. The
    line position is the distance of the row's scan id from the smallest scan id of its file,
    after the lines of all files before it. Both come from a table with one row per file, which
    goes to every task, so the catalog rows stay where they were read.
    """
    rows = scan_catalog(spark, folder, with_position=True)
    lines = rows.groupBy("source_file").agg(
        F.min("_pos").alias("_start"), (F.max("_pos") - F.min("_pos") + 1).alias("_lines"))
    # Paths are listed with blanks and other characters encoded, but + stands for itself.
    name = F.try_url_decode(F.replace("source_file", F.lit("+"), F.lit("%2B")))
    added = F.regexp_extract("source_file", rf"/({ADDED_PREFIX}\d+)/[^/]*\z", 1)
    starts = lines.select(
        "source_file", "_start",
        (F.sum("_lines").over(Window.orderBy(added, name)) - F.col("_lines")).alias("_before"))
    seq = F.col("_before") + F.col("_pos") - F.col("_start")
    return rows.join(F.broadcast(starts), "source_file").select(
        *CATALOG_COLUMNS[:12], seq.alias("ingest_seq")
    )


def scan_catalog_checked(spark: SparkSession, folder: str) -> DataFrame:
    """Scan a CSV folder, skipping whole files that lack the Audio Language column."""
    return scan_catalog(spark, folder, require=LANGUAGE_HEADER)


def scan_catalog_tolerant(spark: SparkSession, folder: str) -> DataFrame:
    """Scan a CSV folder, skipping whole files that fail to parse."""
    return scan_catalog(spark, folder, tolerant=True)
