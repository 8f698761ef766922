"""Harvest kept in plain files: text files of links and a folder of catalog CSV files.

New videos are appended to the CSV catalog; the deduplicated catalog and a summary of it are
written to a folder of their own. A second run finds all videos in the catalog and adds none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelbase.operators import catalog as cat
from reelbase.operators.common import cut_lineage
from reelbase.plans.ingest import new_catalog_rows, to_stored
from reelbase.schemas import VIDEO_COLUMNS
from reelbase.sources.csv_catalog import append_catalog_csv, import_catalog_csv
from reelbase.sources.tables import load_seed_lines


def run_file_harvest(spark: SparkSession, landed: str, links: str, catalog: str, out: str
                     ) -> tuple[DataFrame, DataFrame]:
    """Harvest the links by the extractor's rules; returns (deduplicated catalog, summary).

    ``landed`` holds the landed responses and pages, ``links`` .txt files with one link a line,
    ``catalog`` the CSV files; ``out`` is a new folder.
    """
    # New videos are told by their ids; the rest of the stored rows is read once, at the end.
    stored = cut_lineage(import_catalog_csv(spark, catalog).select("video_id", "ingest_seq"))
    rows, _ = new_catalog_rows(spark, landed, stored, "extractor", load_seed_lines(spark, links))
    rows = cut_lineage(to_stored(rows, "extractor"))
    if not rows.isEmpty():
        append_catalog_csv(rows, catalog)
    # The files are the catalog, so the result is what they say now.
    whole = cat.typed_catalog(cat.dedup_keep_first(import_catalog_csv(spark, catalog)))
    whole.select(*VIDEO_COLUMNS).write.parquet(f"{out}/catalog")
    deduplicated = spark.read.parquet(f"{out}/catalog")
    cat.harvest_summary(deduplicated).coalesce(1).write.option("header", True).csv(f"{out}/summary")
    return deduplicated, cat.harvest_summary(deduplicated)
