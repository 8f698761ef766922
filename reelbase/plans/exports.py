"""Export jobs: write the catalog and the channel table as CSV and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelbase.session import scratch_path
from reelbase.sources import csv_catalog as csvc
from reelbase.sources import tables as tb


def export_catalog_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the catalog as CSV files; returns the files read back."""
    out = scratch_path(spark, "catalog-csv")
    csvc.export_catalog_csv(tb.load_raw_catalog(spark, folder), out)
    return csvc.read_catalog_csv(spark, out)


def export_channels_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the channel table as one CSV file; returns the file read back."""
    out = scratch_path(spark, "channels-csv")
    csvc.export_channels_csv(tb.load_stored_channels(spark, folder), out)
    return csvc.read_channels_csv(spark, out)
