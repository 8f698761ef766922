"""The catalog report job: summary block and three breakdown sections as files.

Writes ``summary`` (metric, value rows in file order) and one CSV folder per
section (``language``, ``category``, ``topic``) under the output folder. Rows count
as stored, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbase.operators import report as rep
from reelbase.operators.common import cut_lineage
from reelbase.session import scratch_path
from reelbase.sources import tables as tb
from reelbase.schemas import BREAKDOWN_STATS

SECTION_KEYS = {"language": "Audio Language", "category": "Category", "topic": "Topics"}


def run_catalog_report(spark: SparkSession, catalog_raw: DataFrame, out_dir: str
                       ) -> tuple[DataFrame, DataFrame]:
    """Compute and write the report; returns (summary rows, stacked sections)."""
    # Both results are small (one row per key) and read several times. The summary is eight
    # rows; one file keeps them in order.
    place = F.array_position(F.array(*map(F.lit, SECTION_KEYS)), F.col("section"))
    sections = cut_lineage(rep.sectioned_breakdowns(catalog_raw)).orderBy(place, "key")
    summary = cut_lineage(rep.summary_metrics(catalog_raw).coalesce(1))
    out = out_dir.rstrip("/")
    summary.coalesce(1).write.option("header", True).csv(f"{out}/summary")
    for section, header in SECTION_KEYS.items():
        (
            sections.where(F.col("section") == section)
            .select(F.col("key").alias(header), *BREAKDOWN_STATS)
            .write.option("header", True).csv(f"{out}/{section}")
        )
    return summary, sections


def catalog_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the catalog of ``folder``; returns the stacked breakdown sections."""
    out = scratch_path(spark, "report")
    return run_catalog_report(spark, tb.load_raw_catalog(spark, folder), out)[1]


def export_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the catalog of ``folder``; returns the summary block rows."""
    out = scratch_path(spark, "report")
    return run_catalog_report(spark, tb.load_raw_catalog(spark, folder), out)[0]
