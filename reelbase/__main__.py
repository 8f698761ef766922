"""Command line: run a catalog job or show a query.

    python -m reelbase ingest   LANDED WORKSPACE [--rules current|legacy|extractor] [--seeds FOLDER]
    python -m reelbase harvest  LANDED WORKSPACE [--seeds FOLDER]
    python -m reelbase import   CSV_FOLDER WORKSPACE
    python -m reelbase export   LANDED WORKSPACE
    python -m reelbase report   LANDED WORKSPACE
    python -m reelbase channels LANDED WORKSPACE [--full]
    python -m reelbase compact  LANDED WORKSPACE
    python -m reelbase refresh  LANDED WORKSPACE [--rules legacy|current|extractor]
    python -m reelbase update   LANDED WORKSPACE
    python -m reelbase unify    LANDED WORKSPACE
    python -m reelbase prune    LANDED WORKSPACE
    python -m reelbase languages LANDED WORKSPACE
    python -m reelbase harvest-files LANDED OUT --seeds FOLDER --catalog CSV_FOLDER
    python -m reelbase show     LANDED QUERY [--rows N]

(or ``spark-submit path/to/reelbase/__main__.py ...`` on a cluster). Ingest uses the
current link rules by default; the chained refresh uses the legacy rules, which also
route video and handle links.
LANDED is the folder of landed tables; WORKSPACE holds the versioned catalog and
channel table (started from LANDED on first use). ``import`` makes a folder of CSV files the
catalog, ``export`` writes the catalog as CSV, and ``harvest`` ingests by the extractor rules,
compacts and prints a summary. ``--seeds`` names a folder of text files with one link per line
to use in place of the landed seeds. ``update`` replaces stored videos by later lookups, ``unify``
rewrites rows of the older dialect, ``prune`` takes removed videos out and ``languages`` fills in
missing audio languages. ``harvest-files`` appends new videos to a folder of catalog CSV files
and writes the deduplicated catalog and its summary to the new folder OUT. ``show`` prints a read-only query
from ``reelbase.plans.views`` by name.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from reelbase.plans import views
from reelbase.plans.channel_refresh import run_refresh_channels
from reelbase.plans.compaction import run_compaction
from reelbase.plans.file_harvest import run_file_harvest
from reelbase.plans.ingest import run_harvest, run_ingest
from reelbase.plans.refresh_all import run_refresh_all
from reelbase.plans.report_job import run_catalog_report
from reelbase.plans.upkeep import (
    run_fill_languages, run_prune_removed, run_refresh_videos, run_unify_catalog,
)
from reelbase.plans.workspace import Workspace
from reelbase.session import configure
from reelbase.sources.csv_catalog import export_catalog_csv
from reelbase.sources.tables import load_seed_lines


def view_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(views, inspect.isfunction)
                  if f.__module__ == views.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reelbase", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=[
        "ingest", "harvest", "import", "export", "report", "channels", "compact", "refresh",
        "update", "unify", "prune", "languages", "harvest-files", "show"])
    parser.add_argument("landed")
    parser.add_argument("target", help="workspace folder, or the query name for show")
    parser.add_argument("--rules", choices=["current", "legacy", "extractor"])
    parser.add_argument("--seeds", help="folder of .txt files, one link per line")
    parser.add_argument("--catalog", help="folder of catalog CSV files, for harvest-files")
    parser.add_argument("--full", action="store_true", help="recompute every catalog channel")
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"reelbase-{args.job}").getOrCreate())
    if args.job == "show":
        if args.target not in view_names():
            parser.error(f"unknown query {args.target!r}; one of: {', '.join(view_names())}")
        getattr(views, args.target)(spark, args.landed).show(args.rows, truncate=False)
        return
    if args.job == "harvest-files":
        if not args.seeds or not args.catalog:
            parser.error("harvest-files needs --seeds and --catalog")
        run_file_harvest(spark, args.landed, args.seeds, args.catalog, args.target)[1].show()
        return
    ws = Workspace(spark, args.target)
    if args.job == "import":
        print(f"catalog version {ws.import_csv_catalog(args.landed)} written")
        return

    ws.import_landed(args.landed)
    seeds = load_seed_lines(spark, args.seeds) if args.seeds else None
    if args.job == "ingest":
        rows = run_ingest(spark, args.landed, ws, args.rules or "current", seeds)
        print(f"appended {rows.count()} videos")
    elif args.job == "harvest":
        run_harvest(spark, args.landed, ws, seeds).show()
    elif args.job == "export":
        out = ws.run_folder("csv")
        export_catalog_csv(ws.catalog.read(), out)
        print(f"catalog written to {out}")
    elif args.job == "report":
        out = ws.run_folder("reports")
        run_catalog_report(spark, ws.catalog.read(), out)
        print(f"report written to {out}")
    elif args.job == "channels":
        print(f"channel table now has {run_refresh_channels(spark, args.landed, ws, args.full).count()} rows")
    elif args.job == "compact":
        print(f"catalog compacted to {run_compaction(spark, ws).count()} rows")
    elif args.job == "update":
        print(f"catalog has {run_refresh_videos(spark, args.landed, ws).count()} videos, brought up to date")
    elif args.job == "unify":
        print(f"catalog has {run_unify_catalog(ws).count()} rows in one dialect")
    elif args.job == "prune":
        print(f"catalog has {run_prune_removed(spark, args.landed, ws).count()} rows of videos that still exist")
    elif args.job == "languages":
        print(f"filled in {run_fill_languages(ws).where('language_filled').count()} languages")
    elif args.job == "refresh":
        run_refresh_all(spark, args.landed, ws, args.rules or "legacy").show()


if __name__ == "__main__":
    main()
