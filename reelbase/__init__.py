"""reelbase: Spark jobs that build, clean and report on a video-metadata catalog.

The package turns landed inputs (seed links, stored API responses, playlist pages,
search hits) into an append-only video catalog, a channel table and catalog reports.
Every job is a DataFrame plan made of built-in Spark expressions.

Layout:
  functions/  column expressions (URL rules, durations, labels, list text)
  sources/    table readers, CSV scans and exports, versioned table storage
  operators/  DataFrame -> DataFrame building blocks (flatten, expand, report, dedup)
  plans/      end-to-end jobs that read and write storage (ingest, report, refresh)
  streaming/  Structured Streaming variants of ingest and report
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
