"""Daily lookup counts against plain Python, also when the responses land in two parts."""

import json

import pytest
from pyspark.sql import functions as F

from reelbase.plans.quarantine import malformed_responses
from reelbase.session import scratch_path
from reelbase.sources import tables as tb
from reelbase.streaming.lookup_monitor import SOURCES, lookup_monitor_stream, start_lookup_monitor
from reelbase.streaming.report_stream import newest_batch
from tests.conftest import data_dir


def plain_counts(spark, folder):
    out = {}
    for source, table in SOURCES.items():
        rows = {r["request_id"]: r for r in tb.read_table(spark, folder, table).collect()}
        for r in rows.values():
            counts = out.setdefault((source, r["fetched_at"].date()), [0] * 4)
            counts[0] += 1
            try:
                items = json.loads(r["body"]).get("items") if r["http_status"] == 200 else None
                failed = r["http_status"] != 200
            except ValueError:
                items, failed = None, True
            quota = r["http_status"] == 403 and "quotaExceeded" in r["body"]
            counts[1] += quota
            counts[2] += failed and not quota
            counts[3] += len(items or [])
    return {(*key, *counts) for key, counts in out.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_counts(spark, scale):
    folder = data_dir(scale)
    got = set(map(tuple, lookup_monitor_stream(spark, folder).collect()))
    assert got == plain_counts(spark, folder)
    failures = dict(map(tuple, malformed_responses(spark, folder).groupBy("source").count().collect()))
    for source in SOURCES:
        assert sum(r[3] + r[4] for r in got if r[0] == source) == failures.get(source, 0)


def test_a_restart_goes_on(spark):
    folder, root = data_dir("sf0.01"), scratch_path(spark, "t-monitor")
    for part in (0, 1, 1):  # the second part lands twice
        for table in SOURCES.values():
            rows = tb.read_table(spark, folder, table)
            rows.where(F.col("request_id") % 2 == part).write.mode("append").parquet(
                f"{root}/landed/{table}.parquet")
        start_lookup_monitor(spark, f"{root}/landed", f"{root}/out", f"{root}/checkpoint").awaitTermination()
    assert set(map(tuple, newest_batch(spark, f"{root}/out").collect())) == plain_counts(spark, folder)
