"""CSV round trips and streaming results against their batch equivalents."""

import pytest
from pyspark.sql import functions as F

from reelbase.operators import report as rep
from reelbase.operators.responses import latest_video_items
from reelbase.schemas import CATALOG_COLUMNS
from reelbase.session import scratch_path
from reelbase.sources import csv_catalog as csvc
from reelbase.sources import tables as tb
from reelbase.sources.storage import list_files
from reelbase.streaming.ingest_stream import arrived_videos, start_ingest_stream
from reelbase.streaming.report_stream import current_report, start_report_stream
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def _blank_to_null(value):
    return None if value == "" else value


def test_catalog_csv_round_trip(spark, folder):
    raw = tb.load_raw_catalog(spark, folder)
    out = scratch_path(spark, "t-csv")
    csvc.export_catalog_csv(raw, out)
    back = csvc.read_catalog_csv(spark, out).collect()
    expected = [tuple(_blank_to_null(v) for v in r)
                for r in raw.select(*CATALOG_COLUMNS[:12]).collect()]
    assert sorted(map(repr, map(tuple, back))) == sorted(map(repr, expected))


def test_channels_csv_round_trip(spark, folder):
    stored = tb.load_stored_channels(spark, folder)
    out = scratch_path(spark, "t-csv")
    csvc.export_channels_csv(stored, out)
    assert len(list_files(spark, out, ".csv")) == 1
    back = {r.channel_id: r for r in csvc.read_channels_csv(spark, out).collect()}
    for r in stored.collect():
        got = back[r.channel_id]
        assert got.subscribers == r.subscribers and got.total_views == r.total_views
        assert got.tags == (", ".join(r.tags) or None)
        assert got.created_date == (r.created_date.isoformat() if r.created_date else None)


def test_ingest_stream_equals_batch(spark, folder):
    root = scratch_path(spark, "t-stream")
    raw = tb.load_raw_catalog(spark, folder)
    known = tb.known_video_ids(raw)
    query = start_ingest_stream(spark, folder, known, f"{root}/out", f"{root}/ckpt",
                                glob="video_responses.parquet")
    query.awaitTermination()
    got = arrived_videos(spark, f"{root}/out")
    responses = tb.read_table(spark, folder, "video_responses")
    all_ids = responses.select(F.explode(F.split("requested_ids", ",")).alias("video_id"))
    expected = latest_video_items(responses).join(known, "video_id", "left_anti")
    assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect()))
    assert all_ids.count() >= got.count()
    # a restart over the same checkpoint adds nothing
    again = start_ingest_stream(spark, folder, known, f"{root}/out", f"{root}/ckpt",
                                glob="video_responses.parquet")
    again.awaitTermination()
    assert arrived_videos(spark, f"{root}/out").count() == got.count()


def test_report_stream_equals_batch(spark, folder):
    root = scratch_path(spark, "t-stream")
    query = start_report_stream(spark, folder, f"{root}/out", f"{root}/ckpt",
                                glob="video_catalog.parquet")
    query.awaitTermination()
    got = current_report(spark, f"{root}/out").collect()
    expected = rep.language_distribution(tb.load_raw_catalog(spark, folder)).collect()
    assert got == expected


def _land_in_two_parts(spark, df, key, root):
    """Split a landed table into two parquet folders by a hash of ``key``."""
    parts = []
    for part in (0, 1):
        path = f"{root}/part{part}"
        df.where(F.pmod(F.xxhash64(key), F.lit(2)) == part).write.parquet(path)
        parts.append(path)
    return parts


def _move_files(spark, src, dst):
    from reelbase.sources.storage import _fs, list_files

    fs, _ = _fs(spark, dst)
    jvm = spark.sparkContext._jvm
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(dst))
    for i, path in enumerate(list_files(spark, src, ".parquet")):
        fs.rename(jvm.org.apache.hadoop.fs.Path(path),
                  jvm.org.apache.hadoop.fs.Path(f"{dst}/{src.rsplit('/', 1)[-1]}-{i}.parquet"))


def test_ingest_stream_restart_with_more_files(spark, folder):
    root = scratch_path(spark, "t-stream")
    responses = tb.read_table(spark, folder, "video_responses")
    known = tb.known_video_ids(tb.load_raw_catalog(spark, folder))
    first, second = _land_in_two_parts(spark, responses, "request_id", f"{root}/staging")
    source = f"{root}/landing"
    _move_files(spark, first, source)
    start_ingest_stream(spark, source, known, f"{root}/out", f"{root}/ckpt").awaitTermination()
    _move_files(spark, second, source)
    start_ingest_stream(spark, source, known, f"{root}/out", f"{root}/ckpt").awaitTermination()
    got = arrived_videos(spark, f"{root}/out")
    expected = latest_video_items(responses).join(known, "video_id", "left_anti")
    assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect()))


def test_report_stream_restart_with_more_files(spark, folder):
    root = scratch_path(spark, "t-stream")
    raw = tb.load_raw_catalog(spark, folder)
    first, second = _land_in_two_parts(spark, raw, "ingest_seq", f"{root}/staging")
    source = f"{root}/landing"
    _move_files(spark, first, source)
    start_report_stream(spark, source, f"{root}/out", f"{root}/ckpt").awaitTermination()
    _move_files(spark, second, source)
    start_report_stream(spark, source, f"{root}/out", f"{root}/ckpt").awaitTermination()
    got = current_report(spark, f"{root}/out").collect()
    assert got == rep.language_distribution(raw).collect()
