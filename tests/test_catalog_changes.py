"""Appends, streams and new reports on small tables. All rows are made up for the tests."""

import datetime
import json
import os

import pytest

from reelbase.__main__ import main
from reelbase.operators import channels as ch
from reelbase.operators import responses as resp
from reelbase.plans import views
from reelbase.schemas import TABLE_SCHEMAS
from reelbase.session import scratch_path
from reelbase.sources import tables as tb
from reelbase.sources.csv_catalog import export_catalog_csv
from reelbase.sources.storage import VersionedTable
from tests.conftest import data_dir


def at(day, hour=0):
    return datetime.datetime(2024, 1, day, hour)


def answers(spark, rows):
    """(request_id, fetched_at, requested_ids, status, items or raw text) as landed responses."""
    return spark.createDataFrame(
        [(r, t, ids, status, b if isinstance(b, str) else json.dumps({"items": b}))
         for r, t, ids, status, b in rows], TABLE_SCHEMAS["video_responses"])


def item(video_id, views):
    return {"id": video_id, "statistics": {"viewCount": str(views)}}


def values(df):
    return sorted(r[0] for r in df.collect())


def test_versions(spark):
    numbers = lambda *n: spark.createDataFrame([(i,) for i in n], "n long")
    root = scratch_path(spark, "t-versions")
    table = VersionedTable(spark, root, numbers(1).schema, numbers(1, 2))
    assert table.versions() == [0] and values(table.read()) == [1, 2]
    assert table.append(numbers(3)) == 1
    # An append that never committed: readers see the table before it.
    numbers(99).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{root}/v=00000002-added")
    assert values(table.read()) == [1, 2, 3] and table.versions() == [0, 1]
    assert table.append(numbers(4)) == 3
    assert values(table.read()) == [1, 2, 3, 4] and values(table.read(1)) == [1, 2, 3]
    assert table.write_version(numbers(7)) == 4 and table.append(numbers(8)) == 5
    assert values(table.read()) == [7, 8] and values(table.read(3)) == [1, 2, 3, 4]
    assert values(table.read_since(4)) == [8] and values(table.read_since(3)) == [7, 8]
    assert values(table.read(0)) == [1, 2]


def test_view_growth(spark):
    rows = answers(spark, [
        (1, at(1), "a,b", 200, [item("a", 100), item("b", 5)]),
        (2, at(1), "a", 200, [item("a", 110)]),  # same time, larger request id
        (3, at(2, 12), "a", 200, [item("a", 50)]),
        (3, at(2, 12), "a", 200, [item("a", 50)]),
        (4, at(3), "a", 403, [item("a", 999)]),
        (5, at(4), "b", 200, [{"id": "b"}]),
    ])
    assert [tuple(r) for r in resp.video_view_growth(rows).collect()] == [
        ("a", at(1), at(2, 12), 110, 50, -40.0)]


def test_lookups_to_retry(spark):
    videos = answers(spark, [
        (1, at(1), "a,b,,c", 403, "{}"), (1, at(1), "a,b,,c", 403, "{}"),
        (2, at(2), "a", 200, '{"items": ['), (3, at(1), "b", 200, []), (4, at(2), "b", 403, "{}"),
    ])
    channels = spark.createDataFrame(
        [(9, "a", at(5), 200, "{}"), (8, "x", at(5), 500, "")], TABLE_SCHEMAS["channel_responses"])
    assert sorted(tuple(r) for r in resp.lookups_to_retry(videos, channels).collect()) == [
        ("channel", "x", 1, at(5), "http_error"), ("video", "a", 2, at(2), "unparsable"),
        ("video", "c", 1, at(1), "http_error")]


def test_upload_gaps(spark):
    uploads = spark.createDataFrame(
        [("x", 0, "a"), ("x", 1, "a"), ("x", 2, "b"), ("y", 0, "a"), ("y", 1, None)],
        "channel_id string, position long, video_id string")
    known = spark.createDataFrame([("b",), ("A",)], "video_id string")
    assert sorted(tuple(r) for r in ch.upload_gaps(uploads, known).collect()) == [("x", "a"), ("y", "a")]


def test_upsert_replaces_whole_rows(spark):
    row = "channel_id string, channel_name string, subscribers long, total_hours double, " \
          "total_videos long, total_views long, tags array<string>, topics array<string>, created_date date"
    stored = spark.createDataFrame([("x", "old", 1, 1.0, 1, 1, ["t"], [], None),
                                    ("y", "kept", 2, 2.0, 2, 2, [], [], None)], row)
    incoming = spark.createDataFrame([("x", None, 9, 9.0, 9, 9, [], ["n"], None)], row)
    assert sorted(map(tuple, ch.upsert_channels(stored, incoming).collect())) == [
        ("x", None, 9, 9.0, 9, 9, [], ["n"], None), ("y", "kept", 2, 2.0, 2, 2, [], [], None)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_new_channels_drop_stored_rows_first(spark, scale):
    raw = tb.load_raw_catalog(spark, data_dir(scale))
    stored = tb.load_stored_channels(spark, data_dir(scale))
    every = ch.channel_profiles(raw).join(stored.select("channel_id"), "channel_id", "left_anti")
    got = ch.new_channels(raw, stored)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, every.collect()))
