"""Catalog upkeep against plain Python over the landed tables."""

import ast
import datetime as dt
import json

import pytest

from reelbase.functions.categories import CATEGORY_LABELS
from reelbase.operators import requests
from reelbase.plans import views
from reelbase.sources import tables as tb
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def usable(spark, folder, name="video_responses"):
    """(response, items) of the responses that can be used, in order of time."""
    out = []
    for r in tb.read_table(spark, folder, name).collect():
        try:
            body = json.loads(r["body"]) if r["http_status"] == 200 else None
        except ValueError:
            body = None
        if body is not None:
            out.append((r, body.get("items") or []))
    return sorted(out, key=lambda x: (x[0]["fetched_at"], x[0]["request_id"]))


def newest(rows):
    return {r["video_id"]: r for r in sorted(rows, key=lambda r: r["ingest_seq"])}


def unified(row):
    values = row.asDict()
    category = values["category"]
    if category and category.isascii() and category.isdigit():
        values["category"] = CATEGORY_LABELS.get(category, "Unknown")
    for name in ("category", "audio_language"):
        values[name] = values[name] or "Unknown"
    for name in ("topics", "tags"):
        try:
            elements = ast.literal_eval(values[name] or "")
            values[name] = ", ".join(elements) if elements else None
        except (SyntaxError, ValueError, TypeError):
            pass
    return tuple(values.values())


def test_unseeded_channels(spark, folder):
    classified = views.classify_urls(spark, folder).collect()
    named = lambda kind: {r["identifier"] for r in classified if r["url_type"] == kind}
    seeded = named("channel_id") | {r["channel_id"] for r in views.resolve_handles(spark, folder).collect()}
    seeded |= {r["channel_id"] for r in views.flatten_channels(spark, folder).collect()
               if r["uploads_playlist"] in named("playlist")}
    expected = {}
    for r in newest(tb.load_raw_catalog(spark, folder).collect()).values():
        if r["channel_id"] is not None and r["channel_id"] not in seeded:
            n, seconds, total = expected.get(r["channel_id"], (0, 0, 0))
            expected[r["channel_id"]] = (n + 1, seconds + r["length_seconds"], total + r["views"])
    got = {r[0]: tuple(r)[1:] for r in views.unseeded_channels(spark, folder).collect()}
    assert got == {c: (n, seconds / 3600, total) for c, (n, seconds, total) in expected.items()}


def test_next_requests(spark, folder):
    classified = views.classify_urls(spark, folder).collect()
    named = lambda kind: {r["identifier"] for r in classified if r["url_type"] == kind}
    read = lambda name: tb.read_table(spark, folder, name).collect()
    resolved = {r["handle"]: r["channel_id"] for r in views.resolve_handles(spark, folder).collect()}
    channels = named("channel_id") | {c for c in resolved.values() if c}
    searched = read("channel_search")
    expected = {("handle_search", h, None) for h in named("handle") - {r["handle"] for r in read("handle_search")}}
    expected |= {("channel_search", c, None) for c in channels - {r["channel_id"] for r in searched}}
    pages = {}
    for r in sorted(read("playlist_items"), key=lambda r: (r["fetched_at"], r["position"])):
        pages.setdefault(r["playlist_id"], {})[r["page_token"]] = r["next_page_token"]
    for playlist in named("playlist"):
        token, seen = None, set()
        while token in pages.get(playlist, {}) and token not in seen:
            seen.add(token)
            token = pages[playlist][token]
            if token is None:
                break
        else:
            if token not in seen:
                expected.add(("playlist_page", playlist, token))
    wanted = named("video") | {r["video_id"] for r in searched if r["channel_id"] in channels and r["video_id"]}
    wanted |= {r["video_id"] for r in views.expand_playlists(spark, folder).collect()
               if r["playlist_id"] in named("playlist")}
    asked = {i for r, _ in usable(spark, folder) for i in r["requested_ids"].split(",")}
    raw = read("video_catalog")
    expected |= {("video_lookup", v, None) for v in wanted - asked - {r["video_id"] for r in raw}}
    known = {r["channel_id"] for r, _ in usable(spark, folder, "channel_responses")}
    known |= {r["channel_id"] for r in read("channel_catalog")} | {None}
    expected |= {("channel_lookup", c, None) for c in {r["channel_id"] for r in raw} - known}
    got = list(map(tuple, views.plan_next_requests(spark, folder).collect()))
    assert len(got) == len(set(got)) and set(got) == expected
    assert got


def test_every_kind_of_open_request(spark):
    """Made-up seeds, pages and rows of which each leaves one request open."""
    table = lambda name, *rows: spark.createDataFrame(
        [tuple(dict(row).get(f.name) for f in tb.TABLE_SCHEMAS[name]) for row in rows], tb.TABLE_SCHEMAS[name])
    classified = spark.createDataFrame(
        [(1, "handle", "new"), (2, "handle", "old"), (3, "playlist", "cut"), (4, "playlist", "unseen"),
         (5, "video", "v1"), (6, "video", "v2"), (7, None, None)], "seed_seq long, url_type string, identifier string")
    now = dt.datetime(2024, 5, 1)
    got = requests.next_requests(
        classified,
        table("handle_search", dict(handle="old", hit_rank=1, channel_id="c1", fetched_at=now)),
        table("channel_search"),
        table("playlist_items", dict(playlist_id="cut", next_page_token="p2", position=0, video_id="v3", fetched_at=now)),
        table("video_responses", dict(request_id=1, fetched_at=now, requested_ids="v1,x", http_status=200, body="{}"),
              dict(request_id=2, fetched_at=now, requested_ids="v2", http_status=403, body="{}")),
        table("channel_responses"),
        table("video_catalog", dict(video_id="v4", channel_id="c2"), dict(video_id="v5", channel_id="c3")),
        table("channel_catalog", dict(channel_id="c3")))
    assert sorted(map(tuple, got.collect())) == [
        ("channel_lookup", "c2", None), ("channel_search", "c1", None), ("handle_search", "new", None),
        ("playlist_page", "cut", "p2"), ("playlist_page", "unseen", None), ("video_lookup", "v2", None),
        ("video_lookup", "v3", None)]
