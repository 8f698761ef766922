"""Queries without expected-result SQL against plain-Python versions of their rules."""

import datetime as dt
import json
import re

import duckdb
import pytest

from reelbase.functions.categories import CATEGORY_LABELS
from reelbase.plans import channel_refresh, views
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def table(folder, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cur = con.execute(f"SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def naive(ts):
    return None if ts is None else ts.replace(tzinfo=None) if ts.tzinfo is None else \
        ts.astimezone(dt.timezone.utc).replace(tzinfo=None)


def valid_json(body):
    try:
        json.loads(body)
        return True
    except (ValueError, TypeError):
        return False


def usable(rows):
    seen = {}
    for r in rows:
        if r["http_status"] == 200 and valid_json(r["body"]):
            seen[r["request_id"]] = r
    return list(seen.values())


ISO = re.compile(r"P(?!$)(?:(\d+)W)?(?:(\d+)D)?(?:T(?=\d)(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:\.\d+)?S)?)?")


def iso_seconds(text):
    m = ISO.fullmatch(text) if text is not None else None
    if not m:
        return 0
    w, d, h, mi, s = (int(g) if g else 0 for g in m.groups())
    return w * 604800 + d * 86400 + h * 3600 + mi * 60 + s


def parse_ts(text):
    if text is None:
        return None
    try:
        return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(
            dt.timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def flatten(item, dialect="current", seconds=None):
    sn = item.get("snippet") or {}
    views_text = (item.get("statistics") or {}).get("viewCount")
    duration = (item.get("contentDetails") or {}).get("duration")
    topics = (item.get("topicDetails") or {}).get("topicCategories") or []
    tags = sn.get("tags") or []
    views_ = int(views_text) if views_text is not None and str(views_text).lstrip("-").isdigit() else 0
    if dialect == "current":
        return (item["id"], sn.get("title"), sn.get("channelId"), sn.get("channelTitle"),
                sn.get("description"), CATEGORY_LABELS.get(sn.get("categoryId"), "Unknown"),
                tuple(topics), iso_seconds(duration), parse_ts(sn.get("publishedAt")),
                sn.get("defaultAudioLanguage") if sn.get("defaultAudioLanguage") is not None
                else "Unknown", views_, tuple(tags))
    return (item["id"], sn.get("title"), sn.get("channelId"), sn.get("channelTitle"),
            sn.get("description") if sn.get("description") is not None else "",
            sn.get("categoryId") if sn.get("categoryId") is not None else "",
            tuple(topics), seconds.get(duration, 0), parse_ts(sn.get("publishedAt")),
            sn.get("defaultAudioLanguage") if sn.get("defaultAudioLanguage") is not None else "",
            views_, tuple(tags))


def as_tuple(row):
    return tuple(tuple(v) if isinstance(v, list) else v for v in row)


@pytest.mark.parametrize("dialect", ["current", "extractor"])
def test_flatten_videos(spark, folder, dialect):
    # The extractor's reading of durations has tests of its own.
    seconds = {r[0]: r[1] for r in views.normalize_durations_extractor(spark, folder).collect()}
    expected = set()
    for r in usable(table(folder, "video_responses")):
        for item in json.loads(r["body"]).get("items") or []:
            expected.add((r["request_id"],) + flatten(item, dialect, seconds))
    query = views.flatten_videos if dialect == "current" else views.flatten_videos_extractor
    got = {as_tuple(r) for r in query(spark, folder).collect()}
    assert got == expected


def test_flatten_channels(spark, folder):
    best = {}
    for r in usable(table(folder, "channel_responses")):
        items = json.loads(r["body"]).get("items") or []
        if not items:
            continue
        key = (naive(r["fetched_at"]), r["request_id"])
        if r["channel_id"] not in best or key > best[r["channel_id"]][0]:
            best[r["channel_id"]] = (key, items[0])
    expected = set()
    for cid, (_, it) in best.items():
        sn, st = it.get("snippet") or {}, it.get("statistics") or {}
        pub = sn.get("publishedAt")
        created = dt.date.fromisoformat(pub.split("T")[0]) if pub else None
        uploads = ((it.get("contentDetails") or {}).get("relatedPlaylists") or {}).get("uploads")
        expected.add((cid, sn.get("title"), int(st.get("subscriberCount") or 0),
                      int(st.get("videoCount") or 0), created, uploads))
    got = {tuple(r) for r in views.flatten_channels(spark, folder).collect()}
    assert got == expected


def latest_items(folder):
    best = {}
    for r in usable(table(folder, "video_responses")):
        for item in json.loads(r["body"]).get("items") or []:
            key = (naive(r["fetched_at"]), r["request_id"])
            if item["id"] not in best or key > best[item["id"]][0]:
                best[item["id"]] = (key, item)
    return {vid: it for vid, (_, it) in best.items()}


def test_lookup_videos(spark, folder):
    wanted = {r.video_id for r in views.distinct_new_video_ids(spark, folder).collect()}
    items = latest_items(folder)
    expected = {flatten(items[v]) for v in wanted if v in items}
    got = {as_tuple(r) for r in views.lookup_videos(spark, folder).collect()}
    assert got == expected


def test_resolve_handles(spark, folder):
    handles = {r.identifier for r in views.classify_urls(spark, folder).collect()
               if r.url_type == "handle"}
    hits = table(folder, "handle_search")
    expected = set()
    for h in handles:
        rows = [r for r in hits if r["handle"] == h]
        if not rows:
            expected.add((h, None))
            continue
        latest = max(naive(r["fetched_at"]) for r in rows)
        top = min((r["hit_rank"], r["channel_id"]) for r in rows if naive(r["fetched_at"]) == latest)
        expected.add((h, top[1]))
    got = {tuple(r) for r in views.resolve_handles(spark, folder).collect()}
    assert got == expected


def test_channel_vocabulary(spark, folder):
    sets = {}
    for r in table(folder, "video_catalog"):
        if r["channel_id"] is None:
            continue
        tags, topics = sets.setdefault(r["channel_id"], (set(), set()))
        if r["tags"] is not None:
            tags.update(r["tags"].split(","))
        if r["topics"] is not None:
            topics.update(r["topics"].split(","))
    def code_points(values):
        return tuple(sorted(values, key=lambda s: s.encode("utf-8")))

    expected = {(c, code_points(t), code_points(p)) for c, (t, p) in sets.items()}
    got = {as_tuple(r) for r in views.channel_vocabulary(spark, folder).collect()}
    assert got == expected


def test_durations_and_labels(spark, folder):
    texts, cats = set(), set()
    for r in usable(table(folder, "video_responses")):
        for item in json.loads(r["body"]).get("items") or []:
            d = (item.get("contentDetails") or {}).get("duration")
            c = (item.get("snippet") or {}).get("categoryId")
            if d is not None:
                texts.add(d)
            if c is not None:
                cats.add(c)
    got = {tuple(r) for r in views.normalize_durations(spark, folder).collect()}
    assert got == {(t, iso_seconds(t)) for t in texts}
    got = {tuple(r) for r in views.label_categories(spark, folder).collect()}
    assert got == {(c, CATEGORY_LABELS.get(c, "Unknown")) for c in cats}


def test_funnel(spark, folder):
    candidates = [tuple(r) for r in views.candidate_video_ids(spark, folder).collect()]
    known = {r["video_id"] for r in table(folder, "video_catalog")}
    returned = set(latest_items(folder))
    requested = {i for r in usable(table(folder, "video_responses")) for i in r["requested_ids"].split(",")}
    classified = {r.seed_seq: r.url_type for r in views.classify_urls(spark, folder).collect()}
    expected = set()
    for seq, url_type in classified.items():
        mine = [v for s, v in candidates if s == seq]
        new = {v for v in mine if v not in known}
        expected.add((seq, url_type, len(mine), len(new), len(new & returned)))
    assert {tuple(r) for r in views.seed_yield(spark, folder).collect()} == expected
    wanted = {v for _, v in candidates if v not in known}
    missing = {(v, "not_returned" if v in requested else "never_requested")
               for v in wanted - returned}
    assert {tuple(r) for r in views.missing_videos(spark, folder).collect()} == missing


def test_channel_tables(spark, folder):
    stored = {r["channel_id"]: r for r in table(folder, "channel_catalog")}
    rollup = {r.channel_id: r for r in views.channel_rollup(spark, folder).collect()}
    new = {r.channel_id for r in views.new_channels(spark, folder).collect()}
    assert new == set(rollup) - set(stored)
    lookups = {r.channel_id: r for r in views.flatten_channels(spark, folder).collect()}
    enriched = {r.channel_id: r for r in views.enrich_channels(spark, folder).collect()}
    assert set(enriched) == new
    for cid, r in enriched.items():
        assert r.total_views == rollup[cid].total_views
        lk = lookups.get(cid)
        assert r.channel_name == (lk.channel_name if lk else None)
        assert r.total_videos == (lk.total_videos if lk else None)
    merged = {r.channel_id: r for r in channel_refresh.upsert_channels(spark, folder).collect()}
    assert set(merged) == set(stored) | new
    for cid in stored:
        if cid not in new:
            assert merged[cid].total_views == stored[cid]["total_views"]


def _walked(spark, folder):
    """Playlist rows as the page walk yields them (checked on its own elsewhere)."""
    out = {}
    for r in views.expand_playlists(spark, folder).collect():
        out.setdefault(r.playlist_id, []).append(r.video_id)
    return out


def test_legacy_candidates(spark, folder):
    from reelbase.operators import candidates as cand
    from reelbase.sources import tables as tb

    playlists = _walked(spark, folder)
    search = {}
    for r in table(folder, "channel_search"):
        if r["video_id"] is not None:
            search.setdefault(r["channel_id"], set()).add(r["video_id"])
    hits = table(folder, "handle_search")

    def resolve(handle):
        rows = [r for r in hits if r["handle"] == handle]
        if not rows:
            return None
        latest = max(naive(r["fetched_at"]) for r in rows)
        return min((r["hit_rank"], r["channel_id"]) for r in rows
                   if naive(r["fetched_at"]) == latest)[1]

    expected = []
    for r in views.classify_urls_legacy(spark, folder).collect():
        kind, ident = r["url_type"], r["identifier"]
        if kind == "playlist":
            expected += [(r["seed_seq"], v) for v in playlists.get(ident, [])]
        elif kind == "video":
            expected.append((r["seed_seq"], ident))
        elif kind in ("channel_id", "handle"):
            channel = ident if kind == "channel_id" else resolve(ident)
            expected += [(r["seed_seq"], v) for v in search.get(channel, set())]
    seeds = tb.load_seed_urls(spark, folder)
    got = cand.candidate_video_ids(
        cand.classify_urls(seeds, "legacy"), tb.read_table(spark, folder, "playlist_items"),
        tb.read_table(spark, folder, "channel_search"), tb.read_table(spark, folder, "handle_search"),
        "legacy",
    )
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)


def test_extractor_candidates(spark, folder):
    from reelbase.operators import candidates as cand
    from reelbase.sources import tables as tb

    playlists = _walked(spark, folder)
    uploads = {r.channel_id: r.uploads_playlist for r in views.flatten_channels(spark, folder).collect()}
    expected = []
    for r in views.classify_urls_extractor(spark, folder).collect():
        kind, ident = r["url_type"], r["identifier"]
        if kind == "video":
            expected.append((r["seed_seq"], ident))
        elif kind == "playlist":
            expected += [(r["seed_seq"], v) for v in playlists.get(ident, [])]
        elif kind == "channel" and uploads.get(ident):
            expected += [(r["seed_seq"], v) for v in playlists.get(uploads[ident], [])]
    lookups = views.flatten_channels(spark, folder)
    got = cand.extractor_candidates(
        cand.classify_urls(tb.load_seed_urls(spark, folder), "extractor"),
        tb.read_table(spark, folder, "playlist_items"), lookups,
    )
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)
