"""Column expressions against hand-written examples, odd inputs included."""

import pytest
from pyspark.sql import functions as F

from reelbase.functions.categories import category_label
from reelbase.functions.durations import extractor_seconds, humanize, iso_seconds
from reelbase.functions.lists import parse_list_text
from reelbase.functions.urls import classify

HOST = "https://www.tubeplex.example"

URL_CASES = [
    # (url, current, legacy, extractor)
    (f"{HOST}/watch?v=A1&list=PL1", ("video", "A1"), ("video", "A1"), ("video", "A1")),
    (f"{HOST}/watch?feature=x&v=A1", (None, None), (None, None), ("video", "A1")),
    ("https://tpx.example/A1?t=5", (None, None), ("video", "A1"), ("video", "A1?t=5")),
    (f"{HOST}/shorts/A1?x=1", (None, None), ("video", "A1"), (None, None)),
    (f"{HOST}/v/A1", ("video", "A1"), (None, None), (None, None)),
    (f"{HOST}/playlist?list=PL1&si=x", ("playlist", "PL1"), ("playlist", "PL1&si=x"),
     ("playlist", "PL1")),
    (f"{HOST}/channel/UC1/videos", ("channel_id", "UC1"), ("channel_id", "UC1/videos"),
     ("channel", "UC1/videos")),
    (f"{HOST}/channel/a b", ("channel_id", "a b"), ("channel_id", "a b"), ("channel", "a b")),
    (f"{HOST}/@name/videos", ("handle", "name"), ("handle", "name/videos"),
     ("channel", "name/videos")),
    (f"{HOST}/c/name", (None, None), (None, None), (None, None)),
    (f"\t {HOST}/@name\n", ("handle", "name"), ("handle", "name"), ("channel", "name")),
    ("", (None, None), (None, None), (None, None)),
    ("not a link", (None, None), (None, None), (None, None)),
]


@pytest.mark.parametrize("dialect,index", [("current", 1), ("legacy", 2), ("extractor", 3)])
def test_url_rules(spark, dialect, index):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(URL_CASES)], "i int, url string")
    url_type, identifier = classify(F.col("url"), dialect)
    got = {r.i: (r.t, r.d) for r in df.select("i", url_type.alias("t"), identifier.alias("d")).collect()}
    for i, case in enumerate(URL_CASES):
        assert got[i] == case[index], (dialect, case[0])


DURATIONS = [
    # (text, iso seconds, extractor seconds)
    ("PT1H2M3S", 3723, 3723), ("PT45M", 2700, 2700), ("P1DT2H48M27S", 96507, 0),
    ("P1W", 604800, 0), ("PT1M1.9S", 61, 60), ("PT5Sx", 0, 5), ("P0D", 0, 0),
    ("PT0S", 0, 0), ("", 0, 0), (None, 0, 0), ("junk", 0, 0), ("P", 0, 0), ("PT", 0, 0),
    ("P1Y", 0, 0), ("pt5s", 0, 0), ("P2DT", 0, 0),
]


def test_durations(spark):
    df = spark.createDataFrame([(d[0],) for d in DURATIONS], "d string")
    rows = df.select("d", iso_seconds(F.col("d")).alias("a"), extractor_seconds(F.col("d")).alias("b"))
    got = {r.d: (r.a, r.b) for r in rows.collect()}
    for text, iso, ext in DURATIONS:
        assert got[text] == (iso, ext), text


def test_humanize(spark):
    cases = [(0.0, "0.00 milliseconds"), (55.0, "55.00 seconds"), (110.0, "1.83 minutes"),
             (60.0, "1.00 minutes"), (3618.0, "1.00 hours"), (4050.0, "1.12 hours"),
             (59.999, "60.00 seconds"), (5399991.0, "1500.00 hours"), (0.5, "500.00 milliseconds"),
             (None, None)]
    df = spark.createDataFrame([(c[0],) for c in cases], "x double")
    got = [r.h for r in df.select(humanize(F.col("x")).alias("h")).collect()]
    assert got == [c[1] for c in cases]


def test_category_labels(spark):
    cases = [("1", "Film & Animation"), ("10", "Music"), ("29", "Nonprofits & Activism"),
             ("01", "Unknown"), (" 10", "Unknown"), ("3", "Unknown"), (None, "Unknown")]
    df = spark.createDataFrame([(c[0],) for c in cases], "c string")
    got = [r.l for r in df.select(category_label(F.col("c")).alias("l")).collect()]
    assert got == [c[1] for c in cases]


def test_list_text(spark):
    cases = [(None, []), ("", []), ("a, b", ["a", "b"]), ("a, , b", ["a", "", "b"]),
             ("['a', 'b']", ["a", "b"]), ("[]", []), ("a,b", ["a,b"]), (", ", ["", ""])]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    got = [r.l for r in df.select(parse_list_text(F.col("t")).alias("l")).collect()]
    assert got == [c[1] for c in cases]


def test_utc_text_in_any_session_zone(spark):
    from reelbase.functions.timestamps import utc_text, utc_timestamp

    df = spark.createDataFrame([("2024-01-01T00:30:00Z",), ("2024-01-01T00:30:00",), (None,)], "t string")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        rows = df.select(utc_text(utc_timestamp(F.col("t"))).alias("iso"),
                         F.substring(utc_text(utc_timestamp(F.col("t"))), 1, 7).alias("month")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [tuple(r) for r in rows] == [("2024-01-01T00:30:00Z", "2024-01"), (None, None), (None, None)]
