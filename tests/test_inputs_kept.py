"""Inputs that are easy to lose or misread. All files and texts are made up for these tests."""

import shutil

import pytest
from pyspark.sql import functions as F

from reelbase.functions.durations import iso_seconds
from reelbase.functions.lists import list_literal, parse_list_text
from reelbase.functions.timestamps import utc_text
from reelbase.operators.responses import is_valid_json
from reelbase.plans import views
from reelbase.sources.csv_catalog import import_catalog_csv, scan_catalog_tolerant
from reelbase.sources.tables import load_seed_lines
from reelbase.streaming import ingest_stream, report_stream
from tests.conftest import data_dir


def values(spark, rows, expression, kind="string"):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], f"i int, x {kind}")
    return [r[0] for r in df.orderBy("i").select(expression(F.col("x"))).collect()]


def test_files_with_blanks_and_percent_signs(spark, tmp_path):
    for name in ("a b.csv", "pct%20.csv", "plain.csv"):
        (tmp_path / name).write_text(f"Video ID,Title,Audio Language\n{name},one,en\n{name}2,two,en\n")
    rows = import_catalog_csv(spark, str(tmp_path)).orderBy("ingest_seq").collect()
    assert [r.video_id for r in rows] == [
        "a b.csv", "a b.csv2", "pct%20.csv", "pct%20.csv2", "plain.csv", "plain.csv2"]
    (tmp_path / "my seeds.txt").write_text("one\ntwo\n")
    assert [r.url for r in load_seed_lines(spark, str(tmp_path)).orderBy("seed_seq").collect()] == ["one", "two"]


def test_a_quote_inside_a_title_is_no_broken_file(spark, tmp_path):
    (tmp_path / "inch.csv").write_text('Video ID,Title\nv1,12" vinyl\n')
    (tmp_path / "open.csv").write_text('Video ID,Title\nv2,"never closed\n')
    assert [r.video_id for r in scan_catalog_tolerant(spark, str(tmp_path)).collect()] == ["v1"]


def test_streams_read_tables_kept_as_folders(spark, tmp_path):
    source = data_dir("sf0.001")
    for name in ("video_responses", "video_catalog"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(
            str(tmp_path / f"{name}.parquet"))
    assert report_stream.catalog_report_stream(spark, str(tmp_path)).count() == \
        views.language_distribution(spark, source).count()
    assert ingest_stream.ingest_videos_stream(spark, str(tmp_path)).count() == \
        ingest_stream.ingest_videos_stream(spark, source).count() > 0


def test_only_one_whole_json_value_is_valid(spark):
    texts = ['{"a": [1]}', "[]", "3", "{}] junk", '{"a":1}],[1', "{'a':1}", '{"a":', "", None]
    assert values(spark, texts, is_valid_json) == [True] * 3 + [False] * 6


def test_durations_end_where_the_text_ends(spark):
    texts = ["PT5S", "PT5S\n", "PT99999999999999999999S", "P1DT2H", None]
    assert values(spark, texts, iso_seconds) == [5, 0, 0, 93600, 0]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_utc_text_in_any_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        texts = ["2024-03-10T02:30:00Z", "2024-03-10T10:30:00.25Z", "1969-12-31T23:59:59Z", None]
        assert values(spark, texts, lambda x: utc_text(x.cast("timestamp"))) == texts
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_lists_with_apostrophes_come_back(spark):
    lists = [["rock'n'roll", "plain"], [], ["a, b"]]
    assert values(spark, lists, lambda x: parse_list_text(list_literal(x)), "array<string>") == lists
