"""End-to-end jobs: idempotent ingest and compaction, upsert rules, batches, estimates."""

import math

import pytest
from pyspark.sql import functions as F

from reelbase.operators import candidates as cand
from reelbase.operators import report as rep
from reelbase.plans import views
from reelbase.session import scratch_path
from reelbase.sources import tables as tb
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_fetch_batches(spark, folder):
    wanted = views.distinct_new_video_ids(spark, folder)
    ids = sorted(r.video_id for r in wanted.collect())
    batches = views.plan_fetch_batches(spark, folder).collect()
    seen = []
    for b in batches:
        parts = b.ids.split(",")
        assert parts == sorted(parts) and len(parts) == b.id_count and 1 <= b.id_count <= 50
        seen += parts
    assert sorted(seen) == ids
    assert len(batches) <= math.ceil(len(ids) / 50) + 64
    assert len({b.batch_id for b in batches}) == len(batches)


def test_approx_counts(spark, folder):
    raw = tb.load_raw_catalog(spark, folder)
    est = rep.approx_catalog_counts(raw).first()
    exact = raw.agg(F.count_distinct("channel_id").alias("c"), F.count_distinct("video_id").alias("v")).first()
    assert est.total_videos == raw.count()
    assert abs(est.channels_est - exact.c) <= 0.05 * exact.c
    assert abs(est.ids_est - exact.v) <= 0.05 * exact.v


def test_approx_quantiles(spark, folder):
    raw = tb.load_raw_catalog(spark, folder)
    lengths = {}
    for r in raw.where(F.col("audio_language").isNotNull()).select("audio_language", "length_seconds").collect():
        lengths.setdefault(r.audio_language, []).append(r.length_seconds)
    for r in rep.approx_length_quantiles(raw).collect():
        values = sorted(lengths[r.audio_language])
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.p50_seconds), (0.9, r.p90_seconds)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def test_candidates_repeat_per_seed(spark, folder):
    classified = views.classify_urls(spark, folder)
    got = views.candidate_video_ids(spark, folder)
    rejected = {r.seed_seq: r.reason for r in views.rejected_inputs(spark, folder).collect()}
    yielding = {r.seed_seq for r in got.select("seed_seq").distinct().collect()}
    for r in classified.collect():
        if r.url_type is None:
            assert rejected[r.seed_seq] == "unsupported"
        elif r.url_type in ("video", "handle"):
            assert rejected[r.seed_seq] == r.url_type
        elif r.seed_seq not in yielding:
            assert rejected[r.seed_seq] == "no_videos"
        else:
            assert r.seed_seq not in rejected
    new = cand.new_video_ids(got, views.known_video_ids(spark, folder))
    assert new.count() <= got.count()


def test_report_files(spark, folder):
    from reelbase.plans.report_job import SECTION_KEYS, run_catalog_report

    out = scratch_path(spark, "t-report")
    raw = tb.load_raw_catalog(spark, folder)
    summary, sections = run_catalog_report(spark, raw, out)
    assert sections.collect() == rep.sectioned_breakdowns(raw).collect()
    metrics = [tuple(r) for r in spark.read.option("header", True).csv(f"{out}/summary").collect()]
    assert metrics == [tuple(r) for r in summary.collect()]
    assert [m for m, _ in metrics][:3] == ["Total Duration of All Videos", "Total Videos", "Unique Channels"]
    for section, header in SECTION_KEYS.items():
        files = sorted(csv_files(spark, f"{out}/{section}"))
        keys = [r[header] for f in files for r in spark.read.option("header", True).csv(f).collect()]
        expected = [r.key for r in sections.where(F.col("section") == section).collect()]
        assert keys == expected
        assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))


def csv_files(spark, path):
    from reelbase.sources.storage import list_files

    return list_files(spark, path, ".csv")
