"""Physical plans stay JVM-side and pair-free; results do not depend on partitioning."""

import inspect

import pytest

from reelbase.operators import catalog as cat
from reelbase.operators import channels as ch
from reelbase.operators import report as rep
from reelbase.plans import views
from reelbase.sources import tables as tb
from tests.conftest import data_dir

QUERIES = sorted(
    name for name, fn in inspect.getmembers(views, inspect.isfunction)
    if fn.__module__ == views.__name__
)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_python_or_pairs(spark, name):
    df = getattr(views, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, (name, word)


def _same(a, b):
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_results_ignore_partitioning(spark, scale):
    raw = tb.load_raw_catalog(spark, data_dir(scale))
    shuffled = raw.repartition(13)
    one = raw.coalesce(1)
    for op in (rep.sectioned_breakdowns, rep.duplicate_summary, rep.duration_summary,
               cat.dedup_keep_first, cat.dedup_audit, ch.channel_rollup, ch.channel_vocabulary):
        _same(op(shuffled), op(one))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_keep_first_limits_before_the_shuffle(spark):
    """A hot id (or a pile of exact copies) leaves each map task as a single row."""
    raw = tb.load_raw_catalog(spark, data_dir("sf0.001"))
    plan = _plan(cat.dedup_keep_first(raw))
    assert plan.count("WindowGroupLimit") >= 2
    limit_at = plan.rfind("WindowGroupLimit")
    exchange_at = plan.rfind("Exchange hashpartitioning(video_id")
    assert 0 <= exchange_at < limit_at


def test_breakdowns_aggregate_before_the_shuffle(spark):
    """A dominant language is pre-aggregated map-side: partial and final aggregates."""
    raw = tb.load_raw_catalog(spark, data_dir("sf0.001"))
    plan = _plan(rep.sectioned_breakdowns(raw))
    assert plan.count("HashAggregate") >= 2
    assert "SortAggregate" not in plan


def test_channel_distinct_counts_are_two_level(spark):
    """Distinct videos per channel shuffle on (channel, video) before the channel."""
    raw = tb.load_raw_catalog(spark, data_dir("sf0.001"))
    plan = _plan(ch.channel_rollup(raw))
    assert "hashpartitioning(channel_id#" in plan and "video_id#" in plan
    assert plan.count("HashAggregate") >= 4


def test_channel_profiles_scan_the_catalog_once(spark):
    """Sums, tags and topics of new channels come from one scan and one aggregation."""
    plan = _plan(views.enrich_channels(spark, data_dir("sf0.001")))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "video_catalog" in line]
    assert len(scans) == 1
