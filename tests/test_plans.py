"""Physical plans of every job: no Python evaluation of rows, no cartesian
products or nested-loop joins, and scans that read only needed columns."""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import DataFrameWriter

from vidpulse import jobs
from vidpulse.schemas import SEED_CSV

JOB_NAMES = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                   if f.__module__ == jobs.__name__ and not n.startswith("_")
                   and n != "forecast_view_curve")
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOB_NAMES)
def test_plan_has_no_slow_operators(spark, sf0001, name, monkeypatch, tmp_path):
    """The plan of what a job returns, and of every table it writes on the way."""
    plans, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *args, **kw: (plans.append(_plan(self._df)), write(self, *args, **kw))[1])
    more = {}
    if name == "rotate_from_csv":
        more["files"] = str(tmp_path / "seeds.csv")
        (tmp_path / "seeds.csv").write_text(",".join(SEED_CSV.names) + "\nUC1,One,,1,2,UU1\n")
    plans.append(_plan(getattr(jobs, name)(spark, sf0001, **more)))
    for plan in plans:
        for op in FORBIDDEN:
            assert op not in plan, (name, op, plan)


def test_projection_reaches_the_scan(spark, sf001):
    plan = _plan(jobs.daily_view_gains(spark, sf001))
    assert "like_count" not in plan and "comment_count" not in plan
    plan = _plan(jobs.trending_videos(spark, sf001))
    assert "PushedFilters: [IsNotNull(scraped_at), LessThanOrEqual(scraped_at" in plan


def test_snapshot_picks_combine_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.top_videos_by_views(spark, sf001))
    # A partial aggregate sits below the exchange, so a hot video is reduced
    # to one row per task before it is shuffled.
    assert "partial_max_by" in plan or "SortAggregate(key=[video_id" in plan


def test_leaderboards_use_a_per_task_top_k(spark, sf001):
    for name in ("top_by_views", "top_by_subscribers", "top_videos_by_views", "trending_videos"):
        assert "TakeOrderedAndProject" in _plan(getattr(jobs, name)(spark, sf001)), name


def test_due_list_filters_reach_the_scan(spark, sf001):
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = _plan(jobs.due_videos(spark, sf001))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    pushed = plan[plan.index("PushedFilters: ["):]
    pushed = pushed[:pushed.index("]")]
    assert "EqualTo(status,active)" in pushed and "LessThanOrEqual(next_poll_at" in pushed


@pytest.mark.parametrize("name", ["daily_view_gains", "top_videos_by_views", "counter_regressions", "trending_videos",
                                  "channel_activity_summary", "baseline_view_curve"])
def test_history_reports_hash_their_groups(spark, sf001, name):
    assert "SortAggregate" not in _plan(getattr(jobs, name)(spark, sf001))
