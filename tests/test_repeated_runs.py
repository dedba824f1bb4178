"""Jobs that append: different runs add up, a repeated run changes nothing."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import functions as F

from tests.helpers import AS_OF
from vidpulse import jobs, schemas
from vidpulse.functions import parse_iso_ts
from vidpulse.plans.trends import trend_category_report
from vidpulse.sources.tables import table_path


def _copy(spark, root, to, **changed):
    for name in ("videos", "video_responses", "view_timeseries"):
        df = spark.read.parquet(table_path(root, name))
        changed.get(name, lambda x: x)(df).write.parquet(table_path(str(to), name))
    return str(to)


def test_two_polls_of_one_day_keep_every_snapshot(spark, sf0001, tmp_path):
    first = _copy(spark, sf0001, tmp_path / "a", video_responses=lambda r: r.filter("batch_id % 2 = 0"))
    second = _copy(spark, sf0001, tmp_path / "b", video_responses=lambda r: r.filter("batch_id % 2 = 1"))
    out = str(tmp_path / "out")
    rows = [jobs.poll_snapshots(spark, root, out=out).count() for root in (first, second, second)]
    stored = spark.read.schema(schemas.VIEW_TIMESERIES).parquet(table_path(out, "view_timeseries"))
    assert stored.count() == rows[0] + rows[1] and rows[1] == rows[2] > 0
    assert stored.select("id").distinct().count() == stored.count()


def test_trends_keep_unique_ids_and_one_copy_of_a_run(spark, sf001, tmp_path):
    out = str(tmp_path)
    rows = [jobs.capture_trends(spark, sf001, out=out).count() for _ in range(2)]
    stored = spark.read.schema(schemas.VIDEO_TRENDS).parquet(table_path(out, "video_trends"))
    assert stored.count() == rows[0] == rows[1] > 0
    assert stored.select("id").distinct().count() == stored.count()
    assert stored.filter("youtube_category_id IS NOT NULL").count() > 0
    written = spark.read.parquet(table_path(out, "video_trends"))
    assert written.columns == schemas.VIDEO_TRENDS.names


def test_trend_report_counts_each_video_once(spark):
    """Made-up captures: two of one video, one without a category."""
    rows = [(1, "v1", "music", "10", 5, AS_OF - timedelta(days=1)), (2, "v1", "music", "10", 9, AS_OF), (3, "v1", "music", "10", 9, AS_OF),
            (4, "v2", "music", "10", 1, AS_OF - timedelta(days=3)), (5, "v1", "music", None, 2, AS_OF), (6, "v1", "Music", "10", 4, AS_OF)]
    trends = spark.createDataFrame([(i, v, p, c, n, 2 * n, 0, at) for i, v, p, c, n, at in rows],
                                   "id long, video_id string, project_category string, youtube_category_id string, view_count long, like_count long, comment_count long, captured_at timestamp")
    got = {tuple(r[:2]): tuple(r[2:7]) for r in trend_category_report(trends).collect()}
    assert got == {("music", "10"): (4, 2, 10, 20, 0), ("music", None): (1, 1, 2, 4, 0), ("Music", "10"): (1, 1, 4, 8, 0)}


def test_an_empty_history_is_compacted(spark, tmp_path):
    spark.createDataFrame([], schemas.VIEW_TIMESERIES).write.parquet(table_path(str(tmp_path), "view_timeseries"))
    assert jobs.downsample_snapshots_daily(spark, str(tmp_path)).isEmpty()


def test_rotations_continue_archive_ids(spark, sf0001, tmp_path):
    out = str(tmp_path)
    times = [AS_OF, AS_OF + timedelta(days=28), AS_OF]
    rows = [jobs.archive_snapshot(spark, sf0001, as_of=t, out=out).count() for t in times]
    stored = spark.read.parquet(table_path(out, "view_timeseries_archive"))
    assert stored.count() == rows[0] + rows[1] and rows[0] == rows[2]
    assert stored.select("archive_id").distinct().count() == stored.count()


def test_only_iso_times_with_an_offset_are_read(spark):
    texts = ["2025-12-01T00:00:00Z", "2025-12-01T01:00:00+01:00", "2025", "2025-12-01", "2025-12-01T00:00:00", "T12:30", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_iso_ts(F.col("t")).alias("t"))
    assert [r["t"] is not None for r in df.collect()] == [True, True] + [False] * 5
