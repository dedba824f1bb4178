"""First-day comparisons, forecasts and the polling plan on hand-made rows."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.helpers import AS_OF, ago, frame, video
from vidpulse.operators.growth import forecast_from_first_day
from vidpulse.operators.performance import upload_performance
from vidpulse.operators.quota import polling_quota_plan
from vidpulse.schemas import VIDEOS, VIEW_TIMESERIES
from vidpulse.sources.tables import read_table


def snapshots(spark, counts):
    return spark.createDataFrame([(i, v, at, n, 0, 0) for i, (v, at, n) in enumerate(counts)], VIEW_TIMESERIES)


def test_uploads_are_compared_with_those_before_them(spark):
    views = [5, 7, 7, 0, 9, 1]
    videos = [video(f"v{i}", published_at=ago(days=30 - i)) for i in range(6)] + [video("other", "UC2"), video("unseen")]
    counts = [(f"v{i}", ago(days=30 - i, hours=-3), n) for i, n in enumerate(views)] + [("other", ago(days=3, hours=-1), 4)]
    counts += [("v0", ago(days=30, hours=-24), 1000), ("v1", ago(days=29, hours=1), 1000)]  # a day later, and before the upload
    got = upload_performance(frame(spark, videos, VIDEOS), snapshots(spark, counts), compared=3).orderBy("video_id").collect()
    assert [(r["video_id"], r["compared"], r["usual_views"], r["rank"], r["performance"]) for r in got] == [
        ("other", 0, None, None, None), ("v0", 0, None, None, None), ("v1", 1, 5, 1, 1.4), ("v2", 2, 5, 1, 1.4),
        ("v3", 3, 7, 4, 0.0), ("v4", 3, 7, 1, 9 / 7), ("v5", 3, 7, 3, 1 / 7)]


def test_stretches_do_not_change_the_comparison(spark, sf0001):
    videos, history = (read_table(spark, sf0001, name) for name in ("videos", "view_timeseries"))
    whole, cut = (sorted(map(str, upload_performance(videos, history, stretch=n).collect())) for n in (10_000, 11))
    assert whole == cut and len(whole) > 20


def test_a_day_of_polls(spark):
    young = dict(published_at=AS_OF - timedelta(minutes=50), next_poll_at=AS_OF)
    videos = [video("a", **young), video("hourly", next_poll_at=AS_OF + timedelta(seconds=1)), video("gone", status="deleted", next_poll_at=AS_OF),
              video("never"), video("tomorrow", next_poll_at=AS_OF + timedelta(days=1)), *[video(f"x{i}", next_poll_at=ago(days=1)) for i in range(60)]]
    plan = polling_quota_plan(frame(spark, videos, VIDEOS), AS_OF).orderBy("run_at").collect()
    assert len(plan) == 288
    due = [r["due_videos"] for r in plan]
    assert due[:2] == [61, 2] and due[12] == 61
    # Every run up to an hour of age, every third up to two hours, then every twelfth.
    runs = [0, 1, 2, 3, 6, 9, 12, 15, *range(27, 288, 12)]
    assert sum(due) == len(runs) + 24 + 60 * 24
    assert [r["requests"] for r in plan[:2]] == [2, 1] and plan[-1]["keys_needed"] == 1
    assert plan[-1]["requests_so_far"] == sum(r["requests"] for r in plan)
    none = polling_quota_plan(frame(spark, [], VIDEOS), AS_OF).agg(F.count("*"), F.sum("due_videos"), F.max("keys_needed")).first()
    assert tuple(none) == (288, 0, 0)


@pytest.fixture(scope="module")
def forecast(spark, sf001):
    videos, history = (read_table(spark, sf001, name) for name in ("videos", "view_timeseries"))
    return videos, history, forecast_from_first_day(videos, history, lambda df, name: df.cache())


def test_the_forecast_beats_carrying_views_forward(forecast):
    report = forecast[2].report.first()
    assert report["model_error"] <= report["carried_forward_error"] / 2
    rows = forecast[2].predictions.orderBy("video_id", "day").collect()
    assert {r["day"] for r in rows} == set(range(2, 31)) and all(r["video_id"][-1] in "ABCDEFGH" for r in rows)
    assert all(r["views"] >= r["observed_views"] for r in rows)
    assert all(a["views"] <= b["views"] for a, b in zip(rows, rows[1:]) if a["video_id"] == b["video_id"])


def test_later_views_of_held_out_videos_play_no_part(spark, forecast):
    videos, history, known = forecast
    held = F.col("video_id").rlike("[A-H]$")
    later = F.unix_micros("scraped_at") - F.unix_micros("published_at") >= 86_400_000_000
    born = videos.select("video_id", "published_at")
    blind = history.join(born, "video_id").filter(~(held & later)).select(*history.columns)
    again = forecast_from_first_day(videos, blind, lambda df, name: df)
    assert sorted(map(str, again.predictions.collect())) == sorted(map(str, known.predictions.collect()))
