"""Snapshot history reports on hand-made rows: ties, repeated polls, day
boundaries, videos without a match and missing values."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest

from tests.helpers import frame, video
from vidpulse import schemas
from vidpulse.operators import history as h


def at(day: int, hour: int = 0, minute: int = 0, second: int = 0) -> datetime:
    return datetime(2025, 11, day, hour, minute, second, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def snaps(spark):
    rows = [(1, "a", at(1, 23, 59, 59), 10), (2, "a", at(2), 12), (4, "a", at(2, 5), 20), (3, "a", at(2, 5), 19),
            (5, "a", at(4), 15), (6, "b", at(2), 7), (7, "b", at(2), 7), (8, "gone", at(3), 1), (9, "c", None, 4)]
    return frame(spark, [{"id": i, "video_id": v, "scraped_at": t, "view_count": n} for i, v, t, n in rows],
                 schemas.VIEW_TIMESERIES).cache()


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


def test_the_larger_id_wins_a_tied_time(snaps):
    assert rows(h.latest_snapshot(snaps), "video_id", "id") == [("a", 5), ("b", 7), ("c", 9), ("gone", 8)]
    daily = h.downsample_daily(snaps.filter("video_id = 'a'"))
    assert daily.columns == snaps.columns and rows(daily, "id") == [(1,), (4,), (5,)]


def test_gains_follow_days_with_data(snaps):
    gains = h.daily_view_gains(snaps.filter("video_id <> 'c'"))
    assert rows(gains.filter("video_id = 'a'"), "day", "end_views", "gain") == [
        (date(2025, 11, 1), 10, None), (date(2025, 11, 2), 20, 10), (date(2025, 11, 4), 15, -5)]


def test_channel_days_leave_out_videos_without_a_row(spark, snaps):
    videos = frame(spark, [video("a", "UC1"), video("b", "UC1")], schemas.VIDEOS)
    per_day = h.channel_daily_views(h.daily_view_gains(snaps.filter("scraped_at IS NOT NULL")), videos)
    assert rows(per_day, "channel_id", "day", "views_gained", "videos_polled") == [
        ("UC1", date(2025, 11, 1), None, 1), ("UC1", date(2025, 11, 2), 10, 2), ("UC1", date(2025, 11, 4), -5, 1)]


def test_repeated_polls_keep_the_smallest_id(snaps):
    assert rows(h.dedupe_snapshots(snaps).filter("video_id = 'b'"), "id") == [(6,)]


def test_regressions_cross_midnight(snaps):
    found = h.counter_regressions(snaps.filter("video_id = 'a'"))
    assert rows(found, "id", "view_count", "prev_view_count") == [(5, 15, 20)]


def test_gaps_use_distinct_poll_times(snaps):
    gaps = h.poll_gaps(snaps.filter("video_id IN ('a', 'b')"))
    assert rows(gaps, "video_id", "snapshots", "max_gap_seconds") == [("a", 5, 43 * 3600), ("b", 2, None)]


def test_gain_since_needs_a_snapshot_before_the_window(snaps):
    gain = h.view_gain_since(snaps, at(4), timedelta(days=1))
    assert rows(gain, "video_id", "views_delta") == [("a", -5), ("b", 0), ("gone", 0)]
