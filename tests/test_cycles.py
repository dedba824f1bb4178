"""Ingestion and polling in turn, on hand-made replies."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from tests.helpers import by_key, channel, frame
from vidpulse import schemas
from vidpulse.plans.cycles import CycleStore, replay_cycles

OCTOBER, NOVEMBER = (datetime(2025, month, 1, tzinfo=timezone.utc) for month in (10, 11))


def replies(spark, schema, rows):
    """``(batch_id, fetched_at, requested_ids, items)`` as landed replies; items are given as nested dicts."""
    def fill(kind, value):
        if value is None or not hasattr(kind, "fields"):
            return [fill(kind.elementType, v) for v in value] if isinstance(value, list) and hasattr(kind, "elementType") else value
        return tuple(fill(f.dataType, value.get(f.name)) for f in kind.fields)

    return spark.createDataFrame([fill(schema, dict(batch_id=b, fetched_at=at, requested_ids=ids, ok=items is not None, items=items))
                                  for b, at, ids, items in rows], schema)


def upload(video_id, day):
    return {"snippet": {"publishedAt": f"2025-09-{day:02}T00:00:00Z", "resourceId": {"videoId": video_id}}}


def video_item(video_id, views, title):
    return {"id": video_id, "snippet": {"publishedAt": "2025-09-05T00:00:00Z", "title": title}, "statistics": {"viewCount": str(views)}}


@pytest.fixture(scope="module")
def inputs(spark):
    before, polled, later = OCTOBER - timedelta(days=2), OCTOBER + timedelta(days=3), NOVEMBER + timedelta(hours=1)
    channels = frame(spark, [channel("UC1", uploads_playlist_id="UU1"), channel("UC2")], schemas.CHANNEL_STATS)
    channel_replies = replies(spark, schemas.CHANNEL_RESPONSES, [
        (1, before, ["UC1"], [{"id": "UC1", "snippet": {"title": "first"}, "statistics": {"viewCount": "5"}}]),
        (2, later, ["UC1"], [{"id": "UC1", "snippet": {"title": "too late"}}])])
    playlists = replies(spark, schemas.PLAYLIST_RESPONSES, [
        (1, before, ["UU1"], [upload("kept", 5), upload("gone", 6), upload("back", 7)]),
        (2, polled, ["UU1"], [upload("back", 7), upload("new", 8)])])
    videos = replies(spark, schemas.VIDEO_RESPONSES, [
        (1, before, ["kept"], [video_item("kept", 1, "old title")]),
        (2, polled, ["kept", "gone", "back"], [video_item("kept", 20, "poll title"), video_item("unknown", 3, "x")]),
        (3, polled, ["kept"], None),
        (4, later, ["kept", "new"], [video_item("new", 7, "new"), video_item("kept", 30, "last title")])])
    return channels, channel_replies, playlists, videos


def test_each_run_starts_from_the_last_one(spark, inputs, tmp_path):
    store = replay_cycles(*inputs, [OCTOBER, NOVEMBER], str(tmp_path / "store"))
    channels, videos = store.tables()
    found = by_key(videos, "video_id")
    assert {v: r["status"] for v, r in found.items()} == {"kept": "active", "gone": "deleted", "back": "active", "new": "active"}
    # Polled in October, but listed by no later playlist reply: its metadata stays that of the first ingestion.
    assert found["kept"]["title"] == "old title" and found["new"]["title"] is None
    assert found["kept"]["last_polled_at"] == found["new"]["last_polled_at"] == datetime(2025, 11, 1, 1)
    assert found["back"]["created_at"] == datetime(2025, 10, 1) and found["new"]["created_at"] == datetime(2025, 11, 1)
    assert by_key(channels, "channel_id")["UC1"]["channel_title"] == "first"
    history = store.history.collect()
    assert sorted((r["video_id"], r["view_count"]) for r in history) == [("kept", 20), ("kept", 30), ("new", 7)]
    assert len({r["id"] for r in history}) == 3
    rejects = [r["reason"] for r in spark.read.parquet(f"{store.path}/poll-*/rejects").collect()]
    assert rejects == ["unknown_video"]


def test_repeated_and_interrupted_replays(spark, inputs, tmp_path):
    path = str(tmp_path / "store")
    replay_cycles(*inputs, [OCTOBER], path)  # all later replies are polls of this ingestion
    other = str(tmp_path / "other")
    whole = replay_cycles(*inputs, [OCTOBER, NOVEMBER], other)
    rows, history, runs = (sorted(map(str, df.collect())) for df in (whole.tables()[1], whole.history, whole.log))
    again = replay_cycles(*inputs, [OCTOBER, NOVEMBER], other)
    assert rows == sorted(map(str, again.tables()[1].collect()))
    assert history == sorted(map(str, again.history.collect())) and runs == sorted(map(str, again.log.collect()))
    # A run whose log entry is missing was interrupted: it is done again and its snapshots replaced.
    log = whole.log.filter("run_no < 4")
    broken = str(tmp_path / "broken")
    log.write.parquet(f"{broken}/runs")
    spark.read.parquet(f"{other}/view_timeseries.parquet").write.partitionBy("run_id", "scrape_date").parquet(f"{broken}/view_timeseries.parquet")
    resumed = replay_cycles(*inputs, [OCTOBER, NOVEMBER], broken)
    assert rows == sorted(map(str, resumed.tables()[1].collect())) and history == sorted(map(str, resumed.history.collect()))


def test_a_new_store_is_empty(spark, inputs, tmp_path):
    store = CycleStore(spark, str(tmp_path), inputs[0])
    assert store.tables()[0] is inputs[0] and store.tables()[1].isEmpty() and store.history.isEmpty()
