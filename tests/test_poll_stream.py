"""View-count replies applied as a stream, on hand-made replies."""

from __future__ import annotations

import os
from datetime import timedelta
from pathlib import Path

import pytest

from tests.helpers import AS_OF, ago, by_key, frame, video
from tests.test_cycles import replies, video_item
from vidpulse import schemas
from vidpulse.plans.videos import apply_polls
from vidpulse.streaming.poll_stream import PollStore, poll_reply_stream, read_landed_replies

POLLS = [
    (1, AS_OF, ["hot", "gone"], [video_item("hot", 1, "a"), video_item("hot", 2, "a"), video_item("stranger", 5, "b")]),
    (2, AS_OF + timedelta(minutes=5), ["hot", "back"], None),
    (3, AS_OF + timedelta(hours=1), ["hot", "gone", "back"], [video_item("hot", 3, "a"), video_item("gone", 4, "b")]),
    (4, AS_OF + timedelta(hours=3), ["hot", "young"], [{"id": None}, {"id": "young", "statistics": {"viewCount": "many"}}]),
    (5, AS_OF + timedelta(hours=4), ["hot"], [video_item("hot", 9, "a")]),
]


@pytest.fixture(scope="module")
def queue(spark):
    return frame(spark, [video("hot", last_polled_at=ago(hours=1)), video("gone"), video("back"), video("young", published_at=AS_OF + timedelta(hours=2)),
                         *[video(f"idle{i}") for i in range(40)]], schemas.VIDEOS)


def land(spark, folder, polls):
    """One file per reply, oldest first."""
    for poll in polls:
        target = f"{folder}/at={poll[0]}"
        replies(spark, schemas.VIDEO_RESPONSES, [poll]).coalesce(1).write.parquet(target)
        for file in Path(target).glob("*.parquet"):
            os.utime(file, (1_700_000_000 + poll[0],) * 2)


def run(spark, tmp_path, queue, per_trigger):
    history = frame(spark, [{"id": 70, "video_id": "hot"}], schemas.VIEW_TIMESERIES)
    query = poll_reply_stream(read_landed_replies(spark, f"{tmp_path}/landed/at=*", per_trigger), queue, history, f"{tmp_path}/store",
                              f"{tmp_path}/checkpoint", AS_OF, parts=8, trigger={"availableNow": True})
    query.awaitTermination()
    assert query.exception() is None
    return PollStore(spark, f"{tmp_path}/store")


def log_rows(store):
    return sorted((r["batch_id"], r["video_id"], r["change"], r["previous_polled_at"], r["status"], str(r["current_interval_hours"]))
                  for r in store.changes().collect())


def expected_log():
    first, third, fourth = POLLS[0][1], POLLS[2][1], POLLS[3][1]
    return [(1, "gone", "vanished", None, "deleted", "1.00"), (1, "hot", "polled", ago(hours=1), "active", "1.00"),
            (3, "back", "vanished", None, "deleted", "1.00"), (3, "gone", "polled", first, "deleted", "1.00"),
            (3, "hot", "polled", first, "active", "1.00"), (4, "hot", "vanished", third, "deleted", "1.00"),
            (4, "young", "polled", None, "active", "0.08"), (5, "hot", "polled", fourth, "deleted", "1.00")]


def utc(rows):
    return [tuple(v.astimezone(AS_OF.tzinfo) if hasattr(v, "astimezone") else v for v in row) for row in rows]


def test_restart_neither_loses_nor_repeats_a_reply(spark, queue, tmp_path):
    land(spark, tmp_path / "landed", POLLS[:3])
    run(spark, tmp_path, queue, 2)
    land(spark, tmp_path / "landed", POLLS[3:])
    store = run(spark, tmp_path, queue, 1)
    assert utc(log_rows(store)) == expected_log()
    snapshots = store.snapshots().orderBy("id").collect()
    assert [(r["video_id"], r["view_count"]) for r in snapshots] == [("hot", 1), ("hot", 2), ("hot", 3), ("gone", 4), ("hot", 9)]
    assert snapshots[0]["id"] == 71
    assert by_key(store.videos(), "video_id") == by_key(apply_polls(queue, replies(spark, schemas.VIDEO_RESPONSES, POLLS)), "video_id")


def contents(store):
    return log_rows(store), sorted(store.snapshots().collect()), by_key(store.videos(), "video_id")


def test_replayed_micro_batch_changes_nothing(spark, queue, tmp_path, monkeypatch):
    """A batch that fails before, or while, its parts are put in place is applied once."""
    first, second = replies(spark, schemas.VIDEO_RESPONSES, POLLS[:2]), replies(spark, schemas.VIDEO_RESPONSES, POLLS[2:])
    store = PollStore(spark, str(tmp_path / "store"))
    store.queue.create(queue, 8)
    apply = store.applier(0, AS_OF)
    apply(first, 0)
    with monkeypatch.context() as broken:
        broken.setattr("vidpulse.sources.parted.PartedTable.stage", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            apply(second, 1)
    apply(second, 1)
    once = contents(store)
    assert utc(once[0]) == expected_log()
    apply(second, 1)
    assert contents(store) == once
    apply(first.limit(0), 2)
    assert contents(store) == once and [f.name for f in (tmp_path / "store/merges").glob("[0-9]*")] == ["2"]


def test_parts_without_changed_rows_stay(spark, queue, tmp_path):
    store = PollStore(spark, str(tmp_path / "store"))
    store.queue.create(queue, 8)

    def files():
        return {str(f.relative_to(tmp_path)) for f in Path(store.queue.path).rglob("*.parquet")}

    before = files()
    store.applier(0, AS_OF)(replies(spark, schemas.VIDEO_RESPONSES, [(1, AS_OF, ["hot"], [video_item("hot", 1, "a"), video_item("stranger", 5, "b")])]), 0)
    assert len(before - files()) == 1
    store.applier(0, AS_OF)(replies(spark, schemas.VIDEO_RESPONSES, [(2, AS_OF, ["stranger"], [])]), 1)
    assert len(before - files()) == 1 and store.videos().count() == queue.count()


def test_empty_queue(spark, queue, tmp_path):
    land(spark, tmp_path / "landed", POLLS[:1])
    store = run(spark, tmp_path, queue.limit(0), 1)
    assert store.changes().isEmpty() and store.videos().isEmpty() and store.snapshots().isEmpty()


def test_changed_parts_are_staged_in_one_file_each(spark, queue, tmp_path):
    store = PollStore(spark, str(tmp_path / "store"))
    store.queue.create(queue, 2)
    store.queue.stage(store.videos().repartition(6), str(tmp_path / "staged"))
    assert len(list((tmp_path / "staged").rglob("*.parquet"))) == 2
