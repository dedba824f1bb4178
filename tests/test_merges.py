"""Keyed merges, polling and backfill on hand-written tables.

Replies and tables here are made up for the test.
"""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from tests.helpers import AS_OF, ago, by_key, channel, frame, video
from vidpulse import schemas
from vidpulse.operators.windows import global_ordinal, request_batches
from vidpulse.plans import channels as chplans
from vidpulse.plans import videos as vplans


def _naive(dt):
    return dt.replace(tzinfo=None)


def _citem(cid, country, title="t"):
    return {"id": cid, "snippet": {"title": title, "description": None, "publishedAt": "2020-01-01T00:00:00Z",
                                   "country": country},
            "statistics": {"viewCount": "5", "subscriberCount": "6", "videoCount": "7"},
            "contentDetails": None}


def test_refresh_overwrites_country_but_producer_upsert_keeps_it(spark):
    chans = frame(spark, [channel("UC1", country="US", title="keep", created_at=ago(days=9))], schemas.CHANNEL_STATS)
    replies = frame(spark, [{"batch_id": 1, "fetched_at": AS_OF, "requested_ids": ["UC1"], "ok": True,
                             "items": [_citem("UC1", "DE"), _citem("UC9", "FR")]}], schemas.CHANNEL_RESPONSES)
    refreshed = by_key(chplans.refresh_channel_stats(chans, replies, AS_OF).channels, "channel_id")
    assert refreshed["UC1"]["country"] == "DE" and refreshed["UC1"]["title"] == "keep"
    assert refreshed["UC1"]["created_at"] == _naive(ago(days=9))
    assert refreshed["UC9"]["created_at"] == _naive(AS_OF) and refreshed["UC9"]["title"] is None
    upserted = by_key(chplans.upsert_channel_records(chans, replies, AS_OF).channels, "channel_id")
    assert upserted["UC1"]["country"] == "US" and upserted["UC1"]["published_at"] is None
    assert upserted["UC9"]["country"] == "FR" and upserted["UC9"]["total_views"] == 5


def _poll_reply(batch_id, requested, returned, ok=True, at=AS_OF):
    items = [{"id": v, "snippet": None, "statistics": {"viewCount": "1", "likeCount": "1", "commentCount": "1"},
              "contentDetails": None, "status": None, "topicDetails": None} for v in returned]
    return {"batch_id": batch_id, "fetched_at": at, "requested_ids": requested, "ok": ok, "items": items}


def test_poll_cycle_reschedules_and_soft_deletes(spark):
    vids = frame(spark, [
        video("young", published_at=AS_OF - timedelta(minutes=30)),
        video("old"),
        video("gone"),
        video("failed"),
        video("back"),
    ], schemas.VIDEOS)
    replies = frame(spark, [
        _poll_reply(1, ["young", "old", "gone", "back"], ["young", "old", "old"], at=AS_OF - timedelta(minutes=5)),
        _poll_reply(2, ["failed"], [], ok=False),
        _poll_reply(3, ["back", "ghost"], ["back", "ghost"]),
    ], schemas.VIDEO_RESPONSES)
    out = by_key(vplans.apply_polls(vids, replies), "video_id")
    assert set(out) == {"young", "old", "gone", "failed", "back"}
    assert out["gone"]["status"] == "deleted" and out["gone"]["next_poll_at"] is None
    assert out["failed"] == by_key(vids, "video_id")["failed"]
    assert out["young"]["current_interval_hours"] == Decimal("0.08")
    assert out["old"]["current_interval_hours"] == Decimal("1.00")
    assert out["old"]["next_poll_at"] == _naive(AS_OF - timedelta(minutes=5) + timedelta(hours=1))
    # Vanished in poll 1, returned in poll 3: never revived, rescheduled by the later poll.
    assert out["back"]["status"] == "deleted"
    assert out["back"]["last_polled_at"] == _naive(AS_OF)
    assert out["back"]["next_poll_at"] == _naive(AS_OF + timedelta(hours=1))


def test_poll_snapshots_ids_follow_stored_ids(spark):
    vids = frame(spark, [video("a"), video("b")], schemas.VIDEOS)
    hist = frame(spark, [{"id": 41, "video_id": "a", "scraped_at": ago(hours=1), "view_count": 1,
                          "like_count": 0, "comment_count": 0}], schemas.VIEW_TIMESERIES)
    replies = frame(spark, [_poll_reply(2, ["a", "b"], ["b", "a", "zzz"]), _poll_reply(1, ["a"], ["a"])],
                    schemas.VIDEO_RESPONSES)
    snaps, rejects = vplans.poll_snapshots(vids, replies, hist, AS_OF)
    got = sorted((r["id"], r["video_id"]) for r in snaps.collect())
    assert got == [(42, "a"), (43, "b"), (44, "a")]
    assert [r["reason"] for r in rejects.collect()] == ["unknown_video"]


def test_request_batches_cut_at_fifty(spark):
    for n, batches in [(0, 0), (50, 1), (51, 2), (120, 3)]:
        ids = spark.createDataFrame([(f"v{i:04d}", i) for i in range(n)], "video_id string, k long")
        out = request_batches(ids, ["k", "video_id"], "video_id").collect()
        assert len(out) == batches
        flat = [v for r in sorted(out, key=lambda r: r["batch_id"]) for v in r["ids"]]
        assert flat == [f"v{i:04d}" for i in range(n)]


def test_global_ordinal_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).selectExpr("id", "(id * 7919) % 5000 AS k").repartition(13)
    rows = global_ordinal(df, ["k"], "n").collect()
    assert sorted(r["n"] for r in rows) == list(range(1, 5001))
    assert all(r["n"] == r["k"] + 1 for r in rows)


def test_rediscovered_deleted_video_is_revived_without_metadata(spark):
    vids = frame(spark, [video("v1", "UC1", status="deleted", title="old title",
                               current_interval_hours=Decimal("0.25"), next_poll_at=None)], schemas.VIDEOS)
    chans = frame(spark, [channel("UC1", uploads_playlist_id=" https://x/?list=UU1 ")], schemas.CHANNEL_STATS)
    playlist = frame(spark, [{"batch_id": 1, "fetched_at": AS_OF, "requested_ids": ["UU1"], "ok": True,
                              "items": [{"snippet": {"publishedAt": "2025-11-20T00:00:00Z",
                                                     "resourceId": {"videoId": "v1"}},
                                         "contentDetails": {"videoId": "v1"}},
                                        {"snippet": {"publishedAt": None, "resourceId": {"videoId": "v2"}},
                                         "contentDetails": {"videoId": "v2"}}]}], schemas.PLAYLIST_RESPONSES)
    none = frame(spark, [], schemas.VIDEO_RESPONSES)
    out = by_key(vplans.upsert_videos(vids, chans, playlist, none, AS_OF), "video_id")
    v1 = out["v1"]
    assert v1["status"] == "active" and v1["next_poll_at"] == _naive(AS_OF) and v1["title"] is None
    assert v1["current_interval_hours"] == Decimal("0.25")
    assert out["v2"]["published_at"] == _naive(AS_OF) and out["v2"]["current_interval_hours"] == Decimal("1.00")
    queue = by_key(vplans.upsert_video_queue(vids, chans, playlist, AS_OF), "video_id")
    assert queue["v1"]["title"] == "old title" and queue["v1"]["status"] == "active"


def test_backfill_keeps_published_time(spark):
    vids = frame(spark, [video("v1", title=None), video("v2", title=None), video("v3", title="set")],
                 schemas.VIDEOS)
    item = {"id": "v1", "snippet": {"publishedAt": "2001-01-01T00:00:00Z", "channelTitle": None, "title": "T",
                                    "description": "D", "categoryId": "10", "liveBroadcastContent": None,
                                    "tags": [], "thumbnails": {"high": {"url": "H"}}},
            "statistics": None, "contentDetails": {"duration": "PT1M", "dimension": None, "definition": None,
                                                   "caption": None, "projection": None, "licensedContent": None},
            "status": None, "topicDetails": None}
    replies = frame(spark, [{"batch_id": 1, "fetched_at": AS_OF, "requested_ids": ["v1", "v2"], "ok": True,
                             "items": [item]}], schemas.VIDEO_RESPONSES)
    result = vplans.backfill_metadata(vids, replies)
    out = by_key(result.videos, "video_id")
    assert out["v1"]["title"] == "T" and out["v1"]["tags"] == [] and out["v1"]["thumbnail_url"] == "H"
    assert out["v1"]["published_at"] == by_key(vids, "video_id")["v1"]["published_at"]
    assert [r["video_id"] for r in result.failed.collect()] == ["v2"]
    assert result.counts.first().asDict() == {"found": 1, "failed": 1}


def test_empty_seed_list_rotation_archives_and_empties(spark, tmp_path):
    from vidpulse.plans.rotation import ARCHIVES, rotate_channels

    chans = frame(spark, [channel("UC1")], schemas.CHANNEL_STATS)
    vids = frame(spark, [video("v1")], schemas.VIDEOS)
    hist = frame(spark, [{"id": 1, "video_id": "v1", "scraped_at": AS_OF, "view_count": 1, "like_count": 0,
                          "comment_count": 0}], schemas.VIEW_TIMESERIES)
    seeds = frame(spark, [], schemas.CHANNEL_SEEDS)
    out = {n: str(tmp_path / n) for n in ARCHIVES + ["counts", "channel_stats", "videos", "view_timeseries"]}
    result = rotate_channels(chans, vids, hist, {}, seeds, AS_OF, out)
    assert result.channels.count() == 0 and result.videos.count() == 0 and result.history.count() == 0
    assert {n: df.count() for n, df in result.archived.items()} == {
        "channel_stats_archive": 1, "videos_archive": 1, "view_timeseries_archive": 1}
    counts = {r["table_name"]: r["rows"] for r in result.counts_before.collect()}
    assert counts == {"channel_stats": 1, "videos": 1, "view_timeseries": 1}


def test_merge_paths_agree(spark, sf001):
    """The broadcast path (small change sets) and the sort-merge path give
    the same table, for an upsert and for an update."""
    from vidpulse.operators.merge import keyed_merge, new, stamp
    from vidpulse.sources.tables import TableSet

    t = TableSet(spark, sf001)
    changes = t.videos.filter("video_id < 'M'").selectExpr("video_id", "'UCX' AS channel_id").unionByName(
        spark.createDataFrame([("new-video", "UCY")], "video_id string, channel_id string"))
    rules = {"channel_id": new("channel_id"), "status": stamp(AS_OF).cast("string")}
    for on_insert in (dict(rules), None):
        small = keyed_merge(t.videos, changes, "video_id", schemas.VIDEOS, rules, on_insert)
        rows = sorted(map(tuple, small.collect()))
        threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            large = keyed_merge(t.videos, changes, "video_id", schemas.VIDEOS, rules, on_insert)
            assert rows == sorted(map(tuple, large.collect()))
        finally:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        assert small.count() == t.videos.count() + (1 if on_insert else 0)


def test_salted_top_n_matches_brute_force_on_a_hot_key(spark):
    import random

    from pyspark.sql import functions as F

    from vidpulse.operators.windows import top_n_per_key

    rng = random.Random(3)
    rows = [("hot", f"v{i:05d}", rng.randint(0, 40)) for i in range(3000)]
    rows += [("cold", f"c{i}", rng.randint(0, 5)) for i in range(7)]
    df = spark.createDataFrame(rows, "channel_id string, video_id string, t int")
    got = top_n_per_key(df, ["channel_id"], [F.desc("t"), F.asc("video_id")], 50, salt_buckets=8).collect()
    want = []
    for key in ("hot", "cold"):
        group = sorted((r for r in rows if r[0] == key), key=lambda r: (-r[2], r[1]))
        want += group[:50]
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_check_rows_reports_each_rule(spark):
    from vidpulse.operators.quality import check_keys, check_rows

    chans = frame(spark, [channel("UC1", subscriber_count=-1, country="X" * 11, channel_title=None),
                          channel("UC2")], schemas.CHANNEL_STATS)
    vids = frame(spark, [video("v1", "UC1", status="gone", current_interval_hours=Decimal("0.00")),
                         video("v2", "UC9"), video("v2", "UC9")], schemas.VIDEOS)
    hist = frame(spark, [{"id": 1, "video_id": "v1", "scraped_at": AS_OF, "view_count": -5, "like_count": 0,
                          "comment_count": 0},
                         {"id": 2, "video_id": "nope", "scraped_at": AS_OF, "view_count": 1, "like_count": 0,
                          "comment_count": 0}], schemas.VIEW_TIMESERIES)
    valid, bad = check_rows(chans, "channel_stats")
    assert [r["channel_id"] for r in valid.collect()] == ["UC2"]
    assert bad.first()["reasons"] == ["channel_title:null", "country:length", "subscriber_count:negative"]
    _, bad_v = check_rows(vids, "videos")
    assert bad_v.first()["reasons"] == ["current_interval_hours:nonpositive", "status:value"]
    _, bad_h = check_rows(hist, "view_timeseries")
    assert [(r["row_key"], r["reasons"]) for r in bad_h.collect()] == [("1", ["view_count:negative"])]
    keys = {(r["kind"], r["table_name"], r["key_value"]): r["rows"] for r in check_keys(chans, vids, hist).collect()}
    assert keys == {("duplicate", "videos", "v2"): 2, ("orphan", "videos", "UC9"): 2,
                    ("orphan", "view_timeseries", "nope"): 1}
