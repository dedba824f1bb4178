"""Normalisers, thumbnails, seeds and topic messages on hand-written rows.

Every payload here is made up for the test, including the malformed ones.
"""

from __future__ import annotations

import json
from datetime import datetime

from tests.helpers import AS_OF, by_key, frame
from vidpulse import schemas
from vidpulse.operators import normalize
from vidpulse.sources.seeds import load_seed_list


def _video_reply(spark, items, ok=True, batch_id=1, requested=None):
    rows = [{"batch_id": batch_id, "fetched_at": AS_OF, "requested_ids": requested or [], "ok": ok, "items": items}]
    return frame(spark, rows, schemas.VIDEO_RESPONSES)


def _vitem(vid, thumbs=None, stats=None, **snippet):
    sn = {"publishedAt": None, "channelTitle": None, "title": None, "description": None, "categoryId": None,
          "liveBroadcastContent": None, "tags": None, "thumbnails": thumbs}
    sn.update(snippet)
    return {"id": vid, "snippet": sn, "statistics": stats, "contentDetails": None, "status": None,
            "topicDetails": None}


def test_thumbnail_rules(spark):
    items = [
        _vitem("a", {"maxres": {"url": None}, "high": {"url": "H"}}),
        _vitem("b", {"medium": {"url": "M"}}),
        _vitem("c", {"maxres": {"url": ""}, "default": {"url": "D"}}),
        _vitem("d", None),
    ]
    reply = _video_reply(spark, items)
    best = {r["video_id"]: r["thumbnail_url"] for r in normalize.best_thumbnails(reply).collect()}
    trend = {r["video_id"]: r["thumbnail_url"] for r in normalize.trend_thumbnails(reply).collect()}
    assert best == {"a": "H", "b": "M", "c": "D", "d": None}
    assert trend == {"a": "", "b": "", "c": "", "d": ""}


def test_video_stats_reject_bad_counters(spark):
    items = [_vitem("ok", stats={"viewCount": "10", "likeCount": None, "commentCount": "2"}),
             _vitem("bad", stats={"viewCount": "N/A", "likeCount": "1", "commentCount": "2"}),
             _vitem(None, stats={"viewCount": "1", "likeCount": "1", "commentCount": "1"}),
             _vitem("blank", stats={"viewCount": "", "likeCount": "1", "commentCount": "1"})]
    stats, rejects = normalize.normalize_video_stats(_video_reply(spark, items))
    got = by_key(stats, "video_id")
    assert set(got) == {"ok"} and got["ok"]["like_count"] == 0 and got["ok"]["item_pos"] == 0
    assert sorted(r["reason"] for r in rejects.collect()) == ["bad_view_count", "bad_view_count", "no_id"]


def test_failed_requests_give_no_items(spark):
    reply = _video_reply(spark, [_vitem("x")], ok=False)
    assert normalize.normalize_video_metadata(reply).count() == 0


def _channel_reply(spark, items):
    return frame(spark, [{"batch_id": 7, "fetched_at": AS_OF, "requested_ids": [], "ok": True, "items": items}],
                 schemas.CHANNEL_RESPONSES)


def _citem(cid, title=None, views=None, subs=None, vids=None):
    return {"id": cid, "snippet": {"title": title, "description": None, "publishedAt": None, "country": None},
            "statistics": {"viewCount": views, "subscriberCount": subs, "videoCount": vids},
            "contentDetails": None}


def test_channel_normalisers_differ_on_missing_values(spark):
    reply = _channel_reply(spark, [_citem(None, views="5"), _citem("UC2", subs=""), _citem("UC3", vids="1.5")])
    records, rec_rejects = normalize.normalize_channel_records(reply, AS_OF)
    rec = records.collect()
    assert [(r["channel_id"], r["channel_title"], r["total_views"]) for r in rec] == [("", "", 5)]
    assert sorted(r["reason"] for r in rec_rejects.collect()) == ["bad_subscriber_count", "bad_video_count"]
    refresh, ref_rejects = normalize.normalize_channel_refresh(reply)
    got = by_key(refresh, "channel_id")
    assert set(got) == {"UC2"} and got["UC2"]["subscriber_count"] == 0 and got["UC2"]["channel_description"] is None
    assert [r["reason"] for r in ref_rejects.collect()] == ["bad_video_count"]


def test_seed_cleaning(spark):
    rows = [
        {"line_no": 2, "channel_id": " \tUC1\t", "channel_title": " A \"quoted\" title ", "country": "",
         "subscriber_count": "", "total_views": "3000000000", "uploads_playlist_id": " x=y=UU1 "},
        {"line_no": 3, "channel_id": "UC2", "channel_title": None, "country": "Unknown",
         "subscriber_count": "12.3K", "total_views": "1", "uploads_playlist_id": ""},
        {"line_no": 4, "channel_id": "   ", "channel_title": "t", "country": "US",
         "subscriber_count": "1", "total_views": "1", "uploads_playlist_id": None},
        {"line_no": 5, "channel_id": "UC" + "x" * 70, "channel_title": "long", "country": "US",
         "subscriber_count": "-4", "total_views": "1,234", "uploads_playlist_id": "UU5"},
    ]
    accepted, rejected = load_seed_list(frame(spark, rows, schemas.CHANNEL_SEEDS))
    got = by_key(accepted, "line_no")
    assert set(got) == {2}
    assert got[2]["channel_id"] == "UC1" and got[2]["channel_title"] == 'A "quoted" title'
    assert got[2]["country"] is None and got[2]["subscriber_count"] == 0
    assert got[2]["total_views"] == 3_000_000_000 and got[2]["uploads_playlist_id"] == "UU1"
    reasons = {r["line_no"]: r["reason"] for r in rejected.collect()}
    assert reasons == {3: "bad_subscriber_count", 4: "empty_channel_id", 5: "bad_total_views"}


def _messages(spark, values):
    rows = [{"partition": 0, "offset": i, "timestamp": AS_OF, "key": None,
             "value": None if v is None else (v if isinstance(v, bytes) else v.encode())}
            for i, v in enumerate(values)]
    return frame(spark, rows, schemas.CHANNEL_MESSAGES)
