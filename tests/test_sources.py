"""File readers: the seed CSV, landed JSON replies and table defaults.

The CSV lines and replies are made up for the test.
"""

from __future__ import annotations

import json
from decimal import Decimal

from tests.helpers import AS_OF, frame
from vidpulse import schemas
from vidpulse.operators.quality import apply_defaults
from vidpulse.operators.windows import combine_batches
from vidpulse.sources.responses import explode_items, read_landed_json
from vidpulse.sources.seeds import load_seed_list, read_seed_csv


def test_seed_csv_keeps_line_numbers_and_doubled_quotes(spark, tmp_path):
    path = tmp_path / "seeds.csv"
    path.write_text(
        "channel_id,channel_title,country,subscriber_count,total_views,uploads_playlist_id\n"
        "UC1,\"The \"\"Best\"\" Show\",US,10,3000000000,UU1\n"
        " UC2 ,Plain,,,12,https://example.com/playlist?list=UU2\n"
        "UC3,Short\n",
        encoding="utf-8")
    raw = read_seed_csv(spark, str(path))
    rows = {r["line_no"]: r for r in raw.collect()}
    assert sorted(rows) == [2, 3, 4]
    assert rows[2]["channel_title"] == 'The "Best" Show'
    assert rows[4]["uploads_playlist_id"] is None
    accepted, _ = load_seed_list(raw)
    got = {r["line_no"]: r for r in accepted.collect()}
    assert got[3]["channel_id"] == "UC2" and got[3]["uploads_playlist_id"] == "UU2"
    assert got[3]["subscriber_count"] == 0 and got[2]["total_views"] == 3_000_000_000
    assert got[4]["subscriber_count"] == 0 and got[4]["country"] is None


def test_seed_csv_files_are_read_as_one_list(spark, tmp_path):
    header = "channel_id,channel_title,country,subscriber_count,total_views,uploads_playlist_id\n"
    (tmp_path / "b.csv").write_text(header + 'UC1,"last, ""one"" wins",,1,1,UU1\nUC4,x,,many,,\n', encoding="utf-8")
    (tmp_path / "a.csv").write_text(header + 'UC1,first,,1,1,UU1\nUC2,"Zoë\nand, friends",DE,2,2,UU2\n', encoding="utf-8")
    (tmp_path / "c.csv").write_text(header, encoding="utf-8")
    rows = read_seed_csv(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [(r["line_no"], r["file"], r["channel_title"]) for r in rows] == [
        (2, "a.csv", "first"), (3, "a.csv", "Zoë\nand, friends"), (4, "b.csv", 'last, "one" wins'), (5, "b.csv", "x")]


def test_landed_json_replies_read_with_declared_schema(spark, tmp_path):
    replies = [
        {"batch_id": 1, "fetched_at": "2025-12-01T00:00:00Z", "requested_ids": ["a", "b"], "ok": True,
         "items": [{"id": "a", "statistics": {"viewCount": "12"}, "snippet": {"thumbnails": {"high": {"url": "u"}}}}]},
        {"batch_id": 2, "fetched_at": "2025-12-01T00:00:00Z", "requested_ids": ["c"], "ok": False, "items": None},
    ]
    path = tmp_path / "replies.json"
    path.write_text("\n".join(json.dumps(r) for r in replies), encoding="utf-8")
    df = read_landed_json(spark, str(path), schemas.VIDEO_ITEM)
    assert df.schema == schemas.VIDEO_RESPONSES
    items = explode_items(df).select("batch_id", "item_pos", "item.id", "item.statistics.viewCount").collect()
    assert [tuple(r) for r in items] == [(1, 0, "a", "12")]


def test_defaults_and_serial_ids(spark):
    rows = spark.createDataFrame([("v1", None), ("v2", 5)], "video_id string, view_count long")
    last = spark.range(1).selectExpr("CAST(10 AS BIGINT) AS m").select("m").scalar()
    out = apply_defaults(rows, "view_timeseries", AS_OF, serial_after=last, order=["video_id"])
    got = {r["video_id"]: r for r in out.collect()}
    assert got["v1"]["id"] == 11 and got["v2"]["id"] == 12
    assert got["v1"]["view_count"] == 0 and got["v2"]["view_count"] == 5
    assert got["v1"]["scraped_at"] == AS_OF.replace(tzinfo=None)
    vids = apply_defaults(spark.createDataFrame([("v1", "UC1")], "video_id string, channel_id string"),
                          "videos", AS_OF).first()
    assert vids["status"] == "active" and vids["current_interval_hours"] == Decimal("6.00")


def test_combine_batches_keeps_duplicates(spark):
    a = frame(spark, [{"batch_id": 1, "item_pos": 0}], schemas.StructType(
        [schemas.StructField("batch_id", schemas.L), schemas.StructField("item_pos", schemas.I)]))
    assert combine_batches(a, a, a).count() == 3


def test_channel_id_lists_become_requests_of_fifty(spark):
    from vidpulse.plans.extract import channel_id_requests

    ids = [f"UC{i:03d}" for i in range(120)]
    lists = spark.createDataFrame([(", ".join(ids[:70]) + ", ,",), (" " + ",".join(ids[70:]) + ",UC000",)],
                                  "channel_ids string")
    out = sorted(channel_id_requests(lists).collect(), key=lambda r: r["batch_id"])
    assert [len(r["requested_ids"]) for r in out] == [50, 50, 21]
    flat = [i for r in out for i in r["requested_ids"]]
    assert flat == ids + ["UC000"]


def test_extractor_modes_publish_messages_or_upsert(spark, sf001):
    from vidpulse.plans.extract import extract_channels
    from vidpulse.sources.tables import TableSet

    t = TableSet(spark, sf001)
    published = extract_channels(t.channel_stats, t.channel_responses, AS_OF, mode="publish")
    assert published.columns == ["batch_id", "item_pos", "key", "value"]
    record = json.loads(published.filter("key IS NOT NULL").first()["value"].decode("utf-8"))
    assert record["processed_at"] == "2025-12-01T00:00:00+00:00"
    upserted = extract_channels(t.channel_stats, t.channel_responses, AS_OF, mode="upsert")
    assert upserted.columns == [f.name for f in schemas.CHANNEL_STATS.fields]
    assert upserted.count() == upserted.select("channel_id").distinct().count()
