"""The channel stream jobs on hand-made micro-batches.

Each batch is one landed Parquet file with an increasing modification
time, read one file per trigger. The messages are made up for the test.
"""

from __future__ import annotations

import json
import os
import random
from datetime import datetime, timedelta, timezone

from tests.helpers import frame
from vidpulse import schemas
from vidpulse.streaming import channel_stream as cs


def _land(spark, folder, batches, start=0):
    os.makedirs(folder, exist_ok=True)
    offset = 0
    for i, batch in enumerate(batches, start=start):
        rows = []
        for cid, processed, views in batch:
            value = json.dumps({"channel_id": cid, "channel_title": cid, "total_views": views,
                                "subscriber_count": 10, "video_count": 1,
                                "processed_at": processed.isoformat()}).encode()
            rows.append({"partition": 0, "offset": i * 100 + offset, "key": cid.encode(),
                         "timestamp": datetime(2025, 11, 1, tzinfo=timezone.utc).replace(minute=i % 60, second=offset % 60),
                         "value": value})
            offset += 1
        part = os.path.join(folder, f"_stage{i}")
        frame(spark, rows, schemas.CHANNEL_MESSAGES).coalesce(1).write.mode("overwrite").parquet(part)
        [name] = [f for f in os.listdir(part) if f.endswith(".parquet")]
        target = os.path.join(folder, f"batch{i:04d}.parquet")
        os.replace(os.path.join(part, name), target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def _t(h, m=0):
    return datetime(2025, 11, 1, h, m, tzinfo=timezone.utc)


EXAMPLE = [[("a", _t(10), 1)], [("b", _t(11), 1)], [("c", _t(12), 1)], [("late", _t(9), 1), ("a", _t(12, 5), 2)]]


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_first_record_dedup_drops_late_and_repeats(spark, tmp_path):
    src = str(tmp_path / "topic")
    _land(spark, src, EXAMPLE)
    sink, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _run(cs.channel_stream(cs.read_landed_topic(spark, src), sink, ckpt, trigger={"availableNow": True}))
    got = sorted((r["channel_id"], r["total_views"]) for r in cs.read_sink(spark, sink).collect())
    assert got == [("a", 1), ("b", 1), ("c", 1)]


def test_within_watermark_dedup_lets_expired_keys_through(spark, tmp_path):
    src = str(tmp_path / "topic")
    _land(spark, src, EXAMPLE)
    sink, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _run(cs.channel_stream(cs.read_landed_topic(spark, src), sink, ckpt, within=True,
                           trigger={"availableNow": True}))
    got = sorted((r["channel_id"], r["total_views"]) for r in cs.read_sink(spark, sink).collect())
    assert got == [("a", 1), ("a", 2), ("b", 1), ("c", 1)]


def test_replayed_batch_writes_nothing_twice(spark, tmp_path):
    sink = str(tmp_path / "out")
    rows = [{"channel_id": "a", "n": 1}]
    df = spark.createDataFrame(rows)
    writer = cs.append_microbatch(sink)
    writer(df, 0)
    writer(df, 0)
    writer(df.limit(0), 1)
    assert spark.read.parquet(sink).count() == 1


def test_tables_are_empty_before_the_first_batch(spark, tmp_path):
    assert cs.read_sink(spark, str(tmp_path / "nothing")).count() == 0
    df = cs.read_state(spark, str(tmp_path / "nothing"))
    assert df.count() == 0 and df.columns == cs.STATE_COLUMNS


def test_state_follows_the_newest_records_over_many_batches(spark, tmp_path):
    src, table, ckpt = (str(tmp_path / name) for name in ("topic", "state", "ckpt"))
    want = {"a": 6, **{f"c{i}": i for i in range(7)}}
    for start in (0, 4, 7):  # stopped and started again twice, the second time without new messages
        _land(spark, src, [[("a", _t(10), i), (f"c{i}", _t(10), i)] for i in range(start, {0: 4, 4: 7, 7: 7}[start])], start=start)
        _run(cs.channel_state_stream(cs.read_landed_topic(spark, src), table, ckpt, trigger={"availableNow": True}))
    assert {r["channel_id"]: r["total_views"] for r in cs.read_state(spark, table).collect()} == want
    # Each batch appended only the channels it changed.
    assert spark.read.parquet(table).groupBy("batch_id").count().filter("count <> 2").isEmpty()


def test_state_grows_for_first_record_dedup_and_expires_within_watermark(spark, tmp_path):
    src = str(tmp_path / "topic")
    _land(spark, src, EXAMPLE)
    q1 = cs.channel_stream(cs.read_landed_topic(spark, src), str(tmp_path / "o1"), str(tmp_path / "c1"),
                           trigger={"availableNow": True})
    _run(q1)
    # Keyed on the channel alone, state holds every channel ever kept.
    assert [p["stateOperators"][0]["numRowsTotal"] for p in q1.recentProgress if p.get("stateOperators")][-1] == 3
    _run(cs.channel_stream(cs.read_landed_topic(spark, src), str(tmp_path / "o2"), str(tmp_path / "c2"),
                           within=True, trigger={"availableNow": True}))
    # Within the watermark, timers clear what is no longer held.
    held = spark.read.format("statestore").option("stateVarName", "held").load(str(tmp_path / "c2"))
    assert {r["key"]["_key"] for r in held.collect()} == {"a", "c"}


def _simulate(batches, within):
    """The streams' rules, one message at a time."""
    newest, kept, out, late = None, {}, [], 10
    for batch in batches:
        limit = None if newest is None else newest - timedelta(minutes=late)
        for cid, at, views in batch:
            held = cid in kept and (not within or limit is None or kept[cid] + timedelta(minutes=late) >= limit)
            if (limit is None or at >= limit) and not held:
                kept[cid] = at
                out.append((cid, views))
        newest = max([at for _, at, _ in batch] + ([newest] if newest else []))
    return sorted(out)


def test_late_and_held_records_follow_the_batches_before(spark, tmp_path):
    rng = random.Random(4)
    at = lambda i: _t(10) + timedelta(minutes=6 * i + rng.randint(-25, 5))
    cases = {"late": [[("a", _t(12), 1)], [("b", _t(10), 2), ("c", _t(11, 50), 3), ("d", _t(11, 49), 4)]],
             "held": [[("a", _t(10), 1)], [("b", _t(11), 2)], [("a", _t(11, 5), 3)]],
             "many": [[(rng.choice("abcdefgh"), at(i), 100 * i + j) for j in range(6)] for i in range(9)]}
    for name, batches in cases.items():
        src = str(tmp_path / name)
        _land(spark, src, batches)
        for within in (False, True):
            sink, ckpt = str(tmp_path / f"{name}-{within}"), str(tmp_path / f"{name}-{within}-ckpt")
            _run(cs.channel_stream(cs.read_landed_topic(spark, src), sink, ckpt, within=within, trigger={"availableNow": True}))
            got = sorted((r["channel_id"], r["total_views"]) for r in cs.read_sink(spark, sink).collect())
            assert got == _simulate(batches, within), (name, within)


def test_records_without_channel_or_time_pass(spark, tmp_path):
    """Made-up messages whose channel or time is missing."""
    src = str(tmp_path / "topic")
    _land(spark, src, [[("a", _t(10), 1)]])
    rows = [{"partition": 0, "offset": 50 + i, "timestamp": _t(11), "value": json.dumps(v).encode()} for i, v in enumerate([
        {"channel_id": "a", "total_views": 2}, {"channel_id": "a", "total_views": 3}, {"total_views": 4, "processed_at": _t(12).isoformat()},
        {"total_views": 4, "processed_at": _t(12).isoformat()}, {"total_views": 9, "processed_at": _t(9).isoformat()}])] + [
        {"partition": 0, "offset": 90, "timestamp": _t(11), "value": b"not json"}]
    frame(spark, rows, schemas.CHANNEL_MESSAGES).coalesce(1).write.mode("append").parquet(src)
    before = spark.conf.get("spark.sql.streaming.statefulOperator.allowMultiple")
    _run(cs.channel_stream(cs.read_landed_topic(spark, src), str(tmp_path / "out"), str(tmp_path / "ckpt"), within=True, trigger={"availableNow": True}))
    got = [(r["channel_id"], r["total_views"]) for r in cs.read_sink(spark, str(tmp_path / "out")).collect()]
    assert sorted(got, key=str) == sorted([("a", 1), ("a", 2), ("a", 3), (None, 4), (None, 4), (None, None)], key=str)
    assert spark.conf.get("spark.sql.streaming.statefulOperator.allowMultiple") == before


def test_dedup_restart_neither_loses_nor_repeats_rows(spark, tmp_path):
    whole_src, part_src = str(tmp_path / "whole"), str(tmp_path / "part")
    _land(spark, whole_src, EXAMPLE)
    sink_a, ckpt_a = str(tmp_path / "a"), str(tmp_path / "ca")
    _run(cs.channel_stream(cs.read_landed_topic(spark, whole_src), sink_a, ckpt_a, within=True,
                           trigger={"availableNow": True}))
    _land(spark, part_src, EXAMPLE[:2])
    sink_b, ckpt_b = str(tmp_path / "b"), str(tmp_path / "cb")
    _run(cs.channel_stream(cs.read_landed_topic(spark, part_src), sink_b, ckpt_b, within=True,
                           trigger={"availableNow": True}))
    _land(spark, part_src, EXAMPLE[2:], start=2)
    _run(cs.channel_stream(cs.read_landed_topic(spark, part_src), sink_b, ckpt_b, within=True,
                           trigger={"availableNow": True}))
    rows = lambda sink: sorted((r["channel_id"], r["total_views"]) for r in cs.read_sink(spark, sink).collect())
    assert rows(sink_b) == rows(sink_a) == [("a", 1), ("a", 2), ("b", 1), ("c", 1)]


def state_partitions(query):
    return {p["stateOperators"][0]["numShufflePartitions"] for p in query.recentProgress if p["stateOperators"]}


def test_first_record_state_lies_in_few_partitions(spark, tmp_path):
    """Each micro-batch opens all of them, so their number is not the session's."""
    _land(spark, str(tmp_path / "topic"), EXAMPLE[:1])
    query = cs.channel_stream(cs.read_landed_topic(spark, str(tmp_path / "topic")), str(tmp_path / "out"), str(tmp_path / "ckpt"), trigger={"availableNow": True})
    _run(query)
    assert state_partitions(query) == {cs.STATE_PARTITIONS}
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) > cs.STATE_PARTITIONS


def test_held_channels_lie_in_few_partitions(spark, tmp_path):
    _land(spark, str(tmp_path / "topic"), EXAMPLE[:1])
    query = cs.channel_stream(cs.read_landed_topic(spark, str(tmp_path / "topic")), str(tmp_path / "out"), str(tmp_path / "ckpt"), within=True,
                              trigger={"availableNow": True})
    _run(query)
    assert state_partitions(query) == {cs.STATE_PARTITIONS}


def test_latest_state_lies_in_few_partitions(spark, tmp_path):
    _land(spark, str(tmp_path / "topic"), EXAMPLE[:1])
    query = cs.channel_state_stream(cs.read_landed_topic(spark, str(tmp_path / "topic")), str(tmp_path / "table"), str(tmp_path / "ckpt"),
                                    trigger={"availableNow": True})
    _run(query)
    assert state_partitions(query) == {cs.STATE_PARTITIONS}


def test_a_micro_batch_commits_only_changed_state(spark, tmp_path):
    _land(spark, str(tmp_path / "topic"), EXAMPLE[:1])
    _run(cs.channel_stream(cs.read_landed_topic(spark, str(tmp_path / "topic")), str(tmp_path / "out"), str(tmp_path / "ckpt"), within=True,
                           trigger={"availableNow": True}))
    assert [*(tmp_path / "ckpt" / "state").rglob("*.changelog")]
