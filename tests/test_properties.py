"""Properties of the merges on the sf0.01 tables: keys stay unique, a
merge repeated at the same time changes nothing, and a rotation loses no
rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.helpers import AS_OF
from vidpulse.plans import channels as chplans
from vidpulse.plans import videos as vplans
from vidpulse.plans.rotation import ARCHIVES, archive_snapshot
from vidpulse.sources.tables import TableSet


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _unique(df, key):
    return df.count() == df.select(key).distinct().count()


def test_channel_merges_keep_keys_unique_and_are_idempotent(spark, sf001):
    t = TableSet(spark, sf001)
    once = chplans.upsert_seeds(t.channel_stats, t.channel_seeds, AS_OF).channels.cache()
    assert _unique(once, "channel_id")
    twice = chplans.upsert_seeds(once, t.channel_seeds, AS_OF).channels
    assert _rows(once) == _rows(twice)
    refreshed = chplans.refresh_channel_stats(t.channel_stats, t.channel_responses, AS_OF).channels.cache()
    assert _unique(refreshed, "channel_id")
    again = chplans.refresh_channel_stats(refreshed, t.channel_responses, AS_OF).channels
    assert _rows(refreshed) == _rows(again)


def test_video_merges_keep_keys_unique_and_are_idempotent(spark, sf001):
    t = TableSet(spark, sf001)
    once = vplans.upsert_videos(t.videos, t.channel_stats, t.playlist_responses, t.video_responses, AS_OF).cache()
    assert _unique(once, "video_id")
    twice = vplans.upsert_videos(once, t.channel_stats, t.playlist_responses, t.video_responses, AS_OF)
    assert _rows(once) == _rows(twice)
    polled = vplans.apply_polls(t.videos, t.video_responses).cache()
    assert _unique(polled, "video_id") and polled.count() == t.videos.count()
    assert _rows(polled) == _rows(vplans.apply_polls(polled, t.video_responses))


def test_returned_vanished_and_failed_ids_partition_the_requests(spark, sf001):
    t = TableSet(spark, sf001)
    events = vplans.poll_events(t.video_responses)
    requested = t.video_responses.select("batch_id", "ok", F.explode(F.array_distinct("requested_ids")).alias("video_id"))
    ok_requested = requested.filter("ok").select("batch_id", "video_id")
    returned_requested = events.filter("returned").join(ok_requested, ["batch_id", "video_id"], "left_semi")
    vanished = events.filter("NOT returned")
    assert returned_requested.count() + vanished.count() == ok_requested.count()
    assert returned_requested.join(vanished, ["batch_id", "video_id"]).count() == 0


def test_rotation_archives_every_row(spark, sf001, tmp_path):
    t = TableSet(spark, sf001)
    out = {n: str(tmp_path / n) for n in ARCHIVES}
    appended = archive_snapshot(t.channel_stats, t.videos, t.view_timeseries,
                                {n: t[n] for n in ARCHIVES}, AS_OF, out)
    assert appended["channel_stats_archive"].count() == t.channel_stats.count()
    assert appended["videos_archive"].count() == t.videos.count()
    assert appended["view_timeseries_archive"].count() == t.view_timeseries.count()
    for name, df in appended.items():
        stored = t[name].select("archive_id")
        assert _unique(df, "archive_id")
        assert df.join(stored, "archive_id").count() == 0
    snap = appended["view_timeseries_archive"].select("original_id").distinct().count()
    assert snap == t.view_timeseries.count()


def test_downsampled_history_is_written_by_day(spark, sf001, tmp_path):
    import os

    from vidpulse import jobs

    out = str(tmp_path / "daily")
    kept = jobs.downsample_snapshots_daily(spark, sf001, output=out)
    days = [d for d in os.listdir(out) if d.startswith("day=")]
    assert days and kept.count() == kept.select("video_id", F.to_date("scraped_at")).distinct().count()
    assert spark.read.parquet(out).select("day").distinct().count() == len(days)
