"""Video queue maintenance: enqueue discovered uploads, apply polls and
soft deletes, append snapshots and backfill metadata."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vidpulse.operators.joins import discover_uploads, latest_metadata
from vidpulse.operators.lookups import due_videos, videos_missing_metadata
from vidpulse.operators.merge import keyed_merge, new, old, stamp
from vidpulse.operators.metrics import cadence
from vidpulse.operators.normalize import normalize_uploads, normalize_video_metadata, normalize_video_stats
from vidpulse.operators.quality import assign_snapshot_ids
from vidpulse.operators.windows import latest_per_key, latest_uploads, request_batches
from vidpulse.schemas import SNAPSHOT_COLUMNS, VIDEO_METADATA_COLUMNS, VIDEOS, VIEW_TIMESERIES
from vidpulse.sources.sinks import SNAPSHOT_SORT, replace_partitions, stored_table, write_once


def interval_new():
    """The interval of a newly enqueued video: hourly."""
    return F.lit("1.00").cast("decimal(5,2)")


def one_change_per_video(changes: DataFrame) -> DataFrame:
    """A video listed by several channels keeps the change of the last
    channel in id order, as a row-by-row upsert in that order would."""
    return latest_per_key(changes, ["video_id"], ["channel_id"])


def page_of_uploads(channels: DataFrame, playlist_responses: DataFrame, as_of: datetime, n: int = 50) -> DataFrame:
    """Each seeded channel's ``n`` newest discovered uploads."""
    return latest_uploads(discover_uploads(channels, normalize_uploads(playlist_responses, as_of)), n)


def upsert_videos(videos: DataFrame, channels: DataFrame, playlist_responses: DataFrame,
                  video_responses: DataFrame, as_of: datetime) -> DataFrame:
    """Enqueue each seeded channel's latest uploads with their metadata.

    New videos start active, hourly and due now. Known videos are revived
    (active, due now) and take the channel, published time and all six
    metadata columns from the change, NULLs included; their interval and
    creation time stay.
    """
    page = page_of_uploads(channels, playlist_responses, as_of)
    meta = latest_metadata(normalize_video_metadata(video_responses)).drop("batch_id", "item_pos")
    changes = page.join(meta.withColumnRenamed("published_at", "meta_published_at"), "video_id", "left").select(
        "video_id", "channel_id",
        F.coalesce("meta_published_at", "playlist_added_at").alias("published_at"),
        *VIDEO_METADATA_COLUMNS)
    changes = one_change_per_video(changes)
    now = stamp(as_of)
    on_match = {"status": F.lit("active"), "last_polled_at": now, "next_poll_at": now,
                "channel_id": new("channel_id"), "published_at": new("published_at"),
                **{c: new(c) for c in VIDEO_METADATA_COLUMNS}}
    on_insert = dict(on_match, current_interval_hours=interval_new(), created_at=now)
    return keyed_merge(videos, changes, "video_id", VIDEOS, on_match, on_insert)


def upsert_video_queue(videos: DataFrame, channels: DataFrame, playlist_responses: DataFrame,
                       as_of: datetime) -> DataFrame:
    """The scheduler's merge: enqueue and revive discovered uploads without
    touching any metadata."""
    page = page_of_uploads(channels, playlist_responses, as_of)
    changes = one_change_per_video(page.select(
        "video_id", "channel_id", F.col("playlist_added_at").alias("published_at")))
    now = stamp(as_of)
    on_match = {"status": F.lit("active"), "last_polled_at": now, "next_poll_at": now,
                "channel_id": new("channel_id"), "published_at": new("published_at")}
    on_insert = dict(on_match, current_interval_hours=interval_new(), created_at=now)
    return keyed_merge(videos, changes, "video_id", VIDEOS, on_match, on_insert)


@dataclass
class PollResult:
    videos: DataFrame
    snapshots: DataFrame
    rejects: DataFrame
    requests: DataFrame
    counts: DataFrame


def poll_snapshots(videos: DataFrame, video_responses: DataFrame, history: DataFrame,
                   as_of: datetime) -> tuple[DataFrame, DataFrame]:
    """The snapshot rows of the polls: counts of every returned item of a
    known video at its request's fetch time, with new serial ids after the
    stored ones. Returns ``(snapshots, rejects)``; unknown videos, items
    without an id and bad counters are rejects."""
    stats, bad = normalize_video_stats(video_responses)
    known = stats.join(videos.select("video_id"), "video_id", "left_semi")
    unknown = stats.join(videos.select("video_id"), "video_id", "left_anti").select(
        "batch_id", "item_pos", F.lit("unknown_video").alias("reason"))
    snaps = assign_snapshot_ids(known, history, as_of)
    return snaps.select(*SNAPSHOT_COLUMNS), bad.unionByName(unknown)


def poll_events(video_responses: DataFrame) -> DataFrame:
    """One row per (poll, video) a successful request mentions:
    ``returned`` or vanished (requested, not returned), with the fetch time."""
    ok = video_responses.filter(F.col("ok"))
    returned_ids = F.filter(F.transform(F.coalesce(F.col("items"), F.array()), lambda it: it.getField("id")),
                            lambda x: x.isNotNull())
    returned = ok.select("batch_id", "fetched_at", F.explode(F.array_distinct(returned_ids)).alias("video_id"),
                         F.lit(True).alias("returned"))
    vanished = ok.select("batch_id", "fetched_at",
                         F.explode(F.array_except(F.array_distinct("requested_ids"), returned_ids)).alias("video_id"),
                         F.lit(False).alias("returned"))
    return returned.unionByName(vanished)


def apply_polls(videos: DataFrame, video_responses: DataFrame) -> DataFrame:
    """The video table after applying every successful poll in batch order.

    Per video the last mention decides the poll times (a vanish clears the
    next poll); the interval comes from the last poll that returned it; any
    vanish marks it deleted and a later return never revives it. Computed as
    one aggregate per video and one update join, not a loop over polls.
    """
    events = poll_events(video_responses).join(videos.select("video_id", "published_at"), "video_id")
    age = F.unix_micros("fetched_at") - F.unix_micros("published_at")
    interval, next_poll = cadence(age, F.col("fetched_at"))
    events = events.withColumns({"interval": interval, "next": F.when(F.col("returned"), next_poll)})
    # A video is mentioned at most once per poll, so batch_id orders its
    # mentions; fixed-width values and ordering keep this a hash aggregate.
    per_video = events.groupBy("video_id").agg(
        F.max_by("fetched_at", "batch_id").alias("polled_at"),
        F.max_by("next", "batch_id").alias("next_poll"),
        F.max_by("interval", F.when(F.col("returned"), F.col("batch_id"))).alias("interval"),
        F.max(F.when(~F.col("returned"), F.lit(1))).alias("vanished"),
    )
    on_match = {
        "last_polled_at": new("polled_at"),
        "next_poll_at": new("next_poll"),
        "current_interval_hours": F.coalesce(new("interval"), old("current_interval_hours")),
        "status": F.when(new("vanished").isNotNull(), F.lit("deleted")).otherwise(old("status")),
    }
    return keyed_merge(videos, per_video, "video_id", VIDEOS, on_match, None)


def poll_counts(video_responses: DataFrame, videos: DataFrame) -> DataFrame:
    """One row for the run: ids fetched, vanished, updated and failed."""
    events = poll_events(video_responses)
    failed = video_responses.filter(~F.col("ok")).select(F.explode(F.array_distinct("requested_ids")).alias("v"))
    updated = events.join(videos.select("video_id"), "video_id", "left_semi")
    return events.agg(
        F.count_distinct(F.when(F.col("returned"), F.col("video_id"))).alias("fetched"),
        F.count_distinct(F.when(~F.col("returned"), F.col("video_id"))).alias("vanished"),
    ).withColumns({
        "updated": updated.select(F.count_distinct("video_id")).scalar(),
        "failed": failed.select(F.count_distinct("v")).scalar(),
    })


def poll_cycle(videos: DataFrame, video_responses: DataFrame, history: DataFrame, as_of: datetime) -> PollResult:
    """The polling cycle: due list and its requests of 50, then the landed
    replies applied to the queue, their snapshots and the run's counts."""
    due = due_videos(videos, as_of)
    requests = request_batches(due, ["next_poll_at", "video_id"], "video_id")
    new_videos = apply_polls(videos, video_responses)
    snaps, rejects = poll_snapshots(videos, video_responses, history, as_of)
    return PollResult(new_videos, snaps, rejects, requests, poll_counts(video_responses, videos))


def append_snapshots(snapshots: DataFrame, table: str, run: str | None = None) -> DataFrame:
    """Append one run's snapshots to ``table``, partitioned by run and scrape
    date, and return them. Without a name the run is named by its rows'
    content. Repeating a run replaces its own rows, with the same ids, and no
    other run's."""
    snapshots = write_once(snapshots, "snapshots")
    if run is None:
        content = F.xxhash64("video_id", "scraped_at", "view_count", "like_count", "comment_count")
        run = snapshots.agg(F.sha1(F.coalesce(F.sum(content.cast("decimal(38,0)")).cast("string"), F.lit("")))).first()[0]
    stored = stored_table(snapshots.sparkSession, table, StructType([*VIEW_TIMESERIES.fields, StructField("run_id", StringType())])).filter(F.col("run_id") != run)
    last, low = stored.agg(F.max("id")).first()[0] or 0, snapshots.agg(F.min("id")).first()[0] or 1
    # Ids continue after the stored history and after other runs' rows.
    numbered = snapshots.withColumn("id", F.col("id") + max(0, last + 1 - low))
    dated = numbered.withColumns({"run_id": F.lit(run), "scrape_date": F.to_date("scraped_at")})
    replace_partitions(dated.sortWithinPartitions("run_id", "scrape_date", *SNAPSHOT_SORT), table, ["run_id", "scrape_date"])
    return numbered.select(*SNAPSHOT_COLUMNS)


@dataclass
class BackfillResult:
    videos: DataFrame
    failed: DataFrame
    counts: DataFrame


def backfill_metadata(videos: DataFrame, video_responses: DataFrame) -> BackfillResult:
    """Fill the six metadata columns of videos without a title from the last
    fetched metadata; the published time is never corrected. Candidates
    without fetched metadata are reported as failed."""
    candidates = videos_missing_metadata(videos)
    meta = latest_metadata(normalize_video_metadata(video_responses)).join(candidates, "video_id", "left_semi")
    found = meta.select("video_id", *VIDEO_METADATA_COLUMNS)
    on_match = {c: new(c) for c in VIDEO_METADATA_COLUMNS}
    merged = keyed_merge(videos, found, "video_id", VIDEOS, on_match, None)
    failed = candidates.join(found.select("video_id"), "video_id", "left_anti")
    counts = found.agg(F.count(F.lit(1)).alias("found")).withColumn(
        "failed", failed.select(F.count(F.lit(1))).scalar())
    return BackfillResult(merged, failed, counts)

