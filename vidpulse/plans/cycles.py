"""Ingestion and polling in turn, each on the tables the last run left.

A store is a folder with the channel and video tables that each run wrote,
one snapshot table for all runs, and a log of the finished runs. The log
says up to when replies have been applied, so each run picks its own, and a
run that is repeated changes nothing.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from vidpulse.functions import ts_literal
from vidpulse.plans.channels import refresh_channel_stats
from vidpulse.plans.videos import append_snapshots, poll_cycle, upsert_videos
from vidpulse.schemas import CHANNEL_STATS, SNAPSHOT_COLUMNS, VIDEOS, VIEW_TIMESERIES
from vidpulse.session import scratch_path
from vidpulse.sources.sinks import VIDEO_QUEUE_SORT, append, stored_table, write_new

# ``at`` is the ingestion's time, for its polls too; the two tables are those the run left.
RUN_LOG = StructType([StructField("run_no", LongType()), StructField("kind", StringType()), StructField("at", TimestampType()),
                      StructField("channels", StringType()), StructField("videos", StringType())])


def fetched_between(replies: DataFrame, since: datetime | None, until: datetime | None) -> DataFrame:
    """Replies fetched from ``since`` on and before ``until`` (None: no bound)."""
    if since is not None:
        replies = replies.filter(F.col("fetched_at") >= ts_literal(since))
    if until is not None:
        replies = replies.filter(F.col("fetched_at") < ts_literal(until))
    return replies


class CycleStore:
    """The tables of past runs under ``path``. ``channels`` is the channel
    table before the first run; the video and snapshot tables start empty."""

    def __init__(self, spark: SparkSession, path: str, channels: DataFrame):
        self.spark, self.path, self.first_channels = spark, path.rstrip("/"), channels
        self.snapshots = f"{self.path}/view_timeseries.parquet"

    @property
    def log(self) -> DataFrame:
        return stored_table(self.spark, f"{self.path}/runs", RUN_LOG)

    @property
    def history(self) -> DataFrame:
        """The snapshots of all finished runs."""
        runs = self.log.select(F.concat("kind", F.date_format("at", "'-'yyyyMMdd'T'HHmmss")).alias("run_id"))
        stored = stored_table(self.spark, self.snapshots, StructType([*VIEW_TIMESERIES.fields, StructField("run_id", StringType())]))
        return stored.join(runs, "run_id", "left_semi").select(*SNAPSHOT_COLUMNS)

    def last_run(self, kind: str | None = None) -> Row | None:
        log = self.log if kind is None else self.log.filter(F.col("kind") == kind)
        return log.orderBy(F.desc("run_no")).first()

    def finished(self, kind: str, at: datetime) -> bool:
        return not self.log.filter((F.col("kind") == kind) & (F.col("at") == ts_literal(at))).isEmpty()

    def tables(self) -> tuple[DataFrame, DataFrame]:
        """The current channel and video tables."""
        last = self.last_run()
        if last is None:
            return self.first_channels, self.spark.createDataFrame([], VIDEOS)
        channels = self.spark.read.schema(CHANNEL_STATS).parquet(last["channels"]) if last["channels"] else self.first_channels
        return channels, self.spark.read.schema(VIDEOS).parquet(last["videos"])

    def new_folder(self, kind: str, at: datetime) -> str:
        """Where one attempt of a run writes."""
        return f"{self.path}/{kind}-{at:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"

    def finish(self, kind: str, at: datetime, channels: str | None, videos: str) -> None:
        """Enter a run whose tables are written. What an interrupted run left
        behind is in no log, so nobody reads it."""
        last = self.last_run()
        row = self.spark.range(1).select(F.lit(last["run_no"] + 1 if last else 1).cast("long").alias("run_no"), F.lit(kind).alias("kind"),
                                         ts_literal(at).alias("at"), F.lit(channels).cast("string").alias("channels"), F.lit(videos).alias("videos"))
        append(row, f"{self.path}/runs")


def ingest(store: CycleStore, channel_replies: DataFrame, playlist_replies: DataFrame, video_replies: DataFrame, at: datetime) -> None:
    """Refresh the channels and enqueue their latest uploads from the replies
    fetched before ``at`` and not before the last ingestion."""
    if store.finished("ingest", at):
        return
    last = store.last_run("ingest")
    since = last["at"] if last else None
    channels, videos = store.tables()
    folder = store.new_folder("ingest", at)
    refreshed = refresh_channel_stats(channels, fetched_between(channel_replies, since, at), at)
    written = write_new(refreshed.channels, f"{folder}/channel_stats.parquet")
    write_new(refreshed.rejects, f"{folder}/rejects")
    merged = upsert_videos(videos, written, fetched_between(playlist_replies, since, at), fetched_between(video_replies, since, at), at)
    write_new(merged, f"{folder}/videos.parquet", sort_by=VIDEO_QUEUE_SORT)
    store.finish("ingest", at, f"{folder}/channel_stats.parquet", f"{folder}/videos.parquet")


def poll(store: CycleStore, video_replies: DataFrame, at: datetime, until: datetime | None) -> None:
    """Apply the video replies fetched from the ingestion ``at`` until the
    next one as polls, and append their snapshots."""
    if store.finished("poll", at):
        return
    _, videos = store.tables()
    last = store.last_run()
    folder = store.new_folder("poll", at)
    # Snapshots that an interrupted attempt of this run appended are replaced.
    result = poll_cycle(videos, fetched_between(video_replies, at, until), store.history, at)
    append_snapshots(result.snapshots, store.snapshots, f"poll-{at:%Y%m%dT%H%M%S}")
    write_new(result.rejects, f"{folder}/rejects")
    write_new(result.counts, f"{folder}/run_counts")
    write_new(result.videos, f"{folder}/videos.parquet", sort_by=VIDEO_QUEUE_SORT)
    store.finish("poll", at, last["channels"] if last else None, f"{folder}/videos.parquet")


def replay_cycles(channels: DataFrame, channel_replies: DataFrame, playlist_replies: DataFrame, video_replies: DataFrame,
                  times: list[datetime], path: str | None = None) -> CycleStore:
    """Ingest at each of ``times`` and apply the replies between them as
    polls; all replies after the last ingestion are polls of its own.

    Runs that the store at ``path`` has are skipped, so a replay that stopped
    goes on where it was, and one that is repeated changes nothing.
    """
    spark = channels.sparkSession
    store = CycleStore(spark, path or scratch_path(spark, "replay_cycles"), channels)
    for at, until in zip(times, [*times[1:], None]):
        ingest(store, channel_replies, playlist_replies, video_replies, at)
        poll(store, video_replies, at, until)
    return store
