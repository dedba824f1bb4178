"""Continuous polling: landed view-count replies are applied to the video
queue and the snapshot history as they arrive.

A poll store is a folder with these tables:

- ``videos.parquet``: the video queue, cut into parts by video id;
- ``changes``: the change log, one row per reply and video that it changed;
- ``view_timeseries.parquet``: the snapshots of the replies;
- ``reports`` and ``rejects``: ids requested, returned and vanished per reply,
  and items that gave no snapshot.

Each micro-batch writes its own folders first, from the video table as the
batch before left it, then its new parts, and puts these in place last. A
micro-batch that is replayed after a failure finds its finished parts and only
puts them in place again, or else starts over on an untouched table.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType, TimestampType

from vidpulse import schemas
from vidpulse.operators.aggregates import run_counts
from vidpulse.operators.merge import keyed_merge, new, old
from vidpulse.operators.metrics import cadence
from vidpulse.plans.videos import poll_events, poll_snapshots
from vidpulse.sources.parted import PartedTable
from vidpulse.sources.sinks import SNAPSHOT_SORT, is_written, remove_own, stored_table, write_new, write_once

TRIGGER_INTERVAL = "30 seconds"
PARTS = 64
# Snapshot ids of one micro-batch; 2^23 micro-batches fit into a long.
IDS_PER_BATCH = 1 << 40

CHANGE_LOG = StructType([
    StructField("batch_id", LongType()), StructField("video_id", StringType()), StructField("change", StringType()),
    StructField("polled_at", TimestampType()), StructField("previous_polled_at", TimestampType()),
    StructField("status", StringType()), StructField("next_poll_at", TimestampType()),
    StructField("current_interval_hours", DecimalType(5, 2))])


def read_landed_replies(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """Replies landed as Parquet files, oldest first, as a stream."""
    return (spark.readStream.schema(schemas.VIDEO_RESPONSES)
            .option("maxFilesPerTrigger", files_per_trigger).parquet(path))


def polls_in_order(replies: DataFrame) -> DataFrame:
    """Every mention of a video by a successful reply, with what the earlier
    replies of the same batch left behind.

    ``previous`` is the poll before it (null on the ``first`` mention),
    ``gone`` whether a reply so far missed the video, ``returned_at`` the last
    poll so far that returned it, ``last`` marks the final mention. A group
    holds one small row per reply of the micro-batch at most, even for a video
    that every reply names.
    """
    order = Window.partitionBy("video_id").orderBy("batch_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return poll_events(replies).select(
        "video_id", "batch_id", "returned", F.col("fetched_at").alias("polled_at"),
        F.lag("fetched_at").over(order).alias("previous"), (F.row_number().over(order) == 1).alias("first"),
        F.max(~F.col("returned")).over(so_far).alias("gone"),
        F.last(F.when(F.col("returned"), F.col("fetched_at")), ignorenulls=True).over(so_far).alias("returned_at"),
        F.lead("batch_id").over(order).isNull().alias("last"))


def after_poll() -> dict[str, Column]:
    """A video's queue columns (``old_``) after a poll (``new_``): rescheduled
    by age when returned, deleted for good once missed."""
    age = F.unix_micros(new("returned_at")) - F.unix_micros(old("published_at"))
    interval, next_poll = cadence(age, new("returned_at"))
    return {"status": F.when(new("gone"), F.lit("deleted")).otherwise(old("status")),
            "last_polled_at": new("polled_at"),
            "next_poll_at": F.when(new("returned"), next_poll),
            "current_interval_hours": F.when(new("returned_at").isNotNull(), interval).otherwise(old("current_interval_hours"))}


def changes_by_polls(videos: DataFrame, polls: DataFrame) -> DataFrame:
    """The change log of ``polls`` (:func:`polls_in_order`): one row for each
    video row and reply. Ids without a video row give none."""
    stored = videos.select(*[F.col(c).alias(f"old_{c}") for c in (
        "video_id", "published_at", "status", "last_polled_at", "current_interval_hours")])
    met = stored.join(polls.select(*[F.col(c).alias(f"new_{c}") for c in polls.columns]), old("video_id") == new("video_id"))
    after = after_poll()
    row = {"batch_id": new("batch_id"), "video_id": old("video_id"),
           "change": F.when(new("returned"), "polled").otherwise("vanished"), "polled_at": after["last_polled_at"],
           "previous_polled_at": F.when(new("first"), old("last_polled_at")).otherwise(new("previous")), **after}
    return met.select(*[row[f.name].cast(f.dataType).alias(f.name) for f in CHANGE_LOG.fields])


class PollStore:
    """The tables under ``path``, see the module's description."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.queue = PartedTable(spark, f"{self.path}/videos.parquet", "video_id", schemas.VIDEOS)

    def videos(self) -> DataFrame:
        return self.queue.rows()

    def changes(self) -> DataFrame:
        return stored_table(self.spark, f"{self.path}/changes", CHANGE_LOG).select(*CHANGE_LOG.names)

    def snapshots(self) -> DataFrame:
        return stored_table(self.spark, f"{self.path}/view_timeseries.parquet", schemas.VIEW_TIMESERIES).select(*schemas.SNAPSHOT_COLUMNS)

    def applier(self, last_snapshot_id: int, as_of: datetime) -> Callable[[DataFrame, int], None]:
        """The ``foreachBatch`` function that applies a micro-batch once."""
        staged: list[str] = []  # new parts that this run wrote

        def apply(batch: DataFrame, number: int) -> None:
            merged = f"{self.path}/merges/{number}"
            # Batches before this one are committed and will not be replayed.
            for folder in [s for s in staged if s != merged]:
                remove_own(self.spark, folder)
                staged.remove(folder)
            if not is_written(self.spark, merged):
                staged.append(merged)
                self._prepare(write_once(batch, "replies"), number, merged, last_snapshot_id + number * IDS_PER_BATCH, as_of)
            self.queue.replace_with(merged)
        return apply

    def _prepare(self, replies: DataFrame, number: int, merged: str, last_id: int, as_of: datetime) -> None:
        own = f"micro_batch={number}"
        polls = write_once(polls_in_order(replies), "polls")
        near = self.queue.parts_with(polls)
        changes = write_new(changes_by_polls(near, polls), f"{self.path}/changes/{own}")
        ids = self.spark.range(1).select(F.lit(last_id).alias("id"))
        snapshots, rejects = poll_snapshots(near, replies, ids, as_of)
        # Few files a day, however many tasks made its snapshots.
        write_new(snapshots.withColumn("scrape_date", F.to_date("scraped_at")).hint("rebalance", F.col("scrape_date")),
                  f"{self.path}/view_timeseries.parquet/{own}", ["scrape_date"], SNAPSHOT_SORT)
        write_new(rejects, f"{self.path}/rejects/{own}")
        write_new(run_counts(replies), f"{self.path}/reports/{own}")
        final = polls.filter("last").drop("last", "first", "previous", "batch_id")
        self.queue.stage(keyed_merge(self.queue.parts_with(changes), final, "video_id", schemas.VIDEOS, after_poll(), None), merged)


def poll_reply_stream(replies: DataFrame, videos: DataFrame, history: DataFrame, path: str, checkpoint: str, as_of: datetime,
                      parts: int = PARTS, trigger: dict | None = None) -> StreamingQuery:
    """Apply a stream of ``replies`` to the poll store at ``path``.

    The store starts from ``videos``, and snapshot ids continue after
    ``history``; a restart must pass the same ``history`` and goes on with the
    store's own videos. Replies must arrive in ``batch_id`` order. Snapshots
    without a fetch time get ``as_of``. How many replies a trigger takes does
    not change the tables. ``trigger`` defaults to one every 30 seconds.
    """
    store = PollStore(replies.sparkSession, path)
    store.queue.create(videos.select(*schemas.VIDEOS.names), parts)
    last_id = history.agg(F.max("id")).first()[0] or 0
    # Only ids and counters are needed of the items, so only they are read.
    slim = replies.select("batch_id", "fetched_at", "requested_ids", "ok",
                          F.arrays_zip(F.col("items.id"), F.col("items.statistics")).alias("items"))
    return (slim.writeStream.foreachBatch(store.applier(last_id, as_of)).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": TRIGGER_INTERVAL})).start())
