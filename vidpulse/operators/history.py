"""Snapshot history analytics: latest values, daily gains, compaction,
duplicates, regressions and polling gaps.

``view_timeseries`` is the big fact table (one video may hold a tenth of all
rows). Per-video "last snapshot" picks are ``max_by`` aggregates, combined
map-side; windows are used only where consecutive rows must be compared, and
always partitioned by video.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.functions import ts_literal
from vidpulse.operators.windows import last_snapshot_per, time_order


def latest_snapshot(history: DataFrame) -> DataFrame:
    """Each video's latest snapshot (latest ``scraped_at``, then largest id)."""
    return last_snapshot_per(history, ["video_id"])


def end_of_day_snapshots(history: DataFrame) -> DataFrame:
    """Each video's last snapshot per UTC day, with its ``day``."""
    with_day = history.withColumn("day", F.to_date("scraped_at"))
    return last_snapshot_per(with_day, ["video_id", "day"])


def daily_view_gains(history: DataFrame) -> DataFrame:
    """Views gained per video per UTC day from end-of-day snapshots; NULL on
    a video's first day, negative gains kept.

    The per-day pick runs as a map-side combined aggregate (a hot video is
    reduced to one row per day per task before the shuffle); only then are
    consecutive days compared in a window partitioned by video.
    """
    slim = history.select("id", "video_id", "scraped_at", "view_count")
    eod = end_of_day_snapshots(slim).select("video_id", "day", F.col("view_count").alias("end_views"))
    w = Window.partitionBy("video_id").orderBy("day")
    return eod.withColumn("gain", F.col("end_views") - F.lag("end_views").over(w))


def channel_daily_views(gains: DataFrame, videos: DataFrame) -> DataFrame:
    """Daily gains summed per channel, with the number of videos polled."""
    joined = gains.join(videos.select("video_id", "channel_id"), "video_id")
    return joined.groupBy("channel_id", "day").agg(
        F.sum("gain").alias("views_gained"),
        F.count("*").alias("videos_polled"),  # one row per video and day
    )


def downsample_daily(history: DataFrame) -> DataFrame:
    """One snapshot per video per UTC day (the day's last), unchanged."""
    return end_of_day_snapshots(history).drop("day")


def dedupe_snapshots(history: DataFrame) -> DataFrame:
    """Drop polls appended twice: among rows equal in everything but id,
    keep the smallest id."""
    keys = ["video_id", "scraped_at", "view_count", "like_count", "comment_count"]
    return history.groupBy(*keys).agg(F.min("id").alias("id")).select(*history.columns)


def _previous_day_last(per_day: DataFrame, value: str) -> DataFrame:
    """Per (video, day): ``value`` of the video's previous day with data.
    The frame has one row per video and day, so the window is small even for
    a video that holds a large share of all snapshots."""
    w = Window.partitionBy("video_id").orderBy("day")
    return per_day.withColumn(f"prev_{value}", F.lag(value).over(w))


def counter_regressions(history: DataFrame) -> DataFrame:
    """Snapshots whose view count fell below the previous snapshot's.

    Consecutive snapshots are compared inside (video, UTC day) windows, so a
    hot video is spread over one task per day; each day's first snapshot is
    compared with the previous day's last, taken from a per-day aggregate.
    """
    snaps = history.select("id", "video_id", "scraped_at", "view_count").withColumn(
        "day", F.to_date("scraped_at"))
    w = Window.partitionBy("video_id", "day").orderBy("scraped_at", "id")
    within = snaps.withColumn("_prev", F.lag("view_count").over(w))
    last_of_day = snaps.groupBy("video_id", "day").agg(
        F.max_by("view_count", time_order("scraped_at", "id")).alias("last_views"))
    boundary = _previous_day_last(last_of_day, "last_views").select("video_id", "day", "prev_last_views")
    joined = within.join(boundary, ["video_id", "day"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("prev_last_views"))
    return joined.select("id", "video_id", "scraped_at", "view_count", prev.alias("prev_view_count")).filter(
        F.col("view_count") < F.col("prev_view_count"))


def poll_gaps(history: DataFrame) -> DataFrame:
    """Per video: snapshots, first and last poll time and the longest gap
    in whole seconds between consecutive distinct poll times.

    Gaps inside a UTC day come from windows per (video, day); gaps across
    days from each day's first time minus the previous day's last time.
    """
    times = history.groupBy("video_id", "scraped_at").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "day", F.to_date("scraped_at"))
    w = Window.partitionBy("video_id", "day").orderBy("scraped_at")
    inner = times.withColumn(
        "_gap", F.unix_micros("scraped_at") - F.unix_micros(F.lag("scraped_at").over(w)))
    per_day = inner.groupBy("video_id", "day").agg(
        F.sum("_n").alias("_n"), F.min("scraped_at").alias("_first"), F.max("scraped_at").alias("_last"),
        F.max("_gap").alias("_gap"))
    days = _previous_day_last(per_day, "_last").withColumn(
        "_cross", F.unix_micros("_first") - F.unix_micros("prev__last"))
    return days.groupBy("video_id").agg(
        F.sum("_n").alias("snapshots"),
        F.min("_first").alias("first_scraped_at"),
        F.max("_last").alias("last_scraped_at"),
        F.floor(F.greatest(F.max("_gap"), F.max("_cross")) / F.lit(1_000_000)).cast("long").alias("max_gap_seconds"),
    )


def view_gain_since(history: DataFrame, as_of: datetime, window: timedelta) -> DataFrame:
    """``v1 - v0`` per video: the last view count at ``as_of`` minus the last
    at ``as_of - window``; videos lacking either are skipped. One pass: the
    two picks are conditional ``max_by`` aggregates of the same grouping."""
    now = ts_literal(as_of)
    before = ts_literal(as_of - window)
    order = time_order("scraped_at", "id")
    agg = history.filter(F.col("scraped_at") <= now).groupBy("video_id").agg(
        F.max_by("view_count", order).alias("v1"),
        F.max_by(F.when(F.col("scraped_at") <= before, F.col("view_count")),
                 F.when(F.col("scraped_at") <= before, order)).alias("v0"),
        F.max(F.when(F.col("scraped_at") <= before, F.lit(1))).alias("_has0"),
    )
    return agg.filter(F.col("_has0").isNotNull()).select(
        "video_id", (F.col("v1") - F.col("v0")).alias("views_delta"))


def per_video_activity(history: DataFrame) -> DataFrame:
    """Per video: snapshots, first and last view count (by time, then id)."""
    order = time_order("scraped_at", "id")
    return history.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min_by("view_count", order).alias("first_views"),
        F.max_by("view_count", order).alias("last_views"),
    )


def channel_activity_summary(channels: DataFrame, videos: DataFrame, history: DataFrame) -> DataFrame:
    """Per stored channel: videos tracked, active videos, snapshots taken,
    views gained over the tracked span (last minus first snapshot, summed
    over its videos) and the latest poll time.

    Snapshots are reduced to one row per video before they meet the video
    table, then to one row per channel before they meet the channel table.
    """
    per_video = videos.select("video_id", "channel_id", "status", "last_polled_at").join(
        per_video_activity(history.select("id", "video_id", "scraped_at", "view_count")), "video_id", "left")
    per_channel = per_video.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("videos"),
        F.count(F.when(F.col("status") == "active", 1)).alias("active_videos"),
        F.coalesce(F.sum("snapshots"), F.lit(0)).cast("long").alias("snapshots"),
        F.sum(F.col("last_views") - F.col("first_views")).alias("views_gained"),
        F.max("last_polled_at").alias("last_polled_at"),
    )
    zero = F.lit(0).cast("long")
    return channels.select("channel_id").join(per_channel, "channel_id", "left").select(
        "channel_id",
        F.coalesce("videos", zero).alias("videos"),
        F.coalesce("active_videos", zero).alias("active_videos"),
        F.coalesce("snapshots", zero).alias("snapshots"),
        "views_gained", "last_polled_at",
    )


def category_daily_views(gains: DataFrame, videos: DataFrame) -> DataFrame:
    """Daily view gains summed per video category (NULL is its own group),
    with the number of videos polled that day."""
    joined = gains.join(videos.select("video_id", "category_id"), "video_id")
    return joined.groupBy("category_id", "day").agg(
        F.sum("gain").alias("views_gained"),
        F.count("*").alias("videos_polled"),  # one row per video and day
    )
