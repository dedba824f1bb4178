"""Filters, ordered reads and leaderboards served to the dashboard and to
the jobs. Sorted outputs end with the key as a tie-breaker; "top k" uses
``orderBy().limit()`` which Spark plans as a per-task top-k merge
(TakeOrderedAndProject), never a full sort."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.functions import ts_literal
from vidpulse.schemas import VIDEO_QUEUE_COLUMNS


def active_channels(channels: DataFrame) -> DataFrame:
    """Channels with a stored uploads playlist (neither NULL nor '')."""
    return (channels.filter(F.col("uploads_playlist_id").isNotNull() & (F.col("uploads_playlist_id") != ""))
            .select("channel_id", "uploads_playlist_id").orderBy("channel_id"))


def due_videos(videos: DataFrame, as_of: datetime, any_status: bool = False) -> DataFrame:
    """Videos whose next poll time is at or before ``as_of`` (NULL is never
    due), active only unless ``any_status``; ordered by time, then id."""
    cond = F.col("next_poll_at") <= ts_literal(as_of)
    if not any_status:
        cond = cond & (F.col("status") == "active")
    cols = ["video_id", "published_at", "next_poll_at"] + (["status"] if any_status else [])
    return videos.filter(cond).select(*cols).orderBy("next_poll_at", "video_id")


def videos_missing_metadata(videos: DataFrame, limit: int | None = None) -> DataFrame:
    """Videos with a NULL title, the only backfill signal, by id."""
    out = videos.filter(F.col("title").isNull()).select("video_id").orderBy("video_id")
    return out.limit(limit) if limit is not None else out


def _busiest(df: DataFrame, key: str) -> DataFrame:
    """A one-row frame: the key value with the most rows (ties: smallest)."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .orderBy(F.desc("_n"), F.asc(key)).limit(1).select(key))


def channel_videos(videos: DataFrame, channel_id: str | DataFrame) -> DataFrame:
    """One channel's videos in any status, newest first."""
    rows = _filter_on(videos, "channel_id", channel_id)
    return rows.select(*VIDEO_QUEUE_COLUMNS).orderBy(F.desc("published_at"), "video_id")


def video_trajectory(history: DataFrame, video_id: str | DataFrame) -> DataFrame:
    """One video's snapshots, oldest first."""
    return _filter_on(history, "video_id", video_id).orderBy("scraped_at", "id")


def _filter_on(df: DataFrame, key: str, value: str | DataFrame) -> DataFrame:
    if isinstance(value, DataFrame):
        # A one-row parameter frame: a broadcast semi join keeps the plan lazy.
        return df.join(F.broadcast(value.select(key)), key, "left_semi").select(*df.columns)
    return df.filter(F.col(key) == F.lit(value))


def busiest_value(df: DataFrame, key: str) -> DataFrame:
    return _busiest(df, key)


def channels_in_country(channels: DataFrame, country: str) -> DataFrame:
    return channels.filter(F.col("country") == F.lit(country))


def stale_channels(channels: DataFrame, cutoff: datetime) -> DataFrame:
    """Channels not refreshed since ``cutoff``, freshest first."""
    return (channels.filter(F.col("processed_at") < ts_literal(cutoff))
            .select("channel_id", "channel_title", "processed_at")
            .orderBy(F.desc("processed_at"), "channel_id"))


def archived_channels(archive: DataFrame) -> DataFrame:
    return archive.orderBy(F.desc("archived_at"), "archive_id")


def archived_videos(archive: DataFrame, channel_id: str | DataFrame) -> DataFrame:
    return _filter_on(archive, "channel_id", channel_id).select(
        "archive_id", "archived_at", "video_id", "published_at", "status", "current_interval_hours")


def archived_trajectory(archive: DataFrame, video_id: str | DataFrame) -> DataFrame:
    return (_filter_on(archive, "video_id", video_id)
            .select("original_id", "scraped_at", "view_count", "like_count", "comment_count", "archived_at")
            .orderBy("scraped_at", "original_id"))


def top_k(df: DataFrame, order: list[Column], k: int, columns: list[str | Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank``.

    ``limit`` after ``orderBy`` runs as a per-task top-k and one small merge;
    the rank is then numbered over at most ``k`` rows.
    """
    from pyspark.sql import Window

    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select("rank", *columns)


def top_by_subscribers(channels: DataFrame, k: int = 10) -> DataFrame:
    from vidpulse.operators.metrics import rounded_kpis

    ranked = channels.withColumn("engagement_ratio", rounded_kpis()["engagement_ratio"])
    return top_k(ranked, [F.desc("subscriber_count"), F.asc("channel_id")], k,
                 ["channel_id", "channel_title", "subscriber_count", "engagement_ratio"])


def top_by_views(channels: DataFrame, k: int = 10) -> DataFrame:
    return top_k(channels, [F.desc("total_views"), F.asc("channel_id")], k,
                 ["channel_id", "channel_title", "total_views"])


def overdue_videos(videos: DataFrame, as_of: datetime, grace_minutes: int = 60) -> DataFrame:
    """Active videos whose next poll is more than ``grace_minutes`` past at
    ``as_of``: the polling queue's backlog, most overdue first."""
    now = ts_literal(as_of)
    late = F.col("next_poll_at") < now - F.expr(f"INTERVAL {int(grace_minutes)} MINUTES")
    overdue = F.floor((F.unix_micros(now) - F.unix_micros("next_poll_at")) / F.lit(60_000_000)).cast("long")
    return (videos.filter((F.col("status") == "active") & late)
            .select("video_id", "channel_id", "next_poll_at", overdue.alias("overdue_minutes"))
            .orderBy("next_poll_at", "video_id"))
