"""Archive rotation, cascading deletes and growth across rotations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.functions import strip_ws, ts_literal


def with_archive_ids(rows: DataFrame, archive: DataFrame | None, as_of: datetime) -> DataFrame:
    """Stamp rows for an archive: ``archive_id`` unique and above every id
    already in ``archive``, ``archived_at`` = ``as_of``.

    Ids come from ``monotonically_increasing_id`` (unique per partition and
    row, deterministic for a given scan) on top of the archive's largest id,
    a scalar subquery; no global sort is needed for uniqueness.
    """
    if archive is not None:
        base = F.coalesce(archive.select(F.max("archive_id")).scalar(), F.lit(0).cast("long"))
    else:
        base = F.lit(0).cast("long")
    return rows.select(
        (base + F.monotonically_increasing_id() + F.lit(1)).alias("archive_id"),
        ts_literal(as_of).alias("archived_at"),
        *rows.columns,
    )


def archive_rows(channels: DataFrame, videos: DataFrame, history: DataFrame,
                 archives: dict[str, DataFrame | None], as_of: datetime) -> dict[str, DataFrame]:
    """The rows each archive gains at a rotation: every column of the
    channel and video tables, and the snapshots with ``id`` renamed
    ``original_id``."""
    snaps = history.withColumnRenamed("id", "original_id")
    return {
        "channel_stats_archive": with_archive_ids(channels, archives.get("channel_stats_archive"), as_of),
        "videos_archive": with_archive_ids(videos, archives.get("videos_archive"), as_of),
        "view_timeseries_archive": with_archive_ids(snaps, archives.get("view_timeseries_archive"), as_of),
    }


def cascade_delete(channels: DataFrame, videos: DataFrame, history: DataFrame,
                   keep_ids: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove channels whose id is not in ``keep_ids`` (a one-column frame of
    channel ids, trimmed), with their videos and those videos' snapshots.
    Videos of unknown channels and snapshots of unknown videos stay."""
    keep = keep_ids.select(strip_ws(F.col("channel_id")).alias("channel_id")).distinct()
    removed_channels = channels.select("channel_id").join(keep, "channel_id", "left_anti")
    surviving_channels = channels.join(removed_channels, "channel_id", "left_anti").select(*channels.columns)
    removed_videos = videos.join(removed_channels, "channel_id", "left_semi").select("video_id")
    surviving_videos = videos.join(removed_channels, "channel_id", "left_anti").select(*videos.columns)
    surviving_history = history.join(removed_videos, "video_id", "left_anti").select(*history.columns)
    return surviving_channels, surviving_videos, surviving_history


def channel_growth_between_rotations(archive: DataFrame) -> DataFrame:
    """Per channel, subscriber and view change from each archived rotation
    to the next (negative kept)."""
    w = Window.partitionBy("channel_id").orderBy("archived_at", "archive_id")
    df = archive.select("channel_id", "archived_at", "archive_id", "subscriber_count", "total_views").withColumns({
        "prev_archived_at": F.lag("archived_at").over(w),
        "_prev_subs": F.lag("subscriber_count").over(w),
        "_prev_views": F.lag("total_views").over(w),
        "_rn": F.row_number().over(w),
    })
    return df.filter(F.col("_rn") > 1).select(
        "channel_id", "archived_at", "prev_archived_at",
        (F.col("subscriber_count") - F.col("_prev_subs")).alias("subscriber_delta"),
        (F.col("total_views") - F.col("_prev_views")).alias("views_delta"),
    )
