"""Seed-list switches: archive everything, start empty video and snapshot
tables and load the seeds as the channel table; or remove only the
channels that left the list."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vidpulse.functions import ts_literal
from vidpulse.operators.archive import archive_rows, cascade_delete
from vidpulse.operators.windows import latest_per_key
from vidpulse.plans.channels import seeds_as_channels
from vidpulse.sources.seeds import load_seed_list
from vidpulse.sources.sinks import SNAPSHOT_SORT, VIDEO_QUEUE_SORT, append, has_files, stored_table, write_new

ACTIVE = ["channel_stats", "videos", "view_timeseries"]
ARCHIVES = ["channel_stats_archive", "videos_archive", "view_timeseries_archive"]


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, rows)`` for each named frame, as one small result."""
    frames = [df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"))
              for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def archive_snapshot(channels: DataFrame, videos: DataFrame, history: DataFrame,
                     archives: dict[str, DataFrame | None], as_of: datetime,
                     out: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Append the three active tables to their archives stamped with
    ``as_of``. When all three are empty nothing is appended anywhere.

    ``out`` maps archive names to their locations; rows are appended there
    and the rotation's rows returned. An archive that already has rows of
    this rotation gains none, so a rotation can be repeated.
    """
    if channels.isEmpty() and videos.isEmpty() and history.isEmpty():
        return {}
    if not out:
        return archive_rows(channels, videos, history, archives, as_of)
    spark, name_of = channels.sparkSession, rotation_name(as_of)
    schemas = {name: df.schema for name, df in archive_rows(channels, videos, history, {}, as_of).items()}
    there = {name: stored_table(spark, out[name], schemas[name]) for name in ARCHIVES}
    # Ids continue after both the known archive and what its target holds.
    known = {name: there[name].select("archive_id").unionByName(archives[name].select("archive_id"))
             if archives.get(name) is not None else there[name] for name in ARCHIVES}
    for name, df in archive_rows(channels, videos, history, known, as_of).items():
        if not archived_at(spark, out[name], schemas[name], as_of).isEmpty():
            continue
        if has_files(spark, out[name]):  # an archive that was begun without partitions goes on without them
            append(df, out[name])
        else:
            append(df.withColumn("rotation", F.lit(name_of)), out[name], ["rotation"])
    return {name: archived_at(spark, out[name], schemas[name], as_of) for name in ARCHIVES}


def rotation_name(at: datetime) -> str:
    return f"{at.astimezone(timezone.utc):%Y%m%dT%H%M%S}"


def archived_at(spark: SparkSession, path: str, schema: StructType, at: datetime) -> DataFrame:
    """The rows that the archive at ``path`` gained at one rotation. Only that
    rotation's partition is read; an archive without partitions is searched."""
    stored = stored_table(spark, path, StructType([*schema.fields, StructField("rotation", StringType())]))
    name = F.lit(rotation_name(at))
    return stored.filter((F.coalesce("rotation", name) == name) & (F.col("archived_at") == ts_literal(at))).select(*schema.names)


def restore_rotation(active: dict[str, DataFrame], archives: dict[str, DataFrame], archive_paths: dict[str, str],
                     rotation: datetime, as_of: datetime, out: dict[str, str]) -> dict[str, DataFrame]:
    """Bring the tables archived at ``rotation`` back as the active ones.

    The present active tables are archived first, at ``as_of``, so that this
    can be undone as well. Of a key that was archived twice at the rotation
    the row with the largest ``archive_id`` counts. A rotation without rows
    restores nothing: every returned table is empty and the active tables
    stay, unarchived. ``archive_paths`` says where the stored archives lie,
    ``out`` where new archive rows and the restored tables go.
    """
    spark = active["channel_stats"].sparkSession
    found = {name: archived_at(spark, archive_paths[name], archives[name].schema, rotation) for name in ARCHIVES}
    if all(rows.isEmpty() for rows in found.values()):
        return {name: df.limit(0) for name, df in active.items()}
    archive_snapshot(active["channel_stats"], active["videos"], active["view_timeseries"], archives, as_of, out)
    restored = {}
    for name, key, sort in (("channel_stats", "channel_id", None), ("videos", "video_id", VIDEO_QUEUE_SORT), ("view_timeseries", "original_id", SNAPSHOT_SORT)):
        rows = latest_per_key(found[f"{name}_archive"], [key], ["archive_id"]).withColumnRenamed("original_id", "id")
        restored[name] = write_new(rows.select(*active[name].columns), out[name], sort_by=sort)
    return restored


@dataclass
class RotationResult:
    channels: DataFrame
    videos: DataFrame
    history: DataFrame
    counts_before: DataFrame
    archived: dict[str, DataFrame]
    rejects: DataFrame


def rotate_channels(channels: DataFrame, videos: DataFrame, history: DataFrame,
                    archives: dict[str, DataFrame | None], seeds: DataFrame, as_of: datetime,
                    out: dict[str, str]) -> RotationResult:
    """Switch to a new seed list, writing every output to a new location and
    leaving the inputs untouched: count the active rows, archive all of
    them, start empty video and snapshot tables, and load the seeds as the
    channel table. An empty seed list still archives and empties."""
    counts = write_new(table_counts({"channel_stats": channels, "videos": videos, "view_timeseries": history}),
                       out["counts"])
    archived = archive_snapshot(channels, videos, history, archives, as_of, out)
    new_channels = write_new(seeds_as_channels(seeds, as_of), out["channel_stats"])
    new_videos = write_new(videos.limit(0), out["videos"])
    new_history = write_new(history.limit(0), out["view_timeseries"])
    _, rejects = load_seed_list(seeds)
    return RotationResult(new_channels, new_videos, new_history, counts, archived, rejects)


@dataclass
class CascadeResult:
    channels: DataFrame
    videos: DataFrame
    history: DataFrame
    counts: DataFrame


def remove_unseeded(channels: DataFrame, videos: DataFrame, history: DataFrame, seeds: DataFrame,
                    out: dict[str, str]) -> CascadeResult:
    """Remove channels that left the seed list with their videos and those
    videos' snapshots; write the surviving tables and report the removed
    counts."""
    keep = seeds.select("channel_id")
    ch, vid, hist = cascade_delete(channels, videos, history, keep)
    ch_w = write_new(ch, out["channel_stats"])
    vid_w = write_new(vid, out["videos"], sort_by=VIDEO_QUEUE_SORT)
    hist_w = write_new(hist, out["view_timeseries"], sort_by=SNAPSHOT_SORT)
    removed = table_counts({"channel_stats": channels, "videos": videos, "view_timeseries": history}).join(
        table_counts({"channel_stats": ch_w, "videos": vid_w, "view_timeseries": hist_w})
        .withColumnRenamed("rows", "kept"), "table_name").select(
        "table_name", (F.col("rows") - F.col("kept")).alias("removed"))
    return CascadeResult(ch_w, vid_w, hist_w, removed)
