"""Equality joins between uploads, metadata, polls and channels.

All joins are on keys; Catalyst and AQE choose broadcast or sort-merge from
runtime sizes. Nothing is broadcast by hint unless its size is bounded by
construction (one-row parameter frames).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.operators.normalize import clean_playlist_key
from vidpulse.operators.windows import latest_per_key

ITEM_ORDER = ["batch_id", "item_pos"]


def latest_metadata(metadata: DataFrame) -> DataFrame:
    """The last fetched metadata per video (batch, then position)."""
    return latest_per_key(metadata, ["video_id"], ITEM_ORDER)


def latest_uploads_per_playlist(uploads: DataFrame) -> DataFrame:
    """One upload per (playlist, video): the last listing."""
    return latest_per_key(uploads, ["playlist_id", "video_id"], ITEM_ORDER)


def enrich_uploads(uploads: DataFrame, metadata: DataFrame) -> DataFrame:
    """Left join of uploads with their latest metadata; uploads without
    metadata keep NULLs and fall back to the playlist time."""
    meta = latest_metadata(metadata).drop("batch_id", "item_pos")
    ups = latest_uploads_per_playlist(uploads).select("playlist_id", "video_id", "playlist_added_at")
    joined = ups.join(meta.withColumnRenamed("published_at", "_meta_published_at"), "video_id", "left")
    return joined.select(
        "playlist_id", "video_id",
        F.coalesce("_meta_published_at", "playlist_added_at").alias("published_at"),
        "title", "description", "thumbnail_url", "tags", "category_id", "duration",
    )


def attach_published_at(stats: DataFrame, videos: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each stats row with its video's stored published time, and the stats
    rows whose video is unknown (rejects)."""
    vids = videos.select("video_id", "published_at")
    found = stats.join(vids, "video_id").select(
        "batch_id", "item_pos", "video_id", "scraped_at", "published_at")
    rejects = stats.join(vids, "video_id", "left_anti").select(
        "batch_id", "item_pos", "video_id", F.lit("unknown_video").alias("reason"))
    return found, rejects


def vanished_videos(video_responses: DataFrame) -> DataFrame:
    """Ids a successful request asked for but did not get back, per request.
    Failed requests never mark anything."""
    returned = F.filter(F.transform(F.coalesce(F.col("items"), F.array()), lambda it: it.getField("id")),
                        lambda x: x.isNotNull())
    missing = F.array_except(F.array_distinct(F.col("requested_ids")), returned)
    return (video_responses.filter(F.col("ok"))
            .select("batch_id", F.explode(missing).alias("video_id")))


def split_backfill(candidates: DataFrame, metadata: DataFrame) -> DataFrame:
    """Candidates flagged ``found`` when some fetched metadata names them."""
    fetched = metadata.select("video_id").distinct().withColumn("found", F.lit(True))
    return candidates.select("video_id").join(fetched, "video_id", "left").select(
        "video_id", F.coalesce("found", F.lit(False)).alias("found"))


def playlist_channels(channels: DataFrame) -> DataFrame:
    """Channels with a stored playlist, keyed by the cleaned playlist id."""
    return (channels.filter(F.col("uploads_playlist_id").isNotNull() & (F.col("uploads_playlist_id") != ""))
            .select("channel_id", clean_playlist_key(F.col("uploads_playlist_id")).alias("playlist_id")))


def discover_uploads(channels: DataFrame, uploads: DataFrame) -> DataFrame:
    """Fan each seeded channel out to the uploads its playlist listed; one
    row per (channel, video) from the last listing."""
    joined = playlist_channels(channels).join(uploads, "playlist_id")
    best = latest_per_key(joined.select("channel_id", "video_id", "playlist_added_at", "batch_id", "item_pos"),
                          ["channel_id", "video_id"], ITEM_ORDER)
    return best.select("channel_id", "video_id", "playlist_added_at")


def resolve_trend_videos(run_channels: DataFrame, channel_responses: DataFrame,
                         playlist_responses: DataFrame) -> DataFrame:
    """Trend-run channels -> uploads playlist -> listed video ids.

    The last successful channel item per id names the playlist; the last
    successful reply per playlist lists the videos, in item order.
    """
    from vidpulse.sources.responses import explode_items

    ch = explode_items(channel_responses).select(
        "batch_id", "item_pos", F.col("item.id").alias("channel_id"),
        F.col("item.contentDetails.relatedPlaylists.uploads").alias("playlist_id"))
    ch_last = latest_per_key(ch.filter(F.col("channel_id").isNotNull()), ["channel_id"], ITEM_ORDER).select(
        "channel_id", "playlist_id").filter(F.col("playlist_id").isNotNull())
    pl = (playlist_responses.filter(F.col("ok"))
          .select("batch_id", "items", F.try_element_at("requested_ids", F.lit(1)).alias("playlist_id"))
          .filter(F.col("playlist_id").isNotNull()))
    pl_last = latest_per_key(pl, ["playlist_id"], ["batch_id"])
    pl_items = pl_last.select("playlist_id", F.posexplode("items").alias("item_pos", "item")).select(
        "playlist_id", "item_pos", F.col("item.contentDetails.videoId").alias("video_id")).filter(
        F.col("video_id").isNotNull() & (F.col("video_id") != ""))
    return (run_channels.join(ch_last, "channel_id").join(pl_items, "playlist_id")
            .select("run_id", "pos", "item_pos", "channel_id", "video_id"))


def poll_latency(video_responses: DataFrame, schedule: DataFrame) -> DataFrame:
    """One row per successful request and distinct video it returned, with the
    earliest time the video had been due and the delay in seconds (NULL
    without a schedule row, negative when early)."""
    ids = F.array_distinct(F.filter(F.transform("items", lambda it: it["id"]), lambda v: v.isNotNull() & (v != "")))
    polled = video_responses.filter("ok").select("batch_id", "fetched_at", F.explode(ids).alias("video_id"))
    due = schedule.groupBy("batch_id", "video_id").agg(F.min("scheduled_at").alias("scheduled_at"))
    delay = (F.unix_micros("fetched_at") - F.unix_micros("scheduled_at")) / F.lit(1e6)
    return polled.join(due, ["batch_id", "video_id"], "left").select(
        "batch_id", "video_id", "scheduled_at", "fetched_at", delay.alias("delay_seconds"))
