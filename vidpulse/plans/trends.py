"""Trend capture: resolve each run's channels to their uploads and record a
wide snapshot of every upload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.operators.joins import resolve_trend_videos
from vidpulse.operators.normalize import explode_channel_ids, trend_record_columns
from vidpulse.operators.windows import latest_per_key
from vidpulse.sources.responses import explode_items

TREND_COLUMNS = ["run_id", "video_id", "channel_title", "project_category", "title", "description",
                 "published_at", "thumbnail_url", "tags", "category_id", "live_broadcast_content",
                 "view_count", "like_count", "comment_count", "duration", "dimension", "definition",
                 "caption", "licensed_content", "projection", "topic_categories", "upload_status",
                 "privacy_status", "embeddable", "public_stats_viewable", "captured_at"]


def capture_trends(trend_runs: DataFrame, channel_responses: DataFrame, playlist_responses: DataFrame,
                   video_responses: DataFrame) -> DataFrame:
    """One trend record per run, channel piece and playlist item, from the
    last successful video item of each listed video; every row of a run
    shares its ``requested_at`` as ``captured_at``."""
    resolved = resolve_trend_videos(explode_channel_ids(trend_runs), channel_responses, playlist_responses)
    items = explode_items(video_responses).filter(F.col("item.id").isNotNull()).select(
        "batch_id", "item_pos", F.col("item.id").alias("video_id"), "item")
    last = latest_per_key(items, ["video_id"], ["batch_id", "item_pos"]).select("video_id", "item")
    runs = trend_runs.select("run_id", "project_category", "requested_at")
    joined = resolved.join(last, "video_id").join(runs, "run_id")
    return joined.select("run_id", "pos", "item_pos", *trend_record_columns(
        F.col("item"), F.col("project_category"), F.col("requested_at"))).select(*TREND_COLUMNS)


def as_trend_table(records: DataFrame) -> DataFrame:
    """Captured records under the trend table's own column names; the run
    that captured them is not part of the table."""
    return records.drop("run_id").withColumnRenamed("category_id", "youtube_category_id")


def trend_category_report(trends: DataFrame) -> DataFrame:
    """What each project captured per video category. Captures are rows of the
    trend table; counts are summed over the group's videos, each once, as they
    were at its latest capture. Rows without a category are a group of their own."""
    keys, newest = ["project_category", "youtube_category_id"], F.struct("captured_at", "id")
    counts = ["view_count", "like_count", "comment_count"]
    videos = trends.groupBy(*keys, "video_id").agg(
        F.count("*").alias("captures"), F.max_by(F.struct(*counts), newest).alias("last"),
        F.min("captured_at").alias("first_at"), F.max("captured_at").alias("last_at"))
    return videos.groupBy(*keys).agg(
        F.sum("captures").alias("captures"), F.count("video_id").alias("videos"), *[F.sum(f"last.{c}").alias(c) for c in counts],
        F.min("first_at").alias("first_captured_at"), F.max("last_at").alias("last_captured_at"))


def with_trend_ids(records: DataFrame, trends: DataFrame | None) -> DataFrame:
    """New unique ids for appended trend rows, after the largest stored id."""
    base = F.lit(0).cast("long") if trends is None else F.coalesce(
        trends.select(F.max("id")).scalar(), F.lit(0).cast("long"))
    return records.select((base + F.monotonically_increasing_id() + 1).alias("id"), *records.columns)
