"""The channel dashboard table and the batch scoring job."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from vidpulse.operators.aggregates import dominant_category
from vidpulse.operators.metrics import (
    channel_age_days, engagement_metrics, engagement_metrics_rounded, with_size_tier,
)
from vidpulse.sources.sinks import write_new

BASE_COLUMNS = ["channel_id", "channel_title", "channel_description", "published_at", "country",
                "total_views", "subscriber_count", "video_count", "processed_at", "created_at"]
LIST_COLUMNS = BASE_COLUMNS + ["avg_views_per_video", "views_per_subscriber", "engagement_ratio",
                               "size_tier", "channel_age_days"]
ENRICHED_COLUMNS = LIST_COLUMNS + ["tier_category"]


def list_channels(channels: DataFrame, as_of: datetime) -> DataFrame:
    """Every channel with rounded KPIs, size tier and age; the videos table
    is not read."""
    df = channels.select(*BASE_COLUMNS)
    df = channel_age_days(with_size_tier(engagement_metrics_rounded(df)), as_of)
    return df.select(*LIST_COLUMNS)


def channels_enriched(channels: DataFrame, videos: DataFrame, as_of: datetime) -> DataFrame:
    """The dashboard table: :func:`list_channels` plus each channel's most
    frequent video category (``tier_category``). The stored
    ``tier_category`` column is ignored.

    The category is an aggregate of ``videos`` per channel (one row per
    channel after a map-side combined count), left-joined on
    ``channel_id``; AQE broadcasts it when it is small at runtime and
    sort-merges otherwise.
    """
    return list_channels(channels, as_of).join(dominant_category(videos), "channel_id", "left").select(
        *ENRICHED_COLUMNS)


ENRICH_COLUMNS = ["avg_views_per_video", "views_per_subscriber", "engagement_ratio", "size_tier"]


def score_channels(channels: DataFrame) -> DataFrame:
    """Every stored channel, unchanged, plus unrounded ratios and a size tier."""
    return with_size_tier(engagement_metrics(channels))


def batch_enrich(channels: DataFrame, output: str) -> DataFrame:
    """Score every channel and replace the enriched output table in full.

    ``output`` is its own table, never the input's location.
    """
    return write_new(score_channels(channels), output)

