"""Channel table maintenance: refresh from API replies, the producer's
upsert, seed-list merges and seed-switch previews."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.functions import parse_iso_ts, strip_ws
from vidpulse.operators.lookups import active_channels
from vidpulse.operators.merge import keyed_merge, new, stamp
from vidpulse.operators.normalize import normalize_channel_records, normalize_channel_refresh
from vidpulse.operators.windows import first_per_key, latest_per_key, request_batches
from vidpulse.schemas import CHANNEL_STATS
from vidpulse.sources.seeds import latest_seed_per_channel, load_seed_list

ITEM_ORDER = ["batch_id", "item_pos"]
SNIPPET_AND_COUNTS = ["channel_title", "channel_description", "published_at", "country",
                      "total_views", "subscriber_count", "video_count"]


@dataclass
class ChannelMerge:
    channels: DataFrame
    rejects: DataFrame
    requests: DataFrame | None = None


def channel_requests(channels: DataFrame, size: int = 50) -> DataFrame:
    """The channels to refresh (a stored uploads playlist), cut into API
    requests of ``size`` ids in id order."""
    return request_batches(active_channels(channels), ["channel_id"], "channel_id", size)


def refresh_channel_stats(channels: DataFrame, channel_responses: DataFrame, as_of: datetime) -> ChannelMerge:
    """Apply refresh replies: per id the last item (batch, position) wins and
    overwrites the snippet fields and counts (NULLs too); ``processed_at`` is
    ``as_of``. New ids are inserted with ``created_at`` = ``as_of``."""
    rows, rejects = normalize_channel_refresh(channel_responses)
    changes = latest_per_key(rows, ["channel_id"], ITEM_ORDER)
    on_match = {c: new(c) for c in SNIPPET_AND_COUNTS}
    on_match["processed_at"] = stamp(as_of)
    on_insert = dict(on_match, created_at=stamp(as_of))
    merged = keyed_merge(channels, changes, "channel_id", CHANNEL_STATS, on_match, on_insert)
    return ChannelMerge(merged, rejects, channel_requests(channels))


def upsert_channel_records(channels: DataFrame, channel_responses: DataFrame, as_of: datetime) -> ChannelMerge:
    """The producer's upsert of normalised channel records: titles and
    counts from each channel's last record; published time and country are
    insert-only and come from its first record."""
    records, rejects = normalize_channel_records(channel_responses, as_of)
    last = latest_per_key(records, ["channel_id"], ITEM_ORDER)
    first = first_per_key(records.select("channel_id", "published_at", "country", *ITEM_ORDER),
                          ["channel_id"], ITEM_ORDER).select(
        "channel_id", F.col("published_at").alias("first_published_at"), F.col("country").alias("first_country"))
    changes = last.join(first, "channel_id")
    on_match = {c: new(c) for c in ["channel_title", "channel_description", "total_views",
                                    "subscriber_count", "video_count"]}
    on_match["processed_at"] = stamp(as_of)
    on_insert = dict(on_match, created_at=stamp(as_of),
                     published_at=parse_iso_ts(new("first_published_at")), country=new("first_country"))
    merged = keyed_merge(channels, changes, "channel_id", CHANNEL_STATS, on_match, on_insert)
    return ChannelMerge(merged, rejects)


def upsert_seeds(channels: DataFrame, seeds: DataFrame, as_of: datetime) -> ChannelMerge:
    """Merge the cleaned seed list (last line per id) into the channel table
    without clearing it."""
    accepted, rejects = load_seed_list(seeds)
    changes = latest_seed_per_channel(accepted)
    on_match = {
        "channel_title": new("channel_title"), "title": new("channel_title"), "country": new("country"),
        "subscriber_count": new("subscriber_count"), "total_views": new("total_views"),
        "uploads_playlist_id": new("uploads_playlist_id"), "processed_at": stamp(as_of),
    }
    on_insert = dict(on_match, video_count=F.lit(0), created_at=stamp(as_of))
    merged = keyed_merge(channels, changes, "channel_id", CHANNEL_STATS, on_match, on_insert)
    return ChannelMerge(merged, rejects)


def seeds_as_channels(seeds: DataFrame, as_of: datetime) -> DataFrame:
    """A channel table made only of the cleaned seeds (last line per id)."""
    accepted, _ = load_seed_list(seeds)
    s = latest_seed_per_channel(accepted)
    ts = stamp(as_of)
    cols = {
        "channel_id": F.col("channel_id"), "channel_title": F.col("channel_title"),
        "channel_description": F.lit(None), "published_at": F.lit(None), "country": F.col("country"),
        "total_views": F.col("total_views"), "subscriber_count": F.col("subscriber_count"),
        "video_count": F.lit(0), "processed_at": ts, "created_at": ts, "title": F.col("channel_title"),
        "tier_category": F.lit(None), "uploads_playlist_id": F.col("uploads_playlist_id"),
        "last_checked_at": F.lit(None),
    }
    return s.select(*[cols[f.name].cast(f.dataType).alias(f.name) for f in CHANNEL_STATS.fields])


def seed_diff(channels: DataFrame, seeds: DataFrame) -> DataFrame:
    """Which channels a seed switch adds, drops or changes."""
    accepted, _ = load_seed_list(seeds)
    s = latest_seed_per_channel(accepted)
    playlist = strip_ws(F.col("uploads_playlist_id"))
    stored = channels.select(
        "channel_id", "channel_title", "country", "subscriber_count", "total_views",
        F.when(playlist != "", F.substring_index(playlist, "=", -1)).alias("uploads_playlist_id"))
    compared = ["channel_title", "country", "subscriber_count", "total_views", "uploads_playlist_id"]
    a = s.select("channel_id", *[F.col(c).alias(f"s_{c}") for c in compared]).withColumn("_s", F.lit(True))
    b = stored.select("channel_id", *[F.col(c).alias(f"c_{c}") for c in compared]).withColumn("_c", F.lit(True))
    j = a.join(b, "channel_id", "full")
    same = F.lit(True)
    for c in compared:
        same = same & F.col(f"s_{c}").eqNullSafe(F.col(f"c_{c}"))
    change = (F.when(F.col("_c").isNull(), F.lit("added"))
              .when(F.col("_s").isNull(), F.lit("dropped"))
              .when(~same, F.lit("changed")))
    return j.select("channel_id", change.alias("change")).filter(F.col("change").isNotNull())
