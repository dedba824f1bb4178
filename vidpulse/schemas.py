"""Declared schemas of every table, landed reply and topic message.

Nothing is inferred: readers pass these schemas, so a drifting file fails
loudly instead of silently changing types. API counters are declared as
text because the API sends them as strings; they are cast by the
normalisers with explicit rules.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BinaryType, BooleanType, DecimalType, IntegerType, LongType,
    MapType, StringType, StructField, StructType, TimestampType,
)

S, L, I, TS, B = StringType(), LongType(), IntegerType(), TimestampType(), BooleanType()
INTERVAL = DecimalType(5, 2)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in fields])


CHANNEL_STATS = _struct(
    ("channel_id", S), ("channel_title", S), ("channel_description", S),
    ("published_at", TS), ("country", S), ("total_views", L),
    ("subscriber_count", L), ("video_count", I), ("processed_at", TS),
    ("created_at", TS), ("title", S), ("tier_category", S),
    ("uploads_playlist_id", S), ("last_checked_at", TS),
)
CHANNEL_COLUMNS = [f.name for f in CHANNEL_STATS.fields]

VIDEOS = _struct(
    ("video_id", S), ("channel_id", S), ("published_at", TS), ("status", S),
    ("last_polled_at", TS), ("next_poll_at", TS),
    ("current_interval_hours", INTERVAL), ("created_at", TS), ("title", S),
    ("description", S), ("thumbnail_url", S), ("tags", ArrayType(S)),
    ("category_id", S), ("duration", S),
)
VIDEO_COLUMNS = [f.name for f in VIDEOS.fields]
VIDEO_QUEUE_COLUMNS = VIDEO_COLUMNS[:8]
VIDEO_METADATA_COLUMNS = ["title", "description", "thumbnail_url", "tags",
                          "category_id", "duration"]

VIEW_TIMESERIES = _struct(
    ("id", L), ("video_id", S), ("scraped_at", TS), ("view_count", L),
    ("like_count", L), ("comment_count", L),
)
SNAPSHOT_COLUMNS = [f.name for f in VIEW_TIMESERIES.fields]

CHANNEL_STATS_ARCHIVE = StructType(
    [StructField("archive_id", L), StructField("archived_at", TS)] + CHANNEL_STATS.fields)
VIDEOS_ARCHIVE = StructType(
    [StructField("archive_id", L), StructField("archived_at", TS)] + VIDEOS.fields)
VIEW_TIMESERIES_ARCHIVE = _struct(
    ("archive_id", L), ("archived_at", TS), ("original_id", L), ("video_id", S),
    ("scraped_at", TS), ("view_count", L), ("like_count", L), ("comment_count", L),
)

VIDEO_TRENDS = _struct(
    ("id", L), ("video_id", S), ("channel_title", S), ("project_category", S),
    ("title", S), ("description", S), ("published_at", TS), ("thumbnail_url", S),
    ("tags", ArrayType(S)), ("youtube_category_id", S), ("live_broadcast_content", S),
    ("view_count", L), ("like_count", L), ("comment_count", L), ("duration", S),
    ("dimension", S), ("definition", S), ("caption", S), ("licensed_content", B),
    ("projection", S), ("topic_categories", ArrayType(S)), ("upload_status", S),
    ("privacy_status", S), ("embeddable", B), ("public_stats_viewable", B),
    ("captured_at", TS),
)

# What the poll queue held when each video request was sent.
POLL_SCHEDULE = _struct(("schedule_id", L), ("batch_id", L), ("video_id", S), ("scheduled_at", TS))

# The seed list as landed: one row per CSV line, every field still text.
CHANNEL_SEEDS = _struct(
    ("line_no", L), ("channel_id", S), ("channel_title", S), ("country", S),
    ("subscriber_count", S), ("total_views", S), ("uploads_playlist_id", S),
)
SEED_CSV = _struct(
    ("channel_id", S), ("channel_title", S), ("country", S),
    ("subscriber_count", S), ("total_views", S), ("uploads_playlist_id", S),
)

# The channel topic as landed (the Kafka source's columns).
CHANNEL_MESSAGES = _struct(
    ("partition", I), ("offset", L), ("timestamp", TS), ("key", BinaryType()),
    ("value", BinaryType()),
)

# The JSON record carried by a channel message. Counters are whole numbers;
# both times are ISO-8601 text and are parsed after decoding.
CHANNEL_RECORD = _struct(
    ("channel_id", S), ("channel_title", S), ("channel_description", S),
    ("published_at", S), ("country", S), ("total_views", L),
    ("subscriber_count", L), ("video_count", L), ("processed_at", S),
)

# API items. Leaves are strings, counters included.
CHANNEL_ITEM = _struct(
    ("id", S),
    ("snippet", _struct(("title", S), ("description", S), ("publishedAt", S), ("country", S))),
    ("statistics", _struct(("viewCount", S), ("subscriberCount", S), ("videoCount", S))),
    ("contentDetails", _struct(("relatedPlaylists", _struct(("uploads", S))))),
)
PLAYLIST_ITEM = _struct(
    ("snippet", _struct(("publishedAt", S), ("resourceId", _struct(("videoId", S))))),
    ("contentDetails", _struct(("videoId", S))),
)
THUMBNAIL = _struct(("url", S))
VIDEO_ITEM = _struct(
    ("id", S),
    ("snippet", _struct(
        ("publishedAt", S), ("channelTitle", S), ("title", S), ("description", S),
        ("categoryId", S), ("liveBroadcastContent", S), ("tags", ArrayType(S)),
        ("thumbnails", MapType(S, THUMBNAIL)),
    )),
    ("statistics", _struct(("viewCount", S), ("likeCount", S), ("commentCount", S))),
    ("contentDetails", _struct(
        ("duration", S), ("dimension", S), ("definition", S), ("caption", S),
        ("projection", S), ("licensedContent", B),
    )),
    ("status", _struct(
        ("uploadStatus", S), ("privacyStatus", S), ("embeddable", B),
        ("publicStatsViewable", B),
    )),
    ("topicDetails", _struct(("topicCategories", ArrayType(S)))),
)


def response_schema(item: StructType) -> StructType:
    """A landed reply: one row per API request, items as returned."""
    return _struct(
        ("batch_id", L), ("fetched_at", TS), ("requested_ids", ArrayType(S)),
        ("ok", B), ("items", ArrayType(item)),
    )


CHANNEL_RESPONSES = response_schema(CHANNEL_ITEM)
PLAYLIST_RESPONSES = response_schema(PLAYLIST_ITEM)
VIDEO_RESPONSES = response_schema(VIDEO_ITEM)

TREND_RUNS = _struct(
    ("run_id", L), ("project_category", S), ("channel_ids", S), ("requested_at", TS),
)

TABLES: dict[str, StructType] = {
    "channel_stats": CHANNEL_STATS,
    "videos": VIDEOS,
    "view_timeseries": VIEW_TIMESERIES,
    "channel_stats_archive": CHANNEL_STATS_ARCHIVE,
    "videos_archive": VIDEOS_ARCHIVE,
    "view_timeseries_archive": VIEW_TIMESERIES_ARCHIVE,
    "channel_seeds": CHANNEL_SEEDS,
    "channel_messages": CHANNEL_MESSAGES,
    "channel_responses": CHANNEL_RESPONSES,
    "playlist_responses": PLAYLIST_RESPONSES,
    "video_responses": VIDEO_RESPONSES,
    "trend_runs": TREND_RUNS,
    "video_trends": VIDEO_TRENDS,
    "poll_schedule": POLL_SCHEDULE,
}
