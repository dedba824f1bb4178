"""Payload normalisation: nested API items and topic records into flat,
typed rows. Each normaliser keeps the default rules of the job it serves
(missing text as '' in one, NULL in another), and counters that are present
but not integers reject the item with a reason instead of becoming 0."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.functions import (
    best_thumbnail, counter_or_zero, parse_iso_ts, strip_ws, trend_thumbnail,
    ts_literal,
)
from vidpulse.sources.responses import explode_items

CHANNEL_COUNTERS = [("total_views", "viewCount"), ("subscriber_count", "subscriberCount"),
                    ("video_count", "videoCount")]
VIDEO_COUNTERS = [("view_count", "viewCount"), ("like_count", "likeCount"),
                  ("comment_count", "commentCount")]


def _with_counters(items: DataFrame, counters: list[tuple[str, str]], blank_is_zero: bool) -> DataFrame:
    cols, bad = {}, []
    for out, field in counters:
        value, is_bad = counter_or_zero(F.col(f"item.statistics.{field}"), blank_is_zero)
        if out == "video_count":  # stored as a 32-bit number
            is_bad |= value > (1 << 31) - 1
        cols[out] = value
        bad.append(F.when(is_bad, F.lit(f"bad_{out}")))
    return items.withColumns(cols).withColumn("_reason", F.coalesce(*bad))


def _split(df: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    ok = df.filter(F.col("_reason").isNull()).select(*columns)
    rejects = df.filter(F.col("_reason").isNotNull()).select(
        "batch_id", "item_pos", F.col("_reason").alias("reason"))
    return ok, rejects


CHANNEL_RECORD_COLUMNS = ["batch_id", "item_pos", "channel_id", "channel_title",
                          "channel_description", "published_at", "country", "total_views",
                          "subscriber_count", "video_count", "processed_at"]


def normalize_channel_records(channel_responses: DataFrame, as_of: datetime) -> tuple[DataFrame, DataFrame]:
    """The producer's flat channel record per item of each successful reply.

    Text fields (id and published time included) are '' when absent and
    stay text; counts are 0 when absent; a present counter that is not an
    integer ('' too) rejects the item. ``processed_at`` is one extraction
    time for the whole run. Returns ``(records, rejects)``.
    """
    items = explode_items(channel_responses)
    text = {
        "channel_id": F.col("item.id"),
        "channel_title": F.col("item.snippet.title"),
        "channel_description": F.col("item.snippet.description"),
        "published_at": F.col("item.snippet.publishedAt"),
        "country": F.col("item.snippet.country"),
    }
    df = items.withColumns({k: F.coalesce(v, F.lit("")) for k, v in text.items()})
    df = _with_counters(df, CHANNEL_COUNTERS, blank_is_zero=False)
    df = df.withColumn("processed_at", ts_literal(as_of))
    return _split(df, CHANNEL_RECORD_COLUMNS)


CHANNEL_REFRESH_COLUMNS = ["batch_id", "item_pos", "channel_id", "channel_title",
                           "channel_description", "published_at", "country", "total_views",
                           "subscriber_count", "video_count"]


def normalize_channel_refresh(channel_responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The refresh job's channel rows: items without an id are dropped, an
    absent title is '', other absent text stays NULL, the published time is
    parsed, and absent, NULL or '' counters are 0. Returns
    ``(rows, rejects)``."""
    items = explode_items(channel_responses).filter(
        F.col("item.id").isNotNull() & (F.col("item.id") != ""))
    df = items.withColumns({
        "channel_id": F.col("item.id"),
        "channel_title": F.coalesce(F.col("item.snippet.title"), F.lit("")),
        "channel_description": F.col("item.snippet.description"),
        "published_at": parse_iso_ts(F.col("item.snippet.publishedAt")),
        "country": F.col("item.snippet.country"),
    })
    df = _with_counters(df, CHANNEL_COUNTERS, blank_is_zero=True)
    return _split(df, CHANNEL_REFRESH_COLUMNS)


def normalize_uploads(playlist_responses: DataFrame, as_of: datetime) -> DataFrame:
    """Upload rows from successful playlist replies: the playlist requested,
    the listed video id (missing or '' ids are dropped) and the time it was
    added, falling back to ``as_of``."""
    items = explode_items(playlist_responses)
    vid = F.col("item.snippet.resourceId.videoId")
    return items.filter(vid.isNotNull() & (vid != "")).select(
        "batch_id", "item_pos",
        F.try_element_at("requested_ids", F.lit(1)).alias("playlist_id"),
        vid.alias("video_id"),
        F.coalesce(parse_iso_ts(F.col("item.snippet.publishedAt")), ts_literal(as_of))
        .alias("playlist_added_at"),
    )


def _video_items(video_responses: DataFrame) -> DataFrame:
    items = explode_items(video_responses)
    return items.filter(F.col("item.id").isNotNull() & (F.col("item.id") != ""))


def normalize_video_metadata(video_responses: DataFrame) -> DataFrame:
    """Stored metadata per returned video: published time, title,
    description, best thumbnail, tags (NULL and [] kept apart), category
    and duration; each NULL when absent or unparseable."""
    return _video_items(video_responses).select(
        "batch_id", "item_pos",
        F.col("item.id").alias("video_id"),
        parse_iso_ts(F.col("item.snippet.publishedAt")).alias("published_at"),
        F.col("item.snippet.title").alias("title"),
        F.col("item.snippet.description").alias("description"),
        best_thumbnail(F.col("item.snippet.thumbnails")).alias("thumbnail_url"),
        F.col("item.snippet.tags").alias("tags"),
        F.col("item.snippet.categoryId").alias("category_id"),
        F.col("item.contentDetails.duration").alias("duration"),
    )


def best_thumbnails(video_responses: DataFrame) -> DataFrame:
    return _video_items(video_responses).select(
        "batch_id", "item_pos", F.col("item.id").alias("video_id"),
        best_thumbnail(F.col("item.snippet.thumbnails")).alias("thumbnail_url"))


def trend_thumbnails(video_responses: DataFrame) -> DataFrame:
    return explode_items(video_responses).select(
        "batch_id", "item_pos", F.col("item.id").alias("video_id"),
        trend_thumbnail(F.col("item.snippet.thumbnails")).alias("thumbnail_url"))


VIDEO_STATS_COLUMNS = ["batch_id", "item_pos", "video_id", "scraped_at", "view_count",
                       "like_count", "comment_count"]


def normalize_video_stats(video_responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """View, like and comment counts per returned item, stamped with the
    request's fetch time. Items without an id or with a non-integer counter
    are rejected with a reason. Returns ``(stats, rejects)``."""
    items = explode_items(video_responses)
    df = _with_counters(items, VIDEO_COUNTERS, blank_is_zero=False)
    df = df.withColumn("_reason", F.when(F.col("item.id").isNull(), F.lit("no_id"))
                       .otherwise(F.col("_reason")))
    df = df.withColumns({"video_id": F.col("item.id"), "scraped_at": F.col("fetched_at")})
    return _split(df, VIDEO_STATS_COLUMNS)


TREND_RECORD_COLUMNS = [
    "video_id", "channel_title", "project_category", "title", "description", "published_at",
    "thumbnail_url", "tags", "category_id", "live_broadcast_content", "view_count",
    "like_count", "comment_count", "duration", "dimension", "definition", "caption",
    "licensed_content", "projection", "topic_categories", "upload_status", "privacy_status",
    "embeddable", "public_stats_viewable", "captured_at",
]


def trend_record_columns(item: Column, project_category: Column, captured_at: Column) -> list[Column]:
    """The 25 trend record fields of a full video item, with the legacy
    defaults: text '', lists [], counts 0 (also where the reply's count is no whole number), live content
    'none', licensed false, embeddable and public stats true; id,
    published time and category stay NULL when absent."""
    def text(c: Column) -> Column:
        return F.coalesce(c, F.lit(""))

    def count(c: Column) -> Column:
        return F.coalesce(c.try_cast("long"), F.lit(0).cast("long"))

    empty = F.array().cast("array<string>")
    sn, st, cd, ss = (item.getField(n) for n in ("snippet", "statistics", "contentDetails", "status"))
    return [
        item.getField("id").alias("video_id"),
        text(sn.getField("channelTitle")).alias("channel_title"),
        project_category.alias("project_category"),
        text(sn.getField("title")).alias("title"),
        text(sn.getField("description")).alias("description"),
        parse_iso_ts(sn.getField("publishedAt")).alias("published_at"),
        trend_thumbnail(sn.getField("thumbnails")).alias("thumbnail_url"),
        F.coalesce(sn.getField("tags"), empty).alias("tags"),
        sn.getField("categoryId").alias("category_id"),
        F.coalesce(sn.getField("liveBroadcastContent"), F.lit("none")).alias("live_broadcast_content"),
        count(st.getField("viewCount")).alias("view_count"),
        count(st.getField("likeCount")).alias("like_count"),
        count(st.getField("commentCount")).alias("comment_count"),
        text(cd.getField("duration")).alias("duration"),
        text(cd.getField("dimension")).alias("dimension"),
        text(cd.getField("definition")).alias("definition"),
        text(cd.getField("caption")).alias("caption"),
        F.coalesce(cd.getField("licensedContent"), F.lit(False)).alias("licensed_content"),
        text(cd.getField("projection")).alias("projection"),
        F.coalesce(item.getField("topicDetails").getField("topicCategories"), empty).alias("topic_categories"),
        text(ss.getField("uploadStatus")).alias("upload_status"),
        text(ss.getField("privacyStatus")).alias("privacy_status"),
        F.coalesce(ss.getField("embeddable"), F.lit(True)).alias("embeddable"),
        F.coalesce(ss.getField("publicStatsViewable"), F.lit(True)).alias("public_stats_viewable"),
        captured_at.alias("captured_at"),
    ]


def flatten_trend_records(video_responses: DataFrame, project_category: str,
                          captured_at: datetime) -> DataFrame:
    """One 25-column trend record per item of each successful reply."""
    items = explode_items(video_responses)
    return items.select("batch_id", "item_pos", *trend_record_columns(
        F.col("item"), F.lit(project_category), ts_literal(captured_at)))


def explode_channel_ids(trend_runs: DataFrame) -> DataFrame:
    """One row per channel id of each run's comma-separated list: pieces
    trimmed, blanks dropped, repeats kept, ``pos`` 1-based among the kept
    pieces."""
    pieces = F.filter(
        F.transform(F.split(F.coalesce(F.col("channel_ids"), F.lit("")), ","), lambda p: strip_ws(p)),
        lambda p: p != F.lit(""))
    return trend_runs.select("run_id", F.posexplode(pieces).alias("pos", "channel_id")).select(
        "run_id", (F.col("pos") + 1).cast("int").alias("pos"), "channel_id")


def clean_playlist_key(playlist: Column) -> Column:
    """A stored playlist value as a playlist id: trimmed, then the text
    after its last '=' (URL form)."""
    from vidpulse.functions import after_last
    return after_last(strip_ws(playlist), "=")
