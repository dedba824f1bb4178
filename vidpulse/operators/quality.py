"""Row and key validation, defaults and serial ids for new rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.functions import ts_literal
from vidpulse.operators.windows import global_ordinal


def _not_null(cols: list[str]) -> list[Column]:
    return [F.when(F.col(c).isNull(), F.lit(f"{c}:null")) for c in cols]


def _max_len(spec: dict[str, int]) -> list[Column]:
    return [F.when(F.length(F.col(c)) > n, F.lit(f"{c}:length")) for c, n in spec.items()]


def _non_negative(cols: list[str]) -> list[Column]:
    return [F.when(F.col(c) < 0, F.lit(f"{c}:negative")) for c in cols]


# Declared column rules per table.
RULES: dict[str, dict] = {
    "channel_stats": {
        "key": "channel_id",
        "not_null": ["channel_id", "channel_title", "total_views", "subscriber_count", "video_count",
                     "processed_at", "created_at"],
        "non_negative": ["total_views", "subscriber_count", "video_count"],
        "max_len": {"channel_id": 64, "uploads_playlist_id": 64, "tier_category": 64,
                    "channel_title": 255, "title": 255, "country": 10},
    },
    "videos": {
        "key": "video_id",
        "not_null": ["video_id", "channel_id", "published_at", "status", "current_interval_hours", "created_at"],
        "non_negative": [],
        "max_len": {"video_id": 64, "channel_id": 64, "status": 16, "title": 255, "category_id": 16,
                    "duration": 32},
    },
    "view_timeseries": {
        "key": "id",
        "not_null": ["id", "video_id", "scraped_at", "view_count", "like_count", "comment_count"],
        "non_negative": ["view_count", "like_count", "comment_count"],
        "max_len": {"video_id": 64},
    },
}
VIDEO_STATUSES = ["active", "archived", "deleted"]


def row_reasons(df: DataFrame, table: str) -> Column:
    """Sorted, distinct violation reasons of one row (empty when valid)."""
    rule = RULES[table]
    checks = _not_null(rule["not_null"]) + _non_negative(rule["non_negative"]) + _max_len(rule["max_len"])
    if table == "videos":
        checks.append(F.when(~F.col("status").isin(*VIDEO_STATUSES), F.lit("status:value")))
        checks.append(F.when(F.col("current_interval_hours") <= 0, F.lit("current_interval_hours:nonpositive")))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*checks))))


def check_rows(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """``(valid, violations)``: valid rows unchanged, and one row per
    violating row with ``table_name``, ``row_key`` and its reasons."""
    checked = df.withColumn("_reasons", row_reasons(df, table))
    valid = checked.filter(F.size("_reasons") == 0).drop("_reasons")
    bad = checked.filter(F.size("_reasons") > 0).select(
        F.lit(table).alias("table_name"),
        F.col(RULES[table]["key"]).cast("string").alias("row_key"),
        F.col("_reasons").alias("reasons"),
    )
    return valid, bad


def check_keys(channels: DataFrame, videos: DataFrame, history: DataFrame) -> DataFrame:
    """Duplicate primary keys and orphan foreign keys across the three
    tables, with the number of rows involved."""
    def dups(df: DataFrame, table: str, key: str) -> DataFrame:
        return (df.groupBy(F.col(key).cast("string").alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
                .filter(F.col("rows") > 1)
                .select(F.lit("duplicate").alias("kind"), F.lit(table).alias("table_name"), "key_value", "rows"))

    def orphans(child: DataFrame, parent: DataFrame, fk: str, pk: str, table: str) -> DataFrame:
        counts = child.filter(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("rows"))
        missing = counts.join(parent.select(F.col(pk).alias(fk)), fk, "left_anti")
        return missing.select(F.lit("orphan").alias("kind"), F.lit(table).alias("table_name"),
                              F.col(fk).alias("key_value"), "rows")

    return (dups(channels, "channel_stats", "channel_id")
            .unionByName(dups(videos, "videos", "video_id"))
            .unionByName(dups(history, "view_timeseries", "id"))
            .unionByName(orphans(videos, channels, "channel_id", "channel_id", "videos"))
            .unionByName(orphans(history, videos, "video_id", "video_id", "view_timeseries")))


def assign_snapshot_ids(stats: DataFrame, history: DataFrame, as_of: datetime) -> DataFrame:
    """Serial ids for new snapshot rows, continuing after the largest stored
    id (0 when empty), in (batch, position) order; NULL counts become 0 and
    a NULL time becomes ``as_of``."""
    last_id = F.coalesce(history.select(F.max("id")).scalar(), F.lit(0).cast("long"))
    numbered = global_ordinal(stats, ["batch_id", "item_pos"], "_rank")
    zero = F.lit(0).cast("long")
    return numbered.select(
        (last_id + F.col("_rank")).alias("id"), "batch_id", "item_pos", "video_id",
        F.coalesce("scraped_at", ts_literal(as_of)).alias("scraped_at"),
        F.coalesce("view_count", zero).alias("view_count"),
        F.coalesce("like_count", zero).alias("like_count"),
        F.coalesce("comment_count", zero).alias("comment_count"),
    )


def evolve_schema(channels: DataFrame) -> DataFrame:
    """Bring a channel table to the current schema: add missing later
    columns as typed NULLs and fill a NULL title from the channel title.
    Idempotent."""
    from vidpulse.schemas import CHANNEL_STATS

    df = channels
    for field in CHANNEL_STATS.fields:
        if field.name not in df.columns:
            df = df.withColumn(field.name, F.lit(None).cast(field.dataType))
    df = df.withColumn("title", F.coalesce(F.col("title"), F.col("channel_title")))
    return df.select(*[f.name for f in CHANNEL_STATS.fields])


# Defaults a new row takes for omitted columns, per table.
DEFAULTS: dict[str, dict[str, object]] = {
    "channel_stats": {"total_views": 0, "subscriber_count": 0, "video_count": 0,
                      "processed_at": "now", "created_at": "now"},
    "videos": {"status": "active", "current_interval_hours": "6.00", "created_at": "now"},
    "view_timeseries": {"scraped_at": "now", "view_count": 0, "like_count": 0, "comment_count": 0},
}


def apply_defaults(rows: DataFrame, table: str, as_of: datetime, serial_after: Column | None = None,
                   order: list[str] | None = None) -> DataFrame:
    """Complete new rows of ``table``: add missing columns, fill NULLs of
    defaulted columns (counts 0, status 'active', interval 6, times
    ``as_of``) and, for tables with a serial key, number rows after
    ``serial_after`` in ``order``."""
    from vidpulse.schemas import TABLES

    schema = TABLES[table]
    df = rows
    for field in schema.fields:
        if field.name not in df.columns:
            df = df.withColumn(field.name, F.lit(None).cast(field.dataType))
    fills = {}
    for name, value in DEFAULTS[table].items():
        default = ts_literal(as_of) if value == "now" else F.lit(value)
        fills[name] = F.coalesce(F.col(name), default.cast(schema[name].dataType))
    df = df.withColumns(fills)
    if table == "view_timeseries" and serial_after is not None:
        numbered = global_ordinal(df, order or ["scraped_at", "video_id"], "_rank")
        df = numbered.withColumn("id", serial_after + F.col("_rank")).drop("_rank")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
