"""Small row builders for hand-written test tables."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from vidpulse import schemas

AS_OF = datetime(2025, 12, 1, tzinfo=timezone.utc)


def ago(**kw) -> datetime:
    return AS_OF - timedelta(**kw)


def channel(channel_id: str, **kw) -> dict:
    row = {f.name: None for f in schemas.CHANNEL_STATS.fields}
    row.update(channel_id=channel_id, channel_title=f"title {channel_id}", total_views=0, subscriber_count=0,
               video_count=0, processed_at=AS_OF, created_at=AS_OF)
    row.update(kw)
    return row


def video(video_id: str, channel_id: str = "UC1", **kw) -> dict:
    from decimal import Decimal

    row = {f.name: None for f in schemas.VIDEOS.fields}
    row.update(video_id=video_id, channel_id=channel_id, published_at=ago(days=3), status="active",
               current_interval_hours=Decimal("1.00"), created_at=ago(days=3))
    row.update(kw)
    return row


def frame(spark: SparkSession, rows: list[dict], schema) -> DataFrame:
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def by_key(df: DataFrame, key: str) -> dict:
    return {r[key]: r.asDict() for r in df.collect()}
