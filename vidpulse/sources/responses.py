"""Landed API replies: one row per request with its items as returned.

The HTTP fetch itself is outside Spark; a fetcher lands each reply with its
batch id, fetch time, requested ids and a success flag, and every
item-level step starts from :func:`explode_items`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vidpulse import schemas


def read_landed_json(spark: SparkSession, path: str, item: StructType) -> DataFrame:
    """Read replies landed as JSON lines with the declared nested schema
    (counters as text, never inferred)."""
    return spark.read.schema(schemas.response_schema(item)).json(path)


def explode_items(responses: DataFrame, ok_only: bool = True) -> DataFrame:
    """One row per element of ``items``: request columns plus ``item_pos``
    (0-based) and ``item``. A NULL or empty list gives no rows; failed
    requests are dropped unless ``ok_only`` is false."""
    base = responses.filter(F.col("ok")) if ok_only else responses
    return base.select(
        "batch_id", "fetched_at", "ok", "requested_ids",
        F.posexplode("items").alias("item_pos", "item"),
    )


def explode_response_items(video_responses: DataFrame) -> DataFrame:
    """Every returned item of every request, successful or not, with its
    request, position and id."""
    return explode_items(video_responses, ok_only=False).select(
        "batch_id", "item_pos", "ok", "fetched_at",
        F.col("item.id").alias("video_id"),
    )
