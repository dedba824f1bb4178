"""The seed channel list: one row per CSV line, cleaned and validated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse import schemas
from vidpulse.functions import after_last, blank_to_null, parse_int_strict, strip_ws

SEED_COLUMNS = ["line_no", "channel_id", "channel_title", "country",
                "subscriber_count", "total_views", "uploads_playlist_id"]


def read_seed_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read seed CSV files (UTF-8, each with a header line, quotes doubled)
    into the landed seed layout, every field still text.

    Files are taken in the order of their names. ``line_no`` counts the
    records of all files as if they were one file, whose header is line 1;
    ``file`` is the file's name. Quoted fields may hold commas and line breaks.
    """
    from vidpulse.operators.windows import global_ordinal

    # A file with line breaks in its fields is read by one task, in its own order.
    records = spark.read.csv(path, schema=schemas.SEED_CSV, header=True, multiLine=True, escape='"').select(
        "*", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_name").alias("file"), F.monotonically_increasing_id().alias("_pos"))
    numbered = global_ordinal(records, ["_path", "_pos"], "_n")
    return numbered.select((F.col("_n") + 1).alias("line_no"), *schemas.SEED_CSV.names, "file")


def clean_seeds(seeds: DataFrame) -> DataFrame:
    """Clean every landed seed line and say why unusable lines are rejected.

    Strings lose edge white space (NULL counts as ''); ``channel_id`` is cut
    to 64 characters; ``country`` '' becomes NULL; counts '' become 0 and
    must otherwise be base-10 integers; the playlist keeps the text after
    its last '=' and '' becomes NULL. ``reason`` is NULL for usable lines.
    """
    def txt(name: str):
        return strip_ws(F.coalesce(F.col(name), F.lit("")))

    subs, views = txt("subscriber_count"), txt("total_views")
    playlist = txt("uploads_playlist_id")
    cleaned = seeds.select(
        F.col("line_no").cast("long").alias("line_no"),
        F.substring(txt("channel_id"), 1, 64).alias("channel_id"),
        txt("channel_title").alias("channel_title"),
        blank_to_null(txt("country")).alias("country"),
        F.when(subs == "", F.lit(0).cast("long")).otherwise(parse_int_strict(subs)).alias("subscriber_count"),
        F.when(views == "", F.lit(0).cast("long")).otherwise(parse_int_strict(views)).alias("total_views"),
        F.when(playlist != "", after_last(playlist, "=")).alias("uploads_playlist_id"),
        (subs == "").alias("_subs_blank"), (views == "").alias("_views_blank"),
    )
    reason = (
        F.when(F.col("channel_id") == "", F.lit("empty_channel_id"))
        .when(F.col("subscriber_count").isNull(), F.lit("bad_subscriber_count"))
        .when(F.col("total_views").isNull(), F.lit("bad_total_views"))
    )
    return cleaned.withColumn("reason", reason).drop("_subs_blank", "_views_blank")


def load_seed_list(seeds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)``: typed, trimmed seed rows and the rejected
    lines with ``line_no`` and ``reason``."""
    cleaned = clean_seeds(seeds)
    accepted = cleaned.filter(F.col("reason").isNull()).select(*SEED_COLUMNS)
    rejected = cleaned.filter(F.col("reason").isNotNull()).select("line_no", "reason")
    return accepted, rejected


def latest_seed_per_channel(accepted: DataFrame) -> DataFrame:
    """One seed per channel id: the line with the largest ``line_no``."""
    from vidpulse.operators.windows import latest_per_key

    return latest_per_key(accepted, ["channel_id"], ["line_no"])
