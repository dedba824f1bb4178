"""Grouped reports over channels, videos and replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dominant_category(videos: DataFrame) -> DataFrame:
    """Each channel's most frequent non-NULL ``category_id`` over videos of
    any status; ties go to the smallest id as text ('10' before '2').

    Two aggregates, both combined map-side: counts per (channel, category),
    then the best pair per channel with ``min_by`` on (-count, id), so a
    channel with many videos is reduced before it is shuffled.
    """
    counts = (videos.filter(F.col("category_id").isNotNull())
              .groupBy("channel_id", "category_id").agg(F.count(F.lit(1)).alias("n")))
    # The smallest (-count, category) is the largest count, ties to the
    # smallest category.
    best = counts.groupBy("channel_id").agg(
        F.min_by("category_id", F.struct((-F.col("n")).alias("neg_n"), F.col("category_id"))).alias("tier_category"))
    return best


def channel_deletion_rate(videos: DataFrame) -> DataFrame:
    """Per channel: tracked videos, deleted and archived ones, and the
    deleted share."""
    return videos.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("videos"),
        F.count(F.when(F.col("status") == "deleted", 1)).alias("deleted"),
        F.count(F.when(F.col("status") == "archived", 1)).alias("archived"),
    ).withColumn("deleted_share", F.col("deleted").cast("double") / F.col("videos").cast("double"))


def channel_upload_cadence(videos: DataFrame) -> DataFrame:
    """Uploads per channel per ISO week (weeks start Monday 00:00 UTC)."""
    return videos.groupBy(
        "channel_id", F.to_date(F.date_trunc("week", F.col("published_at"))).alias("week_start"),
    ).agg(F.count(F.lit(1)).alias("uploads"))


def run_counts(video_responses: DataFrame) -> DataFrame:
    """Per request: ids requested, returned (fetched), vanished, failed, and
    returned ids that were not requested (extra). Set sizes of at most one
    request's ids, computed with array functions inside the row."""
    requested = F.array_distinct(F.coalesce(F.col("requested_ids"), F.array().cast("array<string>")))
    returned = F.array_distinct(F.filter(
        F.transform(F.coalesce(F.col("items"), F.array()), lambda it: it.getField("id")),
        lambda x: x.isNotNull()))
    n_req = F.size(requested).cast("long")
    fetched = F.size(F.array_intersect(requested, returned)).cast("long")
    extra = F.size(F.array_except(returned, requested)).cast("long")
    ok = F.col("ok")
    zero = F.lit(0).cast("long")
    return video_responses.select(
        "batch_id",
        n_req.alias("requested"),
        F.when(ok, fetched).otherwise(zero).alias("fetched"),
        F.when(ok, n_req - fetched).otherwise(zero).alias("vanished"),
        F.when(ok, zero).otherwise(n_req).alias("failed"),
        F.when(ok, extra).otherwise(zero).alias("extra"),
    )


def approx_distinct_polled_videos(history: DataFrame, log_entries: int = 14) -> DataFrame:
    """Distinct videos polled per UTC day, from one theta sketch per day of
    ``2 ** log_entries`` entries: exact while a day has fewer videos than
    entries, within about 1% beyond. Sketches merge, so no ids are shuffled.
    """
    sketch = F.theta_sketch_estimate(F.theta_sketch_agg("video_id", log_entries))
    return history.groupBy(F.to_date("scraped_at").alias("day")).agg(sketch.cast("long").alias("videos"))


def approx_heavy_channels(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Keys carrying at least ``share`` of all keyed messages.

    Counting per key is a combinable aggregate, so a hot key is summed
    map-side and the shuffle carries one partial count per key per task;
    the threshold is a scalar subquery of the same plan, never collected.
    Counts are exact, which is within any approximation bound.
    """
    keyed = messages.filter(F.col("key").isNotNull())
    total = keyed.select(F.count(F.lit(1))).scalar()
    counts = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("messages"))
    return (counts.filter(F.col("messages") >= total * F.lit(share))
            .select(F.col("key").cast("string").alias("channel_id"), "messages"))


def category_engagement(latest: DataFrame, videos: DataFrame) -> DataFrame:
    """Views, likes and comments per video category from each tracked
    video's latest snapshot, with like and comment rates."""
    joined = latest.join(videos.select("video_id", "category_id"), "video_id")
    agg = joined.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("videos"),
        F.sum("view_count").alias("views"),
        F.sum("like_count").alias("likes"),
        F.sum("comment_count").alias("comments"),
    )
    views = F.col("views").cast("double")
    return agg.withColumns({
        "like_rate": F.when(F.col("views") == 0, F.lit(0.0)).otherwise(F.col("likes").cast("double") / views),
        "comment_rate": F.when(F.col("views") == 0, F.lit(0.0)).otherwise(F.col("comments").cast("double") / views),
    })


# Log-scale buckets per doubling of the value; a bucket spans about 4.5%
# of its values, so the bucket holding a median has few distinct values.
BUCKETS_PER_DOUBLING = 16


def _log_bucket(value: Column) -> Column:
    """A bucket key that never decreases as ``value`` grows."""
    pos = F.floor(F.log2(value.cast("double") + 1) * BUCKETS_PER_DOUBLING)
    neg = -F.floor(F.log2(-value.cast("double") + 1) * BUCKETS_PER_DOUBLING) - 1
    return F.when(value >= 0, pos).otherwise(neg).cast("long")


def lower_median_by(df: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """Exact lower median per group: the smallest v with at least half of
    the group's values <= v (rank ceil(n / 2)).

    Two passes that stay parallel however many values a group holds:
    counts per (group, log bucket) locate the bucket holding the median rank
    (cumulative counts over at most a few hundred buckets per group); then
    only that bucket's distinct values are ranked. The located buckets (one
    per group) are broadcast, bounded by the number of groups.
    """
    keyed = df.select(group, value).filter(F.col(value).isNotNull()).withColumn("_b", _log_bucket(F.col(value)))
    buckets = keyed.groupBy(group, "_b").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(group).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    located = (buckets.withColumns({"_cum": F.sum("_c").over(w), "_n": F.sum("_c").over(Window.partitionBy(group))})
               .withColumn("_k", F.ceil(F.col("_n") / F.lit(2)))
               .filter((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k")))
               .select(group, "_b", (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_rank")))
    inside = keyed.join(F.broadcast(located), [group, "_b"]).groupBy(group, value, "_rank").agg(
        F.count(F.lit(1)).alias("_c"))
    wv = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.withColumn("_cum", F.sum("_c").over(wv))
    return (ranked.filter(F.col("_cum") >= F.col("_rank"))
            .groupBy(group).agg(F.min(value).cast("long").alias(out)))


def running_max(df: DataFrame, order: str, value: str) -> DataFrame:
    """Running maximum over a small ordered frame (one row per day)."""
    w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(value, F.max(value).over(w))


def day_of_age(scraped_at: str = "scraped_at", published_at: str = "published_at"):
    """Day of a video's life a snapshot falls in: 1 for its first 24 h."""
    micros = F.unix_micros(F.col(scraped_at)) - F.unix_micros(F.col(published_at))
    return (F.floor(micros / F.lit(86_400_000_000)) + 1).cast("int")


def last_snapshot_by_age(history: DataFrame, videos: DataFrame, days: int = 30) -> DataFrame:
    """``(video_id, day, hours, views)``: per tracked video and day of age
    1..``days`` the last snapshot of that day, with the video's age in hours.

    Snapshots meet their video on one calendar date at a time, so a video
    that was polled very often is spread over many tasks, and snapshots of
    older videos find no partner and drop out of the join.
    """
    from vidpulse.operators.windows import last_snapshot_per

    born = videos.select("video_id", "published_at", F.explode(F.sequence(
        F.to_date("published_at"), F.date_add(F.to_date("published_at"), days))).alias("date"))
    dated = history.select("video_id", "scraped_at", "id", "view_count", F.to_date("scraped_at").alias("date"))
    inside = dated.join(born, ["video_id", "date"]).withColumn("day", day_of_age()).filter((F.col("day") >= 1) & (F.col("day") <= days))
    hours = F.floor((F.unix_micros("scraped_at") - F.unix_micros("published_at")) / F.lit(3_600_000_000)).cast("int")
    last = last_snapshot_per(inside.select("video_id", "day", "scraped_at", "id", "view_count", hours.alias("hours")), ["video_id", "day"])
    return last.select("video_id", "day", "hours", F.col("view_count").alias("views"))


def views_by_day_of_age(history: DataFrame, videos: DataFrame, days: int = 30) -> DataFrame:
    """Per tracked video and day of age 1..``days``, the view count of its
    last snapshot that day: ``(video_id, day, views)``."""
    return last_snapshot_by_age(history, videos, days).select("video_id", "day", "views")


def baseline_view_curve(per_day: DataFrame) -> DataFrame:
    """Lower median of the videos' views per day of age, made
    non-decreasing by a running maximum; days without data are omitted."""
    med = lower_median_by(per_day, "day", "views", "views")
    return running_max(med, "day", "views").select("day", "views")


def channel_topic_lag(parsed: DataFrame) -> DataFrame:
    """Lag in seconds between a message's ``processed_at`` and its broker time
    per partition and UTC hour: mean, exact 95th percentile and maximum, with
    the messages without a readable time counted apart.

    Equal lags are counted first, so a busy hour is ranked by its distinct
    lags and not by its messages.
    """
    keys = ["partition", "hour"]
    lag = F.unix_micros("kafka_timestamp") - F.unix_micros("processed_at")
    counted = (parsed.select("partition", F.date_trunc("hour", "kafka_timestamp").alias("hour"), lag.alias("lag"))
               .groupBy(*keys, "lag").agg(F.count("*").alias("n")))
    known = F.col("lag").isNotNull()
    total = F.sum(F.when(known, F.col("n"))).over(Window.partitionBy(*keys))
    upto = F.sum(F.when(known, F.col("n"))).over(Window.partitionBy(*keys).orderBy("lag"))
    ranked = counted.withColumns({"_total": total, "_upto": upto})
    return ranked.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).alias("messages"),
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("unreadable"),
        (F.sum(F.col("lag").cast("decimal(38,0)") * F.col("n")).cast("double") / F.sum(F.when(known, F.col("n"))) / 1e6).alias("avg_lag_seconds"),
        (F.min(F.when(100 * F.col("_upto") >= 95 * F.col("_total"), F.col("lag"))) / F.lit(1e6)).alias("p95_lag_seconds"),
        (F.max("lag") / F.lit(1e6)).alias("max_lag_seconds"))
