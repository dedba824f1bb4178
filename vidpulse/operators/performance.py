"""Uploads against the ones before them on the same channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.operators.aggregates import views_by_day_of_age
from vidpulse.operators.windows import global_ordinal

COMPARED = 10
STRETCH = 10_000


def first_day_views(videos: DataFrame, history: DataFrame) -> DataFrame:
    """``(video_id, channel_id, published_at, first_day_views)`` from each
    video's last snapshot in its first 24 hours; videos without one are left out."""
    last = views_by_day_of_age(history, videos, days=1).select("video_id", F.col("views").alias("first_day_views"))
    return videos.select("video_id", "channel_id", "published_at").join(last, "video_id")


def upload_performance(videos: DataFrame, history: DataFrame, compared: int = COMPARED, stretch: int = STRETCH) -> DataFrame:
    """Each upload's first-day views against the channel's ``compared`` uploads
    before it: their lower median, the upload's rank and its share of the median.

    All uploads are numbered by channel and time and cut into stretches of
    equal length; each also gets the last uploads of the stretch before. So a
    channel with a third of all uploads is compared by many tasks.
    """
    order = ["channel_id", "published_at", "video_id"]
    numbered = global_ordinal(first_day_views(videos, history), order, "n")
    own = F.floor((F.col("n") - 1) / F.lit(stretch))
    again = F.when((F.col("n") - 1) % stretch >= stretch - compared, own + 1)
    dealt = numbered.withColumn("part", F.explode(F.array_compact(F.array(own, again)))).withColumn("own", F.col("part") == own)
    before = Window.partitionBy("part").orderBy("n").rowsBetween(-compared, -1)
    seen = F.collect_list(F.struct("channel_id", "first_day_views")).over(before)
    same = F.transform(F.filter("seen", lambda s: s["channel_id"] == F.col("channel_id")), lambda s: s["first_day_views"])
    listed = dealt.withColumn("seen", seen).filter("own").withColumn("before", F.sort_array(same))
    found = listed.withColumns({
        "compared": F.size("before"),
        "usual_views": F.get("before", F.floor((F.size("before") - 1) / F.lit(2)).cast("int"))})
    better = F.size(F.filter("before", lambda v: v > F.col("first_day_views")))
    return found.select(
        *order[2:], "channel_id", "published_at", "first_day_views", "compared", "usual_views",
        F.when(F.col("compared") > 0, 1 + better).alias("rank"),
        F.when(F.col("usual_views") != 0, F.col("first_day_views") / F.col("usual_views")).alias("performance"))
