"""The next 29 days of an upload, from the views of its first day.

The model is how much uploads grow: for each day of age the median of
``ln(1 + views) - ln(1 + views on day 1)`` over the training videos, apart for
each hour of age at which the first day's last count was taken. A video that
was last counted after an hour has most of its first day still ahead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.operators.aggregates import last_snapshot_by_age
from vidpulse.operators.forecast import DAYS, QUANTILE_ACCURACY, is_holdout, median_abs_log_error

# Videos at which an hour's own median weighs as much as that of all hours.
PRIOR = 25


def first_day(by_age: DataFrame) -> DataFrame:
    """``(video_id, hours, observed_views)`` of the videos counted on day 1."""
    return by_age.filter("day = 1").select("video_id", "hours", F.col("views").alias("observed_views"))


def _log1p(views: str) -> Column:
    return F.log1p(F.greatest(F.col(views), F.lit(0)).cast("double"))


def fit_growth(by_age: DataFrame) -> DataFrame:
    """``(hours, day, growth)`` for every hour 0 to 23 and day 2 to 30: at most
    696 rows. Hours with few videos lean on the median of all hours; growth
    never falls from one day to the next."""
    later = by_age.filter("day > 1").select("video_id", "day", "views").join(first_day(by_age), "video_id")
    grown = later.withColumn("growth", _log1p("views") - _log1p("observed_views"))
    median = F.percentile_approx("growth", 0.5, QUANTILE_ACCURACY)
    every = grown.groupBy("day").agg(median.alias("all_hours"))
    own = grown.groupBy("hours", "day").agg(median.alias("own"), F.count("*").alias("n"))
    grid = by_age.sparkSession.range(24).select(F.col("id").cast("int").alias("hours"), F.explode(F.sequence(F.lit(2), F.lit(DAYS))).alias("day"))
    weight = F.coalesce(F.col("n"), F.lit(0)) / (F.coalesce(F.col("n"), F.lit(0)) + PRIOR)
    mixed = weight * F.coalesce("own", F.lit(0.0)) + (1 - weight) * F.coalesce("all_hours", F.lit(0.0))
    until = Window.partitionBy("hours").orderBy("day")
    return grid.join(every, "day", "left").join(own, ["hours", "day"], "left").select(
        "hours", "day", F.greatest(F.max(mixed).over(until), F.lit(0.0)).alias("growth"))


def forecast_growth(model: DataFrame, seen: DataFrame) -> DataFrame:
    """``(video_id, day, observed_views, views)`` for day 2 to 30 of every
    video in ``seen`` (see :func:`first_day`); never below what was seen."""
    views = F.round(F.expm1(_log1p("observed_views") + F.col("growth"))).cast("long")
    return seen.join(F.broadcast(model), "hours").select(
        "video_id", "day", "observed_views", F.greatest(views, "observed_views").alias("views"))


@dataclass
class GrowthForecast:
    predictions: DataFrame
    model: DataFrame
    report: DataFrame


def forecast_from_first_day(videos: DataFrame, history: DataFrame, store) -> GrowthForecast:
    """Train on the videos outside the held-out set and forecast the others
    from their first day alone. ``store(df, name)`` writes a table and returns
    it as read back. The report sets the held-out error beside the error of
    carrying the first day's views forward."""
    by_age = store(last_snapshot_by_age(history, videos, DAYS), "views_by_age")
    held = is_holdout(F.col("video_id"))
    model = store(fit_growth(by_age.filter(~held)), "model/growth")
    predictions = store(forecast_growth(model, first_day(by_age.filter(held))), "predictions")
    actual = by_age.filter(held).select("video_id", "day", "views")
    carried = predictions.select("video_id", "day", F.col("observed_views").alias("views"))
    report = videos.sparkSession.range(1).select(median_abs_log_error(predictions.select("video_id", "day", "views"), actual).alias("model_error"),
                                                 median_abs_log_error(carried, actual).alias("carried_forward_error"))
    return GrowthForecast(predictions, model, store(report, "report"))
