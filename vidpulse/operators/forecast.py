"""A learned 30-day cumulative view forecast for new uploads.

Only what is known at upload time is used: title, thumbnail URL and the
scheduled upload time. The model is the training videos' baseline curve
(lower median of views per day of age, made non-decreasing) times a
per-feature-cell factor: the median log-residual of the cell's training
videos, shrunk towards 0 by ``n / (n + k)``. The shrinkage ``k`` is chosen on
a validation split of the training videos; ``k = inf`` is the baseline
itself, so the model never does worse than it on validation.

Everything is grouped work: residual medians are approximate quantile
sketches per cell (bounded memory), the curve has 30 rows and the cell
table one row per feature cell, so both joins broadcast a bounded table.
Each fitted table is stored as soon as it is computed, and what follows reads
the stored one: nothing is fitted again for a later output.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.operators.aggregates import baseline_view_curve

DAYS = 30
# ``store(df, name)`` writes a table and returns it as read back.
Store = Callable[[DataFrame, str], DataFrame]
# Held-out videos: ids ending in A..H.
HOLDOUT_PATTERN = "[A-H]$"
SHRINKAGE_GRID = [0.0, 25.0, 100.0, 400.0, float("inf")]
QUANTILE_ACCURACY = 10000
# File names of the five thumbnail qualities. They, 7 title lengths and 4 parts of the day bound the number of cells.
THUMBNAIL_NAMES = ["default", "mqdefault", "hqdefault", "sddefault", "maxresdefault"]


def is_holdout(video_id: Column) -> Column:
    return video_id.rlike(HOLDOUT_PATTERN)


def feature_cell(videos: DataFrame) -> DataFrame:
    """``(video_id, cell)``: thumbnail quality, title length bucket and
    upload-hour bucket, from the upload-time fields only."""
    name = F.regexp_extract("thumbnail_url", r"/([A-Za-z]+)\.[A-Za-z]+$", 1)
    quality = F.when(F.col("thumbnail_url").isNull(), "none").when(name.isin(THUMBNAIL_NAMES), name).otherwise("other")
    words = F.size(F.split(F.trim(F.coalesce(F.col("title"), F.lit(""))), r"\s+"))
    words_bucket = F.when(F.col("title").isNull(), F.lit("t0")).otherwise(
        F.concat(F.lit("t"), F.least(words, F.lit(6)).cast("string")))
    hour_bucket = F.concat(F.lit("h"), F.floor(F.hour("published_at") / 6).cast("string"))
    return videos.select("video_id", F.concat_ws("|", quality, words_bucket, hour_bucket).alias("cell"))


def full_curve(per_day: DataFrame) -> DataFrame:
    """The baseline curve on every day 1..30: days without data take the
    last earlier value (the first value for leading days)."""
    spark = per_day.sparkSession
    base = baseline_view_curve(per_day)
    days = spark.range(1, DAYS + 1).select(F.col("id").cast("int").alias("day"))
    w_prev = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    w_next = Window.orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    filled = days.join(F.broadcast(base), "day", "left").withColumn(
        "views", F.coalesce(F.last("views", ignorenulls=True).over(w_prev),
                            F.first("views", ignorenulls=True).over(w_next)))
    return filled.select("day", F.col("views").alias("base_views"))


def _log1p(c: Column) -> Column:
    return F.log1p(c.cast("double"))


def cell_stats(train: DataFrame, curve: DataFrame, cells: DataFrame) -> DataFrame:
    """``(cell, m, n)``: median log-residual over the curve and number of
    training videos per cell. Shrinkage only rescales ``m``, so one pass
    serves every candidate strength."""
    res = (train.join(F.broadcast(curve), "day").join(cells, "video_id")
           .withColumn("r", _log1p(F.col("views")) - _log1p(F.col("base_views"))))
    # Counted apart: beside a distinct count, Spark would keep a sketch for every video.
    videos = res.select("cell", "video_id").distinct().groupBy("cell").agg(F.count("*").alias("n"))
    return res.groupBy("cell").agg(F.percentile_approx("r", 0.5, QUANTILE_ACCURACY).alias("m")).join(videos, "cell")


def shrunk_effect(k: float) -> Column:
    """A cell's effect at shrinkage ``k`` (0 for ``k = inf``)."""
    if k == float("inf"):
        return F.lit(0.0)
    return F.col("m") * F.col("n") / (F.col("n") + F.lit(k))


def fit_cells(train: DataFrame, curve: DataFrame, cells: DataFrame, k: float) -> DataFrame:
    """``(cell, effect)``: shrunk median log-residual per cell."""
    return cell_stats(train, curve, cells).select("cell", shrunk_effect(k).alias("effect"))


def predict(targets: DataFrame, curve: DataFrame, effects: DataFrame, cells: DataFrame) -> DataFrame:
    """``(video_id, day, views)`` for days 1..30 of each target video:
    non-negative and non-decreasing in day (a constant factor on a
    non-decreasing curve)."""
    per_video = targets.select("video_id").distinct().join(cells, "video_id", "left").join(
        F.broadcast(effects), "cell", "left")
    days = per_video.select("video_id", F.coalesce("effect", F.lit(0.0)).alias("effect"),
                            F.explode(F.sequence(F.lit(1), F.lit(DAYS))).alias("day"))
    joined = days.join(F.broadcast(curve), "day")
    pred = F.expm1(_log1p(F.col("base_views")) + F.col("effect"))
    return joined.select("video_id", F.col("day").cast("int").alias("day"),
                         F.greatest(F.round(pred), F.lit(0.0)).cast("long").alias("views"))


def median_abs_log_error(pred: DataFrame, actual: DataFrame) -> Column:
    """Scalar: median over (video, day) pairs with actuals of
    ``|ln(1 + predicted) - ln(1 + actual)|`` (quantile sketch)."""
    j = pred.join(actual.withColumnRenamed("views", "actual"), ["video_id", "day"])
    err = F.abs(_log1p(F.col("views")) - _log1p(F.col("actual")))
    return j.select(F.percentile_approx(err, 0.5, QUANTILE_ACCURACY)).scalar()


@dataclass
class ForecastModel:
    curve: DataFrame
    effects: DataFrame
    shrinkage: float


@dataclass
class ForecastResult:
    predictions: DataFrame
    model: ForecastModel
    report: DataFrame


def fit(per_day: DataFrame, cells: DataFrame, store: Store, validation_share: int = 5) -> ForecastModel:
    """Fit on training videos: choose the shrinkage on a hash split, then
    refit the curve and cells on all of them.

    Every candidate is scored in one pass: the validation videos' days are
    exploded once with one prediction column per candidate, and one
    aggregate gives all the errors (a handful of numbers reach the driver).
    """
    fold = F.pmod(F.xxhash64("video_id"), F.lit(validation_share)) == 0
    inner, valid = per_day.filter(~fold), per_day.filter(fold)
    inner_curve = store(full_curve(inner), "validation/curve")
    stats = store(cell_stats(inner, inner_curve, cells), "validation/cells")
    per_video = (valid.select("video_id").distinct().join(cells, "video_id", "left")
                 .join(F.broadcast(stats), "cell", "left")
                 .select("video_id", *[F.coalesce(shrunk_effect(k), F.lit(0.0)).alias(f"e{i}")
                                       for i, k in enumerate(SHRINKAGE_GRID)]))
    scored = valid.join(per_video, "video_id").join(F.broadcast(inner_curve), "day")
    errors = []
    for i, _ in enumerate(SHRINKAGE_GRID):
        pred = F.greatest(F.round(F.expm1(_log1p(F.col("base_views")) + F.col(f"e{i}"))), F.lit(0.0))
        err = F.abs(_log1p(pred) - _log1p(F.col("views")))
        errors.append(F.percentile_approx(err, 0.5, QUANTILE_ACCURACY).alias(f"err{i}"))
    row = scored.agg(*errors).first()
    scores = [(k, row[f"err{i}"]) for i, k in enumerate(SHRINKAGE_GRID) if row[f"err{i}"] is not None]
    best = min(scores, key=lambda s: (s[1], -s[0]))[0] if scores else float("inf")
    curve = store(full_curve(per_day), "model/curve")
    return ForecastModel(curve, store(fit_cells(per_day, curve, cells, best), "model/cell_effects"), best)


def forecast(per_day: DataFrame, videos: DataFrame, history: DataFrame, store: Store) -> ForecastResult:
    """Train outside the held-out set, predict every held-out video with
    snapshots, and report its error next to the baseline's."""
    per_day = store(per_day, "views_by_age")
    cells = store(feature_cell(videos), "cells")
    train = per_day.filter(~is_holdout(F.col("video_id")))
    held = per_day.filter(is_holdout(F.col("video_id")))
    model = fit(train, cells, store)
    targets = (videos.select("video_id").filter(is_holdout(F.col("video_id")))
               .join(history.select("video_id").distinct(), "video_id", "left_semi"))
    preds = store(predict(targets, model.curve, model.effects, cells), "predictions")
    zero = model.effects.select("cell").withColumn("effect", F.lit(0.0))
    base_preds = predict(targets, model.curve, zero, cells)
    spark = per_day.sparkSession
    report = spark.range(1).select(
        median_abs_log_error(preds, held).alias("model_error"),
        median_abs_log_error(base_preds, held).alias("baseline_error"),
        F.lit(model.shrinkage).alias("shrinkage"))
    return ForecastResult(preds, model, store(report, "report"))


def load_model(spark, folder: str) -> ForecastModel:
    """A fitted model saved by the forecast job (``curve`` and
    ``cell_effects`` under ``folder``)."""
    curve = spark.read.parquet(f"{folder}/curve")
    effects = spark.read.parquet(f"{folder}/cell_effects")
    return ForecastModel(curve, effects, float("nan"))


def serve(model: ForecastModel, uploads: DataFrame) -> DataFrame:
    """30-day view curves for new uploads from their title, thumbnail URL
    and scheduled upload time: ``(video_id, day, views)``."""
    return predict(uploads.select("video_id"), model.curve, model.effects, feature_cell(uploads))
