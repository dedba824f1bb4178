"""What a day of polling will cost, without simulating it."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.functions import ts_literal

RUN_EVERY = timedelta(minutes=5)
RUNS_A_DAY = 288
IDS_PER_REQUEST, REQUESTS_PER_KEY = 50, 10_000
# Runs between two polls of a video, and the age (seconds) up to which that holds: the polling
# cadence of 298.8 s, 15 minutes and an hour, rounded up to the next run.
STEPS = [(1, 3600), (3, 7200), (12, None)]


def polling_series(videos: DataFrame, as_of: datetime, runs: int = RUNS_A_DAY) -> DataFrame:
    """``(step, first, last)``: the runs that poll a video, as up to three
    arithmetic series each, one for every polling interval it passes through.
    ``last`` is a run of the series; runs count from 0 at ``as_of``."""
    start = F.unix_micros(ts_literal(as_of))
    every = RUN_EVERY // timedelta(microseconds=1)
    active = videos.filter((F.col("status") == "active") & F.col("next_poll_at").isNotNull())
    at = F.greatest(F.ceil((F.unix_micros("next_poll_at") - start) / F.lit(every)), F.lit(0))
    published = F.unix_micros("published_at") - start
    state, series = active.select(at.cast("long").alias("at"), published.alias("published")), []
    for i, (step, age) in enumerate(STEPS):
        # The last run at which the video is young enough for this interval.
        until = F.lit(runs - 1) if age is None else F.least(F.floor((F.col("published") + F.lit(age * 1_000_000)) / F.lit(every)), F.lit(runs - 1))
        count = F.greatest(F.floor((until - F.col("at")) / F.lit(step)) + 1, F.lit(0))
        state = state.withColumn(f"n{i}", F.coalesce(count, F.lit(0) if age else count)).withColumn(f"s{i}", F.col("at"))
        state = state.withColumn("at", F.col("at") + F.col(f"n{i}") * step)
        series.append(F.struct(F.lit(step).alias("step"), F.col(f"s{i}").alias("first"), F.col(f"n{i}").alias("n")))
    return state.select(F.inline(F.array(*series))).filter("n > 0").select(
        "step", "first", (F.col("first") + (F.col("n") - 1) * F.col("step")).alias("last"))


def polling_quota_plan(videos: DataFrame, as_of: datetime, runs: int = RUNS_A_DAY) -> DataFrame:
    """Videos polled, requests and API keys needed at each run of a day.

    Series are summed through their ends only: one more video from ``first``
    on, one less after ``last``, added up along the runs that lie a whole
    number of steps apart. No row is made per poll, and the table that is
    added up has one row per run and interval, however many videos there are.
    """
    series = polling_series(videos, as_of, runs)
    change = series.select("step", F.inline(F.array(
        F.struct(F.col("first").alias("run"), F.lit(1).alias("more")),
        F.struct((F.col("last") + F.col("step")).alias("run"), F.lit(-1).alias("more")))))
    changes = change.groupBy("step", "run").agg(F.sum("more").alias("more"))
    grid = videos.sparkSession.range(runs).select(F.col("id").alias("run"), F.explode(F.array(*[F.lit(s) for s, _ in STEPS])).alias("step"))
    along = Window.partitionBy("step", F.col("run") % F.col("step")).orderBy("run")
    due = grid.join(changes, ["step", "run"], "left").withColumn("due", F.sum(F.coalesce("more", F.lit(0))).over(along))
    per_run = due.groupBy("run").agg(F.sum("due").alias("due_videos"))
    requests = F.ceil(F.col("due_videos") / F.lit(IDS_PER_REQUEST)).cast("long")
    so_far = F.sum("requests").over(Window.orderBy("run"))
    micros = F.unix_micros(ts_literal(as_of)) + F.col("run") * (RUN_EVERY // timedelta(microseconds=1))
    return per_run.withColumn("requests", requests).withColumn("requests_so_far", so_far).select(
        F.timestamp_micros(micros).alias("run_at"), "due_videos", "requests", "requests_so_far",
        F.ceil(F.col("requests_so_far") / F.lit(REQUESTS_PER_KEY)).cast("long").alias("keys_needed"))
