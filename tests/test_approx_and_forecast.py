"""Approximate reports against brute-force answers, and the forecast's
held-out accuracy against the baseline curve."""

from __future__ import annotations

import math

import duckdb
import pytest

from tests.compare import duck
from vidpulse import jobs


def test_approx_distinct_polled_videos_bounds(spark, sf001):
    got = {r["day"]: r["videos"] for r in jobs.approx_distinct_polled_videos(spark, sf001).collect()}
    exact = duck(sf001, "SELECT CAST(scraped_at AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT video_id) AS n "
                        "FROM view_timeseries GROUP BY 1")
    want = {r.day.date() if hasattr(r.day, "date") else r.day: r.n for r in exact.itertuples()}
    assert set(got) == set(want)
    for day, n in want.items():
        if n < 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


def test_approx_view_quantiles_rank_error(spark, sf001):
    got = {r["channel_id"]: r for r in jobs.approx_view_quantiles(spark, sf001).collect()}
    values = duck(sf001, """
        WITH l AS (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY scraped_at DESC, id DESC) rn
                   FROM view_timeseries)
        SELECT v.channel_id, list_sort(list(l.view_count)) AS vals
        FROM l JOIN videos v USING (video_id) WHERE rn = 1 GROUP BY v.channel_id""")
    assert len(got) == len(values)
    for row in values.itertuples():
        vals = list(row.vals)
        n = len(vals)
        g = got[row.channel_id]
        assert g["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == g[col]]
            assert ranks, (row.channel_id, col)
            err = min(abs(r - target) for r in ranks)
            assert err == 0 if n <= 100 else err <= 0.01 * n


def test_approx_heavy_channels_threshold(spark, sf001):
    got = {r["channel_id"]: r["messages"] for r in jobs.approx_heavy_channels(spark, sf001).collect()}
    exact = duck(sf001, "SELECT decode(key) AS k, count(*) AS c, sum(count(*)) OVER () AS total "
                        "FROM channel_messages WHERE key IS NOT NULL GROUP BY key")
    total = int(exact.total.iloc[0])
    for r in exact.itertuples():
        if r.c >= 0.01 * total:
            assert r.k in got and abs(got[r.k] - r.c) <= 0.001 * total
        elif r.c < 0.009 * total:
            assert r.k not in got


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_forecast_beats_or_matches_baseline_on_held_out(spark, scale, tmp_path):
    from tests.conftest import data_dir

    root = data_dir(scale)
    out = str(tmp_path / "forecast")
    preds = jobs.forecast_view_curve(spark, root, out=out)
    rows = preds.collect()
    assert rows and all(r["views"] >= 0 for r in rows)
    per_video = {}
    for r in rows:
        per_video.setdefault(r["video_id"], {})[r["day"]] = r["views"]
    for days in per_video.values():
        assert sorted(days) == list(range(1, 31))
        assert all(days[d] <= days[d + 1] for d in range(1, 30))
    assert all(v[-1] in "ABCDEFGH" for v in per_video)
    report = spark.read.parquet(f"{out}/report").first()
    assert report["model_error"] <= report["baseline_error"] + 1e-12
    # The baseline here is recomputed independently: training videos only,
    # lower median per day, running maximum, applied to every held-out pair.
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW videos AS SELECT * FROM read_parquet('{root}/videos.parquet')")
    con.execute(f"CREATE VIEW view_timeseries AS SELECT * FROM read_parquet('{root}/view_timeseries.parquet')")
    err = con.execute("""
        WITH j AS (
            SELECT s.video_id, s.id, s.scraped_at, s.view_count,
                   CAST(floor((epoch_us(s.scraped_at) - epoch_us(v.published_at)) / 86400000000.0) AS BIGINT) + 1 AS day
            FROM view_timeseries s JOIN videos v USING (video_id)
        ), pd AS (
            SELECT video_id, day, arg_max(view_count, (scraped_at, id)) AS views FROM j
            WHERE day BETWEEN 1 AND 30 GROUP BY 1, 2
        ), med AS (
            SELECT day, quantile_disc(views, 0.5) AS m FROM pd
            WHERE NOT regexp_matches(video_id, '[A-H]$') GROUP BY day
        ), base AS (
            SELECT day, max(m) OVER (ORDER BY day) AS b FROM med
        )
        SELECT median(abs(ln(1 + b) - ln(1 + views))) FROM pd JOIN base USING (day)
        WHERE regexp_matches(video_id, '[A-H]$')
    """).fetchone()[0]
    assert abs(report["baseline_error"] - err) < 0.05


def test_lower_median_is_exact_on_odd_shapes(spark):
    import random

    from vidpulse.operators.aggregates import lower_median_by

    rng = random.Random(7)
    groups = {
        1: [5],
        2: [3, 1],
        3: [0, 0, 0, 10**12],
        4: [rng.randint(-50, 10**9) for _ in range(999)],
        5: [rng.choice([7, 7, 7, 8, 10**6]) for _ in range(500)],
        6: [-5, -3, -3, 2],
    }
    rows = [(g, v) for g, vals in groups.items() for v in vals]
    df = spark.createDataFrame(rows, "g int, v long")
    got = {r["g"]: r["m"] for r in lower_median_by(df, "g", "v", "m").collect()}
    want = {g: sorted(vals)[(len(vals) + 1) // 2 - 1] for g, vals in groups.items()}
    assert got == want


def test_saved_forecast_model_serves_the_same_predictions(spark, tmp_path):
    from tests.conftest import data_dir
    from vidpulse.operators.forecast import is_holdout, load_model, serve
    from vidpulse.sources.tables import TableSet

    root = data_dir("sf0.01")
    out = str(tmp_path / "forecast")
    preds = {(r["video_id"], r["day"]): r["views"] for r in jobs.forecast_view_curve(spark, root, out=out).collect()}
    model = load_model(spark, f"{out}/model")
    from pyspark.sql import functions as F

    uploads = TableSet(spark, root).videos.filter(is_holdout(F.col("video_id")))
    served = {(r["video_id"], r["day"]): r["views"] for r in serve(model, uploads).collect()}
    assert preds and all(served[k] == v for k, v in preds.items())


def test_forecast_outputs_do_not_fit_the_model_again(spark, tmp_path, monkeypatch):
    from tests.conftest import data_dir
    from vidpulse.sources import sinks

    plans, write = {}, sinks.write_new
    monkeypatch.setattr(sinks, "write_new", lambda df, path: plans.update({path.split("/forecast/")[1]: df._jdf.queryExecution().optimizedPlan().toString()}) or write(df, path))
    jobs.forecast_view_curve(spark, data_dir("sf0.001"), out=str(tmp_path / "forecast"))
    assert "percentile_approx" in plans["model/cell_effects"] and "percentile_approx" not in plans["predictions"]
