"""Boundaries of the channel KPIs, size tiers, ages and polling cadence."""

from __future__ import annotations
from decimal import Decimal

from tests.helpers import AS_OF, by_key, channel, frame, video
from vidpulse import schemas
from vidpulse.operators.aggregates import dominant_category
from vidpulse.plans.dashboard import channels_enriched


def test_dominant_category_ties_and_nulls(spark):
    rows = [video("v1", "tie", category_id="2"), video("v2", "tie", category_id="10"),
            video("v3", "nulls", category_id=None), video("v4", "win", category_id="2"),
            video("v5", "win", category_id="2"), video("v6", "win", category_id="10")]
    out = by_key(dominant_category(frame(spark, rows, schemas.VIDEOS)), "channel_id")
    assert out["tie"]["tier_category"] == "10"
    assert out["win"]["tier_category"] == "2"
    assert "nulls" not in out
    chans = frame(spark, [channel("tie"), channel("nulls"), channel("lonely")], schemas.CHANNEL_STATS)
    dash = by_key(channels_enriched(chans, frame(spark, rows, schemas.VIDEOS), AS_OF), "channel_id")
    assert dash["nulls"]["tier_category"] is None and dash["lonely"]["tier_category"] is None
