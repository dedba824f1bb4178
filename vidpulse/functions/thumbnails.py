"""Thumbnail URL selection from the API's quality-keyed map."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored thumbnail: best quality first, skipping entries without a URL.
STORED_QUALITIES = ["maxres", "standard", "high", "medium", "default"]
# Trend record thumbnail: the first present entry wins, URL or not.
TREND_QUALITIES = ["maxres", "high", "default"]


def _entry(thumbnails: Column, quality: str) -> Column:
    return F.try_element_at(thumbnails, F.lit(quality))


def best_thumbnail(thumbnails: Column) -> Column:
    """URL of the best quality whose URL is present and not ''; else NULL."""
    urls = []
    for q in STORED_QUALITIES:
        url = _entry(thumbnails, q).getField("url")
        urls.append(F.when(url != F.lit(""), url))
    return F.coalesce(*urls)


def trend_thumbnail(thumbnails: Column) -> Column:
    """URL of the first present entry among maxres, high, default; '' when
    that entry has no URL or no entry is present. No fall-through on a
    missing URL."""
    entry = F.coalesce(*[_entry(thumbnails, q) for q in TREND_QUALITIES])
    return F.coalesce(entry.getField("url"), F.lit(""))
