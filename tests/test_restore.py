"""Undoing a channel switch."""

from __future__ import annotations

from datetime import timedelta

import pytest

from tests.helpers import AS_OF
from vidpulse import jobs
from vidpulse.sources.tables import TableSet, table_path

ACTIVE = ["channel_stats", "videos", "view_timeseries"]


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def switched(spark, sf0001, tmp_path_factory):
    """A folder whose tables were just replaced by a channel switch."""
    root = str(tmp_path_factory.mktemp("switched"))
    jobs.rotate_channels(spark, sf0001, out=root)
    return root


def test_a_switch_is_undone(spark, sf0001, switched, tmp_path):
    before, out = TableSet(spark, sf0001), str(tmp_path)
    restored = jobs.restore_rotation(spark, switched, archived=AS_OF, as_of=AS_OF + timedelta(days=1), out=out)
    assert rows(restored) == rows(before.videos)
    after = TableSet(spark, out)
    assert all(rows(after[name]) == rows(before[name]) for name in ACTIVE)
    # The tables that the restored ones replaced can be restored in turn.
    again = str(tmp_path / "again")
    jobs.restore_rotation(spark, out, archived=AS_OF + timedelta(days=1), as_of=AS_OF + timedelta(days=2), out=again)
    replaced = TableSet(spark, again)
    assert rows(replaced["channel_stats"]) == rows(TableSet(spark, switched)["channel_stats"])
    assert replaced["videos"].isEmpty() and replaced["view_timeseries"].isEmpty()


def test_only_the_rotation_is_read(spark, switched):
    from vidpulse.plans.rotation import archived_at
    from vidpulse.schemas import VIDEOS_ARCHIVE

    found = archived_at(spark, table_path(switched, "videos_archive"), VIDEOS_ARCHIVE, AS_OF)
    assert not found.isEmpty()
    other = archived_at(spark, table_path(switched, "videos_archive"), VIDEOS_ARCHIVE, AS_OF + timedelta(days=1))
    plan = other._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [(coalesce(rotation" in plan


def test_a_rotation_without_rows_changes_nothing(spark, switched, tmp_path):
    assert jobs.restore_rotation(spark, switched, archived=AS_OF - timedelta(days=9), out=str(tmp_path)).isEmpty()
    assert not list(tmp_path.iterdir())
