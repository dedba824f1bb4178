"""Every job bound to a folder of tables.

Each function takes ``(spark, root)``: ``root`` holds one ``{name}.parquet``
per table. Time-dependent jobs take ``as_of`` (default
:data:`REPORT_AS_OF`); jobs that write take an output folder and default to
a fresh location under the shared checkpoint folder. Each returns the
job's result as a DataFrame.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.operators import aggregates, history, joins, lookups, metrics, normalize, performance, quality, quota, windows
from vidpulse.operators import archive as archive_ops
from vidpulse.operators import forecast as forecasting
from vidpulse.operators import growth
from vidpulse.plans import channels as channel_plans
from vidpulse.plans import cycles, dashboard, extract, rotation, trends
from vidpulse.plans import videos as video_plans
from vidpulse.schemas import VIDEO_TRENDS
from vidpulse.session import scratch_path
from vidpulse.sources import messages, responses, seeds, sinks
from vidpulse.sources.tables import TableSet, table_path
from vidpulse.streaming import channel_stream

# The reporting time used when none is given: the end of the tracked span.
REPORT_AS_OF = datetime(2025, 12, 1, tzinfo=timezone.utc)

# The months of the tracked span at whose start a replay ingests.
MONTHLY_INGESTIONS = [datetime(2025, month, 1, tzinfo=timezone.utc) for month in (10, 11, 12)]
# The rotation before the end of the tracked span.
LAST_ROTATION = datetime(2025, 11, 17, 3, tzinfo=timezone.utc)


def _t(spark: SparkSession, root: str) -> TableSet:
    return TableSet(spark, root)


def _with_rejects(spark: SparkSession, out: str | None, job: str, pair: tuple[DataFrame, DataFrame]) -> DataFrame:
    """The accepted rows of ``(accepted, rejected)``; the rejected ones are
    written beside the job's other outputs, in ``rejects``."""
    accepted, rejected = pair
    sinks.write_new(rejected, f"{_out(spark, out, job)}/rejects")
    return accepted


# Dashboard ------------------------------------------------------------------

def channels_enriched(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """The channel dashboard table: rounded KPIs, size tier, age in days and dominant category."""
    t = _t(spark, root)
    return dashboard.channels_enriched(t.channel_stats, t.videos, as_of)


def list_channels(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """The explorer's channel list: the dashboard table without the category (videos are not read)."""
    return dashboard.list_channels(_t(spark, root).channel_stats, as_of)


def engagement_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded views per video, views per subscriber and subscribers per hundred views."""
    return metrics.engagement_metrics(_t(spark, root).channel_stats).select(
        "channel_id", *metrics.KPI_COLUMNS)


def engagement_metrics_rounded(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's ratios, exact and rounded half up to 2, 4 and 6 decimals."""
    return metrics.engagement_metrics_rounded(_t(spark, root).channel_stats).select(
        "channel_id", *metrics.KPI_COLUMNS)


def size_tier(spark: SparkSession, root: str) -> DataFrame:
    """Each channel's subscriber size tier."""
    return metrics.with_size_tier(_t(spark, root).channel_stats).select(
        "channel_id", "subscriber_count", "size_tier")


def channel_age_days(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Each channel's age in whole 24-hour periods at ``as_of``."""
    return metrics.channel_age_days(_t(spark, root).channel_stats, as_of).select(
        "channel_id", "channel_age_days")


def dominant_category(spark: SparkSession, root: str) -> DataFrame:
    """Each channel's most frequent video category (ties to the smallest id as text)."""
    return aggregates.dominant_category(_t(spark, root).videos)


# Reads and leaderboards -------------------------------------------------------

def active_channels(spark: SparkSession, root: str) -> DataFrame:
    """Channels with a stored uploads playlist: the ones the refresh requests."""
    return lookups.active_channels(_t(spark, root).channel_stats)


def due_videos(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Active videos due for a view-count poll at ``as_of``, in due order."""
    return lookups.due_videos(_t(spark, root).videos, as_of)


def due_videos_any_status(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Every video whose poll time has come, whatever its status."""
    return lookups.due_videos(_t(spark, root).videos, as_of, any_status=True)


def videos_missing_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Videos without a title, the backfill's candidates, by id."""
    return lookups.videos_missing_metadata(_t(spark, root).videos)


def channel_videos(spark: SparkSession, root: str, channel_id: str | None = None) -> DataFrame:
    """One channel's videos; by default the channel with the most videos."""
    videos = _t(spark, root).videos
    return lookups.channel_videos(videos, channel_id or lookups.busiest_value(videos, "channel_id"))


def video_trajectory(spark: SparkSession, root: str, video_id: str | None = None) -> DataFrame:
    """One video's snapshots; by default the video with the most snapshots."""
    hist = _t(spark, root).view_timeseries
    return lookups.video_trajectory(hist, video_id or lookups.busiest_value(hist, "video_id"))


def channels_in_country(spark: SparkSession, root: str, country: str = "US") -> DataFrame:
    """Channels registered in one country (exact match)."""
    return lookups.channels_in_country(_t(spark, root).channel_stats, country)


def stale_channels(spark: SparkSession, root: str, cutoff: datetime | None = None) -> DataFrame:
    """Channels not refreshed in the seven days before the report time."""
    return lookups.stale_channels(_t(spark, root).channel_stats, cutoff or REPORT_AS_OF - timedelta(days=7))


def archived_channels(spark: SparkSession, root: str) -> DataFrame:
    """Every archived channel row, latest rotation first."""
    return lookups.archived_channels(_t(spark, root).channel_stats_archive)


def archived_videos(spark: SparkSession, root: str, channel_id: str | None = None) -> DataFrame:
    """Archived videos of one channel; by default the channel with the most."""
    arch = _t(spark, root).videos_archive
    return lookups.archived_videos(arch, channel_id or lookups.busiest_value(arch, "channel_id"))


def archived_trajectory(spark: SparkSession, root: str, video_id: str | None = None) -> DataFrame:
    """Archived snapshots of one video, oldest first; by default the video
    with the most."""
    arch = _t(spark, root).view_timeseries_archive
    return lookups.archived_trajectory(arch, video_id or lookups.busiest_value(arch, "video_id"))


def top_by_subscribers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` largest channels by subscribers with their rounded engagement ratio."""
    return lookups.top_by_subscribers(_t(spark, root).channel_stats, k)


def top_by_views(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` channels with the most views."""
    return lookups.top_by_views(_t(spark, root).channel_stats, k)


# Snapshot history -------------------------------------------------------------

def daily_view_gains(spark: SparkSession, root: str) -> DataFrame:
    """Views each video gained per UTC day, from its end-of-day snapshots."""
    return history.daily_view_gains(_t(spark, root).view_timeseries)


def channel_daily_views(spark: SparkSession, root: str) -> DataFrame:
    """Daily view gains summed per channel, with the number of videos polled."""
    t = _t(spark, root)
    return history.channel_daily_views(history.daily_view_gains(t.view_timeseries), t.videos)


def trending_videos(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF, k: int = 20) -> DataFrame:
    """The ``k`` videos that gained the most views in the 24 h to ``as_of``."""
    t = _t(spark, root)
    gains = history.view_gain_since(t.view_timeseries, as_of, timedelta(hours=24)).withColumnRenamed(
        "views_delta", "views_24h")
    top = lookups.top_k(gains, [F.desc("views_24h"), F.asc("video_id")], k, ["video_id", "views_24h"])
    return top.join(t.videos.select("video_id", "channel_id", "title"), "video_id", "left").select(
        "rank", "video_id", "channel_id", "title", "views_24h")


def top_videos_by_views(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most viewed videos by their latest snapshot."""
    t = _t(spark, root)
    latest = history.latest_snapshot(t.view_timeseries)
    top = lookups.top_k(latest, [F.desc("view_count"), F.asc("video_id")], k,
                        ["video_id", "view_count", "like_count", "comment_count"])
    return top.join(t.videos.select("video_id", "channel_id", "title"), "video_id", "left").select(
        "rank", "video_id", "channel_id", "title", "view_count", "like_count", "comment_count")


def category_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Views, likes and comments per video category from each video's latest snapshot."""
    t = _t(spark, root)
    return aggregates.category_engagement(history.latest_snapshot(t.view_timeseries), t.videos)


def channel_deletion_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per channel: tracked, deleted and archived videos and the deleted share."""
    return aggregates.channel_deletion_rate(_t(spark, root).videos)


def channel_growth_between_rotations(spark: SparkSession, root: str) -> DataFrame:
    """Subscriber and view change of each channel between consecutive archived rotations."""
    return archive_ops.channel_growth_between_rotations(_t(spark, root).channel_stats_archive)


def downsample_snapshots_daily(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Compact the history to one snapshot per video per day and write it
    partitioned by day."""
    compact = history.downsample_daily(_t(spark, root).view_timeseries)
    out = output or scratch_path(spark, "view_timeseries_daily")
    # Range-partition by (day, video) so each task writes few, video-sorted
    # files per day instead of one small file per day per task.
    dated = compact.withColumn("day", F.to_date("scraped_at"))
    sinks.replace_partitions(
        dated.repartitionByRange("day", "video_id").sortWithinPartitions("day", "video_id"), out, ["day"])
    return spark.read.schema(dated.schema).parquet(out).select(*compact.columns)


def dedupe_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot history without polls appended twice (the first copy is kept)."""
    return history.dedupe_snapshots(_t(spark, root).view_timeseries)


def counter_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots whose view count fell below the previous snapshot's."""
    return history.counter_regressions(_t(spark, root).view_timeseries)


def poll_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per video: snapshots, first and last poll and the longest gap between polls."""
    return history.poll_gaps(_t(spark, root).view_timeseries)


def channel_upload_cadence(spark: SparkSession, root: str) -> DataFrame:
    """Uploads per channel per week (weeks start Monday 00:00 UTC)."""
    return aggregates.channel_upload_cadence(_t(spark, root).videos)


def approx_distinct_polled_videos(spark: SparkSession, root: str) -> DataFrame:
    """Distinct videos polled per day (sketch estimate; small days exact), for quota planning."""
    return aggregates.approx_distinct_polled_videos(_t(spark, root).view_timeseries)


def approx_view_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of the latest views of each
    channel's tracked videos (Greenwald-Khanna sketches, merged map-side)."""
    t = _t(spark, root)
    slim = t.view_timeseries.select("id", "video_id", "scraped_at", "view_count")
    latest = history.latest_snapshot(slim).select("video_id", "view_count")
    values = latest.join(t.videos.select("video_id", "channel_id"), "video_id")
    return values.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("view_count", 0.5, 10000).alias("p50"),
        F.percentile_approx("view_count", 0.9, 10000).alias("p90"),
    )


def approx_heavy_channels(spark: SparkSession, root: str) -> DataFrame:
    """Channels carrying at least 1% of the keyed topic messages, with their counts."""
    return aggregates.approx_heavy_channels(_t(spark, root).channel_messages)


def baseline_view_curve(spark: SparkSession, root: str) -> DataFrame:
    """The baseline 30-day cumulative view curve: the median video's views by day of age, non-decreasing."""
    t = _t(spark, root)
    return aggregates.baseline_view_curve(aggregates.views_by_day_of_age(t.view_timeseries, t.videos))


# Replies and messages -----------------------------------------------------------

def explode_response_items(spark: SparkSession, root: str) -> DataFrame:
    """Every returned video item of every request, with its request, position and id."""
    return responses.explode_response_items(_t(spark, root).video_responses)


def normalize_channel_records(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF,
                              out: str | None = None) -> DataFrame:
    """The producer's flat channel record per returned channel item ('' and 0 defaults)."""
    return _with_rejects(spark, out, "normalize_channel_records",
                         normalize.normalize_channel_records(_t(spark, root).channel_responses, as_of))


def normalize_channel_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The refresh job's channel rows per returned channel item (items without id dropped)."""
    return _with_rejects(spark, out, "normalize_channel_refresh",
                         normalize.normalize_channel_refresh(_t(spark, root).channel_responses))


def normalize_uploads(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Upload rows from playlist replies: playlist, video id and the time it was added."""
    return normalize.normalize_uploads(_t(spark, root).playlist_responses, as_of)


def normalize_video_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Stored metadata of each returned video: times, texts, best thumbnail, tags, category, duration."""
    return normalize.normalize_video_metadata(_t(spark, root).video_responses)


def normalize_video_stats(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """View, like and comment counts of each returned video at its request's fetch time."""
    return _with_rejects(spark, out, "normalize_video_stats",
                         normalize.normalize_video_stats(_t(spark, root).video_responses))


def best_thumbnail(spark: SparkSession, root: str) -> DataFrame:
    """The stored thumbnail of each returned video: the best quality with a non-empty URL."""
    return normalize.best_thumbnails(_t(spark, root).video_responses)


def trend_thumbnail(spark: SparkSession, root: str) -> DataFrame:
    """The trend record's thumbnail: the first present entry among maxres, high and default."""
    return normalize.trend_thumbnails(_t(spark, root).video_responses)


def flatten_trend_records(spark: SparkSession, root: str, project_category: str = "music",
                          captured_at: datetime = REPORT_AS_OF) -> DataFrame:
    """Full video items flattened into the 25-column trend record with its defaults."""
    return normalize.flatten_trend_records(_t(spark, root).video_responses, project_category, captured_at)


def explode_channel_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each trend run's channel list as one row per trimmed, non-blank id."""
    return normalize.explode_channel_ids(_t(spark, root).trend_runs)


def channel_requests(spark: SparkSession, root: str) -> DataFrame:
    """The configured channel lists as API requests of at most 50 ids, in list order."""
    ids = normalize.explode_channel_ids(_t(spark, root).trend_runs)
    return windows.request_batches(ids, ["run_id", "pos"], "channel_id").withColumnRenamed("batch_id", "request_no")


def parse_channel_messages(spark: SparkSession, root: str) -> DataFrame:
    """Topic messages decoded into typed channel records; malformed ones become NULL fields."""
    return messages.parse_channel_messages(_t(spark, root).channel_messages)


def encode_channel_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stored channels encoded as keyed JSON topic messages and published
    to a landed topic copy (``sources.messages.publish_to_kafka`` for a
    broker)."""
    folder = _out(spark, out, "encode_channel_messages")
    return sinks.write_new(messages.encode_channel_messages(_t(spark, root).channel_stats), f"{folder}/channel_topic")


def quarantine_channel_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Topic messages that cannot become a channel record, with the first
    reason: the bad ones go with their raw value to a quarantine table, the
    good ones to a clean copy for the consumers."""
    folder = _out(spark, out, "quarantine_channel_messages")
    good, bad = messages.quarantine_channel_messages(_t(spark, root).channel_messages)
    sinks.write_new(good, f"{folder}/channel_topic_clean")
    quarantined = sinks.write_new(bad, f"{folder}/channel_topic_quarantine")
    return quarantined.select("partition", "offset", "reason").filter(F.col("reason").isNotNull())


def latest_channel_records(spark: SparkSession, root: str) -> DataFrame:
    """The newest record of each channel on the topic by arrival (broker time, partition, offset)."""
    return channel_stream.latest_channel_records(messages.parse_channel_messages(_t(spark, root).channel_messages))


# Polling --------------------------------------------------------------------------

def poll_cadence(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Next polling interval and time of each active video by its age."""
    return metrics.poll_cadence(_t(spark, root).videos, as_of)


def poll_cadence_two_tier(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """The scheduler's cadence: 15 minutes below two hours of age, hourly after."""
    return metrics.poll_cadence_two_tier(_t(spark, root).videos, as_of)


def request_batches(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """The due list cut into API requests of at most 50 ids, in due order."""
    due = lookups.due_videos(_t(spark, root).videos, as_of)
    return windows.request_batches(due, ["next_poll_at", "video_id"], "video_id")


def vanished_videos(spark: SparkSession, root: str) -> DataFrame:
    """Ids a successful request asked for but did not get back: the soft-delete signal."""
    return joins.vanished_videos(_t(spark, root).video_responses)


def run_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per request: ids requested, returned, vanished, failed and returned without being asked."""
    return aggregates.run_counts(_t(spark, root).video_responses)


def attach_published_at(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Returned video stats with their stored published time, for the polling cadence."""
    t = _t(spark, root)
    stats, _ = normalize.normalize_video_stats(t.video_responses)
    return _with_rejects(spark, out, "attach_published_at", joins.attach_published_at(stats, t.videos))


def apply_defaults(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """New snapshot rows with serial ids after the largest stored id and defaults filled."""
    t = _t(spark, root)
    stats, _ = normalize.normalize_video_stats(t.video_responses)
    return quality.assign_snapshot_ids(stats, t.view_timeseries, as_of)


# Ingestion pieces -------------------------------------------------------------------

def enrich_uploads(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Discovered uploads with their latest fetched metadata, falling back to the playlist time."""
    t = _t(spark, root)
    return joins.enrich_uploads(normalize.normalize_uploads(t.playlist_responses, as_of),
                                normalize.normalize_video_metadata(t.video_responses))


def discover_uploads(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Each seeded channel fanned out to the uploads its playlist replies list."""
    t = _t(spark, root)
    return joins.discover_uploads(t.channel_stats, normalize.normalize_uploads(t.playlist_responses, as_of))


def latest_uploads(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF, n: int = 50) -> DataFrame:
    """One page of uploads per channel: the ``n`` newest discovered."""
    return windows.latest_uploads(discover_uploads(spark, root, as_of), n)


def split_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Backfill candidates flagged by whether their metadata was fetched."""
    t = _t(spark, root)
    return joins.split_backfill(lookups.videos_missing_metadata(t.videos),
                                normalize.normalize_video_metadata(t.video_responses))


def resolve_trend_videos(spark: SparkSession, root: str) -> DataFrame:
    """Trend-run channels resolved through their uploads playlists to video ids."""
    t = _t(spark, root)
    return joins.resolve_trend_videos(normalize.explode_channel_ids(t.trend_runs), t.channel_responses,
                                      t.playlist_responses)


# Seeds and quality ---------------------------------------------------------------------

def load_seed_list(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The seed list cleaned and typed; unusable lines are rejected with a reason."""
    return _with_rejects(spark, out, "load_seed_list", seeds.load_seed_list(_t(spark, root).channel_seeds))


def rotate_channels_dry_run(spark: SparkSession, root: str, preview: int = 5) -> DataFrame:
    """Preview a seed switch without writing: the first seeds and the count."""
    accepted = seeds.load_seed_list(_t(spark, root).channel_seeds)[0]
    count = accepted.select(F.count(F.lit(1))).scalar()
    return accepted.orderBy("line_no").limit(preview).select(
        "line_no", "channel_id", "channel_title", count.alias("seed_count"))


def check_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Channel, video and snapshot rows that break the declared column rules,
    with reasons. The valid rows are written on unchanged, table by table."""
    t, folder, bad = _t(spark, root), _out(spark, out, "check_rows"), []
    for name in ("channel_stats", "videos", "view_timeseries"):
        valid, broken = quality.check_rows(t[name], name)
        sinks.write_new(valid, table_path(folder, name))
        bad.append(broken)
    return windows.combine_batches(*bad)


def check_keys(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate primary keys and orphan foreign keys across the three tables."""
    t = _t(spark, root)
    return quality.check_keys(t.channel_stats, t.videos, t.view_timeseries)


def evolve_schema(spark: SparkSession, root: str) -> DataFrame:
    """The channel table brought to the current schema (missing title filled from the channel title)."""
    return quality.evolve_schema(_t(spark, root).channel_stats)


# Write path -----------------------------------------------------------------------------
# These jobs write their outputs; ``out`` is a folder for them (default: a
# fresh folder under the shared checkpoint folder). The returned frame is
# read back from what was written.

def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out or scratch_path(spark, name)


def refresh_channel_stats(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF,
                          out: str | None = None) -> DataFrame:
    """Apply channel refresh replies to the channel table and write it with the request list."""
    t = _t(spark, root)
    folder = _out(spark, out, "refresh_channel_stats")
    result = channel_plans.refresh_channel_stats(t.channel_stats, t.channel_responses, as_of)
    sinks.write_new(result.requests, f"{folder}/channel_requests")
    sinks.write_new(result.rejects, f"{folder}/rejects")
    return sinks.write_new(result.channels, table_path(folder, "channel_stats"))


def extract_channels_upsert(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF,
                            out: str | None = None) -> DataFrame:
    """Normalise channel replies and upsert them, keeping first-seen published time and country."""
    t = _t(spark, root)
    folder = _out(spark, out, "extract_channels_upsert")
    result = channel_plans.upsert_channel_records(t.channel_stats, t.channel_responses, as_of)
    sinks.write_new(result.rejects, f"{folder}/rejects")
    return sinks.write_new(result.channels, table_path(folder, "channel_stats"))


def extract_channels_publish(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF,
                             out: str | None = None) -> DataFrame:
    """Landed channel replies as keyed topic messages, landed as a topic
    copy (use ``sources.messages.publish_to_kafka`` for a broker)."""
    folder = _out(spark, out, "extract_channels_publish")
    result = extract.channel_messages_from_replies(_t(spark, root).channel_responses, as_of)
    sinks.write_new(result.rejects, f"{folder}/rejects")
    return sinks.write_new(result.messages, f"{folder}/channel_topic")


def upsert_seeds(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF,
                 out: str | None = None) -> DataFrame:
    """Merge the cleaned seed list into the channel table without clearing it."""
    t = _t(spark, root)
    folder = _out(spark, out, "upsert_seeds")
    result = channel_plans.upsert_seeds(t.channel_stats, t.channel_seeds, as_of)
    sinks.write_new(result.rejects, f"{folder}/rejects")
    return sinks.write_new(result.channels, table_path(folder, "channel_stats"))


def seed_diff(spark: SparkSession, root: str) -> DataFrame:
    """Preview of a seed switch: channels it adds, drops or changes."""
    t = _t(spark, root)
    return channel_plans.seed_diff(t.channel_stats, t.channel_seeds)


def enqueue_uploads(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF,
                    out: str | None = None) -> DataFrame:
    """Merge each seeded channel's latest uploads, with metadata, into the video queue."""
    t = _t(spark, root)
    folder = _out(spark, out, "enqueue_uploads")
    merged = video_plans.upsert_videos(t.videos, t.channel_stats, t.playlist_responses, t.video_responses, as_of)
    return sinks.write_new(merged, table_path(folder, "videos"), sort_by=sinks.VIDEO_QUEUE_SORT)


def upsert_video_queue(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF,
                       out: str | None = None) -> DataFrame:
    """The scheduler's merge: enqueue and revive discovered uploads without touching metadata."""
    t = _t(spark, root)
    folder = _out(spark, out, "upsert_video_queue")
    merged = video_plans.upsert_video_queue(t.videos, t.channel_stats, t.playlist_responses, as_of)
    return sinks.write_new(merged, table_path(folder, "videos"), sort_by=sinks.VIDEO_QUEUE_SORT)


def ingest_cycle(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF,
                 out: str | None = None) -> DataFrame:
    """The twelve-hourly ingestion: refresh the seeded channels from their
    replies, then enqueue their latest uploads with metadata. Returns the
    new video table; the new channel table is written beside it."""
    t = _t(spark, root)
    folder = _out(spark, out, "ingest_cycle")
    refreshed = channel_plans.refresh_channel_stats(t.channel_stats, t.channel_responses, as_of)
    channels = sinks.write_new(refreshed.channels, table_path(folder, "channel_stats"))
    sinks.write_new(refreshed.rejects, f"{folder}/channel_rejects")
    merged = video_plans.upsert_videos(t.videos, channels, t.playlist_responses, t.video_responses, as_of)
    return sinks.write_new(merged, table_path(folder, "videos"), sort_by=sinks.VIDEO_QUEUE_SORT)


def poll_cycle(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF, out: str | None = None) -> DataFrame:
    """Apply landed view-count replies: reschedule, soft-delete, append the
    run's snapshots (replaced when the run is repeated) and count the run.
    Returns the new video table."""
    t = _t(spark, root)
    folder = _out(spark, out, "poll_cycle")
    result = video_plans.poll_cycle(t.videos, t.video_responses, t.view_timeseries, as_of)
    sinks.write_new(result.requests, f"{folder}/requests")
    video_plans.append_snapshots(result.snapshots, table_path(folder, "view_timeseries"))
    sinks.write_new(result.rejects, f"{folder}/rejects")
    sinks.write_new(result.counts, f"{folder}/run_counts")
    return sinks.write_new(result.videos, table_path(folder, "videos"), sort_by=sinks.VIDEO_QUEUE_SORT)


def poll_snapshots(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF,
                   out: str | None = None) -> DataFrame:
    """The snapshots a poll cycle appends, partitioned by run and scrape date."""
    t = _t(spark, root)
    folder = _out(spark, out, "poll_snapshots")
    snaps, rejects = video_plans.poll_snapshots(t.videos, t.video_responses, t.view_timeseries, as_of)
    sinks.write_new(rejects, f"{folder}/rejects")
    return video_plans.append_snapshots(snaps, table_path(folder, "view_timeseries"))


def replay_cycles(spark: SparkSession, root: str, times: list[datetime] | None = None, out: str | None = None) -> DataFrame:
    """Rebuild the video queue and the snapshot history from all landed
    replies: ingestion and polling in turn, from an empty queue, each on what
    the run before wrote. Returns the final video table; the channel and
    snapshot tables and the log of runs are written beside it."""
    t = _t(spark, root)
    store = cycles.replay_cycles(t.channel_stats, t.channel_responses, t.playlist_responses, t.video_responses, times or MONTHLY_INGESTIONS, out)
    return store.tables()[1]


def backfill_cycle(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fill missing metadata from landed replies, write the new queue and report failed ids."""
    t = _t(spark, root)
    folder = _out(spark, out, "backfill_cycle")
    result = video_plans.backfill_metadata(t.videos, t.video_responses)
    sinks.write_new(result.failed, f"{folder}/failed_ids")
    sinks.write_new(result.counts, f"{folder}/counts")
    return sinks.write_new(result.videos, table_path(folder, "videos"), sort_by=sinks.VIDEO_QUEUE_SORT)


def _archive_targets(t: TableSet, folder: str, archive_root: str | None) -> tuple[dict, dict[str, str]]:
    """The stored archives (for continuing their ids) and where new archive
    rows are appended: ``archive_root`` when given (the archives'
    own location, appended in place), else fresh folders under ``folder``.
    Stored archive rows are never copied."""
    stored = {name: t[name] for name in rotation.ARCHIVES}
    targets = {name: table_path(archive_root, name) if archive_root else table_path(folder, name) for name in rotation.ARCHIVES}
    return stored, targets


def archive_snapshot(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF,
                     out: str | None = None, archive_root: str | None = None) -> DataFrame:
    """Append the active tables to their archives stamped with ``as_of``;
    returns the rows the snapshot archive gained."""
    t = _t(spark, root)
    folder = _out(spark, out, "archive_snapshot")
    stored, targets = _archive_targets(t, folder, archive_root)
    appended = rotation.archive_snapshot(t.channel_stats, t.videos, t.view_timeseries, stored, as_of, targets)
    if not appended:
        return t.view_timeseries_archive.limit(0)
    return appended["view_timeseries_archive"]


def rotate_channels(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF,
                    out: str | None = None, archive_root: str | None = None) -> DataFrame:
    """Switch to the seed list; returns the new channel table."""
    t = _t(spark, root)
    folder = _out(spark, out, "rotate_channels")
    stored, targets = _archive_targets(t, folder, archive_root)
    paths = dict(targets, counts=f"{folder}/counts_before", channel_stats=table_path(folder, "channel_stats"),
                 videos=table_path(folder, "videos"), view_timeseries=table_path(folder, "view_timeseries"))
    result = rotation.rotate_channels(t.channel_stats, t.videos, t.view_timeseries, stored, t.channel_seeds, as_of, paths)
    return result.channels


def rotate_from_csv(spark: SparkSession, root: str, files: str | list[str], as_of: datetime = REPORT_AS_OF,
                    out: str | None = None, archive_root: str | None = None) -> DataFrame:
    """Switch to the channel list in the seed CSV ``files``: archive the
    active tables and load the seeds; returns the new channel table. Rejected
    lines are listed with their file and reason."""
    t, folder = _t(spark, root), _out(spark, out, "rotate_from_csv")
    listed = sinks.write_new(seeds.read_seed_csv(spark, files), f"{folder}/seed_lines")
    stored, targets = _archive_targets(t, folder, archive_root)
    paths = dict(targets, counts=f"{folder}/counts_before", **{n: table_path(folder, n) for n in rotation.ACTIVE})
    result = rotation.rotate_channels(t.channel_stats, t.videos, t.view_timeseries, stored, listed.drop("file"), as_of, paths)
    sinks.write_new(result.rejects.join(listed.select("line_no", "file"), "line_no").select("file", "line_no", "reason"), f"{folder}/rejects")
    return result.channels


def restore_rotation(spark: SparkSession, root: str, archived: datetime = LAST_ROTATION, as_of: datetime = REPORT_AS_OF,
                     out: str | None = None, archive_root: str | None = None) -> DataFrame:
    """Undo a channel switch: the tables archived at ``archived`` become the
    active ones, after the present ones were archived. Returns the new video
    table, empty when nothing was archived then."""
    t, folder = _t(spark, root), _out(spark, out, "restore_rotation")
    stored, targets = _archive_targets(t, folder, archive_root)
    where = {name: table_path(root, name) for name in rotation.ARCHIVES}
    paths = dict(targets, **{n: table_path(folder, n) for n in rotation.ACTIVE})
    return rotation.restore_rotation({n: t[n] for n in rotation.ACTIVE}, stored, where, archived, as_of, paths)["videos"]


def cascade_delete(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Remove channels that left the seed list; returns surviving snapshots."""
    t = _t(spark, root)
    folder = _out(spark, out, "cascade_delete")
    paths = {n: table_path(folder, n) for n in ("channel_stats", "videos", "view_timeseries")}
    result = rotation.remove_unseeded(t.channel_stats, t.videos, t.view_timeseries, t.channel_seeds, paths)
    sinks.write_new(result.counts, f"{folder}/removed_counts")
    return result.history


def capture_trends(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Record the trend runs' wide snapshots and append them, with new ids,
    to the trend table."""
    t = _t(spark, root)
    folder = _out(spark, out, "capture_trends")
    records = trends.capture_trends(t.trend_runs, t.channel_responses, t.playlist_responses, t.video_responses)
    target, log = table_path(folder, "video_trends"), f"{folder}/captured_runs"
    records = sinks.write_once(records, "trend_records")
    # A run that was captured before is not recorded again.
    captured = sinks.stored_table(spark, log, records.select("run_id").schema)
    fresh = sinks.write_once(records.join(captured, "run_id", "left_anti").select(*records.columns), "new_trends")
    sinks.append(trends.with_trend_ids(trends.as_trend_table(fresh), sinks.stored_table(spark, target, VIDEO_TRENDS)), target)
    sinks.append(fresh.select("run_id").distinct(), log)
    return records


def trend_category_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Capture the trend runs, then report from the written trend table what
    each project captured per video category."""
    folder = _out(spark, out, "trend_category_report")
    capture_trends(spark, root, out=folder)
    return trends.trend_category_report(sinks.stored_table(spark, table_path(folder, "video_trends"), VIDEO_TRENDS))


def batch_enrich_channels(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score every stored channel and replace the enriched table in full."""
    folder = _out(spark, out, "batch_enrich_channels")
    return dashboard.batch_enrich(_t(spark, root).channel_stats, f"{folder}/channel_stats_scored")


def forecast_view_curve(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Learn the 30-day view curve of new uploads, save the fitted model and
    the held-out report, and return the held-out predictions."""
    t = _t(spark, root)
    folder = _out(spark, out, "forecast_view_curve")
    per_day = aggregates.views_by_day_of_age(t.view_timeseries, t.videos)
    return forecasting.forecast(per_day, t.videos, t.view_timeseries, lambda df, name: sinks.write_new(df, f"{folder}/{name}")).predictions


def poll_latency(spark: SparkSession, root: str) -> DataFrame:
    """How late each returned video was polled: its request's fetch time minus
    the time it had been due."""
    t = _t(spark, root)
    return joins.poll_latency(t.video_responses, t.poll_schedule)


def channel_topic_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition and hour, how long messages took to the broker."""
    return aggregates.channel_topic_lag(messages.parse_channel_messages(_t(spark, root).channel_messages))


def channel_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per channel: tracked and active videos, snapshots, views gained over
    the tracked span and the latest poll."""
    t = _t(spark, root)
    return history.channel_activity_summary(t.channel_stats, t.videos, t.view_timeseries)


def overdue_videos(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF,
                   grace_minutes: int = 60) -> DataFrame:
    """Active videos more than an hour past their poll time."""
    return lookups.overdue_videos(_t(spark, root).videos, as_of, grace_minutes)


def category_daily_views(spark: SparkSession, root: str) -> DataFrame:
    """Views gained per video category per UTC day, from end-of-day snapshots."""
    t = _t(spark, root)
    return history.category_daily_views(history.daily_view_gains(t.view_timeseries), t.videos)


def polling_quota_plan(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """The next day's polling runs: videos due, requests and API keys needed."""
    return quota.polling_quota_plan(_t(spark, root).videos, as_of)


def upload_performance(spark: SparkSession, root: str) -> DataFrame:
    """Each upload's first-day views against the channel's ten uploads before it."""
    t = _t(spark, root)
    return performance.upload_performance(t.videos, t.view_timeseries)


def forecast_from_first_day(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Forecast the views of held-out uploads for day 2 to 30 from their first
    24 hours; the fitted growth table and the held-out report are written
    beside the predictions."""
    t, folder = _t(spark, root), _out(spark, out, "forecast_from_first_day")
    return growth.forecast_from_first_day(t.videos, t.view_timeseries, lambda df, name: sinks.write_new(df, f"{folder}/{name}")).predictions
