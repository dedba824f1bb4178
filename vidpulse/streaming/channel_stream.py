"""The channel topic as a stream: parse, score, deduplicate and sink.

Sources are pluggable: a Kafka topic (``read_kafka_topic``) or a landed copy
of it in Parquet (``read_landed_topic``); both give the Kafka columns
``(partition, offset, timestamp, key, value)``.

Sinks write one folder per micro-batch id with ``overwrite``, so a batch that
is replayed after a failure replaces its own output instead of adding rows
twice; with the checkpoint this makes the stream exactly-once end to end.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from vidpulse import schemas
from vidpulse.operators.metrics import engagement_metrics, with_size_tier
from vidpulse.operators.windows import latest_per_key
from vidpulse.sources.messages import parse_channel_messages
from vidpulse.sources.sinks import remove_own, stored_table

WATERMARK_DELAY = timedelta(minutes=10)
TRIGGER_INTERVAL = "30 seconds"
MAX_MESSAGES_PER_TRIGGER = 1000
# Every micro-batch opens and commits the state of all partitions, so a few
# suit its thousand messages; the session's number is meant for whole tables.
STATE_PARTITIONS = 4
# Keyed state with timers needs this state store.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# A micro-batch commits what it changed in the state, not a copy of its files.
CHANGES_ONLY = {"spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"}

SCORED_COLUMNS = ["channel_id", "channel_title", "channel_description", "published_at", "country",
                  "total_views", "subscriber_count", "video_count", "processed_at", "kafka_timestamp",
                  "avg_views_per_video", "views_per_subscriber", "engagement_ratio", "size_tier"]
STATE_COLUMNS = ["channel_id", "kafka_timestamp", "partition", "offset", "channel_title", "total_views",
                 "subscriber_count", "video_count", "processed_at"]
ARRIVAL_ORDER = ["kafka_timestamp", "partition", "offset"]


def read_kafka_topic(spark: SparkSession, servers: str, topic: str,
                     max_per_trigger: int = MAX_MESSAGES_PER_TRIGGER) -> DataFrame:
    """Subscribe to ``topic`` from the earliest offset, at most
    ``max_per_trigger`` messages per micro-batch."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("subscribe", topic)
            .option("startingOffsets", "earliest").option("maxOffsetsPerTrigger", max_per_trigger)
            .load().select("partition", "offset", "timestamp", "key", "value"))


def read_landed_topic(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """A landed topic copy (Parquet files of messages, oldest first) as a
    stream, ``files_per_trigger`` files per micro-batch."""
    return (spark.readStream.schema(schemas.CHANNEL_MESSAGES)
            .option("maxFilesPerTrigger", files_per_trigger).parquet(path))


def score_records(parsed: DataFrame) -> DataFrame:
    """Unrounded engagement ratios and size tier on parsed records."""
    return with_size_tier(engagement_metrics(parsed)).select(*SCORED_COLUMNS)


def dedup_channels(scored: DataFrame, delay: timedelta = WATERMARK_DELAY) -> DataFrame:
    """Keep the first record per channel under a watermark on
    ``processed_at``. The key is the channel id alone, so a channel's state
    is kept for ever and later records of it never pass; records behind the
    watermark are dropped."""
    return watermarked(scored, delay).dropDuplicates(["channel_id"])


def append_microbatch(sink: str):
    """A ``foreachBatch`` writer: one pass writes the batch to its own folder
    (replaced on replay); an empty batch leaves none."""
    def write(batch: DataFrame, batch_id: int) -> None:
        seen, folder = Observation(), f"{sink}/batch_id={batch_id}"
        batch.observe(seen, F.count("*").alias("rows")).write.mode("overwrite").parquet(folder)
        if not seen.get["rows"]:
            remove_own(batch.sparkSession, folder)
    return write


class HeldChannels(StatefulProcessor):
    """Drops a repeated channel only while an earlier record of it is held.

    Records behind the watermark are late and dropped. A record that is kept
    is held until the watermark passes its time plus ``delay_ms``; then a
    timer clears it from the channel's state. Records without channel id or
    time pass unless they are late, and hold back no others.
    """

    def __init__(self, delay_ms: int):
        self.delay_ms = delay_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.held = handle.getValueState("held", "millis long")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: TimerValues) -> Iterator[Row]:
        # The stream's watermark lags a millisecond, see watermarked().
        watermark = timerValues.getCurrentWatermarkInMs() + 1
        rows = [r for r in sorted(rows, key=lambda r: tuple(r[c] for c in ARRIVAL_ORDER)) if r["_millis"] is None or r["_millis"] >= watermark]
        if key[0] is None:
            yield from rows
        elif rows:
            held = self.held.get()
            if held is None or held[0] + self.delay_ms < watermark:
                self.held.update((rows[0]["_millis"],))
                self.handle.registerTimer(rows[0]["_millis"] + self.delay_ms)
                yield rows[0]

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[Row]:
        held = self.held.get()
        if held is not None and held[0] + self.delay_ms <= expiredTimerInfo.getExpiryTimeInMs():
            self.held.clear()
        return iter(())

    def close(self) -> None:
        pass


def watermarked(records: DataFrame, delay: timedelta) -> DataFrame:
    """A watermark ``delay`` behind the newest ``processed_at``. A record
    exactly ``delay`` behind is not late yet, hence the millisecond more."""
    return records.withWatermark("processed_at", f"{delay // timedelta(milliseconds=1) + 1} milliseconds")


def drop_held_channels(parsed: DataFrame, delay: timedelta = WATERMARK_DELAY) -> DataFrame:
    """The parsed records without channels that are still held, see
    :class:`HeldChannels`. The state is Spark's own, kept by the checkpoint."""
    checked = F.col("channel_id").isNotNull() & F.col("processed_at").isNotNull()
    keyed = watermarked(parsed, delay).withColumns({
        "_millis": F.unix_millis("processed_at"), "_key": F.when(checked, F.col("channel_id")),
        "_alone": F.when(~checked, F.concat_ws(":", "partition", "offset"))})
    kept = keyed.groupBy("_key", "_alone").transformWithState(
        HeldChannels(delay // timedelta(milliseconds=1)), keyed.schema, "Append", "EventTime")
    return kept.select(*parsed.columns)


@contextmanager
def stream_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings that a stream takes over as it starts; the session
    has its own again afterwards."""
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def channel_stream(source: DataFrame, sink: str, checkpoint: str, within: bool = False,
                   trigger: dict | None = None) -> StreamingQuery:
    """Parse, score, deduplicate and append each micro-batch to ``sink``.

    By default the first record of a channel is the only one that ever
    passes; with ``within`` a channel passes again once its last record is no
    longer held (see :func:`drop_held_channels`).

    ``trigger`` defaults to a 30-second processing-time trigger; pass
    ``{"availableNow": True}`` to drain the source and stop.
    """
    parsed = parse_channel_messages(source)
    if within:
        records, settings = score_records(drop_held_channels(parsed)), {"spark.sql.streaming.stateStore.providerClass": ROCKSDB}
    else:
        # With one stateful operator a batch is held against the watermark of the
        # batches before it; the setting for several operators lags one batch.
        records, settings = dedup_channels(score_records(parsed)), {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}
    with stream_settings(source.sparkSession, settings | CHANGES_ONLY | {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)}):
        return (records.writeStream.outputMode("append").foreachBatch(append_microbatch(sink)).option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"processingTime": TRIGGER_INTERVAL})).start())


def read_sink(spark: SparkSession, sink: str) -> DataFrame:
    """All records a stream has appended to ``sink``; none before its first."""
    messages = spark.createDataFrame([], schemas.CHANNEL_MESSAGES)
    return stored_table(spark, sink, score_records(parse_channel_messages(messages)).schema).select(*SCORED_COLUMNS)


def latest_channel_records(parsed: DataFrame) -> DataFrame:
    """The newest record per channel by arrival (Kafka timestamp, then
    partition, then offset); ``processed_at`` plays no part."""
    keyed = parsed.filter(F.col("channel_id").isNotNull()).select(*STATE_COLUMNS)
    return latest_per_key(keyed, ["channel_id"], ARRIVAL_ORDER)


def channel_state_stream(source: DataFrame, table: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Maintain the current state of every channel from the topic.

    The newest record per channel is a streaming aggregate, so Spark keeps it
    in its own state, without a watermark: late records and redeliveries are
    applied like any other. Each micro-batch appends the channels it changed
    to ``table``; :func:`read_state` gives the newest row of each.
    """
    latest = latest_channel_records(parse_channel_messages(source))
    with stream_settings(source.sparkSession, {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)}):
        return (latest.writeStream.outputMode("update").foreachBatch(append_microbatch(table))
                .option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"processingTime": TRIGGER_INTERVAL})).start())


def read_state(spark: SparkSession, table: str) -> DataFrame:
    """The channel state table (empty before the first micro-batch)."""
    messages = spark.createDataFrame([], schemas.CHANNEL_MESSAGES)
    changes = stored_table(spark, table, latest_channel_records(parse_channel_messages(messages)).schema)
    return latest_per_key(changes.select(*STATE_COLUMNS), ["channel_id"], ARRIVAL_ORDER)
