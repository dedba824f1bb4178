"""The channel extractor: landed channel replies become keyed topic
messages, or an upsert into the channel table."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.functions import ts_literal
from vidpulse.functions.time import iso_offset
from vidpulse.operators.normalize import normalize_channel_records
from vidpulse.sources.messages import message_key, record_json


@dataclass
class Extracted:
    messages: DataFrame
    rejects: DataFrame


def channel_messages_from_replies(channel_responses: DataFrame, as_of: datetime) -> Extracted:
    """One keyed JSON message per item of each successful reply; items with
    a bad counter are rejected with their position and reason."""
    records, rejects = normalize_channel_records(channel_responses, as_of)
    value = record_json(records.drop("processed_at"), processed_at=iso_offset(ts_literal(as_of)))
    msgs = records.select(
        "batch_id", "item_pos", message_key(F.col("channel_id")).alias("key"),
        F.encode(value, "UTF-8").alias("value"))
    return Extracted(msgs, rejects)


def channel_id_requests(id_lists: DataFrame, column: str = "channel_ids", size: int = 50) -> DataFrame:
    """Configured channel lists (comma-separated text, one list per row) as
    API requests of at most ``size`` ids: ids are trimmed, blanks dropped and
    repeats kept, in list order."""
    from vidpulse.operators.normalize import explode_channel_ids
    from vidpulse.operators.windows import global_ordinal

    lists = global_ordinal(id_lists.select(F.col(column).alias("channel_ids")),
                           [F.monotonically_increasing_id()], "run_id")
    ids = explode_channel_ids(lists)
    numbered = global_ordinal(ids, ["run_id", "pos"], "_n")
    batched = numbered.withColumn("batch_id", F.floor((F.col("_n") - 1) / F.lit(size)).cast("long"))
    return batched.groupBy("batch_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_n", "channel_id"))),
                    lambda s: s.getField("channel_id")).alias("requested_ids"))


def extract_channels(channels: DataFrame, channel_responses: DataFrame, as_of: datetime,
                     mode: str = "publish") -> DataFrame:
    """The extractor over landed replies: ``publish`` gives keyed topic
    messages, ``upsert`` the new channel table (published time and country
    kept from the first record). Failed requests are skipped."""
    if mode == "publish":
        return channel_messages_from_replies(channel_responses, as_of).messages
    from vidpulse.plans.channels import upsert_channel_records

    return upsert_channel_records(channels, channel_responses, as_of).channels
