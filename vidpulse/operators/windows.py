"""Per-key selection, top-n per group and global ordinals.

Skew: a single key may hold a third of all rows. "Last per key" is an
aggregate (``max_by``) so Spark combines map-side before the shuffle; top-n
per key ranks inside salted sub-groups first so no task sorts a hot key on
its own; global ordinals never use an unpartitioned window.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.session import ensure_checkpoint_dir


def _pick_per_key(df: DataFrame, keys: list[str], order: list[str | Column], pick) -> DataFrame:
    cols = df.columns
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    agg = df.groupBy(*keys).agg(pick(F.struct(*[F.col(c) for c in cols]), F.struct(*order_cols)).alias("_r"))
    return agg.select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def latest_per_key(df: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """The row with the largest ``order`` tuple per key; the order must end
    in a unique tie-breaker so the choice is deterministic."""
    return _pick_per_key(df, keys, order, F.max_by)


def first_per_key(df: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """The row with the smallest ``order`` tuple per key."""
    return _pick_per_key(df, keys, order, F.min_by)


def time_order(time: str, row_id: str) -> Column:
    """``(time, row_id)`` as one number: 64 bits of id below the microseconds.
    Aggregates over fixed-width values hash their groups; a struct would
    make them sort. NULL comes first, as before year 1."""
    micros = F.coalesce(F.unix_micros(time), F.lit(-10**18))
    number = F.coalesce(F.col(row_id).cast("long"), F.lit(-2**63))
    return (micros.cast("decimal(19,0)") * F.lit(Decimal(2**64)) + number).cast("decimal(38,0)")


def last_snapshot_per(df: DataFrame, keys: list[str], time: str = "scraped_at", row_id: str = "id") -> DataFrame:
    """The row with the latest ``time``, then the largest ``row_id``, per key,
    for tables whose other columns are numbers and times."""
    order = F.col("_order")
    rest = [F.max_by(c, order).alias(c) for c in df.columns if c not in keys]
    return df.withColumn("_order", time_order(time, row_id)).groupBy(*keys).agg(*rest).select(*df.columns)


def top_n_per_key(df: DataFrame, keys: list[str], order: list[Column], n: int,
                  salt_buckets: int = 16, rank_col: str | None = None) -> DataFrame:
    """The first ``n`` rows per key in ``order`` (which must be a total
    order). Exact in two rounds: the top ``n`` inside each of
    ``salt_buckets`` hash sub-groups, then the top ``n`` of the at most
    ``n * salt_buckets`` survivors per key, so a hot key is ranked by many
    tasks."""
    work = df
    if salt_buckets > 1:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
        work = work.withColumn("_salt", salt)
        w1 = Window.partitionBy(*keys, "_salt").orderBy(*order)
        work = work.withColumn("_rn", F.row_number().over(w1)).filter(F.col("_rn") <= n).drop("_rn", "_salt")
    w2 = Window.partitionBy(*keys).orderBy(*order)
    out = work.withColumn("_rn", F.row_number().over(w2)).filter(F.col("_rn") <= n)
    if rank_col:
        return out.withColumnRenamed("_rn", rank_col)
    return out.drop("_rn")


def global_ordinal(df: DataFrame, order: list[str | Column], name: str = "ordinal") -> DataFrame:
    """Number all rows 1..N in ``order`` (a total order), distributed.

    A range-partitioned sort spreads the rows (ties of a hot value included,
    since the sort key is the full order) over many tasks; each row then gets
    its position inside its partition, and a per-partition offset from the
    running count of the partitions before it. The per-partition counts have
    one row per partition, so broadcasting them is bounded by the partition
    count. The numbered rows are checkpointed to the shared checkpoint
    folder so a lost executor cannot renumber rows differently.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    numbered = (
        df.orderBy(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    numbered = numbered.withColumn(
        "_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    ).drop("_mid").checkpoint(eager=True)
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_base"),
    ).fillna(0, ["_base"])
    out = numbered.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, F.col("_base") + F.col("_local") + F.lit(1)).drop("_pid", "_local", "_base")


def request_batches(ordered_ids: DataFrame, order: list[str], id_col: str, size: int = 50) -> DataFrame:
    """Cut an ordered id list into requests of at most ``size`` ids:
    the n-th id (1-based) goes to batch ``(n - 1) div size``. Each batch
    collects at most ``size`` ids, so no group is unbounded."""
    numbered = global_ordinal(ordered_ids.select(id_col, *[c for c in order if c != id_col]), order, "_n")
    batched = numbered.withColumn("batch_id", F.floor((F.col("_n") - 1) / F.lit(size)).cast("long"))
    return batched.groupBy("batch_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_n", id_col))), lambda s: s.getField(id_col)).alias("ids"))


def latest_uploads(uploads: DataFrame, n: int = 50) -> DataFrame:
    """One page of uploads per channel: the ``n`` newest by
    ``playlist_added_at``, ties by video id."""
    return top_n_per_key(uploads, ["channel_id"], [F.desc("playlist_added_at"), F.asc("video_id")], n)


def combine_batches(*frames: DataFrame) -> DataFrame:
    """Concatenate per-request or per-channel results by column name,
    keeping duplicates (no shuffle)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
