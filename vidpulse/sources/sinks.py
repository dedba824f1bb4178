"""Writers. Every job writes its outputs to new locations and never over
a path its plan reads; appends that may be replayed overwrite their own
partition instead of adding rows twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vidpulse.session import scratch_path


def write_new(df: DataFrame, path: str, partition_by: list[str] | None = None,
              sort_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` in full to ``path`` (replacing what is there) and return
    the written table, read back with the same columns.

    ``sort_by`` sorts rows inside each written file (no shuffle), so Parquet
    row-group statistics let later filters on those columns skip data.
    """
    if sort_by:
        df = df.sortWithinPartitions(*(partition_by or []), *sort_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared checkpoint folder and
    read back: computed once, safe from lost executors, of known size."""
    return write_new(df, scratch_path(df.sparkSession, name))


def stored_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path`` read with ``schema``; empty when there is none yet."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether Parquet files lie at ``path`` itself, not in partitions below it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/*.parquet")
    return bool(found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(found))


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has finished (it leaves a mark when it does)."""
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(mark)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder of intermediate rows that the calling run wrote itself."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


# File layouts: the queue is read by due time, snapshots by video and time.
VIDEO_QUEUE_SORT = ["next_poll_at", "video_id"]
SNAPSHOT_SORT = ["video_id", "scraped_at"]


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Append by partition: partitions present in ``df`` are replaced, the
    others kept, so re-running a batch never duplicates rows."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
