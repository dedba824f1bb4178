"""Helpers shared by the corpus operators: landed intermediate tables,
size-checked broadcasts and small column idioms."""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.session import scratch_path

# A join side is broadcast only when its stored size is at most this.
BROADCAST_BYTES = 32 << 20


def runs_on_executors(module: str) -> None:
    """Send the functions of ``module`` to executors with the job, so that
    they need no installed copy of this package."""
    cloudpickle.register_pickle_by_value(sys.modules[module])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def landed(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back: a
    lost executor cannot change it, later uses do not compute it again, and
    Spark knows its size when it plans a join."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_bytes(df: DataFrame) -> int:
    """Spark's size estimate of a landed table (the size of its files)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def lookup_side(df: DataFrame) -> DataFrame:
    """A landed table as the lookup side of a join: broadcast when its files
    are at most :data:`BROADCAST_BYTES`, else joined by shuffling."""
    return F.broadcast(df) if stored_bytes(df) <= BROADCAST_BYTES else df


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct ``row``, so that an operator's own
    columns cannot clash with theirs; :func:`row_columns` takes it apart."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row")


def row_columns(df: DataFrame, *replaced: str) -> list[Column]:
    """The columns of ``df`` out of ``row``, but for those ``replaced``."""
    return [F.col("row")[c].alias(c) for c in df.columns if c not in replaced]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row. Written through
    a one-element array, as the optimiser may otherwise copy an expression
    into a lambda and compute it again for every element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def split_words(text: Column, separators: str) -> Column:
    """The non-empty pieces of ``text`` between runs of a character class
    (null text: no words)."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{separators}]+"), "")
