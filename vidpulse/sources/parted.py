"""Tables cut into parts by a hash of their key, so that a merge rewrites
only the parts that hold a changed row.

The parts are ordinary partition folders. Their number is a partition column
too, so that later merges cut their keys the same way.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from vidpulse.sources.sinks import is_written, replace_partitions, write_new

PART_COLUMNS = ["parts", "part"]


def part_of(key: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


class PartedTable:
    """The table at ``path`` with one row or more per ``key``."""

    def __init__(self, spark: SparkSession, path: str, key: str, schema: StructType):
        self.spark, self.path, self.key, self.schema = spark, path, key, schema

    def create(self, rows: DataFrame, parts: int) -> None:
        """Write the table unless it is there. Choose ``parts`` so that one of
        them is a few hundred megabytes."""
        if not is_written(self.spark, self.path):
            cut = rows.withColumns({"parts": F.lit(parts), "part": part_of(self.key, parts)})
            write_new(cut.repartition("part"), self.path, PART_COLUMNS)

    def _read(self, path: str) -> DataFrame:
        schema = StructType([*self.schema.fields, *[StructField(c, IntegerType()) for c in PART_COLUMNS]])
        return self.spark.read.schema(schema).parquet(path)

    @cached_property
    def parts(self) -> int:
        """How many parts the stored table was cut into (an empty one: 1)."""
        first = self._read(self.path).select("parts").first()
        return first["parts"] if first else 1

    def rows(self) -> DataFrame:
        return self._read(self.path).select(*self.schema.names)

    def parts_with(self, keys: DataFrame) -> DataFrame:
        """All rows of the parts in which ``keys`` would lie; other parts are
        not read. Only part numbers reach the caller's process."""
        wanted = [r[0] for r in keys.select(part_of(self.key, self.parts)).distinct().collect()]
        return self._read(self.path).filter(F.col("part").isin(wanted)).select(*self.schema.names)

    def stage(self, rows: DataFrame, path: str) -> None:
        """Write new contents of whole parts to ``path``, in few files a part."""
        cut = rows.withColumns({"parts": F.lit(self.parts), "part": part_of(self.key, self.parts)})
        write_new(cut.hint("rebalance", F.col("part")), path, PART_COLUMNS)

    def replace_with(self, path: str) -> None:
        """Put staged parts in place of the table's; the others stay as they
        are. Repeating it changes nothing, so it may be interrupted. Readers
        must not be reading the replaced parts meanwhile."""
        replace_partitions(self._read(path), self.path, PART_COLUMNS)
