"""Table access with declared schemas.

A table named ``name`` lives at ``{root}/{name}.parquet`` (a file or a folder
of part files). Reads always pass the declared schema, so nothing is
inferred, and Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidpulse import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def ensure_utc(spark: SparkSession) -> None:
    """Days, weeks and ISO-8601 text are UTC throughout; pin the session
    time zone so a caller's local zone cannot shift them."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table under ``root`` with its declared schema."""
    ensure_utc(spark)
    schema = schemas.TABLES[name]
    # A table may be stored in partitions; only its declared columns are its own.
    return spark.read.schema(schema).parquet(table_path(root, name)).select(*schema.names)


class TableSet:
    """The tables of one deployment, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        ensure_utc(spark)
        self.spark = spark
        self.root = root

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self[name]
        raise AttributeError(name)


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
                    partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
                    partitions: int | None = None) -> DataFrame:
    """Read a table from a database over JDBC (the driver jar must be on the
    classpath). With ``partition_column`` and bounds the read is split into
    ``partitions`` parallel range queries instead of one."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions or 8))
    return reader.load()
