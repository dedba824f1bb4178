"""Fixity audit of WARC replicas with Merkle trees.

Each archive file is a tree: records are hashed, then ordered ranges of
offsets, then ranges of ranges up to one root. Replicas with equal roots are
equal. Where roots differ, only the branches that differ are followed down to
the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.llm.tables import landed

LEAF_BYTES, FANOUT = 1 << 16, 16


def warc_record(url: Column, body: Column) -> Column:
    """A WARC resource record as bytes; nulls are empty."""
    content = F.encode(F.coalesce(body, F.lit("")), "utf-8")
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(content).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(F.encode(head, "utf-8"), content, F.encode(F.lit("\r\n\r\n"), "utf-8"))


def warc_files(pages: DataFrame, per_file: int = 1000, id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html") -> DataFrame:
    """``(file, offset, record_id, record)``: pages as records of archive
    files, ``per_file`` consecutive ids to a file, at their byte offsets."""
    rows = pages.select(F.coalesce(F.floor(F.col(id_col) / per_file), F.lit(-1)).cast("long").alias("file"),
                        F.col(id_col).alias("record_id"), warc_record(F.col(url_col), F.col(html_col)).alias("record"))
    sizes = Window.partitionBy("file").orderBy("record_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("offset", F.coalesce(F.sum(F.octet_length("record")).over(sizes), F.lit(0)))


def record_hashes(replica: DataFrame) -> DataFrame:
    """``(file, offset, digest)`` of a replica's records; a null record has
    the digest of no bytes."""
    return replica.select("file", "offset", F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("digest"))


def _ranges(below: DataFrame, width: int) -> DataFrame:
    """The next level: one digest over each range of ``width`` positions."""
    return (below.groupBy("file", F.floor(F.col("at") / width).cast("long").alias("at"))
            .agg(F.sha2(F.to_json(F.sort_array(F.collect_list(F.struct(F.col("at"), F.col("digest"))))), 256).alias("digest")))


def _differing(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    both = left.withColumnRenamed("digest", "a").join(right.withColumnRenamed("digest", "b"), keys, "full")
    return both.filter(~F.col("a").eqNullSafe(F.col("b")))


def audit_replicas(left: DataFrame, right: DataFrame) -> DataFrame:
    """``(file, offset, finding)`` for every record that differs between two
    replicas with columns ``file``, ``offset`` and ``record``: ``changed``,
    ``missing`` (only in the left one) or ``extra`` (only in the right one).

    Identical replicas, empty ones included, give no rows. Several records at
    one offset are one position, compared by all their digests. A record of
    another length moves those after it, which then differ as well.
    """
    sides = []
    for name, replica in (("left", left), ("right", right)):
        records = (record_hashes(replica).groupBy("file", F.col("offset").alias("at"))
                   .agg(F.array_join(F.sort_array(F.collect_list("digest")), ",").alias("digest")))
        sides.append([landed(records, f"records-{name}")])
    last = max(s[0].agg(F.coalesce(F.max("at"), F.lit(0))).first()[0] for s in sides)
    width = LEAF_BYTES
    widths = []
    while True:
        widths.append(width)
        for levels, name in zip(sides, ("left", "right")):
            levels.append(landed(_ranges(levels[-1], width), f"ranges-{name}"))
        last //= width
        if not last:
            break
        width = FANOUT
    left_levels, right_levels = sides
    wrong = _differing(left_levels[-1], right_levels[-1], ["file", "at"]).select("file", F.col("at").alias("up"))
    for level in range(len(widths) - 1, -1, -1):
        within = [s[level].withColumn("up", F.floor(F.col("at") / widths[level]).cast("long")).join(wrong, ["file", "up"], "left_semi").drop("up")
                  for s in sides]
        # Landed, as two joins of the next level read it.
        found = landed(_differing(*within, ["file", "at"]), "differing-ranges")
        wrong = found.select("file", F.col("at").alias("up"))
    finding = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "extra").otherwise("changed")
    return found.select("file", F.col("at").alias("offset"), finding.alias("finding"))
