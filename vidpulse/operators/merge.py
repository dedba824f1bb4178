"""Keyed merges on immutable tables.

A merge is a pure function from the current table and a set of changes
(at most one per key) to the new table: a full outer join on the key for an
upsert, a left join for an update of known keys only, and a per-column rule
for matched rows and for inserted rows. Rules refer to ``old_<col>`` and
``new_<col>``. NULLs in the changes overwrite (no ``coalesce(new, old)``)
unless a rule says otherwise.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vidpulse.functions import ts_literal
from vidpulse.sources.sinks import write_once


def old(c: str) -> Column:
    return F.col(f"old_{c}")


def new(c: str) -> Column:
    return F.col(f"new_{c}")


def _rules(schema: StructType, key: str, on_match: dict[str, Column],
           on_insert: dict[str, Column] | None) -> list[Column]:
    matched = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    inserted = F.col("_old").isNull()
    out = []
    for f in schema.fields:
        keep = old(f.name)
        if f.name == key:
            expr = F.coalesce(old(key), new(key))
        else:
            expr = F.when(matched, on_match.get(f.name, keep))
            if on_insert is not None:
                expr = expr.when(inserted, on_insert.get(f.name, F.lit(None)))
            expr = expr.otherwise(keep)
        out.append(expr.cast(f.dataType).alias(f.name))
    return out


def keyed_merge(current: DataFrame, changes: DataFrame, key: str, schema: StructType,
                on_match: dict[str, Column], on_insert: dict[str, Column] | None) -> DataFrame:
    """Merge ``changes`` (one row per key) into ``current`` on ``key``.

    ``on_insert`` None makes it an update (unknown keys are ignored).
    Columns without a matched rule keep their old value; columns without an
    insert rule are NULL on inserted rows.

    The change set is written once and read back, so it is computed once and
    Spark knows its size in bytes when it plans the joins: a small one is
    broadcast and the table never shuffled, a large one is sorted and merged.
    """
    changes = write_once(changes, "changes")
    cur = current.select(*[F.col(f.name).alias(f"old_{f.name}") for f in schema.fields]).withColumn(
        "_old", F.lit(True))
    chg = changes.select(*[F.col(c).alias(f"new_{c}") for c in changes.columns]).withColumn("_new", F.lit(True))
    cond = cur[f"old_{key}"] == chg[f"new_{key}"]
    rules = _rules(schema, key, on_match, on_insert)
    updated = cur.join(chg, cond, "left").select(*rules)
    if on_insert is None:
        return updated
    matched_keys = (current.select(F.col(key).alias(f"new_{key}"))
                    .join(chg.select(f"new_{key}"), f"new_{key}", "left_semi"))
    fresh = chg.join(matched_keys, f"new_{key}", "left_anti")
    empty_old = [F.lit(None).cast(f.dataType).alias(f"old_{f.name}") for f in schema.fields]
    inserted = fresh.select(*empty_old, *[F.col(c) for c in fresh.columns]).withColumn(
        "_old", F.lit(None).cast("boolean")).select(*rules)
    return updated.unionByName(inserted)


def stamp(as_of: datetime) -> Column:
    return ts_literal(as_of)
