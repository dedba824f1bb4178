"""Splitting documents into shards of equal bytes by histogram sort.

Documents are ordered by the hash of their text, then of their id. The shard
boundaries in that order are found by counting: bytes below candidate
boundaries are summed over all partitions, and the candidates around each
wanted boundary are refined until it is met. Then the documents move once.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.llm.tables import landed, lookup_side, row_columns, whole_row

PROBE_BITS = 8


def _digit(level: int) -> Column:
    """The ``level``-th digit of the 128-bit sort key, most significant first."""
    per_key = 64 // PROBE_BITS
    key = "k1" if level < per_key else "k2"
    shift = 64 - PROBE_BITS * (level % per_key + 1)
    return F.shiftrightunsigned(key, shift).bitwiseAND(F.lit((1 << PROBE_BITS) - 1))


def _prefix(level: int) -> Column:
    """The key's first ``level`` digits as text."""
    return F.concat(F.lit(""), *[F.lpad(F.hex(_digit(i)), 2, "0") for i in range(level)])


def find_splitters(keys: DataFrame, shards: int, tolerance: float) -> list[str]:
    """``shards - 1`` key prefixes; a document belongs after a splitter when
    its key, as hex digits, is not below it.

    ``keys`` has ``k1``, ``k2`` and ``size``. Each round sums the bytes of
    the candidate ranges around every open boundary, at most 256 ranges a
    boundary, and picks the range the boundary falls in. A boundary is met
    when an edge of its range is within ``tolerance`` of a shard's bytes; one
    inside a text that many documents share is refined by their ids.
    """
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    if not total:
        return []
    wanted = {i: total * i / shards for i in range(1, shards)}
    opened, found = {"": 0}, {}  # open prefix -> bytes below it
    home = dict.fromkeys(wanted, "")
    for level in range(2 * 64 // PROBE_BITS):
        if not home:
            break
        inside = keys.filter(_prefix(level).isin(list(opened))) if level else keys
        rows = inside.groupBy(_prefix(level + 1).alias("p")).agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
        sizes: dict[str, list] = {}
        for r in sorted(rows, key=lambda r: r["p"]):
            sizes.setdefault(r["p"][:-2], []).append((r["p"], r["size"], r["n"]))
        still, following = {}, {}
        for i, prefix in home.items():
            edges = list(accumulate((s for _, s, _ in sizes[prefix]), initial=opened[prefix]))
            at = next((j for j, edge in enumerate(edges[1:]) if edge > wanted[i]), len(edges) - 2)
            low, high = wanted[i] - edges[at], edges[at + 1] - wanted[i]
            name, _, n = sizes[prefix][at]
            if min(low, high) <= tolerance * total / shards or n == 1:
                found[i] = name if low <= high else name + "~"  # "~" sorts after every digit
            else:
                still[i], following[name] = name, edges[at]
        home, opened = still, following
    found |= {i: prefix for i, prefix in home.items()}
    return [found[i] for i in sorted(found)]


def shard_by_bytes(docs: DataFrame, shards: int = 40, tolerance: float = 0.002, cell_bytes: int = 64 << 20,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``size`` (UTF-8 bytes of the text plus 16), ``shard`` and
    ``slot``, its gapless place in the shard.

    Equal texts are neighbours in the order and share a shard unless a
    boundary must fall among them. Slots are dealt in cells of a shard of about
    ``cell_bytes``, so that no task holds a whole shard. A null text has no bytes;
    repeated rows each get a slot; an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    k1, k2 = F.xxhash64(text), F.xxhash64(F.lit("id"), F.col(id_col))
    size = (F.octet_length(text) + 16).cast("long")
    keys = landed(docs.select(k1.alias("k1"), k2.alias("k2"), size.alias("size")), "shard-keys")
    splitters = find_splitters(keys, shards, tolerance)
    cells = 1 + (keys.agg(F.sum("size")).first()[0] or 0) // (shards * cell_bytes)

    def placed(df: DataFrame) -> DataFrame:
        key = F.concat(F.lpad(F.hex("k1"), 16, "0"), F.lpad(F.hex("k2"), 16, "0"))
        past = F.aggregate(F.array(*[F.lit(s) for s in splitters]).cast("array<string>"), F.lit(0),
                           lambda n, s: n + (F.col("_key") >= s).cast("int"))
        return df.withColumn("_key", key).withColumn("shard", past).withColumn("_cell", F.pmod("k2", F.lit(cells)))

    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = landed(placed(keys).groupBy("shard", "_cell").count()
                    .select("shard", "_cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")), "shard-cells")
    inside = Window.partitionBy("shard", "_cell").orderBy("_key")
    own = docs.select(whole_row(docs), k1.alias("k1"), k2.alias("k2"), size.alias("size"))
    moved = placed(own).withColumn("_nth", F.row_number().over(inside) - 1)
    return moved.join(lookup_side(starts), ["shard", "_cell"]).select(
        *row_columns(docs, "size", "shard", "slot"), "size", "shard", (F.col("_before") + F.col("_nth")).alias("slot"))
