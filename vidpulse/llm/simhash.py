"""Near-duplicate documents by SimHash fingerprints and a covering code.

Every document gets a 64-bit fingerprint; documents whose fingerprints differ
in at most two bits are linked. Comparing all fingerprints would be
quadratic, so a covering code picks anchor words: any fingerprint lies within
the code's covering radius of its nearest anchor. Two fingerprints at most
two bits apart have a midpoint at most one bit from both, and that midpoint's
nearest anchor is therefore within the covering radius plus one bit of both.
Each distinct fingerprint is copied to all of those anchors and compared there
with the others at the same anchor: two are linked when they share a midpoint
that belongs to it. An anchor with one fingerprint has nothing to compare.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.components import connected_components
from vidpulse.llm.tables import landed, row_columns, runs_on_executors, whole_row

runs_on_executors(__name__)


class PerfectCode:
    """A perfect binary code given by its parity-check columns: every word
    has exactly one codeword within ``radius`` bits."""

    def __init__(self, columns: list[int], radius: int):
        self.length, self.columns = len(columns), np.array(columns, dtype=np.uint64)
        self.leaders = np.zeros(1 << max(columns).bit_length(), dtype=np.uint64)
        for weight in range(1, radius + 1):
            for places in combinations(range(self.length), weight):
                syndrome = 0
                for p in places:
                    syndrome ^= columns[p]
                self.leaders[syndrome] = sum(1 << p for p in places)

    def nearest(self, words: np.ndarray) -> np.ndarray:
        syndrome = np.zeros(words.shape, dtype=np.uint64)
        for place, column in enumerate(self.columns):
            syndrome ^= (words >> np.uint64(place) & np.uint64(1)) * column
        return words ^ self.leaders[syndrome]


def golay_code() -> PerfectCode:
    """The [23, 12] Golay code (covering radius 3), generator polynomial
    x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1."""
    columns, power = [], 1
    for _ in range(23):
        columns.append(power)
        power <<= 1
        if power >> 11:
            power ^= 0b110001110101
    return PerfectCode(columns, 3)


def hamming_code() -> PerfectCode:
    """The [15, 11] Hamming code (covering radius 1)."""
    return PerfectCode(list(range(1, 16)), 1)


def covering_code() -> list[PerfectCode]:
    """The anchors: two Golay words and a Hamming word side by side over 61
    of the 64 bits, 2^35 anchors of covering radius 7."""
    golay = golay_code()
    return [golay, golay, hamming_code()]


def nearest_anchor(words: np.ndarray, code: list[PerfectCode]) -> np.ndarray:
    out, shift = np.zeros(words.shape, dtype=np.uint64), 0
    for part in code:
        block = words >> np.uint64(shift) & np.uint64((1 << part.length) - 1)
        out |= part.nearest(block) << np.uint64(shift)
        shift += part.length
    return out


def midpoints(fingerprints: np.ndarray) -> np.ndarray:
    """Each fingerprint and its 64 one-bit neighbours, one row each."""
    flips = np.concatenate([np.zeros(1, np.uint64), np.uint64(1) << np.arange(64, dtype=np.uint64)])
    return fingerprints[:, None] ^ flips[None, :]


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit number.

    A-Z are lower-cased; words are runs of anything but ASCII white space;
    repeated shingles count each time; a text with fewer words than a shingle
    is one shingle; no words give 0. Shingles are hashed with XXH64, seed 42,
    and a bit is set when it is set in more than half of the hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(s) for s in zip(*(words[i:] for i in range(shingle_words)))] or [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), "<u8", len(shingles))
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):  # bounded memory for very long texts
        block = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``(id, text_hash, bits)``: the fingerprint of every row."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = [fingerprint(t, shingle_words) for t in batch["text"]]
            yield batch[["id", "text_hash"]].assign(bits=np.array(bits, dtype=np.int64))

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text")).mapInPandas(
        run, f"id {kind}, text_hash long, bits long")


def anchored(distinct: DataFrame) -> DataFrame:
    """``(anchor, bits)``: every fingerprint at every anchor it can meet a
    neighbour at."""
    code = covering_code()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = batch["bits"].to_numpy()
            near = np.sort(nearest_anchor(midpoints(bits.view(np.uint64)), code), axis=1)
            new = np.ones(near.shape, dtype=bool)
            new[:, 1:] = near[:, 1:] != near[:, :-1]
            yield pd.DataFrame({"anchor": near[new].view(np.int64), "bits": np.repeat(bits, new.sum(1))})

    return distinct.select("bits").mapInPandas(run, "anchor long, bits long")


def near_links(distinct: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join all distinct fingerprints within two bits.

    Two fingerprints are within two bits exactly when some word is at most one
    bit from each. They meet at the anchor nearest to that midpoint, so every
    anchor compares its fingerprints by those of their midpoints that are its
    own. At most 65 fingerprints share a midpoint, so no group grows with the
    data, however many lie at one anchor, and each is linked to the smallest
    of its group instead of to all.
    """
    at = landed(anchored(distinct), "anchored-fingerprints")
    crowded = at.groupBy("anchor").agg(F.min("bits").alias("low"), F.max("bits").alias("high")).filter("low < high")
    code = covering_code()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits, anchor = batch["bits"].to_numpy(), batch["anchor"].to_numpy().view(np.uint64)
            middles = midpoints(bits.view(np.uint64))
            own = nearest_anchor(middles, code) == anchor[:, None]
            yield pd.DataFrame({"anchor": np.repeat(anchor.view(np.int64), own.sum(1)), "middle": middles[own].view(np.int64),
                                "bits": np.repeat(bits, own.sum(1))})

    met = at.join(crowded.select("anchor"), "anchor", "left_semi").select("anchor", "bits")
    groups = met.mapInPandas(run, "anchor long, middle long, bits long").groupBy("anchor", "middle").agg(F.collect_set("bits").alias("near"))
    return (groups.filter(F.size("near") > 1)
            .select(F.explode("near").alias("a"), F.array_min("near").alias("b")).filter("a <> b").distinct())


def _grouped(marked: DataFrame) -> DataFrame:
    """``(bits, part, first)`` for every distinct fingerprint: the smallest
    fingerprint of its component, and the component's first document as
    ``(no_id, id, text_hash)``; rows without id come last."""
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash")).alias("first")
    distinct = landed(marked.groupBy("bits").agg(first), "distinct-fingerprints")
    parts = connected_components(near_links(distinct)).withColumnRenamed("node", "bits")
    # Only fingerprints with a neighbour need their component's first document.
    least = distinct.join(parts, "bits").groupBy(F.col("component").alias("part")).agg(F.min("first").alias("least"))
    joined = distinct.join(parts, "bits", "left").select("bits", "first", F.coalesce("component", "bits").alias("part"))
    return joined.join(least, "part", "left").select("bits", "part", F.coalesce("least", "first").alias("first"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``(id, bits, component)`` for every document: its fingerprint and the
    smallest id it reaches over links of at most two differing bits.

    Null and empty texts have fingerprint 0 and are linked like any other.
    Repeated rows stay repeated; a row without id gets the smallest id of its
    component (null if none has one). An empty table gives no rows.
    """
    marked = landed(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    named = _grouped(marked).select("bits", F.col("first.id").alias("component"))
    return marked.join(named, "bits").select("id", "bits", "component")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """One document of each near-duplicate component, the one with the
    smallest id, with all its columns. Different texts that share an id, or
    have none, are different documents."""
    def key(doc_id: Column, text_hash: Column) -> Column:
        return F.concat(F.coalesce(F.concat(F.lit("="), doc_id.cast("string")), F.lit("")), F.lit(" "), F.hex(text_hash)).alias("_key")

    marked = landed(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    kept = _grouped(marked).filter("bits = part").select(key(F.col("first.id"), F.col("first.text_hash")))
    own = docs.select(whole_row(docs), key(F.col(id_col), F.xxhash64(text_col)))
    return own.join(kept, "_key").dropDuplicates(["_key"]).select(*row_columns(docs))
