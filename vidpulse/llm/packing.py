"""Packing of tokenised documents into fixed-length training sequences.

Only lengths matter for packing, and a piece has at most ``capacity`` of
them. So Spark counts the pieces of each length, a plan of bin patterns is
made from those at most ``capacity`` counts, and every piece looks up its
place by its rank among the pieces of its length. The plan is a global
best fit, yet no piece ever leaves its task.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.llm.tables import landed, runs_on_executors

runs_on_executors(__name__)

# The byte-level BPE split of words, numbers, signs and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
# One white-space token run before its last character, if a word follows. The split above overflows its stack on runs of
# about a million characters, so these are encoded on their own.
BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_BLANK = re.compile(f"(?<![{BLANK}])[{BLANK}]{{65536,}}(?![^{BLANK}])")
PIECES = "doc_id {id}, piece int, start long, length long, ids_crc32 long, task long, rank long"


def default_ranks() -> str:
    """The 50k byte-level BPE ranks in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def load_encoding(ranks: str) -> tiktoken.Encoding:
    """The encoding of a tiktoken rank file. The mark of a text's end has the
    id after the ranks, also where a text spells it out."""
    with open(ranks, "rb") as lines:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks), pat_str=SPLIT, mergeable_ranks=table,
                             special_tokens={END_OF_TEXT: len(table)})


def token_ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a whole text, however long."""
    ids, at = [], 0
    for blank in LONG_BLANK.finditer(text):
        ids += encoding.encode(text[at:blank.start()], allowed_special="all")
        ids += encoding._encode_single_piece(blank[0])
        at = blank.end()
    return ids + encoding.encode(text[at:], allowed_special="all")


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces: all but the first are full."""
    first = (length - 1) % capacity + 1
    return [(0, first), *((start, capacity) for start in range(first, length, capacity))]


def tokenized_pieces(docs: DataFrame, ranks: str, capacity: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """One row per piece, numbered within its task and length."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, task = load_encoding(ranks), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["id"], batch["text"]):
                ids = np.array([*token_ids(encoding, text or ""), end_id], dtype="<u4")
                for piece, (start, length) in enumerate(cut(len(ids), capacity)):
                    crc = zlib.crc32(ids[start:start + length].tobytes())
                    rows.append((doc_id, piece, start, length, crc, task, seen[length]))
                    seen[length] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(run, PIECES.format(id=kind))


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Bin patterns for ``counts`` pieces of each length, as rows ``(length,
    first rank, pieces per bin, first bin, offset, bins)``.

    Pieces above a third of the capacity go at most two to a bin: the longest
    one left is matched with the longest such piece that still fits. The gap
    is filled by best fit with the longest smaller pieces that fit. A pattern
    repeats for as many bins as its pieces last, so there are about as many
    patterns as lengths, however many pieces there are.
    """
    left = {length: n for length, n in counts.items() if n > 0}
    used, rows, first_bin = dict.fromkeys(left, 0), [], 0
    while left:
        order = sorted(left, reverse=True)
        content = {order[0]: 1}
        gap = capacity - order[0]
        large = [x for x in order if 3 * x > capacity and x <= gap and left[x] > content.get(x, 0)]
        if 3 * order[0] > capacity and large:
            content[large[0]] = content.get(large[0], 0) + 1
            gap -= large[0]
        for length in order:
            if 3 * length <= capacity and length <= gap:
                more = min(gap // length, left[length] - content.get(length, 0))
                if more > 0:
                    content[length] = content.get(length, 0) + more
                    gap -= more * length
        bins = min(left[length] // n for length, n in content.items())
        offset = 0
        for length, n in content.items():
            rows.append((length, used[length], n, first_bin, offset, bins))
            offset += n * length
            used[length] += bins * n
            left[length] -= bins * n
            if not left[length]:
                del left[length]
        first_bin += bins
    return rows


def pack_documents(docs: DataFrame, ranks: str, capacity: int = 1024, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's pieces with their sequence and place in it.

    ``ranks`` is the path of a tiktoken rank file that executors can open. A
    document is its token ids and ``end_id``; only one longer than
    ``capacity`` is cut, into full pieces after a first one that may be
    shorter. Returns ``(doc_id, piece, start, length, ids_crc32, sequence_id,
    offset)``. A null or empty text is one token; repeated rows are packed
    each; an empty table gives no rows.
    """
    pieces = landed(tokenized_pieces(docs, ranks, capacity, end_id, id_col, text_col), "pieces")
    by_task = landed(pieces.groupBy("length", "task").count(), "piece-counts")
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = np.array(sorted(plan_bins(counts, capacity)), dtype=np.int64).reshape(-1, 6)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_task.select("length", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wide = 1 << 48  # more pieces than any length has
        keys = plan[:, 0] * wide + plan[:, 1]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            row = plan[np.searchsorted(keys, length * wide + rank, side="right") - 1]
            nth = rank - row[:, 1]
            yield batch.drop(columns="rank").assign(sequence_id=row[:, 3] + nth // row[:, 2],
                                                    offset=row[:, 4] + nth % row[:, 2] * length)

    kind = pieces.schema["doc_id"].dataType.simpleString()
    return (pieces.join(starts, ["length", "task"])
            .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("before")).alias("rank"))
            .mapInPandas(place, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"))
