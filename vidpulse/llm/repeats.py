"""Repeated passages: bytes that an earlier document has in the same order.

Every string of 50 bytes that also starts in a document with a smaller id is
removed. Equal strings must meet, so texts are cut where the least hash of the
20-byte runs inside a string changes: equal strings lie in pieces under the
same key. Only pieces whose key several documents have are exchanged. By key
they form shards of bounded size, each with its own suffix array and common
prefixes; keys that fall into several shards are merged across them by binary
search over their sorted strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.tables import landed, lookup_side, runs_on_executors, stored_bytes

runs_on_executors(__name__)

LENGTH = 50          # bytes that must repeat
RUN = 20             # bytes under one hash
PACK_BYTES = 1 << 19   # documents read together
CHUNK = 1 << 16        # text hashed at once, small enough for a core's cache
SHARD_BYTES = 1 << 18  # text under one suffix array
WIDE = 4               # shards' worth of text that one key may have in one shard
BUCKET_BYTES = 128 << 20
SPREAD = 50_000        # holders of one key that one task takes
LAST = np.iinfo(np.int64).max
PACKED = "ids binary, ends binary, text binary"
PIECES = "bucket int, part int, pack long, keys binary, owners binary, starts binary, sizes binary, text binary, done binary"
FOUND = "pack long, spans binary, owners binary, strings binary"


def big_endian_words(text: bytes) -> np.ndarray:
    """The eight bytes from every position on, as numbers in the texts' order."""
    return np.ndarray((len(text),), ">u8", text + bytes(8), 0, (1,)).astype(np.uint64)


def suffix_array(text: bytes) -> np.ndarray:
    """The sorted suffixes by Larsson-Sadakane refinement: sorted by eight
    bytes first, then only groups of equal suffixes are sorted again, by the
    groups of what follows, which doubles the compared length every time."""
    n, words = len(text), big_endian_words(text)
    order = np.argsort(words)
    places, group, new = np.arange(n), np.zeros(n + 1, np.int64), np.empty(n, bool)
    found, span = order, 4
    new[:1], new[1:] = True, words[order[1:]] != words[order[:-1]]
    while True:
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(found)))
        group[found] = np.repeat(places[first], size)
        places, span = places[np.repeat(size > 1, size)], 2 * span
        if not len(places):
            return order
        found = order[places]
        # Of suffixes that end here, the shorter one comes first.
        own, after = group[found], np.where(found + span < n, group[np.minimum(found + span, n)], n - found - span - 1)
        turn = np.argsort(own * (n + span + 1) + after)
        found, own, after = found[turn], own[turn], after[turn]
        order[places] = found
        new = np.append(True, (own[1:] != own[:-1]) | (after[1:] != after[:-1]))


def common_prefixes(text: bytes, order: np.ndarray) -> np.ndarray:
    """For every suffix, in text order, the bytes it shares with the one sorted
    before it. By Kasai's rule this is one less than for the suffix that starts
    a byte earlier, wherever the bytes before both agree; only the other
    suffixes are compared."""
    n, words, letters = len(text), np.append(big_endian_words(text), np.uint64(0)), np.frombuffer(text, np.uint8)
    before = np.empty(n, np.int64)
    before[order[0]], before[order[1:]] = n, order[:-1]
    fresh = np.ones(n, bool)
    fresh[1:] = (before[1:] % n == 0) | (letters[:-1] != letters[before[1:] % n - 1])
    at = np.flatnonzero(fresh)
    shared, open_ = np.zeros(len(at), np.int64), np.arange(len(at))
    while len(open_):
        a, b = at[open_] + shared[open_], before[at[open_]] + shared[open_]
        apart = words[np.minimum(a, n)] ^ words[np.minimum(b, n)]
        # The highest set bit, from a float's exponent; without its lower neighbour nothing rounds up.
        top = ((apart & ~(apart >> np.uint64(1))).astype(float).view(np.int64) >> 52) - 1023
        same = np.where(apart == 0, 8, (63 - top) // 8)
        left = n - np.maximum(a, b)
        shared[open_] += np.clip(same, 0, np.maximum(left, 0))
        open_ = open_[(same == 8) & (left > 8)]
    latest = np.cumsum(fresh) - 1
    return shared[latest] - (np.arange(n) - at[latest])


def least_hashes(text: bytes, n: int) -> np.ndarray:
    """For the first ``n`` positions the least hash of the runs in the string
    that starts there. What reaches beyond the text counts as zeros."""
    wide, padded = n + LENGTH - RUN, text.ljust(n + LENGTH - 1, b"\0") + bytes(8)
    least = np.ndarray((wide,), "<u8", padded, 0, (1,)) * np.uint64(0x9E3779B97F4A7C15)
    for at, size, factor in ((8, "<u8", 0xBF58476D1CE4E5B9), (16, "<u4", 0x94D049BB133111EB)):
        least ^= least >> np.uint64(29)
        least += np.ndarray((wide,), size, padded, at, (1,))
        least *= np.uint64(factor)
    least ^= least >> np.uint64(32)
    covered, wanted = 1, LENGTH - RUN + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        least, covered = np.minimum(least[:-step], least[step:]), covered + step
    return least


def keyed_pieces(text: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(key, start, stop, document)`` of every run of string starts under one
    key. Strings do not reach beyond their document, which ends at ``ends``."""
    n = len(text)
    least = np.concatenate([least_hashes(text[a:a + CHUNK + LENGTH - 1], min(CHUNK, n - a)) for a in range(0, n, CHUNK)] or [np.zeros(0, np.uint64)])
    starts = np.append(0, ends[:-1])
    cuts = np.concatenate([np.flatnonzero(least[1:] != least[:-1]) + 1, starts, ends - LENGTH + 1])
    cuts = np.sort(cuts[(cuts >= 0) & (cuts <= n)])
    cuts = cuts[np.append(True, cuts[1:] != cuts[:-1])]
    first, stop = cuts[:-1], cuts[1:]
    doc = np.searchsorted(ends, first, "right")
    fits = first + LENGTH <= ends[np.minimum(doc, len(ends) - 1)]
    first, stop, doc = first[fits], stop[fits], doc[fits]
    key = least[first] * np.uint64(0xD6E8FEB86659FD93)
    return key ^ (key >> np.uint64(32)), first, stop, doc


def earliest_holders(text: bytes, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every position the least owner of the string that starts there, by
    the suffix array; and the positions in sorted order."""
    order = suffix_array(text)
    first = np.flatnonzero(common_prefixes(text, order)[order] < LENGTH)
    least = np.empty(len(order), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(owners[order], first), np.diff(np.append(first, len(order))))
    return least, order


def numbers(column: pd.Series, kind: str = "i8") -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def packed(text: bytes) -> bytes:
    return pa.compress(text, codec="zstd", asbytes=True) if text else b""


def unpacked(data: bytes, size: int) -> bytes:
    return pa.decompress(data, int(size), codec="zstd", asbytes=True) if size else b""


def pack_documents(docs: DataFrame) -> DataFrame:
    """``docs`` (id, text) with half a megabyte of text or more in each row."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, texts, size = [], [], 0

        def row() -> pd.DataFrame:
            ends = np.cumsum([len(t) for t in texts])
            return pd.DataFrame({"ids": [np.array(ids, "i8").tobytes()], "ends": [ends.astype("i8").tobytes()], "text": [packed(b"".join(texts))]})

        for batch in batches:
            for doc, text in zip(batch["id"], batch["text"]):
                ids.append(doc)
                texts.append(text)
                size += len(text)
                if size >= PACK_BYTES:
                    yield row()
                    ids, texts, size = [], [], 0
        if ids:
            yield row()

    return landed(docs.mapInPandas(pack, PACKED).withColumn("pack", F.monotonically_increasing_id()), "packed-texts")


def times_held(keys: np.ndarray) -> np.ndarray:
    """For every 32-bit key how often it occurs among ``keys``, by one sort."""
    turn = np.sort(keys.astype("u8") << np.uint64(32) | np.arange(len(keys), dtype="u8"))
    first = np.flatnonzero(np.diff((turn >> np.uint64(32)).astype("i8"), prepend=-1))
    count, held = np.diff(np.append(first, len(keys))), np.empty(len(keys), "i8")
    held[(turn & np.uint64(0xFFFFFFFF)).astype("i8")] = np.repeat(count, count)
    return held


def shared_keys(packs: DataFrame, buckets: int) -> DataFrame:
    """For every pack the keys that other packs have as well, with the number
    of parts that each key's holders are dealt to."""
    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pack, ends, text in zip(batch["pack"], batch["ends"], batch["text"]):
                ends = np.frombuffer(ends, "i8")
                key = keyed_pieces(unpacked(text, ends[-1]), ends)[0]
                code = np.unique((key % np.uint64(buckets)) << np.uint64(32) | key >> np.uint64(32))
                bucket = (code >> np.uint64(32)).astype(int)
                cut = np.flatnonzero(np.diff(bucket, prepend=-1))
                yield pd.DataFrame({"bucket": bucket[cut], "pack": pack, "keys": [k.tobytes() for k in np.split(code.astype("u4"), cut[1:])] if len(cut) else []})

    def shared(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        own, ends = numbers(rows["keys"], "u4"), np.cumsum([len(k) // 4 for k in rows["keys"]])
        holders = times_held(own)
        kept = [np.flatnonzero(h > 1) + end - len(h) for h, end in zip(np.split(holders, ends[:-1]), ends)]
        return pd.DataFrame({"pack": rows["pack"], "bucket": key[0], "keys": [own[k].tobytes() for k in kept],
                             "parts": [(1 + holders[k] // SPREAD).astype("u4").tobytes() for k in kept]})

    found = packs.select("pack", "ends", "text").mapInPandas(keys, "bucket int, pack long, keys binary").groupBy("bucket").applyInPandas(
        shared, "pack long, bucket int, keys binary, parts binary")
    return landed(found.groupBy("pack").agg(F.collect_list(F.struct("bucket", "keys", "parts")).alias("shared")), "shared-keys")


def exchanged_pieces(packs: DataFrame, shared: DataFrame, buckets: int) -> DataFrame:
    """The pieces under shared keys, packed by bucket. Of equal pieces in a
    pack only those of the first document travel; the others are ``done``."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield pieces(row)

    def pieces(row) -> pd.DataFrame:
        ends = np.frombuffer(row.ends, "i8")
        text = unpacked(row.text, ends[-1])
        key, start, stop, doc = keyed_pieces(text, ends)
        bucket, short = (key % np.uint64(buckets)).astype("i8"), (key >> np.uint64(32)).astype("i8")
        code, owner = bucket << 32 | short, np.frombuffer(row.ids, "i8")[doc]
        parts = np.zeros(len(code), "i8")
        known = [(np.frombuffer(s["keys"], "u4").astype("i8") | s["bucket"] << 32, np.frombuffer(s["parts"], "u4").astype("i8")) for s in row.shared if s["keys"]] if row.shared is not None else []
        if known:
            codes, spread = np.concatenate([k for k, _ in known]), np.concatenate([p for _, p in known])
            turn = np.argsort(codes)
            at = np.minimum(np.searchsorted(codes, code, sorter=turn), len(codes) - 1)
            parts = np.where(codes[turn[at]] == code, spread[turn[at]], 0)
        turn = np.lexsort((owner, code))
        first = np.flatnonzero(np.diff(code[turn], prepend=-1))
        several = owner[turn[first]] != owner[turn[np.append(first[1:], len(turn)) - 1]] if len(turn) else np.zeros(0, bool)
        parts[turn] = np.maximum(parts[turn], np.repeat(several, np.diff(np.append(first, len(turn)))))
        turn, holder, sent, done = turn[parts[turn] > 0], {}, [], []
        for i, a, b, o in zip(turn.tolist(), start[turn].tolist(), stop[turn].tolist(), owner[turn].tolist()):
            if holder.setdefault(text[a:b + LENGTH - 1], o) == o:
                sent.append(i)
            else:
                done += a, b + LENGTH - 1
        sent = np.array(sent, int)
        part = np.where(parts[sent] > 1, 1 + row.pack % np.maximum(parts[sent], 1), 0)
        group = np.lexsort((part, bucket[sent]))
        sent, part = sent[group], part[group]
        edge = np.flatnonzero(np.diff(bucket[sent], prepend=-1) | np.diff(part, prepend=-1))
        out = []
        for own in np.split(np.arange(len(sent)), edge[1:]) if len(sent) else []:
            i = sent[own]
            cut = b"".join(text[a:b + LENGTH - 1] for a, b in zip(start[i].tolist(), stop[i].tolist()))
            out.append((bucket[i[0]], part[own[0]], row.pack, short[i].astype("u4").tobytes(), owner[i].tobytes(), start[i].tobytes(),
                        (stop - start)[i].astype("u4").tobytes(), packed(cut), b""))
        if done:
            out.append((row.pack % buckets, 0, row.pack, b"", b"", b"", b"", b"", np.array(done, "i8").tobytes()))
        return pd.DataFrame(out, columns=[c.split()[0] for c in PIECES.split(", ")])

    return packs.join(shared, "pack", "left").select("pack", "ids", "ends", "text", "shared").mapInPandas(cut, PIECES)


def search_shards(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """One bucket's pieces by key, cut into shards of bounded size and searched
    by their suffix arrays. Strings under keys that lie in several shards come
    back with their least owner in this one, to be merged."""
    keys, owners, starts, sizes = (numbers(rows[c], kind).astype("i8") for c, kind in (("keys", "u4"), ("owners", "i8"), ("starts", "i8"), ("sizes", "u4")))
    texts = b"".join(unpacked(t, (np.frombuffer(s, "u4") + LENGTH - 1).sum()) for t, s in zip(rows["text"], rows["sizes"]))
    names, pack = np.unique(rows["pack"], return_inverse=True)
    packs = np.repeat(pack, [len(k) // 4 for k in rows["keys"]])
    ends = np.cumsum(sizes + LENGTH - 1)
    spans = [np.column_stack([np.repeat(pack, [len(d) // 16 for d in rows["done"]]), numbers(rows["done"]).reshape(-1, 2)])]
    turn, holder, kept, later = np.lexsort((owners, keys)), {}, [], []
    for i, a, b, o in zip(turn.tolist(), (ends - sizes - LENGTH + 1)[turn].tolist(), ends[turn].tolist(), owners[turn].tolist()):
        (kept if holder.setdefault(texts[a:b], o) == o else later).append(i)
    holder.clear()
    kept, later = np.array(kept, int), np.array(later, int)
    spans.append(np.column_stack([packs[later], starts[later], starts[later] + sizes[later] + LENGTH - 1]))
    shard, split = np.zeros(len(kept), int), np.zeros(len(kept), bool)
    if len(kept):  # a key starts a new shard when its pieces would cross a border; only larger ones are split
        first, length = np.flatnonzero(np.diff(keys[kept], prepend=-1)), sizes[kept] + LENGTH - 1
        count, whole = np.diff(np.append(first, len(kept))), np.add.reduceat(length, first)
        shard = np.repeat((np.cumsum(whole) - 1) // SHARD_BYTES, count)
        wide = np.repeat(whole > WIDE * SHARD_BYTES, count)
        shard = np.where(wide, (np.cumsum(length) - 1) // (WIDE * SHARD_BYTES), shard) * 2 + wide
        split = wide | (key[1] > 0)
    out = []
    for own in np.split(np.arange(len(kept)), np.flatnonzero(np.diff(shard)) + 1) if len(kept) else []:
        i, open_ = kept[own], split[own]
        text = b"".join(texts[a:b] for a, b in zip((ends - sizes - LENGTH + 1)[i].tolist(), ends[i].tolist()))
        length = sizes[i] + LENGTH - 1
        piece = np.repeat(np.arange(len(i)), length)
        at = np.arange(len(text)) - np.repeat(np.cumsum(length) - length, length)
        inside = at < sizes[i][piece]
        holders = np.where(inside, owners[i][piece], LAST)
        least, order = earliest_holders(text, holders)
        # Strings that start at neighbouring bytes make one span; no piece's starts touch the next one's.
        hit = np.diff((inside & (least < holders)).astype("i1"), prepend=0, append=0)
        hit, last = np.flatnonzero(hit == 1), np.flatnonzero(hit == -1) - 1
        where = starts[i][piece[hit]] + at[hit]
        spans.append(np.column_stack([packs[i[piece[hit]]], where, where + last - hit + LENGTH]))
        ask = order[(inside & open_[piece] & (least == holders))[order]]
        ask = ask[np.argsort(packs[i[piece[ask]]], kind="stable")]
        for p in np.split(ask, np.flatnonzero(np.diff(packs[i[piece[ask]]])) + 1) if len(ask) else []:
            out.append((names[packs[i[piece[p[0]]]]], (starts[i][piece[p]] + at[p]).tobytes(), holders[p].tobytes(), b"".join(text[x:x + LENGTH] for x in p.tolist())))
    out += [(names[p], own.tobytes(), None, None) for p, own in joined_by_pack(np.concatenate(spans))]
    return pd.DataFrame(out, columns=["pack", "spans", "owners", "strings"])


def joined(spans: np.ndarray, gap: int = 0) -> np.ndarray:
    """``(start, end)`` spans in order, made one where the next starts at most
    ``gap`` bytes after the last (-1: where they overlap)."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    first = np.flatnonzero(np.append(True, spans[1:, 0] > reach[:-1] + gap)[:len(spans)])
    return np.stack([spans[first, 0], reach[np.append(first[1:], len(spans)) - 1]], 1) if len(spans) else spans


def joined_by_pack(spans: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Every pack with its overlapping spans made one, from ``(pack, start,
    end)`` in any order. All packs are laid end to end and sorted once."""
    width = spans[:, 2].max(initial=0)
    laid = joined(spans[:, 1:] + spans[:, :1] * width, gap=-1)
    first = np.flatnonzero(np.diff(laid[:, 0] // max(width, 1), prepend=-1))
    for own in np.split(laid, first[1:]) if len(laid) else []:
        pack = int(own[0, 0] // width)
        yield pack, own - pack * width


def merge_shards(found: DataFrame) -> DataFrame:
    """The spans of strings that another shard holds for an earlier document.
    Spark deals the shards' strings out by range and sorts them; the first
    holder of each is found by binary search."""
    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                text, owners = row.strings, np.frombuffer(row.owners, "i8")
                yield pd.DataFrame({"string": [text[i:i + LENGTH] for i in range(0, len(text), LENGTH)], "owner": owners,
                                    "pack": row.pack, "start": np.frombuffer(row.spans, "i8")})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, least = b"", LAST
        for batch in batches:
            if len(batch):
                held = np.array(list(batch["string"]), f"V{LENGTH}").view(f"S{LENGTH}")
                first = batch["owner"].to_numpy()[np.searchsorted(held, held)]
                first = np.where(held == np.bytes_(last), np.minimum(first, least), first) if last else first
                last, least = batch["string"].iloc[-1], first[-1]
                yield batch.loc[batch["owner"] > first, ["pack", "start"]]

    each = found.filter("strings IS NOT NULL").mapInPandas(strings, "string binary, owner long, pack long, start long")
    return each.repartitionByRange("string").sortWithinPartitions("string", "owner").mapInPandas(search, "pack long, start long")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, spans, kept)`` for every row: its UTF-8 bytes, the runs
    ``(start, end)`` to remove, and the bytes that stay.

    A null text is empty. Ids are whole numbers; a null id counts as larger
    than all others. Rows that share an id do not remove each other's text.
    Texts under 50 bytes stay whole; an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    known = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(id_col).cast("long"), F.lit(int(LAST))).alias("id"), text.alias("text"))
    name: Column = F.sha2("text", 256)
    copies = landed(known.filter(F.octet_length("text") >= LENGTH).groupBy(name.alias("name")).agg(F.min("id").alias("first"), F.count("*").alias("n"))
                    .filter("n > 1").select("name", "first"), "text-copies")
    marked = known.join(lookup_side(copies), name == F.col("name"), "left").withColumn("copy", F.coalesce(F.col("id") > F.col("first"), F.lit(False)))
    packs = pack_documents(marked.filter("NOT copy").select("id", "text"))
    size = stored_bytes(packs)
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)
    pieces = exchanged_pieces(packs, shared_keys(packs, buckets), buckets)
    found = landed(pieces.groupBy("bucket", "part").applyInPandas(search_shards, FOUND), "shard-results")
    merged = merge_shards(found).groupBy("pack").agg(F.collect_list("start").alias("starts"))
    closed = found.filter("strings IS NULL").groupBy("pack").agg(F.collect_list("spans").alias("spans"))
    spans = landed(closed.join(merged, "pack", "full"), "repeated-spans")

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                own = [np.frombuffer(s, "i8").reshape(-1, 2) for s in row.spans] if row.spans is not None else []
                if row.starts is not None:
                    own.append(np.stack([row.starts, np.add(row.starts, LENGTH)], 1))
                yield kept(row, np.concatenate([np.zeros((0, 2), "i8"), *own]))

    def kept(row, spans: np.ndarray) -> pd.DataFrame:
        ids, ends = np.frombuffer(row.ids, "i8"), np.frombuffer(row.ends, "i8")
        starts, text, out = np.append(0, ends[:-1]), unpacked(row.text, ends[-1]), []
        doc = np.searchsorted(ends, spans[:, 0], "right")
        spans, doc = spans[np.argsort(doc, kind="stable")], np.sort(doc)
        edge = np.searchsorted(doc, np.arange(len(ids) + 1))
        for i, (a, b) in enumerate(zip(starts.tolist(), ends.tolist())):
            own = joined(spans[edge[i]:edge[i + 1]]).tolist()
            stay = zip([a, *[e for _, e in own]], [*[s for s, _ in own], b])
            out.append((ids[i], b - a, [{"start": s - a, "end": e - a} for s, e in own], b"".join(text[s:e] for s, e in stay)))
        return pd.DataFrame(out, columns=["id", "n_bytes", "spans", "kept"])

    span = "array<struct<start: long, end: long>>"
    rest = packs.join(spans, "pack", "left").select("ids", "ends", "text", "spans", "starts").mapInPandas(
        keep, f"id long, n_bytes long, spans {span}, kept binary")
    n = F.octet_length("text").cast("long")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), n.alias("end"))).cast(span)
    return rest.select(F.when(F.col("id") != int(LAST), F.col("id")).alias("id"), "n_bytes", "spans", "kept").unionByName(
        marked.filter("copy").select(F.col("doc").alias("id"), n.alias("n_bytes"), whole.alias("spans"), F.lit(b"").alias("kept")))
