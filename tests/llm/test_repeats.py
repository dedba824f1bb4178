"""Repeated passages against brute force on small made-up texts."""

from __future__ import annotations

import time
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from vidpulse.llm import repeats

SCHEMA = "doc_id long, text string, id string, pack long, spans string, name string"


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(str(x).translate(str.maketrans("0123456789", "abdefghiko")) for x in rng.integers(100, 9000, n))


def brute_force(rows: list[tuple[int | None, str | None]]) -> Counter:
    """What is left of each text, by looking at every string of 50 bytes."""
    first: dict[bytes, int] = {}
    texts = [(repeats.LAST if i is None else i, i, (t or "").encode()) for i, t in rows]
    for order, _, text in texts:
        for p in range(len(text) - 49):
            first[text[p:p + 50]] = min(order, first.get(text[p:p + 50], order))
    left: Counter = Counter()
    for order, i, text in texts:
        covered = np.zeros(len(text), bool)
        for p in range(len(text) - 49):
            if first[text[p:p + 50]] < order:
                covered[p:p + 50] = True
        runs = int((np.diff(covered.astype(int), prepend=0) == 1).sum())
        left[i, len(text), int(covered.sum()), runs, np.frombuffer(text, np.uint8)[~covered].tobytes()] += 1
    return left


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    shared, notice = prose(1, 40), "All of this was made up for a test and is repeated over and over. "
    rows = [None, "", "short", "x" * 49, "x" * 50, "x" * 5000, "x" * 120 + "y", "\0" * 90, "\0" * 90 + "é" * 60, prose(2, 3000)]
    rows += [prose(i, 12) + notice + prose(i + 500, 9) for i in range(60, 90)]
    rows += [shared[a:a + 60 + 3 * a] + prose(a + 900, 5) for a in range(0, 60, 4)]
    rows += [prose(2, 3000)[500:900], shared, shared, notice * 3, notice[:50], notice[1:50]]
    ids = np.random.default_rng(3).permutation(len(rows)).tolist()
    return [*zip(ids, rows), (ids[9], rows[9]), (ids[12], rows[15]), (None, shared), (None, shared + "z")]


@pytest.mark.parametrize("small", [False, True])
def test_what_is_left_equals_brute_force(spark, texts, monkeypatch, small):
    if small:  # many packs, shards and parts, so that most keys are merged across shards
        for name, value in (("PACK_BYTES", 3000), ("SHARD_BYTES", 200), ("WIDE", 1), ("SPREAD", 2)):
            monkeypatch.setattr(repeats, name, value)
    docs = spark.createDataFrame([(i, t, "i", 1, "s", "n") for i, t in texts], SCHEMA).repartition(3)
    got = repeats.without_repeats(docs).collect()
    found = Counter((r["id"], r["n_bytes"], sum(s["end"] - s["start"] for s in r["spans"]), len(r["spans"]), bytes(r["kept"])) for r in got)
    assert found == brute_force(texts)


def test_no_documents(spark):
    assert repeats.without_repeats(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("text", [b"a", b"banana", b"a" * 300, b"\0" * 20, b"\0\0ab\0\0" * 9, bytes(np.random.default_rng(0).integers(0, 2, 700, dtype=np.uint8))])
def test_suffixes_and_common_prefixes(text):
    order = repeats.suffix_array(text)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    shared = [0] * len(text)
    for a, b in zip(order[:-1].tolist(), order[1:].tolist()):
        shared[b] = next((n for n, (x, y) in enumerate(zip(text[a:], text[b:])) if x != y), len(text) - max(a, b))
    assert repeats.common_prefixes(text, order).tolist() == shared


def test_keys_are_counted_in_place():
    keys = np.random.default_rng(4).integers(0, 50, 400).astype("u4") * np.uint32(85_000_000)
    assert repeats.times_held(keys).tolist() == [Counter(keys.tolist())[k] for k in keys.tolist()]
    assert repeats.times_held(keys[:0]).tolist() == []


def seconds_to_search(packs: int) -> float:
    """A made-up bucket in which every pack holds the same piece 40 times."""
    text, one = prose(5, 30).encode()[:repeats.LENGTH + 15], np.ones(40, "u4")
    rows = pd.DataFrame({"pack": range(packs), "keys": one.tobytes(), "owners": [np.full(40, i).tobytes() for i in range(packs)], "starts": np.arange(0, 4000, 100).tobytes(),
                         "sizes": (16 * one).tobytes(), "text": repeats.packed(text * 40), "done": b""})
    start = time.perf_counter()
    found = repeats.search_shards((0, 0), rows)
    taken = time.perf_counter() - start
    assert sorted(found["pack"]) == [*range(1, packs)] and {len(s) for s in found["spans"]} == {40 * 16}
    return taken


def test_search_time_grows_with_the_packs_and_not_with_their_square():
    assert seconds_to_search(16_000) < 16 * min(seconds_to_search(2000) for _ in range(3))
