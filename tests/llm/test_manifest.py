"""The Merkle manifest against a tree built in memory from small made-up rows."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from vidpulse.llm import manifest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def siblings(levels: list[list[str]], at: int) -> list[tuple[list[str], list[str]]]:
    out = []
    for nodes in levels[:-1]:
        first = at // 16 * 16
        out.append((nodes[first:at], nodes[at + 1:first + 16]))
        at //= 16
    return out


def by_hand(rows: list[tuple]) -> Counter:
    groups: dict = {}
    for i, name, leaf, changed in rows:
        groups.setdefault(name, []).append((i is not None, i or 0, leaf, changed, i))
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = {n: tree([r[2] for r in sorted(groups[n], key=lambda r: r[:3])]) for n in names}
    top, found = tree([trees[n][-1][0] for n in names]), Counter()
    for k, name in enumerate(names):
        for at, (_, _, leaf, changed, i) in enumerate(sorted(groups[name], key=lambda r: r[:3])):
            path, version = siblings(trees[name], at) + siblings(top, k), [changed or leaf]
            for left, right in path:
                version.append(digest(*left, version[-1], *right))
            found[i, leaf, trees[name][-1][0], top[-1][0], digest(*[d for a, b in path for d in a + b]), tuple(version)] += 1
    return found


@pytest.mark.parametrize("levels", [3, 1])
def test_versions_equal_a_tree_in_memory(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)  # with 1, small trees have several tiers
    monkeypatch.setattr(manifest, "BLOCK", 16 ** levels)
    sizes = {None: 3, "": 1, "large": 700, "é": 17, "z": 16, **{f"s{i}": 2 for i in range(20)}}
    rows = [(i, name, digest(str(name), str(i)), digest("other", str(i)) if i % 5 == 0 else None) for name, n in sizes.items() for i in range(n)]
    rows += [(None, "z", digest("no id"), None), rows[9]]
    got = manifest.versions(spark.createDataFrame(rows, "id long, tree string, leaf string, changed string").repartition(3))
    assert Counter((*r[:5], tuple(r[5])) for r in map(tuple, got.collect())) == by_hand(rows)


def test_a_version_shares_all_but_its_path():
    leaves = [digest(str(i)) for i in range(300)]
    base, changed = manifest.block_levels(leaves, 300), manifest.block_levels([*leaves[:77], digest("new"), *leaves[78:]], 300)
    copied = manifest.path_copy(digest("new"), manifest.steps_up(base, 77))
    assert [[n for n in new if n not in old] for old, new in zip(base, changed)] == [[n] for n in copied]


def test_single_rows_and_no_rows(spark):
    one = spark.createDataFrame([(1, "a", "leaf", None)], "id long, tree string, leaf string, changed string")
    assert tuple(manifest.versions(one).first()) == (1, "leaf", "leaf", "leaf", digest(), ["leaf"])
    assert manifest.versions(one.limit(0)).collect() == []


def test_leaf_digest(spark):
    row = spark.sql("SELECT 12 AS a, CAST(NULL AS STRING) AS b, 'né' AS c, '' AS d").select(manifest.leaf_digest(*map(F.col, "abcd")))
    assert row.first()[0] == digest("2:12", "-", "3:né", "0:")
