"""A Merkle manifest of a dataset, with one version of the tree per changed row.

Rows are the leaves of one tree per group; the groups' roots are the leaves of
a last tree. Every node has up to 16 children. Trees are persistent: a changed
leaf gives a new version of the tree that copies the leaf's ancestors only and
shares every other node with the original.

Leaves are numbered by a distributed sort and cut into aligned blocks of 4096,
each folded by one task; block roots are the leaves of the next tier, and so on
to the root. On the way down each block learns the path above it, along which
its versions continue upwards, in the tasks that hold their leaves.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.tables import landed, lookup_side, runs_on_executors
from vidpulse.operators.windows import global_ordinal

runs_on_executors(__name__)

FANOUT = 16
BLOCK_LEVELS = 3
BLOCK = FANOUT ** BLOCK_LEVELS
NODE = "tree long, pos long, size long, digest string"
# A step upwards: the digests left and right of a node among its siblings.
PATH = "tree long, pos long, subroot string, path array<struct<left: string, right: string>>"


def leaf_digest(*values: Column) -> Column:
    """The SHA-256 of a row's values, each as its length in bytes, a colon and
    its text, or ``-`` where it is null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def block_levels(leaves: list[str], size: int) -> list[list[str]]:
    """The block's nodes level by level, from its leaves to its root. ``size``
    counts the nodes of the block's whole tree on the leaves' level: a small
    tree ends below the block's full height."""
    levels = [leaves]
    for _ in range(BLOCK_LEVELS):
        if size == 1:
            break
        below, size = levels[-1], -(-size // FANOUT)
        levels.append([digest(*below[i:i + FANOUT]) for i in range(0, len(below), FANOUT)])
    return levels


def steps_up(levels: list[list[str]], at: int) -> list[tuple[str, str]]:
    """The siblings left and right of leaf ``at`` and of its ancestors."""
    steps = []
    for nodes in levels[:-1]:
        first = at - at % FANOUT
        steps.append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + FANOUT])))
        at //= FANOUT
    return steps


def path_copy(leaf: str, steps: list[tuple[str, str]]) -> list[str]:
    """The nodes that a version with another ``leaf`` does not share: one for
    each ancestor, the version's root last."""
    copied = [leaf]
    for left, right in steps:
        copied.append(digest(left, copied[-1], right))
    return copied


def _by_block(nodes: DataFrame):
    return nodes.groupBy("tree", F.floor(F.col("pos") / BLOCK).alias("block"))


def _tiers(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """``nodes`` and the tiers of block roots above them, up to one node a tree."""
    def fold(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        size = int(block["size"].iloc[0])
        top = block_levels(list(block.sort_values("pos")["digest"]), size)[-1][0]
        return pd.DataFrame({"tree": [key[0]], "pos": [key[1]], "size": [-(-size // BLOCK)], "digest": [top]})

    tiers = [nodes]
    while len(tiers) == 1 or largest > 1:
        roots = _by_block(tiers[-1].select("tree", "pos", "size", "digest")).applyInPandas(fold, NODE)
        tiers.append(landed(roots, "manifest-roots"))
        largest = -(-largest // BLOCK)
    return tiers


def _paths(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The path to the last root for every node of the tiers' lowest level,
    given those of the trees' own roots."""
    def descend(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("pos")
        levels = block_levels(list(block["digest"]), int(block["size"].iloc[0]))
        rest = [(s["left"], s["right"]) for s in above["path"].iloc[0]]
        return pd.DataFrame({"tree": block["tree"], "pos": block["pos"], "subroot": above["subroot"].iloc[0],
                             "path": [[{"left": a, "right": b} for a, b in steps_up(levels, i) + rest] for i in range(len(block))]})

    for nodes in reversed(tiers):
        above = landed(_by_block(nodes).cogroup(above.groupBy("tree", "pos")).applyInPandas(descend, PATH), "manifest-paths")
    return above


def versions(leaves: DataFrame) -> DataFrame:
    """The manifest of ``leaves``: ``(id, tree, leaf, changed)``, where ``tree``
    names the row's group and ``changed`` is the digest of a changed row, or null.

    Returns ``(id, leaf, subroot, root, proof, version)`` for every row: its
    group's root, the root of all, the SHA-256 of the siblings on its path, and
    the nodes from its changed (else its own) leaf up to that version's root.
    A group's leaves ascend by id, then digest (null ids first); groups ascend
    by name (the null group first). Repeated rows are leaves of their own; an
    empty table gives no rows.
    """
    numbered = global_ordinal(leaves.select("id", "tree", "leaf", "changed"), ["tree", "id", "leaf", "changed"], "n")
    trees = landed(numbered.groupBy("tree").agg(F.min("n").alias("first"), F.count("*").alias("size")), "manifest-trees")
    known = numbered.withColumnRenamed("tree", "name").join(lookup_side(trees), F.col("name").eqNullSafe(F.col("tree"))).select(
        "id", "changed", F.col("first").alias("tree"), (F.col("n") - F.col("first")).alias("pos"), "size", F.col("leaf").alias("digest"))
    nodes = landed(known, "manifest-leaves")
    largest, groups = trees.agg(F.coalesce(F.max("size"), F.lit(0)), F.count("*")).first()
    tiers = _tiers(nodes, largest)

    tops = global_ordinal(tiers[-1].select(F.col("tree").alias("group"), "digest"), ["group"], "n").select(
        "group", F.lit(0).cast("long").alias("tree"), (F.col("n") - 1).alias("pos"), F.lit(groups).cast("long").alias("size"), "digest")
    last = _tiers(landed(tops, "manifest-subroots"), groups)
    root = (last[-1].first() or {"digest": None})["digest"]
    start = last[-1].select("tree", "pos", F.lit("").alias("subroot"), F.array().cast("array<struct<left: string, right: string>>").alias("path"))
    subroots = last[0].join(_paths(last[:-1], start), ["tree", "pos"]).select(
        F.col("group").alias("tree"), F.lit(0).cast("long").alias("pos"), F.col("digest").alias("subroot"), "path")

    def grow(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("pos")
        levels = block_levels(list(block["digest"]), int(block["size"].iloc[0]))
        rest, found = [(s["left"], s["right"]) for s in above["path"].iloc[0]], []
        for i, (leaf, changed) in enumerate(zip(block["digest"], block["changed"])):
            steps = steps_up(levels, i) + rest
            found.append((digest(*[side for step in steps for side in step]), path_copy(changed or leaf, steps)))
        return pd.DataFrame({"id": block["id"], "leaf": block["digest"], "subroot": above["subroot"].iloc[0], "root": root,
                             "proof": [proof for proof, _ in found], "version": [copied for _, copied in found]})

    above = _paths(tiers[1:-1], subroots)
    kind = leaves.schema["id"].dataType.simpleString()
    return _by_block(nodes).cogroup(above.groupBy("tree", "pos")).applyInPandas(
        grow, f"id {kind}, leaf string, subroot string, root string, proof string, version array<string>")
