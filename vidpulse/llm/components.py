"""Connected components of a links table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.session import ensure_checkpoint_dir


def _star(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Hang neighbours on the smallest node of each neighbourhood.

    ``edges`` has each link once, as ``(a, b)`` with ``a > b``. With
    ``larger_only`` the larger neighbours of every node move to the smallest
    node it knows; otherwise the node and its smaller neighbours do. The
    smallest node is an aggregate joined back, so a hub's links are spread
    over many tasks.
    """
    if larger_only:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        moved = (edges.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))))
    return moved.filter("a > b").distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node with a link to another node; the
    component is its smallest node.

    Rounds of large-star and small-star contraction run until nothing moves:
    logarithmically many in the size of the largest component. Every round
    ends in a checkpoint in the shared folder. Links to itself, repeated
    links and links with a null end are ignored; no links give no rows.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = (links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), F.col(a).alias("_a"), F.col(b).alias("_b"))
             .filter("_a IS NOT NULL AND _b IS NOT NULL AND _a <> _b").select("a", "b").distinct().checkpoint())
    state = None
    while True:
        edges = _star(_star(edges, True), False).checkpoint()
        row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(row) == state:
            break
        state = tuple(row)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
