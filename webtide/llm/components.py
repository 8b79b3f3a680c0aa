"""Connected components of a table of links, by alternating star operations.

Every round replaces links by links to the smallest known neighbour, so the
components shrink to stars in a logarithmic number of rounds.  Neighbourhoods
are only ever aggregated (``min``), never collected, so a node with millions of
links costs no more than its partial sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtide.session import ensure_checkpoint_dir


def _to_smallest(links: DataFrame, keep_larger: bool) -> DataFrame:
    """Link the neighbours ``b`` of each ``a`` (and ``a`` itself) to the smallest of them."""
    low = links.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = links.join(low, "a")
    near = joined.where("b > a") if keep_larger else joined
    out = near.select(F.col("b").alias("a"), F.col("m").alias("b"))
    return out.unionByName(low.select("a", F.col("m").alias("b"))).where("a <> b").distinct()


def connected_components(links: DataFrame, max_rounds: int = 50) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a``, ``b``, long).

    ``component`` is the smallest node id reachable.  Links may repeat, point
    either way or join a node to itself; rows with a null end are ignored.  An
    empty table gives an empty result.
    """
    ensure_checkpoint_dir(links.sparkSession)
    nodes = links.where("a is not null and b is not null")
    stars = (
        nodes.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    seen = None
    for _ in range(max_rounds):
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, keep_larger=True)
        stars = _to_smallest(large, keep_larger=False).checkpoint()
        state = stars.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    roots = stars.select(F.col("b").alias("node")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
