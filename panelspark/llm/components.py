"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.session import checkpoint_root


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Adds to each (node, other) pair the smallest id among the node and all its ``other`` ends.

    The minimum is combined before the shuffle, and the join splits the rows of
    a node with very many links, so no task needs all of them.
    """
    smallest = pairs.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
    return pairs.join(smallest, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link.

    ``links`` has two long columns, the ends of each link, in any order and
    with any repeats; rows with a null end are ignored. Returns one row per
    node: ``node`` and ``component``, the smallest id that can be reached.

    Two steps alternate until nothing changes: every node sends its larger
    neighbours to its smallest one, then its smaller neighbours. All trees
    become stars after a number of rounds that grows with the logarithm of the
    node count. Each round is written to the checkpoint folder, so that a lost
    executor costs one round at most.
    """
    checkpoint_root(links.sparkSession)
    a, b = (F.col(c) for c in links.columns[:2])
    edges = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("other", "node"))
        large = _to_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other")).distinct()
        joined = _to_smallest(large)
        small = joined.select("node", F.col("low").alias("other")).union(
            joined.where("other > low").select(F.col("other").alias("node"), F.col("low").alias("other"))
        )
        edges = small.distinct().checkpoint()
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            roots = edges.select(F.col("other").alias("node"), "other").distinct()
            return edges.union(roots).select("node", F.col("other").alias("component"))
