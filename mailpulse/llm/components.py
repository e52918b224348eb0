"""Connected components of a table of links, without collecting the graph."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailpulse.session import work_root


def spanning_links(n: int, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes (0 to n) as the given ones, at most one per node.

    Returns the linked nodes and the smallest node each can reach.
    """
    root = np.arange(n)
    while len(left):
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, left, low)
        np.minimum.at(root, right, low)
        np.minimum.at(root, before[left], low)
        np.minimum.at(root, before[right], low)
        root = root[root]
        if np.array_equal(root, before):
            break
    linked = np.flatnonzero(root != np.arange(n))
    return linked, root[linked]


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``a, b`` links but the roots themselves.

    The root is the smallest node of a component.  Alternates two steps until
    nothing changes: link a node's larger neighbours to its smallest one, then
    its smaller neighbours and itself.  Each round is written to the session's
    checkpoint folder, so a lost executor costs one round.  Self-links and
    links with a null end are ignored.
    """
    work_root(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    edges = edges.where("node != root").distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        large = (
            both.join(least, "node")
            .where(F.col("root") > F.col("node"))
            .select(F.col("root").alias("node"), F.col("low").alias("root"))
            .where("node != root")
            .distinct()
        )
        least = large.groupBy("node").agg(F.min("root").alias("low"))
        edges = (
            large.join(least, "node")
            .select(F.explode(F.array("node", "root")).alias("node"), F.col("low").alias("root"))
            .where("node != root")
            .distinct()
            .checkpoint()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now
