"""Nearest neighbours among vectors, by vantage-point trees.

Vectors are dealt into shards of bounded size, and each shard gets a tree: an
inner node splits its vectors by their distance from one of them.  By the
triangle inequality a query can leave out the far side if the boundary is
further away than its worst neighbour so far.  ``factor`` stretches that
boundary distance: above one it prunes more and may miss neighbours, at one
the search is exact.  Queries come in blocks, each sent to every shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailpulse.llm.vectors import finite, gathered, matrix, search_shards

LEAF = 256
SHARD = 8192  # vectors
BLOCK = 1024  # queries


def _distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Euclidean distances in double precision, from the differences themselves."""
    found = np.empty((len(queries), len(points)))
    step = max(1, 1_000_000 // max(1, points.size))
    for a in range(0, len(queries), step):
        apart = queries[a : a + step, None, :] - points[None, :, :]
        found[a : a + step] = np.sqrt(np.square(apart).sum(axis=-1))
    return found


def build_tree(ids: np.ndarray, points: np.ndarray) -> dict:
    """Nodes are ``(vantage, radius, inside, outside)`` or, for leaves, the vectors' numbers."""
    nodes: list = []

    def grow(members: np.ndarray) -> int:
        nodes.append(members)
        here = len(nodes) - 1
        if len(members) > LEAF:
            away = _distances(points[members[:1]], points[members])[0]
            vantage = members[int(away.argmax())]  # far out, so distances from it differ most
            away = _distances(points[[vantage]], points[members])[0]
            radius = float(np.median(away))
            near = away <= radius
            if not near.all():
                nodes[here] = (vantage, radius, grow(members[near]), grow(members[~near]))
        return here

    grow(np.arange(len(ids)))
    return {"ids": ids, "points": points, "nodes": nodes}


def search_tree(tree: dict, ids: np.ndarray, queries: np.ndarray, k: int, factor: float = 1.0):
    """Ids and distances of the ``k`` nearest to each query but its own row, ties to the smaller id."""
    best = np.full((len(ids), k), np.inf)
    best_id = np.full((len(ids), k), np.iinfo(np.int64).max)

    def visit(node: int, active: np.ndarray) -> None:
        if not len(active):
            return
        if not isinstance(tree["nodes"][node], tuple):
            members = tree["nodes"][node]
            for a in range(0, len(members), 16 * LEAF):  # a leaf of many equal vectors can be large
                part = members[a : a + 16 * LEAF]
                away = _distances(queries[active], tree["points"][part])
                away[ids[active][:, None] == tree["ids"][part][None, :]] = np.inf
                away = np.concatenate([best[active], away], axis=1)
                of = np.concatenate(
                    [best_id[active], np.broadcast_to(tree["ids"][part], (len(active), len(part)))], axis=1
                )
                top = np.lexsort((of, away))[:, :k]
                best[active] = np.take_along_axis(away, top, 1)
                best_id[active] = np.take_along_axis(of, top, 1)
            return
        vantage, radius, inside, outside = tree["nodes"][node]
        away = _distances(queries[active], tree["points"][[vantage]])[:, 0]
        near = away <= radius
        visit(inside, active[near])
        visit(outside, active[~near])
        slack = 1 + 1e-9  # for rounding
        crossing = np.abs(away - radius) * factor <= best[active, -1] * slack + 1e-12
        visit(outside, active[near & crossing])
        visit(inside, active[~near & crossing])

    visit(0, np.arange(len(ids)))
    return best_id, best


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 10, factor: float = 1.0
) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` nearest vectors to each query row.

    ``vectors`` has ``vec_id`` and ``embedding``.  Null or zero vectors, those
    with null or non-finite components, rows without an id and vectors of
    another length than most take no part.  Of the rest, rows that share an id
    count once, with the least of their vectors (by first component, then
    second, and so on).  Fewer than ``k`` candidates are all returned.
    """
    not_zero = F.exists("embedding", lambda x: x != 0)
    used = vectors.where(F.col("vec_id").isNotNull() & finite(F.col("embedding")) & not_zero)
    used = used.select("vec_id", F.col("embedding").alias("vector"), is_query.alias("is_query"))
    sizes = used.groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("n"), F.count_if("is_query").alias("queries")
    )
    common = sizes.orderBy(F.desc("n"), "size").first()
    size, n, queries = common or (0, 0, 0)
    used = used.where(F.size("vector") == size).groupBy("vec_id")
    used = used.agg(F.min("vector").alias("vector"), F.bool_or("is_query").alias("is_query"))
    shards, blocks = 1 + n // SHARD, 1 + queries // BLOCK
    deal = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    stored = gathered(used.withColumn("shard", deal(shards)), "shard")
    asked = gathered(used.where("is_query").withColumn("block", deal(blocks)), "block").drop("block")

    tree: dict = {}  # of the shard at hand: all query blocks of a shard follow each other

    def search(query_ids, queries, ids, points):
        ids, points = matrix(ids, points)
        query_ids, queries = matrix(query_ids, queries)
        if not np.array_equal(tree.get("ids"), ids):
            tree.update(build_tree(ids, points.astype(float)))
        found, away = search_tree(tree, query_ids, queries.astype(float), k, factor)
        real = np.isfinite(away)
        return np.broadcast_to(query_ids[:, None], real.shape)[real], found[real], away[real]

    found = search_shards(asked, stored, range(shards), search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
