"""The largest inner products of query vectors with all vectors, found exactly.

Vectors are visited by descending length.  By the Cauchy-Schwarz inequality a
product is at most the product of both lengths, so a query is done once that
falls below its worst result so far.  Within reach of it, vectors are turned
by the singular vectors of the whole table, which gathers most of each one in
its first components: the product of those plus that of the remaining lengths
is a closer bound, and few pairs are left to multiply out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailpulse.llm.vectors import finite, gathered, matrix, search_shards
from mailpulse.session import work_root

SHARD = 4096  # vectors
BLOCK = 1024  # queries
BANDS = 8  # bands of length for each doubling
LARGEST = 2**26  # of a component: products of up to 2,048 of them fit in a long
STEPS = (64, 1024)  # vectors in the first and the largest step of a search


@dataclass(frozen=True)
class Turned:
    """Vectors as whole numbers, and turned so that their first components weigh most."""

    ids: np.ndarray
    points: np.ndarray
    turned: np.ndarray
    length: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, points: np.ndarray, rotation: np.ndarray) -> "Turned":
        turned = points @ rotation
        return cls(ids, points, turned, np.sqrt(np.square(turned).sum(1)))

    def part(self, rows) -> "Turned":
        return Turned(self.ids[rows], self.points[rows], self.turned[rows], self.length[rows])

    def rest(self, head: int) -> np.ndarray:
        """Lengths of what follows the first ``head`` components."""
        return np.sqrt(np.square(self.turned[:, head:]).sum(1))


def _within_reach(asked: Turned, part: Turned, least: np.ndarray) -> np.ndarray:
    """Which pairs may have a product of ``least`` or more, by partial sums over more and more components."""
    slack = 1e-9 * (1 + asked.length[:, None] * part.length[None, :])
    reach = np.ones((len(asked.ids), len(part.ids)), dtype=bool)
    size, head, partial = asked.turned.shape[1], 0, np.zeros(reach.shape)
    for share in (8, 4, 2):
        end = size // share
        partial += asked.turned[:, head:end] @ part.turned[:, head:end].T
        head = end
        reach &= partial + np.outer(asked.rest(head), part.rest(head)) >= least[:, None] - slack
        if not reach.any():
            break
    return reach


def search(asked: Turned, stored: Turned, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query numbers, ids and scores of up to ``k`` products per query, none below its ``least``.

    A query's own id is no candidate.  Ties go to the smaller id.
    """
    stored = stored.part(np.argsort(-stored.length, kind="stable"))
    least = least.astype(float)
    best = row, ids, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, asked.points.dtype)
    at, step = 0, STEPS[0]
    while at < len(stored.ids):
        active = np.flatnonzero(asked.length * stored.length[at] * (1 + 1e-9) >= least)
        if not len(active):
            break
        part, queries = stored.part(slice(at, at + step)), asked.part(active)
        at, step = at + step, min(2 * step, STEPS[1])
        reach = _within_reach(queries, part, least[active])
        reach &= queries.ids[:, None] != part.ids[None, :]
        i, j = np.nonzero(reach)
        if 16 * len(i) > reach.size:
            product = (queries.points @ part.points.T)[i, j]
        else:
            product = np.einsum("ij,ij->i", queries.points[i], part.points[j])
        enough = product >= least[active][i]
        row = np.concatenate([best[0], active[i[enough]]])
        ids = np.concatenate([best[1], part.ids[j[enough]]])
        score = np.concatenate([best[2], product[enough]])
        order = np.lexsort((ids, -score, row))
        place = np.arange(len(row)) - np.searchsorted(row[order], row[order])
        best = row, ids, score = tuple(x[order[place < k]] for x in (row, ids, score))
        last = place[place < k] == k - 1
        least[row[last]] = score[last]
    return best


def _rotation(shards: DataFrame, size: int) -> np.ndarray:
    """Right singular vectors of all vectors, largest singular value first.

    They follow from the sums of products of any two components, which tasks
    add up; only one number for each pair of components reaches the driver.
    """

    def products(batches):
        total = np.zeros((size, size))
        for batch in batches:
            for ids, points in zip(batch.column("ids"), batch.column("points"), strict=True):
                part = matrix(ids, points)[1].astype(float)
                total += part.T @ part
        yield pa.record_batch({"pair": pa.array(np.arange(size * size)), "total": pa.array(total.ravel())})

    sums = shards.select("ids", "points").mapInArrow(products, "pair long, total double").groupBy("pair").sum("total")
    gram = np.zeros(size * size)
    for pair, total in sums.collect():
        gram[pair] = total
    return np.linalg.eigh(gram.reshape(size, size))[1][:, ::-1]


def _dealt_by_length(used: DataFrame) -> tuple[DataFrame, int]:
    """Vectors with their ``shard``, numbered from the longest ones on, and how many shards there are.

    Lengths are sorted into bands, a few hundred at most, so the table of bands
    is small whatever the number of vectors.
    """
    used = used.withColumn("band", F.coalesce(F.floor(F.log2("square") * BANDS / 2), F.lit(-1)).cast("int"))
    before, bands = 0, []
    for band, n in sorted(used.groupBy("band").count().collect(), reverse=True):
        bands.append((band, before, n))
        before += n
    places = used.sparkSession.createDataFrame(bands, "band int, first long, n long")
    place = F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("n"))
    dealt = used.join(F.broadcast(places), "band").withColumn("shard", F.floor(place / SHARD).cast("int"))
    return dealt.drop("band", "first", "n"), -(-before // SHARD)


def largest_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` largest inner products with each query row.

    ``vectors`` has ``vec_id`` and ``embedding``.  Components become whole
    numbers, ``floor(scale * x)``, so scores are exact; equal ones rank by
    ``vec_id``.  A query's own row is no candidate.  Null vectors, those with
    null or non-finite components or ones beyond 2^26 after scaling, rows
    without an id and vectors of another length than most take no part.  Of
    the rest, rows that share an id count once, with the least of their
    vectors.  Fewer than ``k`` candidates are all returned.
    """
    work_root(vectors.sparkSession)
    small = F.forall("embedding", lambda x: F.abs(x.cast("double")) * scale < LARGEST)
    used = vectors.where(F.col("vec_id").isNotNull() & finite(F.col("embedding")) & small)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    used = used.select("vec_id", whole.alias("vector"), is_query.alias("is_query"))
    sizes = used.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.count_if("is_query").alias("asked"))
    size, _, asked = sizes.where("size > 0").orderBy(F.desc("n"), "size").first() or (0, 0, 0)
    used = used.where(F.size("vector") == size).groupBy("vec_id")
    used = used.agg(F.min("vector").alias("vector"), F.bool_or("is_query").alias("is_query"))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    used = used.withColumn("square", square).checkpoint()
    dealt, n_shards = _dealt_by_length(used)
    longest = F.sqrt(F.array_max("square")).alias("longest")
    shards = gathered(dealt, "shard", "square").select("shard", "ids", "points", longest).checkpoint()
    rotation = _rotation(shards, size)

    def find(query_ids, queries, least, reach, ids, points, longest):
        # Sums of floating-point numbers are exact up to 2^53, and much faster.
        kind = float if reach.as_py() * longest.as_py() < 2**53 else np.int64
        asked, stored = (
            Turned.of(i, p.astype(kind), rotation) for i, p in (matrix(query_ids, queries), matrix(ids, points))
        )
        row, found, score = search(asked, stored, least.values.to_numpy(zero_copy_only=False), k)
        return asked.ids[row], found, score.astype(np.int64)

    def searched(least: DataFrame, numbers: range) -> DataFrame:
        """Results of the given shards for queries that already have ``k`` of at least ``least``."""
        asking = used.where("is_query").join(least, "vec_id", "left").fillna(float("-inf"), ["least"])
        asking = asking.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(1 + asked // BLOCK)))
        blocks = gathered(asking, "block", "least", "square").select("ids", "points", "least", longest)
        within = "asked_longest * longest * (1 + 1e-9D) >= array_min(asked_least)"
        return search_shards(blocks, shards, numbers, find, "query_id long, vec_id long, score long", within)

    none = vectors.sparkSession.createDataFrame([], "vec_id long, least double")
    found = searched(none, range(min(1, n_shards))).checkpoint()
    held = F.when(F.count("*") == k, F.min("score").cast("double")).alias("least")
    least = found.groupBy(F.col("query_id").alias("vec_id")).agg(held)
    found = found.union(searched(least, range(1, n_shards)))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
