"""Search of a set of query vectors in all vectors, block by block.

Vectors lie in shards and queries in blocks, both of bounded size and one row
each.  Query blocks are the smaller side, so copies of them travel to the
shards; every shard is shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether a vector is there and has only finite components."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(whole, F.lit(False))


def gathered(rows: DataFrame, key: str, *more: str) -> DataFrame:
    """One row per value of ``key``: ``ids`` and ``points`` (all vectors end to end), and lists of ``more`` columns.

    The caller deals ``vec_id, vector`` rows out so that no value has many.
    """
    held = F.collect_list(F.struct("vec_id", "vector", *more))
    lists = [F.col("held")[c].alias(c) for c in more]
    return rows.groupBy(key).agg(held.alias("held")).select(
        key, F.col("held.vec_id").alias("ids"), F.flatten("held.vector").alias("points"), *lists
    )


def matrix(ids: pa.Scalar, points: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of one gathered row."""
    ids = ids.values.to_numpy(zero_copy_only=False)
    return ids, points.values.to_numpy(zero_copy_only=False).reshape(len(ids), -1)


def search_shards(
    asked: DataFrame, shards: DataFrame, numbers: range, search: Callable[..., Iterator], schema: str, when: str = "true"
) -> DataFrame:
    """What ``search`` finds for every block of ``asked`` in the shards of the given numbers.

    ``search`` takes the columns of a block and then those of a shard, its
    number left out, and returns the columns of ``schema``.  ``when`` may rule
    pairs out by columns of both sides; those of a block are named ``asked_*``.
    """
    if not numbers:
        return asked.sparkSession.createDataFrame([], schema)
    blocks = asked.select([F.col(c).alias(f"asked_{c}") for c in asked.columns])
    dealt = blocks.withColumn("shard", F.explode(F.sequence(F.lit(numbers[0]), F.lit(numbers[-1]))))
    # Merging keeps the pairs spread by shard, however small a side is.
    pairs = dealt.join(shards.hint("merge"), "shard").where(when).drop("shard")
    names = [field.split()[0] for field in schema.split(",")]

    def run(batches):
        for batch in batches:
            for row in range(len(batch)):
                found = search(*(column[row] for column in batch.columns))
                yield pa.record_batch([pa.array(c) for c in found], names)

    return pairs.mapInArrow(run, schema)
