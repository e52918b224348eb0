"""Distributed dense ordering: a 1..n position for every row of a table.

A window without PARTITION BY would pull the whole table into one task.
Instead the table is range-partitioned on the sort key, rows are numbered
within each partition, and each partition's offset comes from a table with
one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailpulse.session import work_root


def global_rank(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None, kind: str = "int") -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order``, which must be a total order."""
    spark = df.sparkSession
    work_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    # Written once, so both uses below see the same partition numbering.
    local = local.checkpoint(eager=True)
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast(kind))
        .drop("_part", "_local", "_offset")
    )


def first_of_each(df: DataFrame, group: str, order: list[Column], n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows of every group by ``order``, numbered from 1.

    Spark keeps at most ``n`` rows of a group in each task before it shuffles.
    """
    place = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return df.withColumn(name, place).where(F.col(name) <= n)
