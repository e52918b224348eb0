"""Labelled rows for the classifiers: which may be learnt from, and a bounded sample of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, from 0, by the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds


def training_rows(
    docs: DataFrame, labels: DataFrame, label: str, learnable: Column, max_rows: int
) -> DataFrame:
    """``doc_id, text, label`` of about ``max_rows`` labelled documents at most.

    ``learnable`` is a condition on ``doc_id``.  Rows without a label are left
    out; an id labelled more than once takes the majority, ties counting as 1.
    The sample is drawn by a hash of the id, so every run draws the same one.
    It holds at most about ``max_rows`` ids whatever the corpus size, which is
    why it may be broadcast to the scan of the texts.
    """
    known = (
        labels.where(F.col(label).isNotNull() & learnable)
        .groupBy("doc_id")
        .agg((F.avg(label) >= 0.5).cast("int").alias("label"))
    )
    share = min(1.0, max_rows / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
