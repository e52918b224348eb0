"""Approximate per-group statistics with bounded error and mergeable state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sentiment_quantiles_approx(scored: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """(mailbox, n, q25, q50, q75) with rank error at most n / accuracy.

    ``percentile_approx`` keeps a fixed-size summary per group and merges
    partial summaries, so a mailbox with a third of all mail costs no more
    memory than a small one.
    """
    qs = F.percentile_approx("sentiment", [0.25, 0.5, 0.75], accuracy)
    return (
        scored.where(F.col("sentiment").isNotNull())
        .groupBy("mailbox")
        .agg(F.count(F.lit(1)).alias("n"), qs.alias("q"))
        .select("mailbox", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))
    )


def distinct_senders_approx(messages: DataFrame, lg_k: int = 14) -> DataFrame:
    """(mailbox, date, messages, senders) with senders an HLL estimate of distinct From values.

    The sketches hold exact lists for small groups and about 0.8% relative
    error at lg_k = 14; they are mergeable, so daily sketches can be rolled
    up to months or mailboxes without rescanning.
    """
    return messages.groupBy("mailbox", "date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.hll_sketch_estimate(F.hll_sketch_agg("from_value", lg_k)).alias("senders"),
    )
