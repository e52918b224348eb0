"""Keeping scored messages and daily series current while mail is delivered.

Each batch is extracted, parsed and scored like the full job and merged by
message_id: a message seen again replaces its row instead of adding one.
Messages and series are stored by mailbox, so a delivery rewrites only the
folders of the mailboxes it brings mail for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailpulse import config
from mailpulse.functions.dates import utc_day
from mailpulse.operators.messages import parse_messages
from mailpulse.operators.sentiment import Lexicon, score_messages
from mailpulse.operators.series import date_range_filter, mailbox_daily_sentiment, mailbox_price_join
from mailpulse.operators.stats import grouped_correlation
from mailpulse.sinks.tables import KeyedTable
from mailpulse.sources.archives import raw_messages


def scored_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ("message_id",), "mailbox")


def series_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ("mailbox", "date"), "mailbox")


def merge_members(
    spark: SparkSession,
    table_path: str,
    archives: DataFrame,
    entries: DataFrame,
    roster: DataFrame,
    lexicon: Lexicon,
) -> DataFrame:
    """Merge one batch of archive members into the scored table; returns the table.

    A member that is now rejected or too short takes its earlier row with it.
    """
    raw = raw_messages(archives, entries)
    table = scored_table(spark, table_path)
    scored = score_messages(parse_messages(raw, roster).messages, lexicon)
    table.merge(scored, replaced=raw.select("mailbox", "message_id"))
    return table.read()


def merge_scored(scored: KeyedTable, series: KeyedTable, delivered: DataFrame) -> None:
    """Merge scored messages, then the daily series of the mailboxes they belong to.

    Series are computed anew from the stored messages, so merging a delivery
    again, or after a stop between both tables, gives the same.
    """
    scored.merge(delivered)
    names = delivered.select("mailbox").distinct()
    series.merge(mailbox_daily_sentiment(scored.read_where(names)), replaced=names)


def mailbox_correlations(series: DataFrame, mailboxes: DataFrame, prices: DataFrame) -> DataFrame:
    """(mailbox, correlation, points) of daily sentiment and close, not rounded."""
    window = date_range_filter(mailbox_price_join(series, mailboxes, prices), config.STATS_FIRST_DAY, config.STATS_LAST_DAY)
    return grouped_correlation(window, mailboxes, "close", "sentiment")


def delivery_impact(before: DataFrame, after: DataFrame, delivered: DataFrame, mailboxes: DataFrame) -> DataFrame:
    """What a delivery of scored messages changes in each mailbox's correlation.

    ``before`` covers the mailboxes known earlier and ``after`` those with new
    mail; the others keep their values.
    """
    new = delivered.groupBy("mailbox").agg(
        F.count("*").alias("new_messages"), F.countDistinct(utc_day(F.col("sent_at"))).alias("new_days")
    )
    named = lambda found, when: found.select(
        "mailbox", F.col("points").alias(f"points_{when}"), F.col("correlation").alias(f"correlation_{when}")
    )
    joined = mailboxes.join(named(before, "before"), "mailbox", "left").join(named(after, "after"), "mailbox", "left")
    changed = F.col("points_after").isNotNull()
    return joined.join(new, "mailbox", "left").select(
        "mailbox",
        F.coalesce("new_messages", F.lit(0)).alias("new_messages"),
        F.coalesce("new_days", F.lit(0)).alias("new_days"),
        F.coalesce("points_before", F.lit(0)).alias("points_before"),
        "correlation_before",
        F.coalesce("points_after", "points_before", F.lit(0)).alias("points_after"),
        F.when(changed, F.col("correlation_after")).otherwise(F.col("correlation_before")).alias("correlation_after"),
    )
