"""Daily sentiment series, overall and per mailbox, joined with prices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailpulse.config import SERIES_FIRST_DAY, SERIES_LAST_DAY
from mailpulse.functions.dates import utc_day


def dated(scored: DataFrame, first: date = SERIES_FIRST_DAY, last: date = SERIES_LAST_DAY) -> DataFrame:
    """Scored messages with their UTC ``date``, inside [first, last]."""
    return scored.withColumn("date", utc_day(F.col("sent_at"))).where(
        F.col("date").between(F.lit(first), F.lit(last))
    )


def date_range_filter(df: DataFrame, first: date, last: date, column: str = "date") -> DataFrame:
    return df.where(F.col(column).between(F.lit(first), F.lit(last)))


def daily_sentiment(scored: DataFrame, **window) -> DataFrame:
    """(date, sentiment): mean over all messages of the day, mailbox copies included."""
    return dated(scored, **window).groupBy("date").agg(F.avg("sentiment").alias("sentiment"))


def mailbox_daily_sentiment(scored: DataFrame, **window) -> DataFrame:
    """(mailbox, date, sentiment) per containing mailbox."""
    return dated(scored, **window).groupBy("mailbox", "date").agg(F.avg("sentiment").alias("sentiment"))


def daily_price_join(daily: DataFrame, prices: DataFrame) -> DataFrame:
    """Full outer join on date: mail-free trading days and weekend mail both stay."""
    return daily.join(prices, "date", "full").select("date", "sentiment", "close", "high", "low")


def mailbox_price_join(daily: DataFrame, mailboxes: DataFrame, prices: DataFrame) -> DataFrame:
    """Per mailbox, the union of all trading days and the days it has mail.

    The result holds one row per mailbox and trading day by definition; the
    mailbox means are joined to that grid on (mailbox, date).
    """
    grid = mailboxes.select("mailbox").crossJoin(prices)
    return grid.join(daily, ["mailbox", "date"], "full").select(
        "mailbox", "date", "sentiment", "close", "high", "low"
    )


def complete_pairs(series: DataFrame) -> DataFrame:
    """Days with both a close and a sentiment."""
    return series.where(F.col("close").isNotNull() & F.col("sentiment").isNotNull()).select(
        "mailbox", "date", "sentiment", "close"
    )


def series_extent(pairs: DataFrame) -> DataFrame:
    """Per series: the range of dates, closes and sentiments, for chart axes."""
    return pairs.groupBy("mailbox").agg(
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
        F.min("sentiment").alias("min_sentiment"),
        F.max("sentiment").alias("max_sentiment"),
    )


def person_price_join(scored: DataFrame, persons: DataFrame, prices: DataFrame) -> DataFrame:
    """Per person, the daily mean sentiment of the messages they sent, with prices.

    A message counts for each of its senders, and once for every mailbox that
    holds a copy.  Each person gets all price dates and the days they wrote on.
    """
    senders = F.explode(F.array_distinct(F.transform("senders", lambda p: p["person_id"])))
    daily = dated(scored).select(senders.alias("person_id"), "date", "sentiment")
    daily = daily.groupBy("person_id", "date").agg(F.avg("sentiment").alias("sentiment"))
    wanted = persons.select("person_id").crossJoin(prices.select("date"))
    days = wanted.union(daily.select("person_id", "date")).distinct()
    return (
        days.join(daily, ["person_id", "date"], "left")
        .join(prices, "date", "left")
        .select("person_id", "date", "sentiment", "close", "high", "low")
    )
