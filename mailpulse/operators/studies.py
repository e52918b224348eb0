"""Questions about whose mail moves the company's sentiment, and when.

Messages are reduced to sums per day before anything is joined, so what moves
between executors is bounded by days times mailboxes, not by the mail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailpulse.config import STATS_FIRST_DAY, STATS_LAST_DAY
from mailpulse.functions.dates import utc_day
from mailpulse.operators.series import date_range_filter, dated
from mailpulse.operators.stats import grouped_correlation

MAX_LAG = 20


def mailbox_influence(scored: DataFrame) -> DataFrame:
    """Per day and mailbox, the day's mean sentiment less what it is without that mailbox.

    Only messages with a sentiment count.  The influence is null on days when
    no other mailbox has any, and 0 where it is only rounding.
    """
    held = dated(scored).where(F.col("sentiment").isNotNull())
    boxes = held.groupBy("date", "mailbox").agg(F.count("*").alias("messages"), F.sum("sentiment").alias("total"))
    days = boxes.groupBy("date").agg(F.sum("messages").alias("day_messages"), F.sum("total").alias("day_total"))
    rest = F.try_divide(F.col("day_total") - F.col("total"), F.col("day_messages") - F.col("messages"))
    influence = F.col("sentiment") - F.col("rest_sentiment")
    return (
        boxes.join(days, "date")
        .withColumns({"sentiment": F.col("day_total") / F.col("day_messages"), "rest_sentiment": rest})
        .select(
            "date",
            "mailbox",
            "messages",
            "sentiment",
            "rest_sentiment",
            F.when(F.abs(influence) < 1e-9, 0.0).otherwise(influence).alias("influence"),
        )
    )


def sentiment_lead_lag(series: DataFrame, prices: DataFrame, names: DataFrame, max_lag: int = MAX_LAG) -> DataFrame:
    """Correlation of each series' sentiment with the close ``lag`` trading days later.

    ``series`` is (mailbox, date, sentiment) and ``names`` lists the mailboxes
    to report.  Trading days are the days with a close in the study window; a
    positive lag means that sentiment comes first.
    """
    closes = date_range_filter(prices, STATS_FIRST_DAY, STATS_LAST_DAY).where(F.col("close").isNotNull())
    # One row per trading day, so a single ordered partition is a few thousand rows at most.
    closes = closes.select("date", "close", F.row_number().over(Window.orderBy("date")).alias("day"))
    lags = F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag))).alias("lag")
    told = series.where(F.col("sentiment").isNotNull()).join(closes.select("date", "day"), "date")
    pairs = told.select("mailbox", "sentiment", "day", lags).select(
        "mailbox", "lag", "sentiment", (F.col("day") + F.col("lag")).alias("day")
    )
    wanted = names.select("mailbox", lags)
    return grouped_correlation(pairs.join(closes.select("day", "close"), "day"), wanted, "close", "sentiment")


def outside_sender_study(scored: DataFrame, prices: DataFrame) -> DataFrame:
    """Sentiment and its correlation with the close, by whether a roster person sent the message.

    Always three rows: ``roster``, ``outside`` and ``all``.
    """
    day = utc_day(F.col("sent_at")).alias("date")
    origin = F.when(F.size("senders") > 0, "roster").otherwise("outside")
    told = scored.select(day, F.explode(F.array(origin, F.lit("all"))).alias("origin"), "sentiment")
    daily = date_range_filter(told, STATS_FIRST_DAY, STATS_LAST_DAY).groupBy("origin", "date").agg(
        F.count("*").alias("messages"), F.count("sentiment").alias("scored"), F.sum("sentiment").alias("total")
    )
    sums = daily.groupBy("origin").agg(
        F.sum("messages").alias("messages"), F.try_divide(F.sum("total"), F.sum("scored")).alias("sentiment")
    )
    origins = scored.sparkSession.createDataFrame([("roster",), ("outside",), ("all",)], "origin string")
    means = daily.select("origin", "date", F.try_divide("total", "scored").alias("sentiment")).join(prices, "date")
    return (
        grouped_correlation(means, origins, "close", "sentiment")
        .join(sums, "origin", "left")
        .fillna(0, ["messages"])
        .select("origin", "messages", "sentiment", "points", "correlation")
    )


def message_copies(messages: DataFrame) -> DataFrame:
    """Sets of messages with the same body on the same UTC day, named by their smallest id.

    Returns (message_id, date, copies, mailboxes).  Bodies are compared by
    their SHA-256, so no text is shuffled.
    """
    body = F.sha2("body", 256).alias("body")
    return (
        messages.select("message_id", "mailbox", utc_day(F.col("sent_at")).alias("date"), body)
        .groupBy("date", "body")
        .agg(
            F.min("message_id").alias("message_id"),
            F.count("*").alias("copies"),
            F.sort_array(F.collect_set("mailbox")).alias("mailboxes"),
        )
        .select("message_id", "date", "copies", "mailboxes")
    )
