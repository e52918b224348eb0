"""Per-person, per-pair and per-mailbox summaries of the scored mail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailpulse.config import OVERALL_SERIES
from mailpulse.functions.dates import utc_day
from mailpulse.operators.messages import KEPT, REJECT_REASONS, SHORT


def _person_ids(people: str) -> F.Column:
    return F.array_distinct(F.transform(people, lambda p: p["person_id"]))


def sender_sentiment_summary(scored: DataFrame) -> DataFrame:
    """(person_id, year, messages, sentiment) per sender and UTC year, plus a NULL-year total."""
    sent = scored.select(
        F.explode(_person_ids("senders")).alias("person_id"),
        F.year(utc_day(F.col("sent_at"))).alias("year"),
        "sentiment",
    )
    return sent.rollup("person_id", "year").agg(
        F.count(F.lit(1)).alias("messages"), F.avg("sentiment").alias("sentiment")
    ).where(F.col("person_id").isNotNull()).select(
        "person_id", F.col("year").cast("int"), F.col("messages").cast("long"), "sentiment"
    )


def correspondence_pairs(scored: DataFrame) -> DataFrame:
    """(sender_id, recipient_id, messages, sentiment, first_sent, last_sent) per ordered pair."""
    pairs = scored.select(
        F.explode(_person_ids("senders")).alias("sender_id"), _person_ids("recipients").alias("r"), "sentiment", "sent_at"
    ).select("sender_id", F.explode("r").alias("recipient_id"), "sentiment", "sent_at")
    return pairs.groupBy("sender_id", "recipient_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg("sentiment").alias("sentiment"),
        F.min("sent_at").alias("first_sent"),
        F.max("sent_at").alias("last_sent"),
    )


def mailbox_daily_activity(scored: DataFrame) -> DataFrame:
    """(mailbox, date, messages, scored): the support behind each daily mean."""
    return scored.groupBy("mailbox", utc_day(F.col("sent_at")).alias("date")).agg(
        F.count(F.lit(1)).alias("messages"), F.count("sentiment").alias("scored")
    )


def retention_counts(structured: DataFrame, mailboxes: DataFrame) -> DataFrame:
    """(mailbox, n_raw, n_rejected, n_short, n_kept) from a structured message table."""
    o = F.col("outcome")
    per = structured.groupBy("mailbox").agg(
        F.count(F.lit(1)).alias("n_raw"),
        F.count_if(o.isin(*REJECT_REASONS)).alias("n_rejected"),
        F.count_if(o == SHORT).alias("n_short"),
        F.count_if(o == KEPT).alias("n_kept"),
    )
    cols = ["n_raw", "n_rejected", "n_short", "n_kept"]
    return mailboxes.select("mailbox").join(per, "mailbox", "left").select(
        "mailbox", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols]
    )


def mailbox_spam_share(messages: DataFrame, ham: DataFrame, mailboxes: DataFrame) -> DataFrame:
    """(mailbox, parsed, ham, spam_share) per mailbox of the list."""
    parsed = messages.groupBy("mailbox").agg(F.count(F.lit(1)).alias("parsed"))
    kept = ham.groupBy("mailbox").agg(F.count(F.lit(1)).alias("ham"))
    df = mailboxes.select("mailbox").join(parsed, "mailbox", "left").join(kept, "mailbox", "left")
    p = F.coalesce(F.col("parsed"), F.lit(0)).cast("long")
    h = F.coalesce(F.col("ham"), F.lit(0)).cast("long")
    return df.select(
        "mailbox", p.alias("parsed"), h.alias("ham"), F.when(p > 0, (p - h) / p).alias("spam_share")
    )


def mailbox_catalog(correlations: DataFrame) -> DataFrame:
    """(position, mailbox, correlation, points): FULL first, then mailboxes by name.

    Ordering uses the same distributed ranking as the correlation report.
    """
    from mailpulse.operators.ranking import global_rank

    ranked = global_rank(correlations.select("mailbox", "correlation", "points"), [F.asc("mailbox")], "position")
    spark = correlations.sparkSession
    full = spark.createDataFrame(
        [(0, OVERALL_SERIES, None, None)], "position int, mailbox string, correlation double, points long"
    )
    return full.unionByName(ranked.select("position", "mailbox", "correlation", "points"))
