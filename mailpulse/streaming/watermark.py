"""Per-mailbox daily sentiment over a stream, finalised after a lateness bound.

A member is late when it was written more than ``lateness_days`` after its
message's UTC day ended.  One written before that day began has a wrong date;
it is left out, as it would close days that are still open.  Both depend on the
member alone, so every run drops the same ones.  A day closes at its end plus the bound; its row is appended
once, when days that close a further bound and a day later have been seen.
Members come in the order they were written, so by then none that counts is
outstanding.  State is one entry per open (mailbox, day), and with a word list
too large to inline one per message of those days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailpulse.functions.dates import parse_mail_date, utc_day
from mailpulse.functions.text import sentences, words
from mailpulse.operators.messages import Parsed, rows_where, structure_messages, with_headers
from mailpulse.operators.participants import RosterMatcher
from mailpulse.operators.sentiment import Lexicon, clamp_class, mean_class, score_messages
from mailpulse.operators.series import dated
from mailpulse.streaming.sources import trigger_of, unique_raw_stream


def scored_in_state(messages: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(mailbox, closes_at, date, sentiment) of streamed messages, by a word list too large to inline.

    Words are joined with the list and gathered again by message, which is a
    stateful step of its own: a message comes out when its day closes.
    """
    found = sentences(F.col("body"))
    numbered = F.transform(found, lambda s, i: F.transform(words(s), lambda w: F.struct(i.alias("pos"), w.alias("term"))))
    each = messages.select(
        "mailbox", "closes_at", "date", "message_id", F.size(found).alias("n"), F.explode_outer(F.flatten(numbered)).alias("word")
    ).select("*", "word.*")
    joined = each.join(lexicon.terms.select("term", "weight"), "term", "left").groupBy("mailbox", "closes_at", "date", "message_id", "n")
    # A message has as many words as its opening holds, so the lists are short.
    held = joined.agg(F.collect_list(F.when(F.col("weight").isNotNull(), F.struct("pos", "weight"))).alias("hits"))

    def sentence_class(pos: Column) -> Column:
        own = F.filter("hits", lambda h: h["pos"] == pos)
        return clamp_class(F.aggregate(own, F.lit(0), lambda total, h: total + h["weight"]))

    positions = F.when(F.col("n") > 0, F.sequence(F.lit(0), F.col("n") - 1)).otherwise(F.array().cast("array<int>"))
    return held.select("mailbox", "closes_at", "date", mean_class(F.transform(positions, sentence_class)).alias("sentiment"))


def start_late_entry_daily(
    members: DataFrame,
    archives: DataFrame,
    lexicon: Lexicon,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    lateness_days: int = 7,
) -> StreamingQuery:
    """Start appending (mailbox, date, sentiment, messages) of closed days under ``out_dir``."""

    def closes(day: Column) -> Column:
        return F.timestamp_seconds(F.unix_date(F.date_add(day, 1 + lateness_days)).cast("long") * 86_400)

    raw = unique_raw_stream(members, archives)
    sent_on = with_headers(raw).withColumn("day", utc_day(parse_mail_date(F.col("date_value"))))
    begins = F.timestamp_seconds(F.unix_date("day").cast("long") * 86_400)
    on_time = rows_where(sent_on, F.col("modified_at").between(begins, closes(F.col("day"))), raw.columns)
    # Daily means name nobody, so no roster is looked up.
    parsed = Parsed(structure_messages(on_time, RosterMatcher(None, [])), computed=True).messages
    waits = f"{lateness_days + 1} days"
    if lexicon.by_weight is None:
        messages = dated(parsed).withColumn("closes_at", closes(F.col("date"))).withWatermark("closes_at", waits)
        scored = scored_in_state(messages, lexicon)
    else:
        scored = dated(score_messages(parsed, lexicon)).withColumn("closes_at", closes(F.col("date")))
        scored = scored.withWatermark("closes_at", waits)
    daily = (
        scored.groupBy("mailbox", "closes_at", "date")
        .agg(F.avg("sentiment").alias("sentiment"), F.count(F.lit(1)).alias("messages"))
        .select("mailbox", "date", "sentiment", "messages")
    )
    return (
        daily.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger_of(available_now))
        .start()
    )
