"""Parsing raw messages into dated, cleaned messages with participants.

The whole parser is one projection of native expressions over the raw
table: header extraction, date parsing, body cleaning and roster matching.
It needs no shuffle, so it scales with the number of executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailpulse.config import FOOTER_MARKER, MIN_BODY_CHARS
from mailpulse.functions import cleaning
from mailpulse.functions.dates import parse_mail_date, utc_day
from mailpulse.functions.headers import body_text, header_block, header_values
from mailpulse.operators.participants import RosterMatcher
from mailpulse.schemas import MESSAGE_COLUMNS

HEADER_COLUMNS = ["date_value", "from_value", "to_value", "cc_value", "bcc_value", "subject_value"]

KEPT = "kept"
SHORT = "short"
REJECT_REASONS = ("date", "from", "subject")


def with_headers(raw: DataFrame, unfold: bool = False) -> DataFrame:
    """Raw rows plus the six header values and the uncleaned body."""
    block = header_block(F.col("text"))
    cols = header_values(block, unfold)
    cols["raw_body"] = body_text(F.col("text"))
    return raw.withColumns(cols)


def header_extract(raw: DataFrame) -> DataFrame:
    """(message_id, date_value, from_value, to_value, cc_value, bcc_value, subject_value)."""
    return with_headers(raw).select("message_id", *HEADER_COLUMNS)


def sent_time_parse(raw: DataFrame) -> DataFrame:
    """(message_id, sent_at, date): the Date header as a UTC instant and UTC day."""
    sent = parse_mail_date(F.col("date_value"))
    return with_headers(raw).select("message_id", sent.alias("sent_at"), utc_day(sent).alias("date"))


def cleaning_steps(raw: DataFrame, footer_marker: str = FOOTER_MARKER) -> DataFrame:
    """Each body cleaning stage as its own column, for inspection and tests."""
    df = with_headers(raw)
    footer = cleaning.footer_strip(F.col("raw_body"), footer_marker)
    banner = cleaning.forward_banner_strip(footer)
    reply = cleaning.quoted_reply_strip(banner, F.col("subject_value"))
    inline = cleaning.inline_header_strip(reply)
    return df.select(
        "message_id",
        footer.alias("after_footer"),
        banner.alias("after_banner"),
        reply.alias("after_reply"),
        inline.alias("after_inline"),
    )


def outcome(sent_at, from_value, subject_value, body, min_body: int = MIN_BODY_CHARS):
    """First failing reason (date, from, subject), else short or kept."""
    return (
        F.when(sent_at.isNull(), F.lit("date"))
        .when(from_value.isNull(), F.lit("from"))
        .when(subject_value.isNull(), F.lit("subject"))
        .when(F.length(body) <= min_body, F.lit(SHORT))
        .otherwise(F.lit(KEPT))
    )


def structure_messages(
    raw: DataFrame,
    matcher: RosterMatcher,
    footer_marker: str = FOOTER_MARKER,
    min_body: int = MIN_BODY_CHARS,
    unfold: bool = False,
) -> DataFrame:
    """Every raw message with its parsed fields and an ``outcome`` column.

    ``outcome`` is ``kept`` for messages of the messages table, ``short`` for
    accepted messages whose cleaned body is too short, and the reject reason
    otherwise.  Writing this one table partitioned by outcome gives messages,
    rejects and retention counts from a single pass.
    """
    df = with_headers(raw, unfold)
    df = df.withColumn("sent_at", parse_mail_date(F.col("date_value")))
    df = df.withColumn("body", cleaning.clean_body(F.col("raw_body"), F.col("subject_value"), footer_marker))
    df = matcher.resolve(df)
    return df.select(
        *MESSAGE_COLUMNS[:-2],
        F.col("subject_value").alias("subject"),
        "body",
        outcome(F.col("sent_at"), F.col("from_value"), F.col("subject_value"), F.col("body"), min_body).alias(
            "outcome"
        ),
    )


def rows_where(df: DataFrame, condition, columns: list) -> DataFrame:
    """Rows of ``df`` meeting ``condition``, emitted by a generator instead of a filter.

    Catalyst pushes a filter below the projection that computes its inputs
    and copies those expressions into it, so filtering freshly parsed rows
    on their outcome would run the parser twice per row.  A generator over a
    one-element array (empty when the condition fails) keeps the parse in a
    single projection, where common subexpressions are computed once.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


@dataclass(frozen=True)
class Parsed:
    """Views over a structured message table.

    ``computed`` marks a table that is a plan over raw messages rather than a
    written table; its views are selected with a generator (see
    ``rows_where``), while a written table is filtered so that the outcome
    partitions are pruned.
    """

    table: DataFrame
    computed: bool = False

    def _select(self, condition, columns: list) -> DataFrame:
        if self.computed:
            return rows_where(self.table, condition, columns)
        return self.table.where(condition).select(*columns)

    @property
    def messages(self) -> DataFrame:
        return self._select(F.col("outcome") == KEPT, MESSAGE_COLUMNS)

    @property
    def rejects(self) -> DataFrame:
        columns = ["mailbox", "message_id", F.col("outcome").alias("reject_reason")]
        return self._select(F.col("outcome").isin(*REJECT_REASONS), columns)


def parse_messages(raw: DataFrame, roster: DataFrame, **kwargs) -> Parsed:
    return Parsed(structure_messages(raw, RosterMatcher.build(roster), **kwargs), computed=True)


def reject_report(raw: DataFrame) -> DataFrame:
    """(mailbox, message_id, reject_reason) of messages that cannot be parsed."""
    df = with_headers(raw).withColumn("sent_at", parse_mail_date(F.col("date_value")))
    reason = (
        F.when(F.col("sent_at").isNull(), F.lit("date"))
        .when(F.col("from_value").isNull(), F.lit("from"))
        .when(F.col("subject_value").isNull(), F.lit("subject"))
    )
    return rows_where(df, reason.isNotNull(), ["mailbox", "message_id", reason.alias("reject_reason")])


def sender_days(raw: DataFrame, min_body: int = MIN_BODY_CHARS) -> DataFrame:
    """(mailbox, message_id, date, from_value) of the messages that parsing keeps."""
    df = with_headers(raw).withColumn("sent_at", parse_mail_date(F.col("date_value")))
    body = cleaning.clean_body(F.col("raw_body"), F.col("subject_value"), FOOTER_MARKER)
    kept = outcome(F.col("sent_at"), F.col("from_value"), F.col("subject_value"), body, min_body) == KEPT
    return rows_where(df, kept, ["mailbox", "message_id", utc_day(F.col("sent_at")).alias("date"), "from_value"])


def participant_resolve(raw: DataFrame, roster: DataFrame, unfold: bool = False) -> DataFrame:
    """(message_id, senders, to, cc, bcc) for every raw message."""
    matcher = RosterMatcher.build(roster)
    return matcher.resolve(with_headers(raw, unfold)).select("message_id", "senders", "to", "cc", "bcc")


def message_sample(messages: DataFrame, seed: int, fraction: float) -> DataFrame:
    """Reproducible sample by a seeded hash of message_id."""
    from mailpulse.functions.text import hash_fraction_below

    return messages.where(hash_fraction_below(F.col("message_id"), seed, fraction))
