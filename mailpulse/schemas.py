"""Declared schemas of the study's tables."""

from pyspark.sql import types as T

PERSON = T.StructType(
    [
        T.StructField("person_id", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("role", T.StringType()),
    ]
)
PEOPLE = T.ArrayType(PERSON, containsNull=False)

MAIL_ENTRIES = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("entry", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)

RAW = T.StructType(
    [
        T.StructField("mailbox", T.StringType()),
        T.StructField("message_id", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

SERIES_POINT = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("sentiment", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
    ]
)

# Every raw message with its parsed fields; written partitioned by outcome, so
# a table without messages has no file to read the columns from.
PARSED = T.StructType(
    [
        T.StructField("mailbox", T.StringType()),
        T.StructField("message_id", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
        *(T.StructField(name, PEOPLE) for name in ("senders", "to", "cc", "bcc")),
        T.StructField("subject", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("outcome", T.StringType()),
    ]
)

# Messages read from zip archives, likewise.
OPENED = T.StructType([T.StructField(name, T.StringType()) for name in ("path", "mailbox", "entry", "text", "problem", "outcome")])

MESSAGE_COLUMNS = ["mailbox", "message_id", "sent_at", "senders", "to", "cc", "bcc", "subject", "body"]
SCORED_COLUMNS = ["mailbox", "message_id", "sent_at", "senders", "recipients", "subject", "sentiment"]
SERIES_COLUMNS = ["date", "sentiment", "close", "high", "low"]
