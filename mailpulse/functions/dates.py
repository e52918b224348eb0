"""Parsing of e-mail Date headers into UTC instants and UTC days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday, comma, day, English month, four-digit year, time, numeric offset and
# a bracketed zone name, e.g. "Tue, 6 Mar 2001 17:30:00 -0800 (PST)".  The
# middle part (day to offset) is handed to a strict datetime parser.
DATE_PATTERN = (
    r"^[A-Za-z]+, ([0-9]{1,2} (?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
    r"[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}) \([^()\n]+\)$"
)
MIDDLE_FORMAT = "d MMM yyyy HH:mm:ss Z"


def parse_mail_date(value: Column) -> Column:
    """UTC instant of a Date header value; NULL for anything malformed.

    The weekday is not checked and the zone name is required but unused: the
    numeric offset decides the instant.  Impossible dates (30 February, hour
    24, second 60) give NULL instead of rolling over.
    """
    middle = F.regexp_extract(value, DATE_PATTERN, 1)
    return F.when(value.rlike(DATE_PATTERN), F.try_to_timestamp(middle, F.lit(MIDDLE_FORMAT)))


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_year(ts: Column) -> Column:
    return F.year(utc_day(ts))
