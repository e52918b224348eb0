"""Body cleaning: footer, forward banners, quoted replies, inline headers.

Each step is one or two regular-expression calls on the body column.  They
run in this order in the parser: footer, banners, replies, inline headers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailpulse.config import FOOTER_MARKER

# Two-line "Forwarded by" banner: optional whitespace character, 22 dashes,
# " Forwarded by ", rest of the line, LF, optional word and one whitespace
# character, then 27 dashes.
FORWARD_BANNER = r"\s?-{22} Forwarded by [^\n]*\n(?:\w+\s)?-{27}"

# Quoted original message marker: optional ">", optional whitespace character,
# exactly one space, then the dashed title.
ORIGINAL_MARKER = r">?\s? -----Original Message-----"

# Subjects of forwards keep their quoted text.
FORWARD_SUBJECT = r"^(FW|Fw): "

# Header-like labels left inside bodies; each counts only when followed by a
# whitespace character of the same line.  An optional ">" and one non-newline whitespace
# character before the label are erased with it.
INLINE_LABELS = ("From", "To", "Cc", "cc", "Bcc", "bcc", "Subject", "Sent", "Sent by")
INLINE_HEADER = r">?[ \t\x0B\f\r]?(?:" + "|".join(INLINE_LABELS) + r"):(?=[ \t\x0B\f\r])[^\n]*"


def footer_strip(body: Column, marker: str = FOOTER_MARKER) -> Column:
    """Text before the first dataset footer marker (all of it when absent)."""
    return F.substring_index(body, marker, 1)


def forward_banner_strip(body: Column) -> Column:
    """Delete every two-line forward banner, keeping the forwarded text."""
    return F.regexp_replace(body, FORWARD_BANNER, "")


def quoted_reply_strip(body: Column, subject: Column) -> Column:
    """Forwards lose only the markers; other messages are cut at the first one."""
    is_forward = F.coalesce(subject.rlike(FORWARD_SUBJECT), F.lit(False))
    return F.when(is_forward, F.regexp_replace(body, ORIGINAL_MARKER, "")).otherwise(
        F.split(body, ORIGINAL_MARKER, 2).getItem(0)
    )


def inline_header_strip(body: Column) -> Column:
    """Drop trailing LFs, then erase label-to-line-end in every line."""
    trimmed = F.regexp_replace(body, r"\n+\z", "")
    return F.regexp_replace(trimmed, INLINE_HEADER, "")


def clean_body(body: Column, subject: Column, footer_marker: str = FOOTER_MARKER) -> Column:
    """All four cleaning steps in order."""
    return inline_header_strip(
        quoted_reply_strip(forward_banner_strip(footer_strip(body, footer_marker)), subject)
    )
