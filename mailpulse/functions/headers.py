"""Column expressions that take a raw message apart.

A message is LF-separated header lines, an empty line, then the body.  All
functions here are native Spark expressions, so they run inside whole-stage
code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER_NAMES = ("Date", "From", "To", "Cc", "Bcc", "Subject")


def normalize_line_ends(text: Column) -> Column:
    """Turn every CRLF and every lone CR into LF, then drop one final LF."""
    unix = F.regexp_replace(text, r"\r\n|\r", "\n")
    return F.regexp_replace(unix, r"\n\z", "")


def header_block(text: Column) -> Column:
    """The lines before the first empty line (all lines when there is none)."""
    cut = F.instr(text, "\n\n")
    return (
        F.when(text.startswith("\n") | (text == ""), F.lit(""))
        .when(cut > 0, text.substr(F.lit(1), cut - 1))
        .otherwise(text)
    )


def body_text(text: Column) -> Column:
    """The text after the first empty line; empty when there is none."""
    cut = F.instr(text, "\n\n")
    return (
        F.when(text.startswith("\n"), text.substr(F.lit(2), F.length(text)))
        .when(cut > 0, text.substr(cut + 2, F.length(text)))
        .otherwise(F.lit(""))
    )


def header_value(block: Column, name: str, unfold: bool = False) -> Column:
    """Value of the first header line starting exactly ``name: ``.

    The value stops before a second ``name: `` on the same line.  An empty or
    missing value is NULL.  With ``unfold`` the following continuation lines
    (starting with a space or tab) are appended, so folded recipient lists
    are kept.
    """
    first = F.regexp_extract(block, rf"(?dm)^{name}: ([^\n]*)", 1)
    value = F.substring_index(first, f"{name}: ", 1)
    if unfold:
        folded = F.regexp_extract(block, rf"(?dm)^{name}: [^\n]*((?:\n[ \t][^\n]*)*)", 1)
        value = F.concat(value, folded)
    return F.nullif(value, F.lit(""))


def header_values(block: Column, unfold: bool = False) -> dict[str, Column]:
    """``date_value`` ... ``subject_value`` columns of one header block."""
    return {f"{n.lower()}_value": header_value(block, n, unfold) for n in HEADER_NAMES}
