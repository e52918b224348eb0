"""Sentence and token expressions used by the sentiment scorer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailpulse.config import MAX_SENTENCE_CHARS

# A sentence is a run of characters other than . ! ? followed by any of them.
SENTENCE = r"[^.!?]+[.!?]*"

# Scoring tokens are maximal runs of a-z in the lower-cased sentence.
WORD = r"[a-z]+"


def sentences(body: Column, max_chars: int = MAX_SENTENCE_CHARS) -> Column:
    """Sentences of the first ``max_chars`` code points, blank ones dropped."""
    head = F.substring(body, 1, max_chars)
    found = F.regexp_extract_all(head, F.lit(SENTENCE), 0)
    return F.filter(found, lambda s: s.rlike(r"\S"))


def words(sentence: Column) -> Column:
    return F.regexp_extract_all(F.lower(sentence), F.lit(WORD), 0)


def hash_fraction_below(key: Column, seed: int, fraction: float) -> Column:
    """True when md5("<seed>:" + key) falls in the first ``fraction`` of the hash range.

    The first 8 hex digits are read as an unsigned 32-bit integer, so the
    decision depends only on the key, never on partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return bucket < F.lit(fraction * 2**32)
