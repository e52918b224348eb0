"""Mailbox archives: listing, member extraction and a content audit.

The archive listing is small (one row per file); the member table is the
largest input.  Extraction keeps message members, removes repeated members
with one shuffle on (archive, entry), and decodes the bytes with native
expressions; no Python runs per member.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailpulse.config import MESSAGE_FOLDER_MARKER
from mailpulse.functions.headers import normalize_line_ends

# Message members end "/<digits>.<digits>.<word>.txt"; attachments add
# ".<digits>" before ".txt".
MESSAGE_MEMBER = r"/[0-9]+\.[0-9]+\.[A-Za-z0-9_]+\.txt$"
ATTACHMENT_MEMBER = r"/[0-9]+\.[0-9]+\.[A-Za-z0-9_]+\.[0-9]+\.txt$"


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def mailbox_of(name: Column) -> Column:
    """Mailbox from an archive file name: second ``_`` part of the stem, or the stem."""
    stem = name.substr(F.lit(1), F.length(name) - 4)
    parts = F.split(stem, "_")
    return F.when(F.size(parts) > 1, parts.getItem(1)).otherwise(stem)


def archive_scan(archive_files: DataFrame) -> DataFrame:
    """(path, mailbox) for every listed file whose name ends ``.zip``."""
    name = file_name(F.col("path"))
    return archive_files.where(F.col("path").endswith(".zip")).select(
        "path", mailbox_of(name).alias("mailbox")
    )


def mailbox_list(archives: DataFrame) -> DataFrame:
    """Each distinct mailbox of the listed archives, with or without messages."""
    return archives.select("mailbox").distinct()


def is_message_member(entry: Column, marker: str = MESSAGE_FOLDER_MARKER) -> Column:
    return entry.contains(marker) & entry.rlike(MESSAGE_MEMBER)


def decode_text(content: Column) -> Column:
    """UTF-8 text of member bytes, bad bytes as U+FFFD, line ends normalised."""
    return normalize_line_ends(F.make_valid_utf8(content.cast("string")))


def message_members(
    archives: DataFrame, entries: DataFrame, marker: str = MESSAGE_FOLDER_MARKER, with_write_time: bool = True
) -> DataFrame:
    """Distinct message members of listed archives, with their mailbox.

    Returns (archive, entry, mailbox, content, [modified_at,] message_id).  The
    archive listing is tiny and fixed, so the join is planned as a broadcast;
    repeated members are removed by one shuffle on (archive, entry), which
    spreads even a very large mailbox over all partitions.
    """
    kept = entries.where(is_message_member(F.col("entry"), marker))
    joined = kept.join(archives.withColumnRenamed("path", "archive"), "archive", "inner")
    # De-duplicating on the key (not on whole rows) keeps the contents out of
    # the grouping, so filters on parsed fields stay above this shuffle and
    # every message is parsed once, after it.
    cols = ["archive", "entry", "mailbox", "content"] + (["modified_at"] if with_write_time else [])
    unique = joined.select(*cols).dropDuplicates(["archive", "entry"])
    return unique.withColumn(
        "message_id", F.concat(file_name(F.col("archive")), F.lit("/"), F.col("entry"))
    )


def raw_messages(archives: DataFrame, entries: DataFrame, marker: str = MESSAGE_FOLDER_MARKER) -> DataFrame:
    """One raw text row per distinct message member: (mailbox, message_id, text)."""
    members = message_members(archives, entries, marker, with_write_time=False)
    return members.select("mailbox", "message_id", decode_text(F.col("content")).alias("text"))


def per_member(
    archives: DataFrame,
    entries: DataFrame,
    narrow: Callable[[DataFrame], DataFrame],
    marker: str = MESSAGE_FOLDER_MARKER,
) -> DataFrame:
    """What ``narrow`` makes of each distinct message member.

    ``narrow`` maps raw messages to at most one row each, with ``message_id``
    and whatever small columns are wanted.  Copies of a member are removed
    after it, so the shuffle carries those columns and no message bodies.
    """
    kept = entries.where(is_message_member(F.col("entry"), marker))
    joined = kept.join(archives.withColumnRenamed("path", "archive"), "archive")
    # Until copies are gone a message goes by its full archive path, which is unique.
    full_id = F.concat("archive", F.lit("\n"), "entry").alias("message_id")
    unique = narrow(joined.select("mailbox", full_id, decode_text(F.col("content")).alias("text"))).dropDuplicates(["message_id"])
    path_and_entry = F.split("message_id", "\n", 2)
    return unique.withColumn("message_id", F.concat(file_name(path_and_entry[0]), F.lit("/"), path_and_entry[1]))


def member_audit(archives: DataFrame, entries: DataFrame, marker: str = MESSAGE_FOLDER_MARKER) -> DataFrame:
    """Per listed archive: members by kind, undecodable messages, repeated rows.

    Kinds are decided per row before the shuffle, so only flags and counts
    move; archives without members get zeros.
    """
    entry = F.col("entry")
    is_message = is_message_member(entry, marker)
    flagged = entries.select(
        "archive",
        "entry",
        is_message.alias("m"),
        (entry.contains(marker) & entry.rlike(ATTACHMENT_MEMBER)).alias("a"),
        entry.endswith("/").alias("f"),
        (is_message & ~F.is_valid_utf8(F.col("content").cast("string"))).alias("bad"),
    )
    per_member = flagged.groupBy("archive", "entry").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("m").alias("m"),
        F.max("a").alias("a"),
        F.max("f").alias("f"),
        F.max("bad").alias("bad"),
    )
    per_archive = per_member.groupBy("archive").agg(
        F.count_if("m").alias("messages"),
        F.count_if(~F.col("m") & F.col("a")).alias("attachments"),
        F.count_if(~F.col("m") & ~F.col("a") & F.col("f")).alias("folders"),
        F.count_if(~F.col("m") & ~F.col("a") & ~F.col("f")).alias("other"),
        F.count_if("bad").alias("invalid_utf8"),
        F.sum(F.col("rows") - 1).alias("repeated"),
    )
    listed = archives.select(F.col("path").alias("archive"))
    counts = ["messages", "attachments", "folders", "other", "invalid_utf8", "repeated"]
    return listed.join(per_archive, "archive", "left").select(
        "archive", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]
    )


# The archive listing restated in DuckDB SQL over the archive_files table.
ARCHIVE_SCAN_SQL = """
WITH named AS (
    SELECT path, regexp_extract(path, '([^/]*)$', 1) AS name
    FROM archive_files
    WHERE suffix(path, '.zip')
), stems AS (
    SELECT path, left(name, length(name) - 4) AS stem FROM named
)
SELECT path, CASE WHEN strpos(stem, '_') > 0 THEN split_part(stem, '_', 2) ELSE stem END AS mailbox
FROM stems
"""


# The member audit restated in DuckDB SQL over archive_files and mail_entries.
MEMBER_AUDIT_SQL = """
WITH listed AS (
    SELECT path AS archive FROM archive_files WHERE suffix(path, '.zip')
), members AS (
    SELECT archive, entry, count(*) AS copies, any_value(content) AS content
    FROM mail_entries
    GROUP BY archive, entry
), kinds AS (
    SELECT
        archive,
        contains(entry, 'text_0') AND regexp_matches(entry, '/[0-9]+\\.[0-9]+\\.[A-Za-z0-9_]+\\.txt$') AS m,
        contains(entry, 'text_0') AND regexp_matches(entry, '/[0-9]+\\.[0-9]+\\.[A-Za-z0-9_]+\\.[0-9]+\\.txt$') AS a,
        suffix(entry, '/') AS f,
        copies,
        content
    FROM members
)
SELECT
    l.archive,
    CAST(count(*) FILTER (WHERE m) AS BIGINT) AS messages,
    CAST(count(*) FILTER (WHERE NOT m AND a) AS BIGINT) AS attachments,
    CAST(count(*) FILTER (WHERE NOT m AND NOT a AND f) AS BIGINT) AS folders,
    CAST(count(*) FILTER (WHERE NOT m AND NOT a AND NOT f) AS BIGINT) AS other,
    CAST(count(*) FILTER (WHERE m AND try(decode(content)) IS NULL) AS BIGINT) AS invalid_utf8,
    CAST(coalesce(sum(copies - 1), 0) AS BIGINT) AS repeated
FROM listed l
LEFT JOIN kinds k ON k.archive = l.archive
GROUP BY l.archive
"""
