"""Archive members as a stream, each taken once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailpulse.operators.messages import KEPT
from mailpulse.schemas import MAIL_ENTRIES
from mailpulse.sources.archives import decode_text, file_name, is_message_member


def member_stream(spark: SparkSession, path: str, glob_filter: str | None = None, max_files: int | None = None) -> DataFrame:
    """Read Parquet files of archive members as they appear in the folder ``path``.

    ``glob_filter`` restricts which file names count; ``max_files`` bounds
    how many new files one micro-batch takes.
    """
    reader = spark.readStream.schema(MAIL_ENTRIES)
    if glob_filter:
        reader = reader.option("pathGlobFilter", glob_filter)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def unique_raw_stream(members: DataFrame, archives: DataFrame) -> DataFrame:
    """Raw messages of a member stream, each (archive, entry) once.

    Repeated members are removed by streaming deduplication, whose state is
    kept in the checkpoint; no watermark is used because nothing may be
    dropped for lateness.  The archive listing is a small static table.
    """
    kept = members.where(is_message_member(F.col("entry")))
    joined = kept.join(archives.withColumnRenamed("path", "archive"), "archive")
    unique = joined.dropDuplicates(["archive", "entry"])
    return unique.select(
        "mailbox",
        F.concat(file_name(F.col("archive")), F.lit("/"), F.col("entry")).alias("message_id"),
        decode_text(F.col("content")).alias("text"),
        "modified_at",
    )


def kept(structured: DataFrame) -> DataFrame:
    return structured.where(F.col("outcome") == KEPT)


def trigger_of(available_now: bool, interval: str = "1 minute") -> dict:
    """Trigger options: process what is there and stop, or run every ``interval``."""
    return {"availableNow": True} if available_now else {"processingTime": interval}
