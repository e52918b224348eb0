"""Mailbox archives in their zip form, opened on the executors.

Each archive is one row with its bytes.  A task opens one archive at a time
and passes its messages on in batches of limited size, so a volume may hold
any number of them.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailpulse.config import MESSAGE_FOLDER_MARKER
from mailpulse.sources.archives import MESSAGE_MEMBER, decode_text, file_name, mailbox_of

BATCH_BYTES = 32 << 20
UNREADABLE = (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError, ValueError)


def zipped_messages(content: bytes | None, marker: str = MESSAGE_FOLDER_MARKER) -> Iterator[tuple]:
    """(entry, content, problem) of the message members of one archive.

    An unreadable archive gives one row without an entry, an unreadable member
    (a wrong checksum, an unknown compression) one without content.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
    except UNREADABLE as e:
        yield None, None, str(e)
        return
    for member in archive.infolist():
        if marker in member.filename and re.search(MESSAGE_MEMBER, member.filename):
            try:
                yield member.filename, archive.read(member), None
            except UNREADABLE as e:
                yield member.filename, None, str(e) or type(e).__name__


def open_volumes(volumes: DataFrame) -> DataFrame:
    """(path, mailbox, entry, text, problem) of the messages in the archives of (path, content).

    Rows with a ``problem`` have no text; those of an unreadable archive have
    no entry either.  Files whose name does not end ``.zip`` are skipped.
    """

    def unzip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["path", "entry", "content", "problem"]
        types = [pa.string(), pa.string(), pa.binary(), pa.string()]

        def packed(rows):
            columns = zip(*rows, strict=True)
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        rows, held = [], 0
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                for entry, data, problem in zipped_messages(content.as_py()):
                    rows.append((path.as_py(), entry, data, problem))
                    held += len(data or b"")
                    if held >= BATCH_BYTES:
                        yield packed(rows)
                        rows, held = [], 0
        if rows:
            yield packed(rows)

    archives = volumes.where(F.col("path").endswith(".zip")).select("path", "content")
    members = archives.mapInArrow(unzip, "path string, entry string, content binary, problem string")
    mailbox = mailbox_of(file_name(F.col("path"))).alias("mailbox")
    return members.select("path", mailbox, "entry", decode_text(F.col("content")).alias("text"), "problem")
