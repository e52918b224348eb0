"""A Spark data source for a folder of mailbox archives in zip form.

The driver reads the archives' directories, which stand at their ends, and
deals the messages out in shares of similar size.  A large archive is thus
read by several tasks and many small ones by one, and no task reads more than
the byte ranges of its own messages.

    spark.dataSource.register(MailArchives)
    spark.read.format("mail_archives").load(folder)

Files are reached through pyarrow, which knows local and shared folders, HDFS,
S3 and Google storage.  Archives that only Spark can reach can be read as
binary files and opened with ``mailpulse.sources.volumes``.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from mailpulse.config import MESSAGE_FOLDER_MARKER
from mailpulse.sources.archives import MESSAGE_MEMBER
from mailpulse.sources.volumes import BATCH_BYTES, UNREADABLE

SHARE_BYTES = 32 << 20  # of compressed messages in one task
SHORT_FILE = 1 << 12
LOCAL_HEADER = 30  # bytes before a member's name
SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("entry", StringType()),
        StructField("content", BinaryType()),
        StructField("problem", StringType()),
    ]
)


def open_folder(location: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as Spark writes it (``file:/x``, ``hdfs://h/x``, ``/x``)."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", location.rstrip("/")))


@dataclass(frozen=True)
class Member:
    """Where one message lies in its archive.  Without an entry, ``problem`` says why the archive is unreadable."""

    path: str
    entry: str | None = None
    start: int = 0
    packed: int = 0
    method: int = 0
    checksum: int = 0
    problem: str | None = None


@dataclass
class Share(InputPartition):
    members: list[Member]


def list_messages(files: fs.FileSystem, root: str, path: str, marker: str) -> list[Member]:
    """Messages of the archive at ``path`` below ``root``, by its directory alone."""
    try:
        with files.open_input_file(f"{root}/{path}") as file:
            # In a very short file the directory is looked for before its start, which only memory allows.
            archive = zipfile.ZipFile(io.BytesIO(file.read()) if file.size() < SHORT_FILE else file)
            return [
                Member(
                    path, m.filename, m.header_offset, m.compress_size, m.compress_type, m.CRC,
                    "encrypted" if m.flag_bits & 1 else None,
                )
                for m in archive.infolist()
                if marker in m.filename and re.search(MESSAGE_MEMBER, m.filename)
            ]
    except UNREADABLE as e:
        return [Member(path, problem=str(e) or type(e).__name__)]


def shares(members: list[Member], most: int) -> list[Share]:
    """Members in their order, in runs of about ``most`` compressed bytes."""
    dealt, held = [Share([])], 0
    for member in members:
        if held and held + member.packed > most:
            dealt.append(Share([]))
            held = 0
        dealt[-1].members.append(member)
        held += member.packed + LOCAL_HEADER
    return dealt


def read_message(file: pa.NativeFile, member: Member) -> tuple[bytes | None, str | None]:
    """The bytes of one message, or why it cannot be read."""
    if member.problem:
        return None, member.problem
    file.seek(member.start)
    header = file.read(LOCAL_HEADER)
    if header[:4] != b"PK\x03\x04":
        return None, "no member where the directory says"
    file.seek(int.from_bytes(header[26:28], "little") + int.from_bytes(header[28:30], "little"), 1)
    data = file.read(member.packed)
    if member.method == zipfile.ZIP_DEFLATED:
        try:
            data = zlib.decompress(data, -zlib.MAX_WBITS)
        except zlib.error as e:
            return None, str(e)
    elif member.method != zipfile.ZIP_STORED:
        return None, f"compression method {member.method}"
    return (data, None) if zlib.crc32(data) == member.checksum else (None, "wrong checksum")


class ArchiveReader(DataSourceReader):
    def __init__(self, options: dict):
        self.location = options["path"]
        self.marker = options.get("marker", MESSAGE_FOLDER_MARKER)
        self.share_bytes = int(options.get("shareBytes", SHARE_BYTES))

    def partitions(self) -> list[Share]:
        files, root = open_folder(self.location)
        found = files.get_file_info(fs.FileSelector(root, recursive=True))
        paths = sorted(f.path[len(root) + 1 :] for f in found if f.is_file and f.path.endswith(".zip"))
        with ThreadPoolExecutor(16) as pool:
            listed = pool.map(lambda path: list_messages(files, root, path, self.marker), paths)
            return shares([member for members in listed for member in members], self.share_bytes)

    def read(self, share: Share) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(self.location)
        rows, held, path, file = [], 0, None, None
        for member in share.members:
            if member.entry is None:
                rows.append((member.path, None, None, member.problem))
                continue
            if member.path != path:
                path, file = member.path, files.open_input_file(f"{root}/{member.path}")
            data, problem = read_message(file, member)
            rows.append((member.path, member.entry, data, problem))
            held += len(data or b"")
            if held >= BATCH_BYTES:
                yield self._batch(rows)
                rows, held = [], 0
        if rows:
            yield self._batch(rows)

    @staticmethod
    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.string(), pa.string(), pa.binary(), pa.string()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], SCHEMA.names)


class MailArchives(DataSource):
    """(path, entry, content, problem) of the messages in all ``.zip`` files below a folder.

    ``path`` counts from the folder.  A message that cannot be read has a
    ``problem`` and no content; an archive that cannot, one row without an
    entry.  Options: ``shareBytes`` (compressed bytes for one task) and
    ``marker`` (part of the name of folders that hold messages).
    """

    @classmethod
    def name(cls) -> str:
        return "mail_archives"

    def schema(self) -> StructType:
        return SCHEMA

    def reader(self, schema: StructType) -> ArchiveReader:
        return ArchiveReader(self.options)
