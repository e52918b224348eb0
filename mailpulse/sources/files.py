"""Reading the study's inputs from files as they are received.

CSV files are read with declared types and keep the lines that do not fit, and
labelled mail is one text file per message.  Paths count from the folder read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from mailpulse.sources.archives import decode_text, file_name, mailbox_of
from mailpulse.sources.tables import read_table
from mailpulse.sources.volumes import BATCH_BYTES
from mailpulse.sources.zip_folder import MailArchives, open_folder

ROSTER_FILE = "person_id string, full_name string, role string, title string"
PRICE_FILE = "date string, open double, high double, low double, close double, volume long"
BAD_LINE = "_bad_line"
NULL = "\\N"
BATCH_FILES = 10_000
HIDDEN = r"(^|/)(\.|_(?![^/]*=))"


def _records(spark: SparkSession, location: str, schema: str, header: bool) -> DataFrame:
    """Every record of the CSV files at ``location`` as text, with its ``file``, and why it does not fit ``schema``.

    Types are checked here and not by the reader, which checks only columns
    that are asked for, so that counts would differ from rows.
    """
    fields = StructType.fromDDL(schema).fields
    texts = StructType([StructField(name, StringType()) for name in (*(f.name for f in fields), BAD_LINE)])
    lines = spark.read.schema(texts).options(
        header=header,
        multiLine=True,
        escape='"',
        nullValue=NULL,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=BAD_LINE,
        columnPruning=False,  # counts all fields of a record, whichever are asked for
    ).csv(location)
    reason = F.lit(None).cast("string")
    for f in reversed(fields):
        kind = f.dataType.simpleString()
        unread = F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull()
        reason = F.when(unread, F.concat(F.lit(f"{f.name} is no {kind}: "), F.col(f.name))).otherwise(reason)
    reason = F.when(F.col(BAD_LINE).isNotNull(), f"not {len(fields)} fields").otherwise(reason)
    return lines.withColumn("file", F.col("_metadata.file_path")).withColumn("reason", reason)


def read_csv(spark: SparkSession, location: str, schema: str, header: bool) -> DataFrame:
    """The records of the CSV files at ``location`` that fit ``schema``.

    Quoted values may hold commas, quotes (doubled) and line breaks.  A value
    that is left out or written ``\\N`` is null, a quoted empty one is empty.
    """
    fields = StructType.fromDDL(schema).fields
    first = F.col(fields[0].name)
    # Spark refuses conditions on bad lines alone; this one names a field and is always true.
    named = F.coalesce(F.col(BAD_LINE), first).eqNullSafe(first)
    good = _records(spark, location, schema, header).where(F.col("reason").isNull() & named)
    return good.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])


def bad_lines(spark: SparkSession, location: str, schema: str, header: bool) -> DataFrame:
    """(file, line, reason) of the records that ``read_csv`` leaves out.

    A record with a value of the wrong type is written anew as its line.
    """
    names = [f.name for f in StructType.fromDDL(schema).fields]
    written = F.to_csv(F.struct(*names), {"escape": '"', "emptyValue": '""'})
    line = F.coalesce(F.col(BAD_LINE), written)
    return _records(spark, location, schema, header).where(F.col("reason").isNotNull() & line.isNotNull()).select(
        "file", line.alias("line"), "reason"
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, size) of every file below ``folder``, empty ones included, which Spark's readers pass over."""
    files, root = open_folder(folder)
    found = files.get_file_info(FileSelector(root, recursive=True))
    rows = [(f.path[len(root) + 1 :], f.size) for f in found if f.is_file]
    return spark.createDataFrame(rows, "path string, size long")


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, text) of every file below ``folder``, each read whole.

    Labelled mail comes as very many short files.  Spark's text reader would
    plan them on the driver, a few to a task; here tasks list the subfolders
    and then read an equal share of the files each.
    """
    files, root = open_folder(folder)
    top = files.get_file_info(FileSelector(root))
    below = lambda path: path[len(root) + 1 :]

    def list_below(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = open_folder(folder)
        for name in (name for batch in batches for name in batch.column("path").to_pylist()):
            waiting = [f"{root}/{name}"]
            while waiting:
                found = files.get_file_info(FileSelector(waiting.pop()))
                waiting += [f.path for f in found if not f.is_file]
                held = [f for f in found if f.is_file]
                yield pa.record_batch([pa.array([below(f.path) for f in held], pa.string()), pa.array([f.size for f in held], pa.int64())], ["path", "size"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = open_folder(folder)
        packed = lambda rows: pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.binary()))], ["path", "content"])
        rows, size = [], 0
        for path in (path for batch in batches for path in batch.column("path").to_pylist()):
            with files.open_input_stream(f"{root}/{path}") as file:
                rows.append((path, file.read()))
            size += len(rows[-1][1])
            if size >= BATCH_BYTES or len(rows) >= BATCH_FILES:
                yield packed(rows)
                rows, size = [], 0
        if rows:
            yield packed(rows)

    folders = spark.createDataFrame([(below(f.path),) for f in top if not f.is_file], "path string")
    loose = spark.createDataFrame([(below(f.path), f.size) for f in top if f.is_file], "path string, size long")
    listed = folders.mapInArrow(list_below, "path string, size long").union(loose)
    # Files with hidden names are no mail, as for Spark's readers.
    shown = listed.where((F.col("size") == 0) | ~F.col("path").rlike(HIDDEN))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    contents = shown.select("path").repartition(tasks, "path").mapInArrow(read, "path string, content binary")
    return contents.select("path", F.col("content").cast("string").alias("text"))


@dataclass(frozen=True)
class DeliveredFiles:
    """The study's inputs as received: ``archives/`` and ``labelled/`` (folders), ``roster.csv`` and ``prices.csv``.

    The word lists are reference data and come from ``terms_dir`` as tables.
    """

    spark: SparkSession
    folder: str
    terms_dir: str

    def _at(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}"

    @property
    def archive_files(self) -> DataFrame:
        """Every file of the archive folder."""
        return list_files(self.spark, self._at("archives")).select("path")

    def opened_archives(self) -> DataFrame:
        """(path, mailbox, entry, text, problem) of the messages in the archives."""
        self.spark.dataSource.register(MailArchives)
        members = self.spark.read.format("mail_archives").load(self._at("archives"))
        mailbox = mailbox_of(file_name(F.col("path"))).alias("mailbox")
        return members.select("path", mailbox, "entry", decode_text(F.col("content")).alias("text"), "problem")

    @property
    def _roster(self) -> tuple:
        return self.spark, self._at("roster.csv"), ROSTER_FILE, False

    @property
    def _prices(self) -> tuple:
        return self.spark, self._at("prices.csv"), PRICE_FILE, True

    @property
    def bad_lines(self) -> DataFrame:
        return bad_lines(*self._roster).union(bad_lines(*self._prices))

    @property
    def custodians(self) -> DataFrame:
        return read_csv(*self._roster)

    @property
    def stock_prices(self) -> DataFrame:
        return read_csv(*self._prices)

    @property
    def spam_corpus(self) -> DataFrame:
        return read_text_files(self.spark, self._at("labelled"))

    @property
    def sentiment_terms(self) -> DataFrame:
        return read_table(self.spark, self.terms_dir, "sentiment_terms")

    @property
    def stop_words(self) -> DataFrame:
        return read_table(self.spark, self.terms_dir, "stop_words")
