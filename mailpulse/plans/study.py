"""The study as a chain of written stages that can resume after a stop.

Stages hand over through Parquet tables in one output folder.  A stage whose
folder holds a success marker is read back instead of recomputed, so a run
that stopped anywhere restarts from the last completed stage; a stage that
was cut short is rewritten whole (each write replaces its folder).  Writing
between stages also cuts the lineage, so a lost executor only costs the
current stage.
"""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame

from mailpulse.operators.messages import KEPT, Parsed, REJECT_REASONS, SHORT, structure_messages
from mailpulse.operators.participants import RosterMatcher
from mailpulse.operators.sentiment import Lexicon, score_messages
from mailpulse.operators.series import daily_price_join, daily_sentiment, mailbox_daily_sentiment, mailbox_price_join
from mailpulse.operators.stats import correlation_report
from mailpulse.schemas import OPENED, PARSED
from mailpulse.sinks import series_files
from mailpulse.sources.archives import archive_scan, mailbox_list, member_audit, raw_messages
from mailpulse.sources.prices import price_load
from mailpulse.sources.roster import report_unmatchable, roster_load
from mailpulse.sources.tables import MailTables

log = logging.getLogger(__name__)

# Columns of the stages written in partitions.
PARTITIONED = {"parsed": PARSED, "raw": OPENED}


def _exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class MailStudy:
    """Stages of the study over one set of input tables, written under ``out_dir``."""

    def __init__(self, tables: MailTables, out_dir: str, resume: bool = True):
        self.tables = tables
        self.spark = tables.spark
        self.out = out_dir.rstrip("/")
        self.resume = resume

    def path(self, name: str) -> str:
        return f"{self.out}/{name}"

    def done(self, name: str) -> bool:
        return self.resume and _exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def stage(self, name: str, build, partition_by: list[str] | None = None) -> DataFrame:
        """The stage table ``name``: written from ``build()`` unless already complete, then read.

        Partitioned stages are read by their declared columns: without rows they have no files.
        """
        path = self.path(name)
        if not self.done(name):
            writer = build().write.mode("overwrite")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(path)
        reader = self.spark.read.schema(PARTITIONED[name]) if partition_by else self.spark.read
        return reader.parquet(path)

    def _export(self, name: str, write) -> str:
        path = self.path(name)
        if not self.done(name):
            write(path)
        return path

    # Inputs -----------------------------------------------------------------

    @cached_property
    def archives(self) -> DataFrame:
        return archive_scan(self.tables.archive_files)

    @cached_property
    def roster(self) -> DataFrame:
        return roster_load(self.tables.custodians)

    @cached_property
    def prices(self) -> DataFrame:
        return price_load(self.tables.stock_prices)

    @cached_property
    def lexicon(self) -> Lexicon:
        return Lexicon.build(self.tables.sentiment_terms)

    # Stages -----------------------------------------------------------------

    def raw(self) -> DataFrame:
        """Raw messages (and the mailboxes list beside them)."""
        self.mailboxes()
        return self.stage("raw", lambda: raw_messages(self.archives, self.tables.mail_entries))

    def mailboxes(self) -> DataFrame:
        return self.stage("mailboxes", lambda: mailbox_list(self.archives))

    def audit(self) -> DataFrame:
        return self.stage("audit", lambda: member_audit(self.archives, self.tables.mail_entries))

    def parsed(self) -> Parsed:
        """All raw messages with parse outcome, written partitioned by outcome."""
        raw = self.raw()
        fresh = not self.done("parsed")
        if fresh:
            report_unmatchable(self.roster)
        table = self.stage(
            "parsed", lambda: structure_messages(raw, RosterMatcher.build(self.roster)), partition_by=["outcome"]
        )
        if fresh:
            counts = {r.outcome: r["count"] for r in table.groupBy("outcome").count().collect()}
            accepted = counts.get(KEPT, 0) + counts.get(SHORT, 0)
            rejected = sum(counts.get(r, 0) for r in REJECT_REASONS)
            log.info(
                "parsed %d messages: %d rejected, %d before the length filter, %d after",
                sum(counts.values()), rejected, accepted, counts.get(KEPT, 0),
            )
        return Parsed(table)

    def messages(self) -> DataFrame:
        return self.parsed().messages

    def rejects(self) -> DataFrame:
        """Messages that cannot be parsed, each with the reason."""
        return self.stage("rejects", lambda: self.parsed().rejects)

    def scored(self) -> DataFrame:
        return self.stage("scored", lambda: score_messages(self.messages(), self.lexicon))

    def overall_series(self) -> DataFrame:
        series = self.stage("series", lambda: daily_price_join(daily_sentiment(self.scored()), self.prices))
        self._export("series_json", lambda p: series_files.series_export(series, p))
        return series

    def mailbox_series(self) -> DataFrame:
        def build():
            daily = mailbox_daily_sentiment(self.scored())
            return mailbox_price_join(daily, self.mailboxes(), self.prices)

        series = self.stage("mailbox_series", build)
        self._export("mailbox_series_json", lambda p: series_files.mailbox_series_export(series, p))
        return series

    def correlations(self) -> DataFrame:
        ranked = self.stage("correlations", lambda: correlation_report(self.mailbox_series(), self.mailboxes()))
        self._export("correlations_json", lambda p: series_files.correlation_export(ranked, p))
        return ranked

    def run(self) -> DataFrame:
        """Every stage in order; returns the ranked correlations."""
        self.raw()
        self.rejects()
        self.scored()
        self.overall_series()
        return self.correlations().select("rank", "mailbox", "correlation", "points")
