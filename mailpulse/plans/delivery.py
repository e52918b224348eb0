"""The study over files as they are received, without any table prepared beforehand."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailpulse import config
from mailpulse.operators.series import date_range_filter, mailbox_daily_sentiment, mailbox_price_join
from mailpulse.operators.stats import grouped_correlation
from mailpulse.plans.spam import ham_messages
from mailpulse.plans.study import MailStudy
from mailpulse.sources.files import DeliveredFiles

log = logging.getLogger(__name__)


class FileStudy(MailStudy):
    """The stages of ``MailStudy`` over ``DeliveredFiles``.

    Beside them stand the stage ``raw/outcome=unreadable``, with archives and
    members that cannot be read, and ``bad_lines``, with CSV records that do
    not fit their columns; both give the reason.
    """

    tables: DeliveredFiles

    def raw(self) -> DataFrame:
        """Raw messages, named by the path of their archive and their place in it."""
        self.mailboxes()
        outcome = F.when(F.col("problem").isNull(), "read").otherwise("unreadable")
        opened = self.stage("raw", lambda: self.tables.opened_archives().withColumn("outcome", outcome), ["outcome"])
        message_id = F.concat("path", F.lit("/"), "entry").alias("message_id")
        return opened.where("outcome = 'read'").select("mailbox", message_id, "text")

    def bad_lines(self) -> DataFrame:
        return self.stage("bad_lines", lambda: self.tables.bad_lines)

    def run(self) -> DataFrame:
        """Every stage and export; returns what each mailbox holds and how it follows the share price.

        The correlation is given over all messages and over those that the
        spam filter keeps.
        """
        super().run()
        bad = self.bad_lines().count()
        log.warning("%d CSV lines do not fit their columns; see %s", bad, self.path("bad_lines"))
        names = self.mailboxes()
        ham = ham_messages(self).select("mailbox", "message_id")
        ham_scored = self.scored().join(ham.select("message_id"), "message_id", "left_semi")
        ham_series = mailbox_price_join(mailbox_daily_sentiment(ham_scored), names, self.prices)

        def correlated(series: DataFrame) -> DataFrame:
            window = date_range_filter(series, config.STATS_FIRST_DAY, config.STATS_LAST_DAY)
            return grouped_correlation(window, names, "close", "sentiment")

        count = lambda rows, name: rows.groupBy("mailbox").agg(F.count("*").alias(name))
        of_ham = correlated(ham_series).withColumnsRenamed({"correlation": "ham_correlation", "points": "ham_points"})
        found = correlated(self.mailbox_series()).join(of_ham, "mailbox")
        found = found.join(count(self.messages(), "messages"), "mailbox", "left").join(count(ham, "ham"), "mailbox", "left")
        return found.fillna(0, ["messages", "ham"]).select(
            "mailbox", "messages", "ham", "points", "correlation", "ham_points", "ham_correlation"
        )
