"""Jobs on a delivery without any mail: zeros, nulls or no rows, never an error."""

from __future__ import annotations

import os

import pytest

from mailpulse.plans import queries as q


@pytest.fixture(scope="module")
def no_mail_dir(spark, tiny_dir, tmp_path_factory):
    """The small tables, with an empty member table."""
    folder = tmp_path_factory.mktemp("no-mail")
    for name in os.listdir(tiny_dir):
        if name != "mail_entries.parquet":
            os.symlink(os.path.join(tiny_dir, name), folder / name)
    spark.read.parquet(f"{tiny_dir}/mail_entries.parquet").limit(0).write.parquet(str(folder / "mail_entries.parquet"))
    return str(folder)


def test_every_mailbox_counts_zero_messages(spark, no_mail_dir):
    counts = q.retention_counts(spark, no_mail_dir).collect()
    assert len(counts) == q.archive_scan(spark, no_mail_dir).select("mailbox").distinct().count() > 0
    assert all(v == 0 for r in counts for k, v in r.asDict().items() if k != "mailbox")


def test_tables_of_messages_are_empty(spark, no_mail_dir):
    parsed = q.parse_messages(spark, no_mail_dir)
    assert parsed.count() == 0 and parsed.columns[:3] == ["mailbox", "message_id", "sent_at"]
    assert q.incremental_mail_ingest(spark, no_mail_dir).count() == 0
    assert q.spam_filter_messages(spark, no_mail_dir).count() == 0


def test_series_hold_prices_without_sentiment(spark, no_mail_dir):
    series = q.daily_sentiment_series(spark, no_mail_dir)
    assert series.count() == q.price_load(spark, no_mail_dir).count()
    assert series.where("sentiment is not null").count() == 0
    report = q.correlation_report(spark, no_mail_dir).collect()
    assert report and all(r.correlation is None and r.points == 0 for r in report)
