"""Streams give the rows of the batch jobs, whether the roster and word list are inlined or joined."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mailpulse.operators.participants import RosterMatcher
from mailpulse.operators.sentiment import Lexicon
from mailpulse.plans import queries as q
from mailpulse.plans.queries import load_prices, load_roster
from mailpulse.sources.archives import archive_scan
from mailpulse.sources.tables import MailTables
from mailpulse.streaming.daily import start_daily_series
from mailpulse.streaming.ingest import run_ingest
from mailpulse.streaming.sources import member_stream
from mailpulse.streaming.watermark import start_late_entry_daily


@pytest.fixture(scope="module")
def members(spark, tiny_dir, tmp_path_factory):
    """The member table as a folder of part files, read in several micro-batches."""
    folder = str(tmp_path_factory.mktemp("members") / "mail_entries.parquet")
    MailTables(spark, tiny_dir).mail_entries.repartition(3).write.parquet(folder)
    return lambda: member_stream(spark, folder, max_files=1)


@pytest.mark.parametrize("max_inline", [20000, 0])
def test_ingested_messages_equal_the_parsed_table(spark, tiny_dir, members, tmp_path, max_inline):
    t = MailTables(spark, tiny_dir)
    matcher = RosterMatcher.build(load_roster(t.custodians), max_inline)
    got = run_ingest(members(), archive_scan(t.archive_files), matcher, str(tmp_path), str(tmp_path / "_checkpoint"))
    want = q.parse_messages(spark, tiny_dir)
    assert sorted(map(str, got.select(want.columns).collect())) == sorted(map(str, want.collect()))


@pytest.mark.parametrize("max_inline", [20000, 0])
def test_streamed_series_equals_the_daily_series(spark, tiny_dir, members, tmp_path, max_inline):
    t = MailTables(spark, tiny_dir)
    query = start_daily_series(
        members(),
        archive_scan(t.archive_files),
        RosterMatcher.build(load_roster(t.custodians), max_inline),
        Lexicon.build(t.sentiment_terms, max_inline),
        load_prices(t.stock_prices),
        str(tmp_path / "series"),
        str(tmp_path / "_checkpoint"),
    )
    query.awaitTermination()
    rows = lambda df: sorted(map(str, df.select("date", F.round("sentiment", 9), "close", "high", "low").collect()))
    assert rows(spark.read.parquet(str(tmp_path / "series"))) == rows(q.daily_sentiment_series(spark, tiny_dir))


def test_stream_that_fails_midway_resumes_without_loss(spark, tiny_dir, members, tmp_path):
    t = MailTables(spark, tiny_dir)
    matcher = RosterMatcher.build(load_roster(t.custodians))

    class FailsOnSecondBatch:
        batches = 0

        def resolve(self, df):
            self.batches += 1
            if self.batches == 2:
                raise RuntimeError("stopped by the test")
            return matcher.resolve(df)

    run = lambda m: run_ingest(members(), archive_scan(t.archive_files), m, str(tmp_path), str(tmp_path / "_checkpoint"))
    with pytest.raises(Exception, match="stopped by the test"):
        run(FailsOnSecondBatch())
    got, want = run(matcher), q.parse_messages(spark, tiny_dir)
    assert sorted(map(str, got.select(want.columns).collect())) == sorted(map(str, want.collect()))


@pytest.mark.parametrize("max_inline", [20000, 0])
def test_days_close_after_the_lateness_bound(spark, tmp_path, max_inline):
    # Made-up messages: (day of March 2001 in the Date header, days until the member was written).
    # The third is dated four weeks ahead and must not close the days between.
    arrivals = [[(1, 0), (1, 6), (30, -29)], [(1, 20), (2, 3)], [(30, 1)], [(31, 1)]]
    utc = dt.timezone.utc
    for n, batch in enumerate(arrivals):
        rows = []
        for i, (day, delay) in enumerate(batch):
            sent = dt.datetime(2001, 3, day, 12, tzinfo=utc)
            text = f"Date: {sent:%a, %d %b %Y %H:%M:%S} +0000 (UTC)\nFrom: a@example.test\nSubject: s\n\nA plain good good good sentence. Good. Nothing"
            rows.append(("/x/a_box.zip", f"m/text_000/{n}.{i}.A.txt", sent + dt.timedelta(days=delay), bytearray(text, "utf-8")))
        files = spark.createDataFrame(rows, "archive string, entry string, modified_at timestamp, content binary")
        files.coalesce(1).write.mode("append").parquet(str(tmp_path / "members"))
    words = spark.createDataFrame([("good", 1)], "term string, weight int")
    start_late_entry_daily(
        member_stream(spark, str(tmp_path / "members"), max_files=1),
        spark.createDataFrame([("/x/a_box.zip", "box")], "path string, mailbox string"),
        Lexicon.build(words, max_inline),
        str(tmp_path / "daily"),
        str(tmp_path / "_checkpoint"),
    ).awaitTermination()
    got = spark.read.parquet(str(tmp_path / "daily")).orderBy("date").collect()
    # The member written 20 days late does not count, and the last days are still open.
    assert [tuple(r) for r in got] == [("box", dt.date(2001, 3, 1), 3.0, 2), ("box", dt.date(2001, 3, 2), 3.0, 1)]


def test_lateness_is_judged_without_decoding_members_again(spark, tmp_path, capsys):
    # A made-up message.
    text = "Date: Thu, 1 Mar 2001 12:00:00 +0000 (UTC)\nFrom: a@example.test\nSubject: s\n\nA plain good sentence."
    row = ("/x/a_box.zip", "m/text_000/1.1.A.txt", dt.datetime(2001, 3, 1, 13, tzinfo=dt.timezone.utc), bytearray(text, "utf-8"))
    members = spark.createDataFrame([row], "archive string, entry string, modified_at timestamp, content binary")
    members.write.parquet(str(tmp_path / "members"))
    query = start_late_entry_daily(
        member_stream(spark, str(tmp_path / "members")),
        spark.createDataFrame([("/x/a_box.zip", "box")], "path string, mailbox string"),
        Lexicon.build(spark.createDataFrame([("good", 1)], "term string, weight int")),
        str(tmp_path / "daily"),
        str(tmp_path / "_checkpoint"),
    )
    query.awaitTermination()
    query.explain()
    # The pattern of line ends stands in the plan once for each place where a member is decoded.
    assert capsys.readouterr().out.count(r"\r\n|\r") == 1
