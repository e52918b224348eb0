"""The study end to end on the smallest table set and on the odd one.

Invariants rather than fixed values: every raw message is either kept,
short or rejected; results do not depend on the number of partitions; the
stream gives the same daily series as the batch job; parsing stays in the
JVM and reads only the columns it needs.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mailpulse.operators import messages as msg
from mailpulse.plans import queries as q
from mailpulse.sources import archives as arch
from mailpulse.sources.roster import roster_load
from mailpulse.sources.tables import MailTables


def rows_of(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_every_raw_message_has_one_outcome(spark, tiny_dir):
    t = MailTables(spark, tiny_dir)
    raw = arch.raw_messages(arch.archive_scan(t.archive_files), t.mail_entries)
    table = msg.structure_messages(raw, msg.RosterMatcher.build(roster_load(t.custodians)))
    counts = {r.outcome: r["count"] for r in table.groupBy("outcome").count().collect()}
    assert sum(counts.values()) == raw.count()
    assert set(counts) <= {"kept", "short", "date", "from", "subject"}
    assert raw.select("message_id").distinct().count() == raw.count()


def test_parsing_does_not_depend_on_partitions(spark, tiny_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "2")
        a = rows_of(q.score_messages(spark, tiny_dir).select("message_id", "sentiment"), "message_id")
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        b = rows_of(q.score_messages(spark, tiny_dir).select("message_id", "sentiment"), "message_id")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b and len(a) > 0


def test_correlation_report_ranks_every_listed_mailbox(spark, tiny_dir):
    report = q.correlation_report(spark, tiny_dir).collect()
    boxes = q.archive_scan(spark, tiny_dir).select("mailbox").distinct().count()
    assert len(report) == boxes
    assert sorted(r["rank"] for r in report) == list(range(1, boxes + 1))
    defined = [r.correlation for r in sorted(report, key=lambda r: r["rank"]) if r.correlation is not None]
    assert defined == sorted(defined, reverse=True)
    assert all(-1.0 <= c <= 1.0 for c in defined)


def test_mailbox_series_has_every_trading_day(spark, tiny_dir):
    series = q.mailbox_sentiment_series(spark, tiny_dir)
    prices = q.price_load(spark, tiny_dir)
    days = prices.count()
    per_box = series.join(prices.select("date"), "date", "left_semi").groupBy("mailbox").count().collect()
    assert per_box and all(r["count"] == days for r in per_box)
    assert series.groupBy("mailbox", "date").count().where("count > 1").count() == 0


def test_stream_equals_batch_daily_series(spark, tiny_dir):
    batch = rows_of(q.daily_sentiment_series(spark, tiny_dir), "date")
    stream = rows_of(q.streaming_daily_sentiment(spark, tiny_dir), "date")
    assert len(batch) == len(stream)
    for a, b in zip(batch, stream):
        assert a[0] == b[0] and a[2:] == b[2:]
        assert (a[1] is None and b[1] is None) or a[1] == pytest.approx(b[1])


def test_resumed_study_reuses_written_stages(spark, tiny_dir):
    from mailpulse.plans.study import MailStudy
    from mailpulse.session import fresh_dir

    out = fresh_dir(spark, "resume-test")
    first = rows_of(MailStudy(MailTables(spark, tiny_dir), out).run(), "rank")
    again = MailStudy(MailTables(spark, tiny_dir), out)
    assert again.done("scored") and again.done("correlations")
    assert rows_of(again.run(), "rank") == first


def test_parsing_plan_stays_in_the_jvm_and_prunes_columns(spark, tiny_dir):
    t = MailTables(spark, tiny_dir)
    raw = arch.raw_messages(arch.archive_scan(t.archive_files), t.mail_entries)
    parsed = msg.parse_messages(raw, roster_load(t.custodians)).messages
    text = parsed._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in text and "ArrowEval" not in text
    assert "StringContains(entry,text_0)" in text
    assert "ReadSchema: struct<archive:string,entry:string,content:binary>" in text or "modified_at" not in text


def test_odd_tables_run_through_the_study(spark, odd_dir):
    report = q.correlation_report(spark, odd_dir).collect()
    assert len({r.mailbox for r in report}) == len(report)
    scored = q.score_messages(spark, odd_dir)
    assert scored.select("message_id").distinct().count() == scored.count()


def test_lazy_views_equal_written_views(spark, tiny_dir):
    from mailpulse.plans.study import MailStudy
    from mailpulse.session import fresh_dir

    t = MailTables(spark, tiny_dir)
    raw = arch.raw_messages(arch.archive_scan(t.archive_files), t.mail_entries)
    lazy = msg.parse_messages(raw, roster_load(t.custodians))
    written = MailStudy(t, fresh_dir(spark, "views-test")).parsed()
    cols = ["mailbox", "message_id", "sent_at", "subject", "body"]
    assert rows_of(lazy.messages.select(*cols), "message_id") == rows_of(written.messages.select(*cols), "message_id")
    assert rows_of(lazy.rejects, "message_id") == rows_of(written.rejects, "message_id")


def test_join_paths_equal_inlined_paths_on_real_tables(spark, tiny_dir):
    from mailpulse.operators.participants import RosterMatcher, resolve_by_join
    from mailpulse.operators.sentiment import Lexicon, sentence_score, sentence_split

    t = MailTables(spark, tiny_dir)
    raw = arch.raw_messages(arch.archive_scan(t.archive_files), t.mail_entries)
    roster = roster_load(t.custodians)
    headers = msg.with_headers(raw).select("message_id", "from_value", "to_value", "cc_value", "bcc_value")
    inline = RosterMatcher.build(roster).resolve(headers).drop("from_value", "to_value", "cc_value", "bcc_value")
    joined = resolve_by_join(headers, roster).drop("from_value", "to_value", "cc_value", "bcc_value")
    assert rows_of(inline, "message_id") == rows_of(joined, "message_id")

    sents = sentence_split(msg.parse_messages(raw, roster).messages)
    a = sentence_score(sents, Lexicon.build(t.sentiment_terms))
    b = sentence_score(sents, Lexicon.build(t.sentiment_terms, max_inline=0))
    assert rows_of(a, "message_id", "pos") == rows_of(b, "message_id", "pos")


def shuffled_columns(df) -> set[str]:
    """Names of all columns that enter a grouping of ``df``'s plan, and so its shuffles."""
    names, nodes = set(), [df._jdf.queryExecution().optimizedPlan()]
    while nodes:
        node = nodes.pop()
        children = [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Aggregate":
            output = children[0].output()
            names |= {output.apply(i).name() for i in range(output.size())}
        nodes += children
    return names


@pytest.mark.parametrize("job", ["header_extract", "sent_time_parse", "participant_resolve", "reject_report", "sentence_score"])
def test_jobs_with_small_output_shuffle_no_message_texts(spark, odd_dir, job):
    moved = shuffled_columns(getattr(q, job)(spark, odd_dir))
    assert "message_id" in moved and not moved & {"content", "text", "raw_body"}


def test_removing_copies_after_parsing_changes_nothing(spark, odd_dir):
    t = MailTables(spark, odd_dir)
    raw = arch.raw_messages(arch.archive_scan(t.archive_files), t.mail_entries)
    assert rows_of(q.header_extract(spark, odd_dir), "message_id") == rows_of(msg.header_extract(raw), "message_id")
    scored = q.score_messages(spark, odd_dir).select("message_id", "sentiment")
    assert rows_of(q._scored(t).select("message_id", "sentiment"), "message_id") == rows_of(scored, "message_id")


def test_archives_of_one_name_in_two_folders_stay_apart(spark):
    # Made-up archive members; the second folder's archive repeats one of them.
    archives = spark.createDataFrame([("/x/a_box.zip", "box"), ("/y/a_box.zip", "box")], "path string, mailbox string")
    entry = "text_000/1.1.A.txt"
    members = [("/x/a_box.zip", entry, b"To: x"), ("/y/a_box.zip", entry, b"To: y"), ("/y/a_box.zip", entry, b"To: y")]
    entries = spark.createDataFrame([(a, f"m/{e}", bytearray(c)) for a, e, c in members], "archive string, entry string, content binary")
    got = arch.per_member(archives, entries, msg.header_extract).select("message_id", "to_value").collect()
    assert sorted(map(tuple, got)) == [(f"a_box.zip/m/{entry}", "x"), (f"a_box.zip/m/{entry}", "y")]


def test_study_stopped_after_each_stage_resumes(spark, tiny_dir):
    from mailpulse.plans.study import MailStudy
    from mailpulse.session import fresh_dir

    class Stopped(Exception):
        pass

    class StopsAfterStage(MailStudy):
        def stage(self, name, build, partition_by=None):
            written_before = self.done(name)
            table = super().stage(name, build, partition_by)
            if not written_before:
                raise Stopped(name)
            return table

    out, stops, ranked = fresh_dir(spark, "stop-test"), [], None
    while ranked is None:
        try:
            ranked = StopsAfterStage(MailTables(spark, tiny_dir), out).run()
        except Stopped as stop:
            stops.append(str(stop))
    assert stops == ["mailboxes", "raw", "parsed", "rejects", "scored", "series", "mailbox_series", "correlations"]
    assert rows_of(ranked, "rank") == rows_of(q.correlation_report(spark, tiny_dir), "rank")
