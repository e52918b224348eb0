"""Header extraction, date parsing, body cleaning and roster matching.

All people, addresses and texts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from mailpulse.functions import cleaning
from mailpulse.functions.dates import parse_mail_date, utc_day
from mailpulse.functions.headers import normalize_line_ends
from mailpulse.operators import messages as msg
from mailpulse.operators.participants import RosterMatcher, resolve_by_join
from mailpulse.sources.archives import per_member
from mailpulse.sources.roster import roster_load

FOOTER = "***********\nMAILSET v2 was assembled for the tests."


def raw_df(spark, texts):
    rows = [("box-a", f"a.zip/text_000/{i}.1.A.txt", t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "mailbox string, message_id string, text string")


def roster_df(spark):
    rows = [
        ("quill-a", "Ada Quill", "Trader", None),
        ("vane-o", "Oren Tam Vane", "N/A", None),
        ("solo-x", "Solo", "", None),
        ("quill-a", "Ada Quill", "Trader", None),
    ]
    return roster_load(spark.createDataFrame(rows, "person_id string, full_name string, role string, title string"))


def test_line_ends_are_normalised(spark):
    df = spark.createDataFrame([("a\r\nb\rc\n",), ("x\r\n",)], "t string")
    out = [r[0] for r in df.select(normalize_line_ends(F.col("t"))).collect()]
    assert out == ["a\nb\nc", "x"]


def test_header_extract_takes_first_header_and_nulls_empty(spark):
    text = (
        "Subject: Hello\nFrom: Ada Quill <ada@example.test>\nTo: \nDate: Tue, 6 Mar 2001 17:30:00 -0800 (PST)\n"
        "Cc: Oren Vane\nFrom: second <b@example.test>\n\nBody From: not a header"
    )
    row = msg.header_extract(raw_df(spark, [text])).first()
    assert row.subject_value == "Hello"
    assert row.from_value == "Ada Quill <ada@example.test>"
    assert row.to_value is None
    assert row.cc_value == "Oren Vane"
    assert row.bcc_value is None
    assert row.date_value == "Tue, 6 Mar 2001 17:30:00 -0800 (PST)"


def test_header_without_body_separator(spark):
    row = msg.with_headers(raw_df(spark, ["From: a@b.test\nSubject: s"])).first()
    assert row.from_value == "a@b.test" and row.subject_value == "s" and row.raw_body == ""


def test_date_parse_valid_and_malformed(spark):
    values = [
        "Tue, 6 Mar 2001 17:30:00 -0800 (PST)",
        "Wed, 31 Dec 1997 23:30:00 -0100 (XYZ)",
        "Tue, 6 Mar 2001 17:30:00 -0800",
        "Thu, 30 Feb 2001 10:00:00 -0800 (PST)",
        "Mon, 1 Jan 0002 10:00:00 +0000 (GMT)",
        "sometime last week",
        None,
    ]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(parse_mail_date(F.col("v")).alias("ts")).select("ts", utc_day(F.col("ts")).alias("d")).collect()
    utc = dt.timezone.utc
    assert rows[0].ts.astimezone(utc).replace(tzinfo=None) == dt.datetime(2001, 3, 7, 1, 30)
    assert rows[0].d == dt.date(2001, 3, 7)
    assert rows[1].d == dt.date(1998, 1, 1)
    assert [r.ts for r in rows[2:4]] == [None, None]
    assert rows[5].ts is None and rows[6].ts is None


def test_footer_banner_reply_and_inline_cleaning(spark):
    dashes22, dashes27 = "-" * 22, "-" * 27
    body = (
        "Please see below.\n"
        f" {dashes22} Forwarded by Ada Quill/HOU on 03/06/2001 {dashes22}\n"
        f"HOU {dashes27}\n"
        "Sent: Monday\n"
        "Numbers look fine.\n"
        " -----Original Message-----\n"
        "old text\n" + FOOTER
    )
    text = "From: a@b.test\nSubject: Re: plan\n\n" + body
    row = msg.cleaning_steps(raw_df(spark, [text])).first()
    assert "MAILSET" not in row.after_footer and row.after_footer.endswith("old text\n")
    assert "Forwarded by" not in row.after_banner and "Please see below." in row.after_banner
    assert "old text" not in row.after_reply and "Numbers look fine." in row.after_reply
    assert "Sent:" not in row.after_inline and "Monday" not in row.after_inline


def test_forwards_keep_quoted_text(spark):
    text = "From: a@b.test\nSubject: FW: plan\n\nSee this\n -----Original Message-----\nquoted part"
    row = msg.cleaning_steps(raw_df(spark, [text])).first()
    assert "quoted part" in row.after_reply and "Original Message" not in row.after_reply


def test_inline_header_strip_keeps_label_without_space(spark):
    df = spark.createDataFrame([("keep To:me\nTo: gone\n> From: also gone\n\n",)], "b string")
    out = df.select(cleaning.inline_header_strip(F.col("b"))).first()[0]
    assert out == "keep To:me\n\n"


def test_roster_load_normalises_roles_and_flags_names(spark):
    rows = {r.person_id: r for r in roster_df(spark).collect()}
    assert len(rows) == 3
    assert rows["quill-a"].role == "Trader" and rows["vane-o"].role is None and rows["solo-x"].role is None
    assert rows["solo-x"].matchable is False and rows["vane-o"].matchable is True


def test_participant_matching_by_name_parts(spark):
    text = (
        "From: \"QUILL, ADA\" <ada.quill@example.test>\n"
        "To: oren.vane@example.test, Tam Oren <x@y.test>, outsider@else.test, Solo <solo@x.test>\n"
        "Subject: s\n\nhello there friends"
    )
    roster = roster_df(spark)
    row = msg.participant_resolve(raw_df(spark, [text]), roster).first()
    assert [p.person_id for p in row.senders] == ["quill-a"]
    assert [p.person_id for p in row.to] == ["vane-o"]
    assert row.cc == [] and row.bcc == []


def test_join_matcher_equals_inline_matcher(spark):
    values = [
        ("Ada Quill <aq@x.test>",),
        ("tam, oren",),
        ("oren@x.test",),
        ("quillada",),
        ("",),
        (None,),
        ("Ada Quill; Oren Vane",),
    ]
    df = spark.createDataFrame([(i, v) for i, (v,) in enumerate(values)], "message_id int, from_value string")
    roster = roster_df(spark)
    inline = RosterMatcher.build(roster).resolve(df, {"senders": "from_value"})
    joined = resolve_by_join(df, roster, {"senders": "from_value"})

    def ids(frame):
        return {r.message_id: [p.person_id for p in r.senders] for r in frame.select("message_id", "senders").collect()}

    assert ids(inline) == ids(joined)
    assert ids(inline)[6] == ["quill-a", "vane-o"]


def test_unfolded_recipients(spark):
    text = "From: a@b.test\nTo: someone@x.test,\n\tOren Vane <o@x.test>\nSubject: s\n\nhello there friends"
    roster = roster_df(spark)
    plain = msg.participant_resolve(raw_df(spark, [text]), roster).first()
    unfolded = msg.participant_resolve(raw_df(spark, [text]), roster, unfold=True).first()
    assert plain.to == [] and [p.person_id for p in unfolded.to] == ["vane-o"]


def test_outcomes_cover_every_message(spark):
    good = "From: a@b.test\nSubject: s\nDate: Tue, 6 Mar 2001 17:30:00 -0800 (PST)\n\nA body long enough."
    texts = [
        good,
        good.replace("Tue, 6 Mar 2001", "Tue, 30 Feb 2001"),
        good.replace("From: a@b.test\n", ""),
        good.replace("Subject: s\n", "Subject: \n"),
        good.replace("A body long enough.", "short"),
    ]
    raw = raw_df(spark, texts)
    table = msg.structure_messages(raw, RosterMatcher.build(roster_df(spark)))
    outcomes = [r.outcome for r in table.orderBy("message_id").collect()]
    assert outcomes == ["kept", "date", "from", "subject", "short"]
    parsed = msg.Parsed(table)
    assert parsed.messages.count() + parsed.rejects.count() + 1 == raw.count()
    assert {r.reject_reason for r in msg.reject_report(raw).collect()} == {"date", "from", "subject"}


def test_reject_report_decodes_each_message_once(spark, capsys):
    # Made-up members: one without a usable date, one without a subject.
    texts = ["Date: today\r\nFrom: a\r\n\r\nText", "Date: Tue, 6 Mar 2001 17:30:00 -0800 (PST)\nFrom: a\n\nText"]
    rows = [("/x/a_box.zip", f"m/text_000/{i}.1.A.txt", bytearray(t, "utf-8")) for i, t in enumerate(texts)]
    entries = spark.createDataFrame(rows, "archive string, entry string, content binary")
    archives = spark.createDataFrame([("/x/a_box.zip", "box")], "path string, mailbox string")
    rejects = per_member(archives, entries, msg.reject_report)
    assert [r.reject_reason for r in rejects.orderBy("message_id").collect()] == ["date", "subject"]
    rejects.explain()
    # Two replacements normalise the line ends of one message.
    assert capsys.readouterr().out.count("regexp_replace(") == 2
