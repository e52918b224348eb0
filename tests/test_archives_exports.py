"""Archive listing, member extraction and exports.

Archive names, members and texts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from mailpulse.sinks import series_files
from mailpulse.sources import archives as arch

TS = dt.datetime(2001, 3, 6, 12, 0)


def test_archive_scan_derives_mailbox(spark):
    paths = ["/d/x_quill-a_xml.zip", "/d/x_quill-a_xml_2.zip", "/d/solo.zip", "/d/readme.txt", "/d/y_pot_zip-b_xml.zip"]
    df = spark.createDataFrame([(p, TS) for p in paths], "path string, modified_at timestamp")
    got = {r.path: r.mailbox for r in arch.archive_scan(df).collect()}
    assert got == {
        "/d/x_quill-a_xml.zip": "quill-a",
        "/d/x_quill-a_xml_2.zip": "quill-a",
        "/d/solo.zip": "solo",
        "/d/y_pot_zip-b_xml.zip": "pot",
    }


def members(spark):
    rows = [
        ("/d/x_quill-a_xml.zip", "text_000/1.2.AB.txt", TS, b"From: a\r\nSubject: s\r\n\r\nhello\r\n"),
        ("/d/x_quill-a_xml.zip", "text_000/1.2.AB.txt", TS, b"From: a\r\nSubject: s\r\n\r\nhello\r\n"),
        ("/d/x_quill-a_xml.zip", "text_000/1.2.AB.1.txt", TS, b"attachment"),
        ("/d/x_quill-a_xml.zip", "text_000/", TS, b""),
        ("/d/x_quill-a_xml.zip", "native_000/1.2.AB.txt", TS, b"native"),
        ("/d/x_quill-a_xml.zip", "text_000/3.4.CD.txt", TS, b"From: b\rSubject: caf\xe9\r\rbody"),
        ("/d/unlisted.zip", "text_000/5.6.EF.txt", TS, b"x"),
    ]
    return spark.createDataFrame(rows, "archive string, entry string, modified_at timestamp, content binary")


def listing(spark):
    return arch.archive_scan(
        spark.createDataFrame([("/d/x_quill-a_xml.zip", TS), ("/d/x_empty-b_xml.zip", TS)], "path string, modified_at timestamp")
    )


def test_raw_messages_dedupes_decodes_and_normalises(spark):
    raw = {r.message_id: r for r in arch.raw_messages(listing(spark), members(spark)).collect()}
    assert set(raw) == {"x_quill-a_xml.zip/text_000/1.2.AB.txt", "x_quill-a_xml.zip/text_000/3.4.CD.txt"}
    assert raw["x_quill-a_xml.zip/text_000/1.2.AB.txt"].text == "From: a\nSubject: s\n\nhello"
    assert raw["x_quill-a_xml.zip/text_000/3.4.CD.txt"].text == "From: b\nSubject: caf�\n\nbody"
    assert {r.mailbox for r in raw.values()} == {"quill-a"}


def test_member_audit_counts_kinds(spark):
    got = {r.archive: r for r in arch.member_audit(listing(spark), members(spark)).collect()}
    a = got["/d/x_quill-a_xml.zip"]
    assert (a.messages, a.attachments, a.folders, a.other, a.invalid_utf8, a.repeated) == (2, 1, 1, 1, 1, 1)
    e = got["/d/x_empty-b_xml.zip"]
    assert (e.messages, e.repeated) == (0, 0)


def test_series_export_round_trip(spark, tmp_path):
    rows = [(dt.date(2000, 1, 3), 2.5, 10.0, 11.0, 9.0), (dt.date(2000, 1, 2), None, 9.5, None, None)]
    series = spark.createDataFrame(rows, "date date, sentiment double, close double, high double, low double")
    path = str(tmp_path / "overall")
    series_files.series_export(series, path)
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(files) == 1
    array = json.loads(open(os.path.join(path, files[0])).read())
    assert [p["date"] for p in array] == ["2000-01-02", "2000-01-03"] and "sentiment" not in array[0]
    back = sorted(series_files.read_series(spark, path, per_mailbox=False).drop("mailbox").collect())
    assert [tuple(r) for r in back] == sorted(rows, key=lambda r: r[0])


def test_mailbox_export_round_trip(spark, tmp_path):
    rows = [("a", dt.date(2000, 1, 3), 2.0, 1.0, 1.0, 1.0), ("b", dt.date(2000, 1, 3), None, 1.0, 1.0, 1.0)]
    series = spark.createDataFrame(rows, "mailbox string, date date, sentiment double, close double, high double, low double")
    path = str(tmp_path / "boxes")
    series_files.mailbox_series_export(series, path)
    back = sorted(tuple(r) for r in series_files.read_series(spark, path, per_mailbox=True).collect())
    assert back == sorted(rows)


def test_correlation_export_round_trip(spark, tmp_path):
    rows = [("a", 0.25, 10), ("b", None, 1)]
    df = spark.createDataFrame(rows, "mailbox string, correlation double, points long")
    path = str(tmp_path / "corr")
    series_files.correlation_export(df, path)
    assert sorted(tuple(r) for r in series_files.correlation_load(spark, path).collect()) == sorted(rows)
