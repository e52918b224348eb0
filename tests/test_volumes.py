"""Opening zip archives; their members are made up, and some are damaged on purpose."""

from __future__ import annotations

import io
import zipfile

from mailpulse.sources import volumes


def zipped(members, compression=zipfile.ZIP_DEFLATED):
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w", compression) as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return file.getvalue()


def test_messages_are_read_and_damage_is_reported(spark, monkeypatch):
    monkeypatch.setattr(volumes, "BATCH_BYTES", 8)
    good = zipped(
        {
            "text_000/": b"",
            "text_000/1.2.AB.txt": b"a\r\nb\rc\n\n",
            "text_000/boîte/1.3.AB.txt": b"caf\xe9",
            "text_000/1.2.AB.1.txt": b"attachment",
            "native_000/1.2.AB.txt": b"native",
        }
    )
    # Stored bytes can be changed without touching the checksum.
    damaged = zipped({"text_000/1.1.A.txt": b"first", "text_000/1.2.A.txt": b"second"}, zipfile.ZIP_STORED)
    damaged = damaged.replace(b"first", b"worst")
    rows = [
        ("/in/x_ann-a_xml.zip", good),
        ("/in/x_bo-b_xml.zip", damaged),
        ("/in/x_cut-c_xml.zip", good[: len(good) // 2]),
        ("/in/x_page-p_xml.zip", b"<html>not found</html>"),
        ("/in/x_empty-e_xml.zip", zipped({})),
        ("/in/x_null-n_xml.zip", None),
        ("/in/list.csv", b"a,b"),
    ]
    opened = volumes.open_volumes(spark.createDataFrame(rows, "path string, content binary")).collect()
    assert {(r.mailbox, r.entry, r.text) for r in opened if r.problem is None} == {
        ("ann-a", "text_000/1.2.AB.txt", "a\nb\nc\n"),
        ("ann-a", "text_000/boîte/1.3.AB.txt", "caf�"),
        ("bo-b", "text_000/1.2.A.txt", "second"),
    }
    assert {(r.mailbox, r.entry, r.text) for r in opened if r.problem} == {
        ("bo-b", "text_000/1.1.A.txt", None),
        ("cut-c", None, None),
        ("page-p", None, None),
        ("null-n", None, None),
    }
