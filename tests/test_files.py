"""Reading archives, CSV and text files; all contents are made up, and some are damaged on purpose."""

from __future__ import annotations

import io
import zipfile

from pyspark.sql import functions as F

from mailpulse.sources import files
from mailpulse.sources.volumes import open_volumes
from mailpulse.sources.zip_folder import ArchiveReader, MailArchives


def zipped(members, compression=zipfile.ZIP_DEFLATED):
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w", compression) as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return file.getvalue()


def test_archive_folder_gives_what_the_archives_hold(spark, tmp_path):
    many = {f"text_000/1.{i}.A.txt": b"message %d " % i * 50 for i in range(40)}
    damaged = zipped({"text_000/1.1.A.txt": b"first", "text_000/1.2.A.txt": b"second"}, zipfile.ZIP_STORED)
    contents = {
        "x_many-m_xml.zip": zipped(many | {"text_000/": b"", "native_000/1.1.A.txt": b"native"}),
        "deep er/x_bo-b_xml.zip": damaged.replace(b"first", b"worst"),
        "x_cut-c_xml.zip": zipped(many)[:300],
        "x_page-p_xml.zip": b"<html>not found</html>",
        "x_none-n_xml.zip": zipped({}),
        "x_packed-p_xml.zip": zipped({"text_000/1.1.A.txt": b"packed otherwise"}, zipfile.ZIP_LZMA),
        "list.csv": b"a,b",
    }
    for name, data in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(data)
    assert len(ArchiveReader({"path": str(tmp_path), "shareBytes": "500"}).partitions()) > 4
    spark.dataSource.register(MailArchives)
    for location in (str(tmp_path), f"file:{tmp_path}/"):
        read = spark.read.format("mail_archives").option("shareBytes", 500).load(location).collect()
        got = {(r.path, r.entry): r.content and bytes(r.content) for r in read}
        assert len(read) == 40 + 2 + 1 + 1 + 1
        assert all(got["x_many-m_xml.zip", name] == data for name, data in many.items())
        assert got["deep er/x_bo-b_xml.zip", "text_000/1.2.A.txt"] == b"second"
        problems = {(r.path[:6], r.entry): r.problem for r in read if r.problem}
        assert set(problems) == {
            ("deep e", "text_000/1.1.A.txt"), ("x_cut-", None), ("x_page", None), ("x_pack", "text_000/1.1.A.txt"),
        }


def test_archive_folder_gives_the_rows_of_the_archive_table(spark, tiny_dir, tmp_path):
    table = spark.read.parquet(f"{tiny_dir}/archive_volumes.parquet")
    for r in table.collect():
        target = tmp_path / "archives" / r.path.lstrip("/")
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(r.content)
    delivered = files.DeliveredFiles(spark, str(tmp_path), tiny_dir)
    columns = [F.ltrim(F.col("path"), F.lit("/")).alias("path"), "mailbox", "entry", "text"]
    got, want = (d.where("problem is null").select(columns) for d in (delivered.opened_archives(), open_volumes(table)))
    assert want.count() > 0 and got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    listed = {r.path for r in delivered.archive_files.collect()}
    assert listed == {r.path.lstrip("/") for r in table.select("path").collect()}


def test_csv_lines_that_do_not_fit_are_kept_with_a_reason(spark, tmp_path):
    (tmp_path / "prices.csv").write_text(
        "date,open,high,low,close,volume\n"
        "2001-01-02,1,2,0.5,1.5,100\n"
        "2001-01-03,,2,0.5,much,100\n"
        '"2001-01-04 ",,,,,\n'
        "2001-01-05,1,2\n"
        "end of file\n"
    )
    (tmp_path / "roster.csv").write_text('a-b,"Ann ""A"" B","Head, of\nsales",\nc-d,Cy D,"",x\n')
    found = files.DeliveredFiles(spark, str(tmp_path), "")
    assert [(r.date, r.close) for r in found.stock_prices.select("date", "close").collect()] == [
        ("2001-01-02", 1.5), ("2001-01-04 ", None),
    ]
    bad = {r.line: r.reason for r in found.bad_lines.collect()}
    assert bad == {
        "2001-01-03,,2,0.5,much,100": "close is no double: much",
        "2001-01-05,1,2": "not 6 fields",
        "end of file": "not 6 fields",
    }
    assert (found.stock_prices.count(), found.bad_lines.count(), found.custodians.count()) == (2, 3, 2)
    assert [tuple(r) for r in found.custodians.collect()] == [
        ("a-b", 'Ann "A" B', "Head, of\nsales", None), ("c-d", "Cy D", "", "x"),
    ]


def test_text_files_are_read_whole(spark, tmp_path):
    texts = {"spam/a b+c%.txt": "Subject: x\nline\n\n", "ham/ü.txt": "one line", "ham/empty.txt": ""}
    for name, text in texts.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    got = {r.path: r.text for r in files.read_text_files(spark, str(tmp_path)).collect()}
    assert got == texts


def test_many_short_text_files_are_read_by_few_tasks(spark, tmp_path):
    texts = {f"{kind}/{i}.txt": f"{kind} {i}" for kind in ("spam", "ham") for i in range(300)} | {"loose.txt": "x"}
    for name, text in texts.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    read = files.read_text_files(spark, str(tmp_path))
    assert {r.path: r.text for r in read.collect()} == texts
    assert read.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
