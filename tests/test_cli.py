"""The command line entry point."""

from __future__ import annotations

from mailpulse import cli


def test_list_names_every_job(capsys):
    assert cli.main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "correlation_report" in names and "parse_messages" in names and "_raw" not in names


def test_run_writes_the_job_result(spark, tiny_dir, tmp_path):
    out = str(tmp_path / "scan")
    assert cli.main(["run", "archive_scan", tiny_dir, out]) == 0
    assert spark.read.parquet(out).count() == cli.jobs()["archive_scan"](spark, tiny_dir).count()
