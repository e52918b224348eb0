"""Keyed merges: what they replace, what they leave alone, and what a stopped one leaves behind."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter

from mailpulse.plans import queries as q
from mailpulse.sinks.tables import KeyedTable

SCHEMA = "box string, k string, v int"


def files_of(table):
    return {os.path.join(d, f) for d, _, names in os.walk(f"{table.path}/rows") for f in names if f.endswith(".parquet")}


def rows_of(table):
    return sorted(tuple(r) for r in table.read().select("box", "k", "v").collect())


@pytest.fixture
def table(spark, tmp_path):
    held = KeyedTable(spark, str(tmp_path / "t"), ("k",), "box")
    held.merge(spark.createDataFrame([(f"b{i}", f"k{i}", i) for i in range(20)], SCHEMA))
    return held


def test_merge_replaces_by_key_and_leaves_other_folders_as_they_were(spark, table):
    before = files_of(table)
    updates = spark.createDataFrame([("b1", "k1", 100), ("b1", "new", 1), ("b1", "new", 1)], SCHEMA)
    touched = table.merge(updates)
    want = sorted([(f"b{i}", f"k{i}", i) for i in range(20) if i != 1] + [("b1", "k1", 100), ("b1", "new", 1)])
    assert rows_of(table) == want and len(touched) == 1
    changed = {os.path.dirname(f) for f in before ^ files_of(table)}
    assert changed == {f"{table.path}/rows/_bucket={touched[0]}"}
    table.merge(updates)
    assert rows_of(table) == want


def test_replaced_rows_go_even_if_none_are_left(spark, table):
    table.merge(spark.createDataFrame([], SCHEMA), replaced=spark.createDataFrame([("b3",), ("b4",)], "box string"))
    assert {r[0] for r in rows_of(table)} == {f"b{i}" for i in range(20)} - {"b3", "b4"}
    names = spark.createDataFrame([("b3",), ("b5",)], "box string")
    assert [r.k for r in table.read_where(names).collect()] == ["k5"]


@pytest.mark.parametrize("stop_at", [1, 2, 3])
def test_a_stopped_merge_loses_nothing(spark, table, monkeypatch, stop_at):
    """Writing stops at the first step, at the second, and before the merge is marked as done."""
    before, write, calls = rows_of(table), DataFrameWriter.parquet, []
    updates = spark.createDataFrame([("b1", "k1", 100)], SCHEMA)

    def stopping(writer, path, *args, **kwargs):
        calls.append(path)
        if len(calls) == stop_at:
            raise KeyboardInterrupt
        write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
    with pytest.raises(KeyboardInterrupt):
        table.merge(updates)
    monkeypatch.undo()
    after = sorted([r for r in before if r[1] != "k1"] + [("b1", "k1", 100)])
    assert rows_of(table) == (before if stop_at == 1 else after)
    table.merge(updates)
    assert rows_of(table) == after


def test_first_merge_can_be_read_before_it_is_in_place(spark, tmp_path, monkeypatch):
    held = KeyedTable(spark, str(tmp_path / "new"), ("k",), "box")
    with pytest.raises(FileNotFoundError):
        held.read()
    monkeypatch.setattr(KeyedTable, "finish", lambda self: None)
    held.merge(spark.createDataFrame([("b", "k", 1)], SCHEMA))
    assert rows_of(held) == [("b", "k", 1)]


def test_delivery_changes_only_mailboxes_with_new_mail(spark, tiny_dir):
    report = {r.mailbox: r for r in q.delivery_impact_report(spark, tiny_dir).collect()}
    ranked = {r.mailbox: r for r in q.correlation_report(spark, tiny_dir).collect()}
    assert set(ranked) <= set(report)
    for r in report.values():
        assert r.points_before == (ranked[r.mailbox].points if r.mailbox in ranked else 0)
        assert r.new_days <= r.new_messages and r.points_after >= r.points_before
        if not r.new_messages:
            assert (r.points_before, r.correlation_before) == (r.points_after, r.correlation_after)
    assert any(r.points_after > r.points_before for r in report.values())
