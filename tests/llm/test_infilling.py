"""Fill-in-the-middle texts against cuts made line by line in plain Python."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from mailpulse.llm import infilling, queries

ODD = [None, "", "\n", "one line", "two\nlines\n", "é\n漢字\n🙂 last", "has <S> inside\nand more", "\n\n\n\n", "x" * 9000 + "\n" + "é" * 9000]


def plain_cut(doc_id, text, form):
    """(lines, prefix, middle, suffix) by the numbers that a hash of the id gives."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b = sorted(int(digest[i : i + 8], 16) % (len(lines) + 1) for i in (0, 8))
    return len(lines), "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])


def test_texts_are_cut_between_lines_and_restored(spark):
    draw = random.Random(1)
    long = ["".join(draw.choice(["a", "é", "漢", " ", "\n"]) for _ in range(n)) for n in (10, 300, 20_000, 60_000)]
    rows = [(i, t, "clash") for i, t in enumerate([*ODD, *long, *long])] + [(3, "one line", "again"), (None, "no\nid\nhere", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    moved = infilling.move_middles(docs)
    moved = moved.withColumn("original", infilling.restored(F.col("output"), F.col("form")))
    texts = {i: t or "" for i, t, _ in rows}
    found = moved.collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        text = texts[r.doc_id]
        n, prefix, middle, suffix = plain_cut(r.doc_id, text, r.form)
        assert r.lines == n and r.original == text
        if r.form == "plain":
            assert r.output == text and (text == "" or "<S>" in text) and r.prefix_chars is None
        else:
            assert (r.prefix_chars, r.middle_chars) == (len(prefix), len(middle))
            ahead = f"<P>{prefix}<S>{suffix}" if r.form == "psm" else f"<S>{suffix}<P>{prefix}"
            assert r.output == f"{ahead}<M>{middle}"


def test_share_of_moved_texts_follows_the_layout(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc\n").alias("text"))
    moved = infilling.move_middles(docs, infilling.Layout(percent_moved=30, percent_suffix_first=0))
    counts = {r.form: r["count"] for r in moved.groupBy("form").count().collect()}
    assert set(counts) == {"plain", "psm"} and 500 < counts["psm"] < 700


def test_fenwick_tree_finds_the_block_of_every_unit():
    counts = np.array([0, 3, 0, 1, 5, 0, 0, 2])
    tree = infilling.FenwickTree(counts)
    owner = np.repeat(np.arange(len(counts)), counts)
    for unit in range(1, counts.sum() + 1):
        block = owner[unit - 1]
        assert tree.find(unit) == (block, counts[:block].sum()) and tree.before(block) == counts[:block].sum()


def test_infilling_job_gives_every_odd_document_back(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    found = queries.infilling(spark, odd_dir)
    want = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("restored_sha256"))
    assert found.select("doc_id", "restored_sha256").exceptAll(want).count() == 0 and found.count() == docs.count()
