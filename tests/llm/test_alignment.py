"""Token alignment against a plain comparison of byte ranges.

The vocabularies are those of the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mailpulse.llm import alignment, queries

TEXTS = [
    "Plain words, one after another; plain words again.",
    "Ünïcode wörds 漢字 and 🙂 emoji",
    "tabs\tand\n\nlines   with   gaps  ",
    "<|endoftext|> is text here, <s> and </s> too",
    "a ▁ mark that the second tokenizer reads as a space",
    None,
    "",
    " ",
    "x" * 5000,
    "word" + " " * 20_000 + "word",
    "Plain words, one after another; plain words again.",
]


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return alignment.load_tokenizers(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")


def overlaps(a, b):
    """Index pairs of overlapping ranges, given where ranges end."""
    ranges = lambda ends: list(zip([0, *ends], ends))
    return [(i, j) for i, (s, e) in enumerate(ranges(a)) for j, (t, f) in enumerate(ranges(b)) if s < f and t < e]


@pytest.mark.parametrize(
    "a, b",
    [([3], [3]), ([1, 2, 3, 4, 5], [1, 2, 3, 4, 5]), ([1, 4, 5, 6, 9], [2, 3, 4, 5, 6, 7, 8, 9]), ([2, 5], [1, 2, 3, 4, 5]), ([], [])],
)
def test_walk_links_what_overlaps(a, b):
    i, j, links = 0, 0, []
    for step in alignment.walk(a, b):
        links.append((i, j))
        i, j = i + (step & 1), j + (step >> 1)
    assert links == overlaps(a, b)


def test_links_and_counts_match_byte_ranges(spark, vocabularies, monkeypatch):
    monkeypatch.setattr(alignment, "LINKS", 50)  # several packs
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, first int, pack string")
    aligned = alignment.align_tokenizers(docs, *vocabularies)
    rows = {r.doc_id: r for r in aligned.collect()}
    links, counts = {}, Counter()
    for i, text in enumerate(TEXTS):
        a, b = ([v.pieces[t] for t in ids] for v, ids in zip(vocabularies, (rows[i].first, rows[i].second)))
        if not text or "▁" in text:
            assert not a and not b and rows[i].groups == ""
        else:
            assert b"".join(a) == b"".join(b) == b" " + text.encode()
        ends = [v.ends(ids) for v, ids in zip(vocabularies, (rows[i].first, rows[i].second))]
        links[i] = [(rows[i].first[x], rows[i].second[y]) for x, y in overlaps(*ends)] if len(a) < 3000 else None
        both = sorted(set(ends[0]) & set(ends[1]))
        cut = lambda ids, e: [",".join(str(t) for t, x in zip(ids, e) if lo < x <= hi) for lo, hi in zip([0, *both], both)]
        assert rows[i].groups == ";".join(map("|".join, zip(cut(rows[i].first, ends[0]), cut(rows[i].second, ends[1]))))
        counts.update(set(links[i] or ()))
    found = {r.doc_id: r for r in alignment.count_links(aligned.withColumn("n", F.size("steps"))).collect()}
    assert set(found) == set(rows)
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(highest.get(a, 0), n)
    for i in (0, 1, 3, 5, 6, 7, 10):
        assert found[i].n == len(links[i])
        assert found[i].link_counts == sum(counts[x] for x in links[i])
        assert found[i].best_links == sum(counts[x] == highest[x[0]] for x in links[i])


def test_alignment_of_an_empty_table_is_empty(spark, vocabularies):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.count_links(alignment.align_tokenizers(docs, *vocabularies)).count() == 0


def test_alignment_job_covers_odd_documents(spark, odd_dir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    found = queries.token_alignment(spark, odd_dir)
    assert found.where("n_links = 0 and groups_sha256 != ''").count() == 0
    assert found.count() == spark.read.parquet(f"{odd_dir}/documents.parquet").count()
