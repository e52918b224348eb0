"""The corpus operators against plain Python on small hand-made rows.

All texts, addresses, numbers and licence lines here are made up for the tests.
"""

from __future__ import annotations

import gzip
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from mailpulse.llm import components, decontamination, licenses, mixing, neighbours, pii, quality
from mailpulse.llm import repeats, simhash, tokens, toxicity, warc

DOCS = "doc_id long, text string, source string, lang string, n_chars long"


def words(n, seed, size=400):
    draw = random.Random(seed)
    return [f"w{draw.randrange(size)}é" for _ in range(n)]


def frame(spark, texts):
    """Rows of the documents table; ids count from 0 unless given."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, "s", "en", len(t or "")) for i, t in rows], DOCS)


ODD = [None, "", "   ", "one", "a b", "x" * 50_000, "é ü\n\tß", "same text here", "same text here", (7, "same text here"), (None, "no id")]


def test_word_hashes_follow_the_words():
    texts = ["b a  b", None, "", " a\tb\n", "B"]
    block = next(tokens.words(pa.array(texts), tokens.SPACE_SEPARATED, fold_case=True))
    h = block.hashes()
    assert np.diff(block.bounds).tolist() == [3, 0, 0, 2, 1]
    assert h[0] == h[2] == h[4] == h[5] and h[1] == h[3] != h[0]


def test_licence_phrases_are_all_found(spark):
    line = "This is CC BY. All rights reserved; GNU General Public License, version 3. cc-by all rights"
    found = licenses.summarise_notices(licenses.scan_licenses(frame(spark, [line, *ODD]))).collect()
    assert len(found) == 1 + len(ODD)
    assert found[0].n_base == 4 and (found[0].first_word, found[0].last_word) == (2, 13)
    assert found[0].base_labels == "cc-by,gpl,reserved" and "gpl-3.0" in found[0].labels
    assert all(r.n_base == 0 and r.first_word is None and r.score == 0 for r in found[1:])


def test_repeated_passages_match_brute_force(spark):
    passage, long = words(60, 1), words(700, 2)
    texts = [long, words(30, 3) + passage, passage[5:50] + words(9, 4), long, ["a"] * 90, passage[:19], long[:300] + ["x"] + long[300:]]
    docs = frame(spark, [" ".join(t) for t in texts] + [(20 + i, t) for i, t in enumerate(ODD) if isinstance(t, str | None)])
    seen, expected = set(), {}
    for row in docs.orderBy("doc_id").collect():
        w = (row.text or "").split()
        gone = set()
        for s in range(len(w) - 19):
            window = tuple(w[s : s + 20])
            gone |= set(range(s, s + 20)) if window in seen else set()
            seen.add(window)
        expected[row.doc_id] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeats.remove_repeats(docs).collect()}
    assert got == expected


def test_windows_alike_in_half_their_name_are_told_apart():
    """Two windows of one symbol whose names share the upper 32 bits."""
    symbol, name = np.full(3, 7, np.uint64), np.array([2**40 + 1, 2**40 + 2, 2**40 + 1], np.uint64)
    assert repeats._earlier(symbol, name, np.arange(3), np.zeros(3), np.zeros(3)).tolist() == [False, False, True]


def test_windows_around_a_frequent_phrase_are_spread(spark, monkeypatch):
    """Every window holds one phrase; equal windows still meet."""
    phrases = [" ".join(words(8, 1000 + i)) for i in range(300)]
    names = []
    for p in phrases:
        h = next(tokens.words(pa.array([p]), tokens.SPACE_SEPARATED)).hashes()
        two = repeats._pair(h[:-1], h[1:])
        four = repeats._pair(two[:-2], two[2:])
        names.append(int(repeats._pair(four[:-4], four[4:])[0]))
    phrase = phrases[int(np.argmin(np.array(names, np.uint64)))]  # the least name becomes the symbol
    texts = [" ".join(words(12, 2 * i, 10**6)) + f" {phrase} " + " ".join(words(12, 2 * i + 1, 10**6)) for i in range(200)]
    docs = frame(spark, [*texts, texts[3]])
    monkeypatch.setattr(repeats, "BUCKET_CHARS", 4_000)
    monkeypatch.setattr(repeats, "FREQUENT", 500)
    sizes = repeats.dealt_windows(docs).where("runs is not null").groupBy("bucket").agg(F.sum(F.length("names") / 8).alias("n"))
    sizes = [r.n for r in sizes.collect()]
    assert sum(sizes) >= 200 * 13 and max(sizes) < sum(sizes) / 4
    assert [(r.doc_id, r.n_removed) for r in repeats.remove_repeats(docs).where("n_removed > 0").collect()] == [(200, 32)]


def test_repeats_are_cut_only_from_the_text_that_holds_them(spark):
    """Different texts without an id, and under one id."""
    passage = " ".join(words(60, 1))
    for key in (None, 5):
        texts = [(0, passage), (key, f"{passage} end"), (key, " ".join(words(80, 2))), (key, " ".join(words(70, 3)))]
        cut = repeats.remove_repeats(frame(spark, texts)).collect()
        assert sorted((r.n_words, r.n_removed) for r in cut) == [(60, 0), (61, 60), (70, 0), (80, 0)]


def test_benchmark_passage_with_substitutions_is_found(spark):
    item = words(40, 5)
    changed = [("other" if i % 9 == 4 else w) for i, w in enumerate(item)]
    texts = [" ".join(words(50, 6) + changed + words(20, 7)), " ".join(words(200, 8)), *ODD]
    bench = spark.createDataFrame([(1, " ".join(item)), (1, " ".join(item)), (2, None), (3, "short")], "item_id long, text string")
    found = decontamination.contaminated(decontamination.benchmark_overlaps(frame(spark, texts), bench)).collect()
    assert [(r.doc_id, r.item_ids) for r in found] == [(0, [1])]
    assert decontamination.drop_contaminated(frame(spark, texts), bench).count() == len(texts) - 1


def test_every_accepted_substitution_meets_a_seed():
    masks = [[i for i, keep in enumerate(m) if keep == "1"] for m in decontamination.MASKS]
    for n in range(decontamination.SHORT, 22):
        for gone in itertools.combinations(range(n), n // 5):
            kept = set(range(n)) - set(gone)
            assert any(all(at + i in kept for i in m) for m in masks for at in range(n))


def test_short_partial_and_stretched_benchmark_copies_are_found(spark):
    long, brief, tiny = words(40, 5, 10**6), words(15, 6, 10**6), words(3, 7, 10**6)
    pad = " ".join(words(30, 8, 10**6))
    every_fourth = [("other" if i in (3, 7, 11) else w) for i, w in enumerate(brief)]
    copies = [long[10:30], brief[:7] + ["new"] + brief[7:], every_fourth, tiny, tiny[:2], long[:12]]
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate((long, brief, tiny))], "item_id long, text string")
    docs = frame(spark, [f"{pad} {' '.join(c)} {pad}" for c in copies])
    found = decontamination.contaminated(decontamination.benchmark_overlaps(docs, bench)).collect()
    assert {r.doc_id: r.item_ids for r in found} == {0: [0], 1: [1], 2: [1], 3: [2]}


@pytest.mark.parametrize("n", [0, 3, 900])
def test_nearest_neighbours_match_brute_force(spark, n):
    points = np.random.default_rng(1).normal(size=(n, 8)).round(1)
    points[: n // 3] = points[:1]  # ties
    odd = [(n, None), (n + 1, [0.0] * 8), (n + 2, [float("nan")] * 8), (n + 3, [1.0, None] * 4), (n + 4, [1.0])]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got: dict[int, list[int]] = {}
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    for i in range(0, n, 100):
        away = np.sqrt(((points - points[i]) ** 2).sum(1))
        away[i] = np.inf
        assert got.pop(i) == np.lexsort((np.arange(n), away))[: min(10, n - 1)].tolist()
    assert not {k for k in got if k < n}


def test_repeated_vectors_count_once(spark):
    """A query and a neighbour present twice, the neighbour with two vectors."""
    rows = [(i, [1.0, float(i)]) for i in range(30)] + [(0, [1.0, 0.0]), (2, [1.0, 2.5])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(i, i, float(i)) for i in range(1, 11)]


def test_personal_data_and_redaction(spark):
    text = "é mail a.b@c.example, ip 10.0.0.1 and 300.1.1.1, +1 (555) 010-9999 card 4111 1111 1111 1111."
    found = pii.find_personal_data(frame(spark, [text, *ODD]), "doc_id").collect()
    assert {(s.kind, text[s.start : s.end]) for s in found[0].base} == {
        ("email", "a.b@c.example"), ("ip", "10.0.0.1"), ("phone", "+1 (555) 010-9999"), ("card", "4111 1111 1111 1111"),
    }
    assert all(not r.base for r in found[1:])
    clean = pii.redact_personal_data(frame(spark, [text, *ODD]))
    assert clean.columns == frame(spark, []).columns and clean.where("text is null").count() == 1
    assert clean.first().text.startswith("é mail [EMAIL], ip [IP] and")


def plain_personal_data(text: str) -> list[tuple[str, int, int]]:
    """Strict spans of a whole text, searched without parts."""

    def luhn(digits: str) -> bool:
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    digits = lambda value: re.sub("[^0-9]", "", value)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(n) <= 255 for n in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(digits(v)) <= 19 and luhn(digits(v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(digits(v)) <= 15),
    }
    return [
        (kind, m.start(), m.end())
        for kind, (pattern, valid) in rules.items()
        for m in re.finditer(pattern, text)
        if valid(m[0])
    ]


def test_long_texts_hold_the_same_personal_data_in_parts_as_whole(spark):
    """Made-up addresses and numbers in random order, with and without space between them."""
    rng = random.Random(5)
    pieces = ["a.b@c.example", "10.0.0.1", "300.1.1.1", "+1 (555) 010-9999", "4111 1111 1111 1111", "word", "é", "😀", "12", "+", "@", "_"]
    texts = ["".join(rng.choice(pieces) + rng.choice(["", " ", " ", ", ", "\n"]) for _ in range(n)) for n in (300, 900, 2000)]
    texts += ["+1 415 555 0100 " * 6000, "+1 415 555 0100, " * 6000, "7" * 9000, " " * 9000]
    found = pii.find_personal_data(frame(spark, texts), "doc_id").orderBy("doc_id").collect()
    for text, row in zip(texts, found, strict=True):
        assert sorted((s.kind, s.start, s.end) for s in row.base) == sorted(plain_personal_data(text))
        assert all(text[s.start : s.end] == s.value for s in row.spans)


def test_numbers_are_proposed_whatever_follows_them(spark):
    """Made-up phone and identity numbers before a space, a full stop, a comma and the end."""
    texts = ["SSN 078-05-1120 is", "call 555 010 9999 today", "call 555-010-9999.", "id 078-05-1120, mine", "tel 555-010-9999", "in 12 or 345. "]
    rows = pii.candidate_spans(frame(spark, texts), "doc_id").orderBy("doc_id").collect()
    found = [[s.span for p in r.parts for s in p.loose] for r in rows]
    values = [[s.value for s in spans] for spans in found]
    assert values == [["078-05-1120"], ["555 010 9999"], ["555-010-9999"], ["078-05-1120"], ["555-010-9999"], []]
    assert all(t[s.start : s.end] == s.value for t, spans in zip(texts, found, strict=True) for s in spans)


def test_simhash_groups_match_brute_force(spark):
    base = words(300, 9)
    texts = [" ".join(base), " ".join(base[:-1] + ["end"]), " ".join(words(200, 10)), " ".join(base).upper().lower(), *ODD]
    rows = simhash.near_duplicates(frame(spark, texts)).collect()
    w = " ".join(base).encode().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(w[i : i + 3]), 42) for i in range(len(w) - 2)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    prints = {r.fingerprint % 2**64 for r in rows}
    assert bits in prints and len(rows) == len(texts)
    reach = {p: {p} for p in prints}
    for _ in prints:
        reach = {p: {q for r in reach[p] for q in prints if (q ^ r).bit_count() <= 2} for p in prints}
    for r in rows:
        ids = [x.doc_id for x in rows if x.doc_id is not None and x.fingerprint % 2**64 in reach[r.fingerprint % 2**64]]
        assert r.component_id == min(ids, default=None)
    assert simhash.near_duplicates(frame(spark, [])).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(5, 5), (None, 3)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.root for r in found.collect()} == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)}


def test_classifiers_on_held_out_rows(spark):
    """Junk marks make a text bad; two invented insults make it toxic."""
    texts = []
    for i in range(400):
        w = words(40, i)
        w = [x + " ###" for x in w] if i % 4 == 0 else w
        texts.append(" ".join(w + (["zark", "blorp"] if i % 5 == 0 else [])))
    docs = frame(spark, texts + [(1000, None), (1001, ""), (None, "a")])
    labels = spark.createDataFrame(
        [(i, int(i % 4 != 0), int(i % 5 == 0)) for i in range(400)] + [(1, None, None), (1, 1, 0)],
        "doc_id long, quality int, toxic int",
    )
    good = quality.classify_quality(docs, labels).join(labels, "doc_id").where("held_out and quality is not null")
    assert good.count() > 80 and good.where("predicted = quality").count() >= 0.95 * good.count()
    toxic = toxicity.classify_toxicity(docs, labels)
    assert toxic.count() == 403 and toxic.where("score is null or score < 0 or score > 1").count() == 0
    toxic = toxic.join(labels, "doc_id").where("held_out and toxic is not null")
    assert toxic.where("predicted = toxic").count() >= 0.95 * toxic.count()
    none = labels.where("false")
    assert quality.classify_quality(docs, none).where("score = 0.5").count() == 403
    assert toxicity.classify_toxicity(docs, none).where("predicted = 0").count() == 403


def test_large_benchmarks_give_the_same_leaks(spark):
    """Without any broadcast, seeds are shuffled by themselves: no row holds a text for one of its words."""
    items = [" ".join(words(20, i)) for i in range(5)]
    texts = [" ".join(words(30, 90 + i)) + " " + items[i % 5] for i in range(12)] + ODD
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = lambda: sorted(map(tuple, decontamination.benchmark_overlaps(frame(spark, texts), bench).collect()))
    want, before = found(), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    assert {(r[0], r[1]) for r in want} == {(i, i % 5) for i in range(12)}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        assert found() == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_nearest_examples_are_exact():
    """The pruned search against every cosine, on random sparse vectors."""
    draw = np.random.default_rng(3)
    dense = draw.random((500, 12)) * (draw.random((500, 12)) < 0.3)
    dense = dense[dense.any(1)]
    dense /= np.linalg.norm(dense, axis=1)[:, None]
    term, example = np.nonzero(dense.T)
    weight = dense.T[term, example]
    index = toxicity.ExampleIndex.of(np.arange(12), np.ones(12), example, term, weight, np.arange(len(dense)), np.zeros(len(dense)))
    for q in dense[::50]:
        _, cosine = toxicity.nearest(index, np.flatnonzero(q), q[q > 0], 10)
        assert np.allclose(cosine, np.sort(dense @ q)[::-1][:10])


def test_raking_meets_its_targets(spark):
    cells = spark.createDataFrame(
        [(s, x, t, 10 + 7 * i) for i, (s, x, t) in enumerate((s, x, t) for s in "ab" for x in "xy" for t in "pq")],
        "source string, lang string, topic string, tokens long",
    )
    want = {"source": {"a": 0.3, "b": 0.7}, "lang": {"x": 0.5, "y": 0.5}, "topic": {"p": 0.9, "q": 0.1}}
    targets = {d: spark.createDataFrame(list(v.items()), "value string, share double") for d, v in want.items()}
    rows = mixing.rake(cells, targets, tolerance=1e-6).collect()
    for d, shares in want.items():
        for value, share in shares.items():
            assert abs(sum(r.weight for r in rows if r[d] == value) - share) < 1e-4
    mixed = mixing.mix_corpus(frame(spark, [" ".join(words(20, i)) for i in range(300)] + ODD))
    assert 100 < mixed.count() < 200 and mixing.mix_corpus(frame(spark, [])).count() == 0


def test_derived_warc_records_round_trip(spark, tmp_path):
    page = "<title>T &amp; U</title><script>x()</script><p>One <b>two</b></p><a href='/l'>three</a>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nServer: made-up\r\n\r\n{page}"
    record = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x>\r\nWARC-Target-URI: http://a.example/\r\n\r\n{http}".encode()
    rows = [(1, record), (2, None), (3, b""), (4, b"junk"), (5, record.replace(b"response", b"request"))]
    found = warc.derived_records(spark.createDataFrame(rows, "page_id long, record binary"))
    meta, text = (r.derived for r in found.collect())
    assert text.block == "One two\nthree" and text.refers_to == meta.refers_to == "<urn:x>"
    assert "title: T & U" in meta.block and "http-server: made-up" in meta.block and "outlink: /l" in meta.block
    warc.write_warc(found, f"{tmp_path}/out")
    data = b"".join(gzip.decompress(p.read_bytes()) for p in sorted((tmp_path / "out").glob("part-*")))
    blocks = []
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        n = int(re.search(rb"Content-Length: (\d+)", head)[1])
        blocks.append(rest[:n].decode())
        assert rest[n : n + 4] == b"\r\n\r\n"
        data = rest[n + 4 :]
    assert sorted(blocks) == sorted([meta.block, text.block])
