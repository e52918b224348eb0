"""Sentence splitting, word-list scoring and message votes on made-up text."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from mailpulse.operators.sentiment import (
    Lexicon,
    class_lists,
    polarity_vote,
    score_messages,
    sentence_score,
    sentence_split,
)

TERMS = [("good", 1), ("great", 2), ("bad", -1), ("awful", -2), ("don't", -1)]


def lexicon(spark, max_inline=20000):
    return Lexicon.build(spark.createDataFrame(TERMS, "term string, weight int"), max_inline=max_inline)


def messages(spark, bodies):
    rows = [("box", f"m{i}", None, [], [], [], [], "s", b) for i, b in enumerate(bodies)]
    schema = (
        "mailbox string, message_id string, sent_at timestamp, senders array<struct<person_id:string,"
        "full_name:string,role:string>>, to array<struct<person_id:string,full_name:string,role:string>>, "
        "cc array<struct<person_id:string,full_name:string,role:string>>, bcc array<struct<person_id:string,"
        "full_name:string,role:string>>, subject string, body string"
    )
    return spark.createDataFrame(rows, schema)


def brute_force_classes(body, terms=dict(TERMS), limit=250):
    head = body[:limit]
    found = [s for s in re.findall(r"[^.!?]+[.!?]*", head) if re.search(r"\S", s)]
    out = []
    for s in found:
        total = sum(terms.get(w, 0) for w in re.findall(r"[a-z]+", s.lower()))
        out.append(min(max(total + 2, 0), 4))
    return out


BODIES = [
    "Good news. Great results!! Bad weather?",
    "Awful, awful day... but good.",
    "no sentence marks at all good",
    "   ...   ",
    "",
    "Great. " * 60,
    "Ünïcode good café. “Curly” great!",
]


def test_split_matches_regex_definition(spark):
    rows = sentence_split(messages(spark, BODIES)).collect()
    got = {}
    for r in rows:
        got.setdefault(r.message_id, []).append((r.pos, r.sentence))
    for i, body in enumerate(BODIES):
        head = body[:250]
        expected = [s for s in re.findall(r"[^.!?]+[.!?]*", head) if re.search(r"\S", s)]
        assert [s for _, s in sorted(got.get(f"m{i}", []))] == expected


@pytest.mark.parametrize("max_inline", [20000, 0])
def test_sentence_classes_match_brute_force(spark, max_inline):
    lex = lexicon(spark, max_inline)
    scored = sentence_score(sentence_split(messages(spark, BODIES)), lex).collect()
    got = {}
    for r in scored:
        got.setdefault(r.message_id, []).append((r.pos, r.score))
    for i, body in enumerate(BODIES):
        assert [c for _, c in sorted(got.get(f"m{i}", []))] == brute_force_classes(body)


@pytest.mark.parametrize("max_inline", [20000, 0])
def test_message_sentiment_is_mean_class(spark, max_inline):
    lex = lexicon(spark, max_inline)
    scored = {r.message_id: r.sentiment for r in score_messages(messages(spark, BODIES), lex).collect()}
    for i, body in enumerate(BODIES):
        classes = brute_force_classes(body)
        expected = sum(classes) / len(classes) if classes else None
        assert scored[f"m{i}"] == pytest.approx(expected) if expected is not None else scored[f"m{i}"] is None


def test_class_lists_agree_between_inline_and_join(spark):
    msgs = messages(spark, BODIES)
    a = {r.message_id: r.classes for r in class_lists(msgs, lexicon(spark)).collect()}
    b = {r.message_id: r.classes for r in class_lists(msgs, lexicon(spark, 0)).collect()}
    assert a == b


def test_polarity_vote(spark):
    votes = {(r.message_id, r.pivot): r.vote for r in polarity_vote(messages(spark, BODIES), lexicon(spark)).collect()}
    for i, body in enumerate(BODIES):
        classes = brute_force_classes(body)
        for pivot in (0, 2):
            above = sum(c > pivot for c in classes)
            below = sum(c < pivot for c in classes)
            assert votes[(f"m{i}", pivot)] == (above > below) - (above < below)
