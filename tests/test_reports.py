"""Per-person, per-pair and per-mailbox reports and the sketches, against brute force.

People and mailboxes are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from mailpulse.operators import reports, sketches

PERSON = "struct<person_id:string,full_name:string,role:string>"
SCHEMA = (
    f"mailbox string, message_id string, sent_at timestamp, senders array<{PERSON}>, "
    f"recipients array<{PERSON}>, subject string, sentiment double"
)


def person(pid):
    return (pid, pid.title(), None)


def scored_rows(n=300, seed=5):
    rng = random.Random(seed)
    people = ["ann-a", "bo-b", "cy-c", "di-d"]
    rows = []
    for i in range(n):
        sent = dt.datetime(1999 + i % 3, 1 + i % 12, 1 + i % 28, 12, 0, tzinfo=dt.timezone.utc)
        senders = [person(p) for p in rng.sample(people, rng.choice([0, 1, 1, 2]))]
        recips = [person(rng.choice(people)) for _ in range(rng.choice([0, 1, 2, 3]))]
        sentiment = None if i % 7 == 0 else rng.choice([1.0, 2.0, 2.5, 3.0])
        box = "hot-h" if i % 3 else rng.choice(["a-a", "b-b"])
        rows.append((box, f"m{i}", sent, senders, recips, "s", sentiment))
    return rows


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame(scored_rows(), SCHEMA)


def mean(xs):
    xs = [x for x in xs if x is not None]
    return sum(xs) / len(xs) if xs else None


def test_sender_summary(scored):
    got = {(r.person_id, r.year): (r.messages, r.sentiment) for r in reports.sender_sentiment_summary(scored).collect()}
    want = defaultdict(list)
    for box, mid, sent, senders, recips, subj, s in scored_rows():
        for pid in {p[0] for p in senders}:
            want[(pid, sent.year)].append(s)
            want[(pid, None)].append(s)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k][0] == len(v)
        assert got[k][1] == pytest.approx(mean(v)) if mean(v) is not None else got[k][1] is None


def test_correspondence_pairs(scored):
    got = {(r.sender_id, r.recipient_id): r for r in reports.correspondence_pairs(scored).collect()}
    want = defaultdict(list)
    for box, mid, sent, senders, recips, subj, s in scored_rows():
        for a in {p[0] for p in senders}:
            for b in {p[0] for p in recips}:
                want[(a, b)].append((s, sent))
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k].messages == len(v)
        assert got[k].first_sent.timestamp() == min(t for _, t in v).timestamp()


def test_mailbox_daily_activity(scored):
    got = {(r.mailbox, r.date): (r.messages, r.scored) for r in reports.mailbox_daily_activity(scored).collect()}
    want = defaultdict(lambda: [0, 0])
    for box, mid, sent, senders, recips, subj, s in scored_rows():
        want[(box, sent.date())][0] += 1
        want[(box, sent.date())][1] += s is not None
    assert got == {k: tuple(v) for k, v in want.items()}


def test_retention_counts(spark):
    rows = [("a", "kept"), ("a", "short"), ("a", "date"), ("a", "from"), ("b", "kept")]
    structured = spark.createDataFrame(rows, "mailbox string, outcome string")
    boxes = spark.createDataFrame([("a",), ("b",), ("c",)], "mailbox string")
    got = {r.mailbox: tuple(r)[1:] for r in reports.retention_counts(structured, boxes).collect()}
    assert got == {"a": (4, 2, 1, 1), "b": (1, 0, 0, 1), "c": (0, 0, 0, 0)}


def test_spam_share(spark):
    msgs = spark.createDataFrame([("a", "1"), ("a", "2"), ("b", "3")], "mailbox string, message_id string")
    ham = spark.createDataFrame([("a", "1")], "mailbox string, message_id string")
    boxes = spark.createDataFrame([("a",), ("b",), ("c",)], "mailbox string")
    got = {r.mailbox: (r.parsed, r.ham, r.spam_share) for r in reports.mailbox_spam_share(msgs, ham, boxes).collect()}
    assert got == {"a": (2, 1, 0.5), "b": (1, 0, 1.0), "c": (0, 0, None)}


def test_quantile_sketch_within_rank_error(scored):
    got = {r.mailbox: r for r in sketches.sentiment_quantiles_approx(scored).collect()}
    per = defaultdict(list)
    for box, mid, sent, senders, recips, subj, s in scored_rows():
        if s is not None:
            per[box].append(s)
    for box, xs in per.items():
        xs.sort()
        assert got[box].n == len(xs)
        for q, v in ((0.25, got[box].q25), (0.5, got[box].q50), (0.75, got[box].q75)):
            lo = xs[max(0, int(q * len(xs)) - 1)]
            hi = xs[min(len(xs) - 1, int(q * len(xs)) + 1)]
            assert lo <= v <= hi


def test_distinct_sender_sketch_is_exact_for_small_groups(spark):
    day = dt.date(2000, 5, 5)
    msgs = spark.createDataFrame(
        [("a", f"m{i}", day, f"Person {i % 13}" if i % 10 else None) for i in range(50)],
        "mailbox string, message_id string, date date, from_value string",
    )
    row = sketches.distinct_senders_approx(msgs).first()
    expected = len({f"Person {i % 13}" for i in range(50) if i % 10})
    assert row.messages == 50 and row.senders == expected
