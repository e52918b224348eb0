"""Influence, lead and lag, outside senders and message copies, against brute force.

People, mailboxes and prices are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from mailpulse.operators import studies

PERSON = "struct<person_id:string,full_name:string,role:string>"
DAY0 = dt.date(1999, 3, 1)


def mean(xs):
    xs = [x for x in xs if x is not None]
    return sum(xs) / len(xs) if xs else None


def pearson(pairs):
    if len(pairs) < 2 or any(max(c) - min(c) < 1e-9 for c in zip(*pairs, strict=True)):
        return None
    return float(np.corrcoef(np.array(pairs).T)[0, 1])


def message_rows(n=250, seed=3):
    """(mailbox, day, sent by a roster person, sentiment); one mailbox holds most of the mail."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(["hot", "hot", "hot", "a", "b"]),
            DAY0 + dt.timedelta(days=rng.randrange(40)),
            rng.random() < 0.5,
            rng.choice([None, 1.0, 2.0, 2.5, 4.0]),
        )
        for _ in range(n)
    ] + [("a", DAY0 + dt.timedelta(days=60), False, 3.0)]


@pytest.fixture(scope="module")
def scored(spark):
    noon = dt.time(12, tzinfo=dt.timezone.utc)
    rows = [
        (box, f"m{i}", dt.datetime.combine(day, noon), [("p-p", "P P", None)] if known else [], s)
        for i, (box, day, known, s) in enumerate(message_rows())
    ]
    return spark.createDataFrame(
        rows, f"mailbox string, message_id string, sent_at timestamp, senders array<{PERSON}>, sentiment double"
    )


def close_rows():
    rng = random.Random(4)
    days = [DAY0 + dt.timedelta(days=i) for i in range(70)]
    return [(d, None if i % 11 == 0 else 20 + rng.random()) for i, d in enumerate(days) if d.weekday() < 5]


@pytest.fixture(scope="module")
def prices(spark):
    return spark.createDataFrame(close_rows(), "date date, close double")


def test_influence_compares_each_day_with_and_without_the_mailbox(scored):
    days = defaultdict(list)
    for box, day, _, s in message_rows():
        if s is not None:
            days[day].append((box, s))
    got = {(r.date, r.mailbox): r for r in studies.mailbox_influence(scored).collect()}
    assert set(got) == {(day, box) for day, held in days.items() for box, _ in held}
    for (day, box), r in got.items():
        rest = mean([s for b, s in days[day] if b != box])
        assert r.messages == sum(b == box for b, _ in days[day])
        assert r.sentiment == pytest.approx(mean([s for _, s in days[day]]))
        assert r.rest_sentiment == (None if rest is None else pytest.approx(rest))
        assert r.influence == (None if rest is None else pytest.approx(r.sentiment - rest, abs=1e-9))
    assert got[DAY0 + dt.timedelta(days=60), "a"].influence is None


def test_lead_and_lag_count_trading_days(spark, scored, prices):
    from mailpulse.operators.series import mailbox_daily_sentiment

    names = spark.createDataFrame([("hot",), ("a",), ("silent",)], "mailbox string")
    got = {
        (r.mailbox, r.lag): (r.points, r.correlation)
        for r in studies.sentiment_lead_lag(mailbox_daily_sentiment(scored), prices, names, max_lag=3).collect()
    }
    trading = [(d, c) for d, c in close_rows() if c is not None]
    assert len(got) == 3 * 7
    for (box, lag), (points, r) in got.items():
        pairs = []
        for i, (day, _) in enumerate(trading):
            told = mean([s for b, d, _, s in message_rows() if (b, d) == (box, day)])
            if told is not None and 0 <= i + lag < len(trading):
                pairs.append((trading[i + lag][1], told))
        assert points == len(pairs)
        want = pearson(pairs)
        assert r == (None if want is None else pytest.approx(want))


def test_outside_senders_are_compared_with_the_roster(scored, prices):
    closes = dict(close_rows())
    got = {r.origin: r for r in studies.outside_sender_study(scored, prices).collect()}
    assert set(got) == {"roster", "outside", "all"}
    for origin, r in got.items():
        held = [(d, s) for _, d, known, s in message_rows() if origin in ("all", "roster" if known else "outside")]
        daily = {d: mean([s for e, s in held if e == d]) for d, _ in held}
        pairs = [(closes[d], m) for d, m in daily.items() if m is not None and closes.get(d) is not None]
        assert (r.messages, r.points) == (len(held), len(pairs))
        assert r.sentiment == pytest.approx(mean([s for _, s in held]))
        assert r.correlation == pytest.approx(pearson(pairs))


def test_outside_sender_rows_stay_without_mail(scored, prices):
    rows = studies.outside_sender_study(scored.limit(0), prices).collect()
    assert sorted(tuple(r) for r in rows) == [(o, 0, None, 0, None) for o in ("all", "outside", "roster")]


def test_copies_share_a_body_and_a_utc_day(spark):
    at = lambda day, hour: dt.datetime(2001, 5, day, hour, tzinfo=dt.timezone.utc)
    rows = [
        ("b", "b/2", at(1, 0), "same text"),
        ("a", "a/9", at(1, 23), "same text"),
        ("a", "a/7", at(1, 5), "Same text"),
        ("a", "a/8", at(2, 0), "same text"),
        ("a", "a/91", at(1, 7), "same text"),
    ]
    messages = spark.createDataFrame(rows, "mailbox string, message_id string, sent_at timestamp, body string")
    got = {r.message_id: (r.date.day, r.copies, r.mailboxes) for r in studies.message_copies(messages).collect()}
    assert got == {"a/9": (1, 3, ["a", "b"]), "a/7": (1, 1, ["a"]), "a/8": (2, 1, ["a"])}
