"""Pages of mailboxes, one chosen series and previews of all, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

from pyspark.sql import functions as F

from mailpulse.operators.mailboxes import mailbox_pages
from mailpulse.plans import queries as q


def test_pages_hold_every_message_once_in_order(spark):
    draw = random.Random(4)
    day = dt.datetime(2001, 3, 6)
    rows = [("big" if i % 3 else f"box{i % 5}", f"m{draw.random()}", day + dt.timedelta(hours=draw.randrange(50)), f"text {i}") for i in range(400)]
    messages = spark.createDataFrame(rows, "mailbox string, message_id string, sent_at timestamp, body string")
    names = spark.createDataFrame([(n,) for n in {r[0] for r in rows} | {"none"}], "mailbox string")
    pages = mailbox_pages(messages, names, size=7).collect()
    found = {(p.mailbox, p.page): [(m.sent_at, m.message_id, m.body) for m in p.messages] for p in pages}
    want = {("none", 1): []}
    for name, held in groupby(sorted(rows, key=lambda r: (r[0], r[2], r[1])), key=lambda r: r[0]):
        held = [(r[2], r[1], r[3]) for r in held]
        want |= {(name, i // 7 + 1): held[i : i + 7] for i in range(0, len(held), 7)}
    assert len(pages) == len(want) and found == want


def test_nested_mailboxes_hold_all_parsed_messages(spark, odd_dir):
    pages = q.mailbox_nest(spark, odd_dir)
    one = pages.select("mailbox", F.explode("messages").alias("m")).select("mailbox", "m.*")
    parsed = q.parse_messages(spark, odd_dir).select(one.columns)
    assert one.count() > 0 and one.exceptAll(parsed).count() == parsed.exceptAll(one).count() == 0


def test_one_series_is_read_from_its_own_folder(spark, tiny_dir):
    chosen = q.mailbox_select(spark, tiny_dir)
    ranked = q.correlation_report(spark, tiny_dir).orderBy(F.desc("points"), "mailbox").first()
    every = q.series_load(spark, tiny_dir).where(F.col("mailbox") == ranked.mailbox)
    assert chosen.count() == every.count() > 0 and chosen.select("mailbox").distinct().count() == 1
    assert len({f.rsplit("/", 2)[1] for f in (r[0] for r in chosen.select(F.input_file_name()).distinct().collect())}) == 1
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(mailbox" in plan
    assert q.mailbox_select(spark, tiny_dir, "no such mailbox").count() == 0
    assert q.mailbox_select(spark, tiny_dir, "FULL").select("mailbox").distinct().count() == 1


def test_previews_are_the_first_days_of_each_series(spark, tiny_dir):
    pairs = sorted(tuple(r) for r in q.complete_pairs(spark, tiny_dir).select("mailbox", "date").collect())
    want = {(name, i, r[1]) for name, held in groupby(pairs, key=lambda r: r[0]) for i, r in enumerate(held, 1) if i <= 5}
    preview = q.series_sort(spark, tiny_dir, days=5)
    assert {tuple(r) for r in preview.select("mailbox", "position", "date").collect()} == want
    assert "WindowGroupLimit" in preview._jdf.queryExecution().executedPlan().toString()
