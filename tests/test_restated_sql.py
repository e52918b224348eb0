"""Jobs compared with their DuckDB restatements over the smallest table set."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from mailpulse.operators import spam
from mailpulse.plans import queries as q
from mailpulse.sources import archives as arch
from mailpulse.sources.archives import ARCHIVE_SCAN_SQL, MEMBER_AUDIT_SQL
from mailpulse.sources.tables import MailTables
from mailpulse.sources.corpus import CORPUS_LOAD_SQL
from mailpulse.sources.prices import PRICE_LOAD_SQL
from mailpulse.sources.roster import ROSTER_LOAD_SQL

TABLES = ["archive_files", "mail_entries", "custodians", "stock_prices", "spam_corpus", "stop_words"]

CASES = {
    "archive_scan": (q.archive_scan, ARCHIVE_SCAN_SQL),
    "member_audit": (
        lambda spark, d: arch.member_audit(
            arch.archive_scan(MailTables(spark, d).archive_files), MailTables(spark, d).mail_entries
        ),
        MEMBER_AUDIT_SQL,
    ),
    "roster_load": (q.roster_load, ROSTER_LOAD_SQL),
    "price_load": (q.price_load, PRICE_LOAD_SQL),
    "corpus_load": (q.corpus_load, CORPUS_LOAD_SQL),
    "corpus_tokenize": (q.corpus_tokenize, spam.CORPUS_TOKENIZE_SQL),
    "term_frequency": (q.term_frequency, spam.TERM_FREQUENCY_SQL),
    "idf_fit": (q.idf_fit, spam.IDF_FIT_SQL),
    "tfidf_transform": (q.tfidf_transform, spam.TFIDF_TRANSFORM_SQL),
    "train_test_split": (q.train_test_split, spam.TRAIN_TEST_SPLIT_SQL),
}


def normalise(value):
    if isinstance(value, float):
        return round(value, 9) if not math.isnan(value) else "nan"
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.fixture(scope="module")
def duck(tiny_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tiny_dir, t)}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_restated_sql(spark, tiny_dir, duck, name):
    job, sql = CASES[name]
    result = job(spark, tiny_dir)
    expected_rel = duck.sql(sql)
    assert [c.lower() for c in expected_rel.columns] == [c.lower() for c in result.columns]
    got = sorted((normalise(tuple(r)) for r in result.collect()), key=key)
    want = sorted((normalise(tuple(r)) for r in expected_rel.fetchall()), key=key)
    assert len(got) == len(want) and len(got) > 0
    assert got == want
