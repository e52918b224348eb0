"""Corpus loading, tokenising, TF-IDF and naive Bayes against a brute-force version.

The documents are made up for the tests.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mailpulse.operators import spam
from mailpulse.sources.corpus import HAM, SPAM, corpus_load

STOP = ["the", "and", "don't"]
DOCS = [
    ("c1/spam/1.txt", "Subject: win\nwin money now ! ! free free money 123"),
    ("c1/spam/2.txt", "Subject: offer\nfree offer , click the link now"),
    ("c1/ham/3.txt", "Subject: meeting\nthe meeting moved to monday and the agenda follows"),
    ("c1/ham/4.txt", "Subject: report\nquarterly report attached , don't forward"),
    ("c1/ham/5.txt", "Subject: only subject"),
    ("c2/notes/6.txt", "Subject: x\nnot labelled"),
    ("c2/spam/7.lst", "Subject: x\nnot a text file"),
]


@pytest.fixture()
def corpus(spark):
    return spark.createDataFrame(DOCS, "path string, text string")


@pytest.fixture()
def stop_words(spark):
    return spark.createDataFrame([(w,) for w in STOP], "word string")


def brute_tokens(text):
    lines = text.split("\n", 1)
    rest = lines[1] if len(lines) > 1 else None
    if rest is None:
        return []
    out = []
    for t in rest.replace("\n", " ").split(" "):
        if len(t) < 2 or t in STOP or re.fullmatch(r"[0-9]+", t) or re.fullmatch(r"([-,._/@%$!?=:'()])\1*", t):
            continue
        out.append(t)
    return out


def test_corpus_load_labels_by_folder(corpus):
    rows = {r.doc_id: r.label for r in corpus_load(corpus).collect()}
    assert rows == {"c1/spam/1.txt": SPAM, "c1/spam/2.txt": SPAM, "c1/ham/3.txt": HAM, "c1/ham/4.txt": HAM, "c1/ham/5.txt": HAM}


@pytest.mark.parametrize("max_inline", [20000, 0])
def test_tokenize_matches_brute_force(corpus, stop_words, max_inline):
    docs = corpus_load(corpus)
    got = {r.doc_id: r.tokens for r in spam.corpus_tokenize(docs, stop_words, max_inline=max_inline).collect()}
    for path, text in DOCS[:5]:
        assert got[path] == brute_tokens(text)


def test_tf_idf_and_naive_bayes_match_brute_force(spark, corpus, stop_words):
    docs = corpus_load(corpus)
    tokens = spam.corpus_tokenize(docs, stop_words, carry=("label",))
    model = spam.spam_train(tokens)

    labels = {p: (SPAM if "/spam/" in p else HAM) for p, _ in DOCS[:5]}
    toks = {p: brute_tokens(t) for p, t in DOCS[:5]}
    n = len(toks)
    df = Counter(term for ts in toks.values() for term in set(ts))
    idf = {t: math.log((n + 1) / (d + 1)) for t, d in df.items()}
    w = {SPAM: Counter(), HAM: Counter()}
    for p, ts in toks.items():
        for term, c in Counter(ts).items():
            w[labels[p]][term] += c * idf[term]
    v = len(idf)
    ll = {c: {t: math.log((w[c][t] + 1) / (sum(w[c].values()) + v)) for t in idf} for c in (SPAM, HAM)}
    prior = {c: math.log((sum(1 for p in labels if labels[p] == c) + 1) / (n + 2)) for c in (SPAM, HAM)}

    got_terms = {r.term: r for r in model.terms.collect()}
    assert set(got_terms) == set(idf)
    for t in idf:
        assert got_terms[t].idf == pytest.approx(idf[t])
        assert got_terms[t].ll_spam == pytest.approx(ll[SPAM][t])
        assert got_terms[t].ll_ham == pytest.approx(ll[HAM][t])
    assert {r.label: r.prior for r in model.priors.collect()} == pytest.approx(prior)

    scores = {r.doc_id: r for r in spam.spam_score(tokens, model).collect()}
    for p, ts in toks.items():
        s = {c: prior[c] + sum(idf[t] * ll[c][t] for t in ts) for c in (SPAM, HAM)}
        assert scores[p].spam_probability == pytest.approx(1 / (1 + math.exp(s[HAM] - s[SPAM])))
        assert scores[p].prediction == (SPAM if s[SPAM] >= s[HAM] else HAM)


def test_model_round_trip_predicts_the_same(spark, corpus, stop_words, tmp_path):
    docs = corpus_load(corpus)
    tokens = spam.corpus_tokenize(docs, stop_words, carry=("label",))
    model = spam.spam_train(tokens)
    model.save(str(tmp_path / "model"))
    again = spam.SpamModel.load(spark, str(tmp_path / "model"))
    a = sorted(spam.spam_score(tokens, model).collect())
    b = sorted(spam.spam_score(tokens, again).collect())
    assert a == b


def test_split_is_reproducible_and_independent_of_partitioning(spark):
    docs = spark.createDataFrame([(f"c/ham/{i}.txt", HAM, "t") for i in range(400)], "doc_id string, label double, text string")
    a = {r.doc_id: r.train for r in spam.train_test_split(docs).collect()}
    b = {r.doc_id: r.train for r in spam.train_test_split(docs.repartition(7)).collect()}
    assert a == b
    assert 0.5 < sum(a.values()) / len(a) < 0.7


@pytest.mark.parametrize(
    "family",
    [
        "run runs running",
        "move moves moved moving",
        "carry carries carried carrying",
        "call calls called calling",
        "control controls controlled controlling",
        "class classes",
        "agree agrees agreed agreeing",
        "pony ponies",
        "use uses used using",
    ],
)
def test_word_families_share_a_stem(spark, family):
    df = spark.createDataFrame([("d", family.split())], "doc_id string, tokens array<string>")
    assert len(set(spam.corpus_stem(df).first().tokens)) == 1


def test_stemmer_leaves_words_that_only_look_inflected(spark):
    words = ["bus", "is", "string", "red", "this"]
    df = spark.createDataFrame([("d", words)], "doc_id string, tokens array<string>")
    assert spam.corpus_stem(df).first().tokens == words


def test_hashed_term_frequency_counts_tokens(spark):
    df = spark.createDataFrame([("d", ["a", "b", "a"])], "doc_id string, tokens array<string>")
    row = spam.hashed_term_frequency(df, num_features=1 << 10).first()
    assert row.n_tokens == 3 and sorted(row.features.values.tolist()) == [1.0, 2.0]


def test_scoring_groups_by_message_alone(spark, capsys):
    # Made-up mail; "win" stands twice and counts twice.
    messages = spark.createDataFrame([("m1", "win win now"), ("m2", "")], "message_id string, body string")
    terms = spark.createDataFrame([("win", 2.0, -1.0, -1.25), ("now", 1.0, -2.0, -1.5)], "term string, idf double, ll_spam double, ll_ham double")
    priors = spark.createDataFrame([(0.0, -0.5), (1.0, -0.5)], "label double, prior double")
    stop_words = spark.createDataFrame([("the",)], "word string")
    ham = spam.spam_filter(messages, stop_words, spam.SpamModel(priors, terms), threshold=1.0)
    got = {r.message_id: r.spam_probability for r in ham.collect()}
    assert got == {"m1": pytest.approx(1 / (1 + math.exp(-0.5))), "m2": 0.5}
    ham.explain()
    keys = re.findall(r"Aggregate\(keys=\[([^\]]*)\]", capsys.readouterr().out)
    assert keys and not any("term" in k for k in keys)
