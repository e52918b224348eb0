"""Sentence models in place of the word list; the models and sentences here are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailpulse.plans import queries as q
from mailpulse.plans.models import score_with_batches


def test_any_batch_model_gives_classes(spark):
    def load_model():
        tones = {"awful": -9.0, "bad": 1.2, "fine": 3.4, "great": 77.0, "odd": float("nan")}
        return lambda sentences: np.array([tones.get(str(s).split()[0], 2.0) for s in sentences])

    said = ["awful day", "bad day", "fine day", "great day", "odd day", "some day"] * 5
    rows = spark.createDataFrame([(i, s) for i, s in enumerate(said)], "pos int, sentence string")
    found = {r.sentence.split()[0]: r.score for r in score_with_batches(rows, load_model, batch_size=4).collect()}
    assert found == {"awful": 0, "bad": 1, "fine": 3, "great": 4, "odd": 2, "some": 2}


def test_model_and_word_list_score_the_same_messages(spark, tiny_dir):
    both = q.model_sentiment_study(spark, tiny_dir).collect()
    listed = {r.message_id: r.sentiment for r in q.score_messages(spark, tiny_dir).collect()}
    assert {r.message_id: r.list_sentiment for r in both} == listed
    assert all((r.model_sentiment is None) == (r.sentences == 0) for r in both)
    assert all(r.model_sentiment * r.sentences == pytest.approx(round(r.model_sentiment * r.sentences)) for r in both if r.sentences)
    mean = lambda rows: np.mean([r.model_sentiment for r in rows])
    scored = [r for r in both if r.list_sentiment is not None]
    assert mean([r for r in scored if r.list_sentiment > 2]) > mean([r for r in scored if r.list_sentiment < 2])
