"""Scoring sentences with a model learnt from human labels instead of the word list.

Tone adds up over the words of a sentence, and ``not`` turns the word after
it.  The model is therefore a linear regression on word counts in which a
negated word is a word of its own; its value is rounded to the nearest class.
Any saved ``PipelineModel`` that reads ``sentence`` and writes ``prediction``
can take its place.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import predict_batch_udf
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from mailpulse.config import MAX_CLASS, MIN_CLASS, NEUTRAL_CLASS, SPLIT_SEED, TRAIN_FRACTION
from mailpulse.functions.text import hash_fraction_below
from mailpulse.operators.sentiment import sentence_split

JOIN_NEGATED = r"SELECT *, regexp_replace(lower(sentence), r'\bnot ([a-z]+)', 'not_$1') AS joined FROM __THIS__"


def labelled_sentences(sentence_labels: DataFrame) -> DataFrame:
    """Sentences with an agreed class, and whether each is for training."""
    agreed = sentence_labels.where(F.col("label").between(MIN_CLASS, MAX_CLASS))
    return agreed.withColumn("train", hash_fraction_below(F.col("sentence_id"), SPLIT_SEED, TRAIN_FRACTION))


def train_sentence_model(labelled: DataFrame, num_features: int = 2**16, penalty: float = 0.001) -> PipelineModel:
    """Fit the model on (sentence, label)."""
    stages = [
        SQLTransformer(statement=JOIN_NEGATED),
        RegexTokenizer(inputCol="joined", outputCol="words", pattern="[a-z_]+", gaps=False),
        HashingTF(inputCol="words", outputCol="features", numFeatures=num_features),
        LinearRegression(regParam=penalty, solver="l-bfgs", standardization=False),
    ]
    return Pipeline(stages=stages).fit(labelled.select("sentence", F.col("label").cast("double").alias("label")))


def saved_sentence_model(labelled: DataFrame, path: str) -> PipelineModel:
    """Train on the training rows, save the model at ``path`` and load it from there."""
    train_sentence_model(labelled.where("train")).write().overwrite().save(path)
    return PipelineModel.load(path)


def score_with_model(sentences: DataFrame, model: PipelineModel) -> DataFrame:
    """``sentences`` with the model's class from 0 to 4 as ``score``."""
    klass = F.least(F.greatest(F.round("prediction").cast("int"), F.lit(MIN_CLASS)), F.lit(MAX_CLASS))
    return model.transform(sentences).select(*sentences.columns, klass.alias("score"))


def score_with_batches(
    sentences: DataFrame, load_model: Callable[[], Callable[[np.ndarray], np.ndarray]], batch_size: int = 1024
) -> DataFrame:
    """``sentences`` with the class from 0 to 4 that any model gives them, as ``score``.

    ``load_model`` runs once in each Python worker and returns a function from
    an array of sentences to an array of numbers, which are rounded to the
    nearest class.  A network of any library can thus score in batches.  A
    sentence without a number is neutral.
    """
    value = predict_batch_udf(load_model, return_type=DoubleType(), batch_size=batch_size)("sentence")
    number = F.when(F.isnan(value), NEUTRAL_CLASS).otherwise(F.coalesce(value, F.lit(NEUTRAL_CLASS)))
    klass = F.least(F.greatest(F.round(number).cast("int"), F.lit(MIN_CLASS)), F.lit(MAX_CLASS))
    return sentences.withColumn("score", klass)


def compare_with_word_list(messages: DataFrame, scored: DataFrame, model: PipelineModel) -> DataFrame:
    """Scored messages with the mean class that ``model`` gives their sentences.

    Returns (mailbox, message_id, sent_at, sentences, list_sentiment, model_sentiment).
    """
    classes = score_with_model(sentence_split(messages), model).groupBy("message_id")
    means = classes.agg(F.count("*").alias("sentences"), F.avg("score").alias("model_sentiment"))
    return scored.join(means, "message_id", "left").select(
        "mailbox",
        "message_id",
        "sent_at",
        F.coalesce("sentences", F.lit(0)).alias("sentences"),
        F.col("sentiment").alias("list_sentiment"),
        "model_sentiment",
    )
