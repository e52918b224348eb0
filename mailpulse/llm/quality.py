"""Text quality: logistic regression on hashed word n-grams.

A document is a bag of single words, runs of punctuation and pairs of
neighbours, each hashed to one of ``2 ** bits`` weights.  A word that repeats
one of the two words before it counts as an echo, whatever the word is.  The
score is the logistic function of the mean weight, a sparse dot product.
Weights are learnt with follow-the-regularised-leader updates, on several
shards of a bounded sample at once, and averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailpulse.llm import labelled
from mailpulse.llm.tokens import WORDS_AND_MARKS, mix, sums_by_row, words

_ECHO = np.uint64(0x5851F42D4C957F2D)
_PAIR = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray  # one per hash bucket, and the bias last


@dataclass(frozen=True)
class Training:
    """How the model is learnt; the sample is bounded by ``max_rows``."""

    max_rows: int = 20_000
    bits: int = 18
    shards: int = 4
    epochs: int = 3
    alpha: float = 10.0
    beta: float = 0.1
    l1: float = 0.002
    l2: float = 0.02


def features(column: pa.Array, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all n-grams of a block of texts, and where each text's begin."""
    shift = np.uint64(64 - bits)
    for block in words(column, WORDS_AND_MARKS, fold_case=True):
        h, row = block.hashes(), block.row
        plain = h.copy()
        for back in (1, 2):
            same = (plain[back:] == plain[:-back]) & (row[back:] == row[:-back])
            h[back:][same] = _ECHO
        pairs = np.zeros_like(h)  # the first word of a text pairs with its start
        pairs[1:] = np.where(row[1:] == row[:-1], h[:-1], 0)
        both = np.empty(2 * len(h), dtype=np.int64)
        both[0::2] = mix(h) >> shift
        both[1::2] = mix(h ^ (pairs * _PAIR + np.uint64(1))) >> shift
        yield both, 2 * block.bounds


def _learn(texts: list[pa.Array], labels: np.ndarray, how: Training) -> np.ndarray:
    """One pass per epoch over the rows, updating the leader after each."""
    size = 1 << how.bits
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    rows = []
    for column in texts:
        for buckets, bounds in features(column, how.bits):
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                index, count = np.unique(buckets[a:b], return_counts=True)
                rows.append((np.append(index, size), np.append(count / max(1, b - a), 1.0)))

    def weights(z, n):
        step = (how.beta + np.sqrt(n)) / how.alpha + how.l2
        return np.where(np.abs(z) <= how.l1, 0.0, (np.sign(z) * how.l1 - z) / step)

    order = np.random.default_rng(7)
    for _ in range(how.epochs):
        for i in order.permutation(len(rows)):
            index, x = rows[i]
            w = weights(z[index], n[index])
            g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - labels[i]) * x
            z[index] += g - (np.sqrt(n[index] + g * g) - np.sqrt(n[index])) / how.alpha * w
            n[index] += g * g
    return weights(z, n)


def train(rows: DataFrame, how: Training = Training()) -> QualityModel:
    """Fit on ``doc_id, text, label`` rows (1: good).

    Shards are groups of a fixed number, so the model does not depend on how
    Spark deals out its tasks.  The driver receives one row for each weight
    that is not zero, ``2 ** bits`` at most.  Without any row the model scores
    0.5 throughout.
    """
    size = 1 << how.bits

    def shard(group: pa.Table) -> pa.Table:
        labels = group.column("label").to_numpy()
        fitted = _learn([group.column("text").combine_chunks()], labels, how)
        kept = np.append(np.flatnonzero(fitted[:-1]), size)
        return pa.table({"bucket": pa.array(kept), "weight": pa.array(fitted[kept])})

    fitted = (
        rows.select("text", "label", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(how.shards)).alias("shard"))
        .groupBy("shard")
        .applyInArrow(shard, "bucket long, weight double")
        .groupBy("bucket")
        .agg(F.sum("weight").alias("weight"), F.count("*").alias("shards"))
        .collect()
    )
    weights = np.zeros(size + 1)
    shards = max((r.shards for r in fitted if r.bucket == size), default=1)
    for r in fitted:
        weights[r.bucket] = r.weight / shards
    return QualityModel(weights)


def quality_score(model: QualityModel, text: Column) -> Column:
    """Likelihood from 0 to 1 that a text is good; null and empty texts score by the bias."""
    weights, bias = model.weights[:-1], model.weights[-1]
    bits = int(np.log2(len(weights)))

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        found = []
        for buckets, bounds in features(column, bits):
            mean = sums_by_row(weights[buckets], bounds) / np.maximum(1, np.diff(bounds))
            found.append(1 / (1 + np.exp(-np.clip(mean + bias, -35, 35))))
        return pa.array(np.concatenate(found) if found else np.zeros(0))

    return score(text)


def classify_quality(
    docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1, how: Training = Training()
) -> DataFrame:
    """Add ``held_out``, ``score`` and ``predicted`` to every document.

    Rows of fold ``held_out`` are never learnt from, so their scores tell how
    well the model does on new text.  Repeated rows are scored alike; a row
    with a null id is scored too.
    """
    fold = labelled.fold(F.col("doc_id"), folds)
    model = train(
        labelled.training_rows(docs, labels, "quality", fold != held_out, how.max_rows), how
    )
    return (
        docs.withColumn("held_out", fold == held_out)
        .withColumn("score", quality_score(model, F.col("text")))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame, how: Training = Training()) -> DataFrame:
    """The documents that score 0.5 or more, learnt from all labelled ones."""
    rows = labelled.training_rows(docs, labels, "quality", F.lit(True), how.max_rows)
    return docs.where(quality_score(train(rows, how), F.col("text")) >= 0.5)
