"""Toxicity by nearest labelled examples, under exact TF-IDF cosine.

Labelled documents form a block-max inverted index: postings by word, examples
in blocks, and for each word and block the largest weight.  The sum of those
maxima bounds every cosine in a block, so a block is opened only if it may
hold one of the nearest examples; what is returned is exact.  The neighbours
vote, weighted by cosine, and the share of toxic votes is the score.

All words of the examples count.  Words whose documents are toxic more often
than chance explains weigh more: nearness would else mostly mean a shared
topic or language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailpulse.llm import labelled
from mailpulse.llm.tokens import ALPHANUMERIC, words

BLOCK = 64  # examples in a block of the index


@dataclass(frozen=True)
class Settings:
    """``max_examples`` bounds the labelled rows learnt from, hence the size of the index that every task receives.

    A word weighs ``least_weight`` plus a tenth of the square of how many
    standard deviations its toxic examples exceed their expected number by.
    """

    max_examples: int = 3_000
    least_weight: float = 0.1
    neighbours: int = 25
    prior_votes: float = 1.0


def _expand(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers from each ``first`` up to its ``last``, one range after another."""
    size = last - first
    return np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)


@dataclass(frozen=True)
class ExampleIndex:
    terms: np.ndarray  # sorted word hashes
    term_weight: np.ndarray
    first: np.ndarray  # blocks of term t: first[t] to first[t + 1]
    block: np.ndarray
    block_max: np.ndarray
    posting: np.ndarray  # postings of the b-th block of any term: posting[b] to posting[b + 1]
    example: np.ndarray
    weight: np.ndarray
    doc_id: np.ndarray  # of each example
    toxic: np.ndarray
    base_rate: float

    @classmethod
    def of(cls, terms, term_weight, example, term, weight, doc_id, toxic) -> "ExampleIndex":
        """Index the ``weight`` of ``term`` numbers in ``example`` numbers."""
        order = np.lexsort((example, term))
        term, example, weight = term[order], example[order], weight[order]
        at = np.flatnonzero(np.diff(term * (len(doc_id) // BLOCK + 1) + example // BLOCK, prepend=-1))
        return cls(
            terms,
            term_weight,
            np.searchsorted(term[at], np.arange(len(terms) + 1)),
            example[at] // BLOCK,
            np.maximum.reduceat(weight, at) if len(at) else weight,
            np.append(at, len(term)),
            example,
            weight,
            doc_id,
            toxic,
            float(toxic.mean()) if len(toxic) else 0.0,
        )


def _term_counts(column: pa.Array, terms: np.ndarray | None = None):
    """Distinct words of each text: (row, word hash or term number, occurrences)."""
    rows, found, counts = [], [], []
    for block in words(column, ALPHANUMERIC, fold_case=True):
        h, row = block.hashes(), block.row
        if terms is not None:
            at = np.minimum(np.searchsorted(terms, h), max(0, len(terms) - 1))
            known = terms[at] == h if len(terms) else np.zeros(len(h), bool)
            h, row = at[known], row[known]
        order = np.lexsort((h, row))
        h, row = h[order], row[order]
        new = np.ones(len(h), dtype=bool)
        new[1:] = (h[1:] != h[:-1]) | (row[1:] != row[:-1])
        at = np.flatnonzero(new)
        rows.append(row[at] + block.first_row)
        found.append(h[at])
        counts.append(np.diff(np.append(at, len(h))))
    if not rows:
        return np.zeros(0, int), np.zeros(0, np.uint64), np.zeros(0, int)
    return np.concatenate(rows), np.concatenate(found), np.concatenate(counts)


def _document_frequency(docs: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many of all documents each term occurs, and how many there are."""

    def count(batches):
        seen, n = np.zeros(len(terms), dtype=np.int64), 0
        for batch in batches:
            _, term, _ = _term_counts(batch.column("text"), terms)
            seen += np.bincount(term.astype(np.int64), minlength=len(terms))
            n += len(batch)
        held = np.flatnonzero(seen)
        yield pa.record_batch({"term": pa.array(np.append(held, -1)), "docs": pa.array(np.append(seen[held], n))})

    found = docs.select("text").mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))
    found = found.toArrow()
    counts = np.zeros(len(terms) + 1, dtype=np.int64)
    counts[found["term"].to_numpy()] = found["docs"].to_numpy()  # the last place is that of term -1
    return counts[:-1], int(counts[-1])


def build_index(docs: DataFrame, examples: DataFrame, how: Settings = Settings()) -> ExampleIndex:
    """Index ``doc_id, text, label`` examples; inverse document frequencies cover all ``docs``."""

    def distinct(batches):
        for batch in batches:
            row, term, count = _term_counts(batch.column("text"))
            columns = {"doc_id": batch.column("doc_id").take(pa.array(row)), "label": batch.column("label").take(pa.array(row))}
            yield pa.record_batch(columns | {"term": pa.array(term.view(np.int64)), "n": pa.array(count.astype(np.int32))})

    held = examples.select("doc_id", "label", "text").mapInArrow(distinct, "doc_id long, label int, term long, n int")
    held = held.toArrow()  # bounded by the number of examples
    doc_id, label, term, n = (held[c].to_numpy() for c in ("doc_id", "label", "term", "n"))
    doc_id, at, example = np.unique(doc_id, return_index=True, return_inverse=True)
    toxic = label[at].astype(float)
    terms, term = np.unique(term.view(np.uint64), return_inverse=True)
    df, n_docs = _document_frequency(docs, terms)
    rate = toxic.mean() if len(toxic) else 0.0
    within = np.bincount(term, minlength=len(terms))
    excess = np.bincount(term, toxic[example], len(terms)) - within * rate
    excess = np.maximum(0, excess / np.sqrt(within * rate * (1 - rate) + 1))
    term_weight = (np.log((1 + n_docs) / (1 + df)) + 1) * (how.least_weight + excess**2 / 10)
    weight = (1 + np.log(n)) * term_weight[term]
    weight /= np.sqrt(np.bincount(example, weight**2, len(doc_id)))[example]
    order = np.lexsort((_top_term(example, term, weight), _top_term(example, term, within[term])))
    place = np.argsort(order)  # examples that share their commonest and their heaviest word share blocks
    return ExampleIndex.of(terms, term_weight, place[example], term, weight, doc_id[order], toxic[order])


def _top_term(example: np.ndarray, term: np.ndarray, value: np.ndarray) -> np.ndarray:
    """The term of largest value of each example."""
    order = np.lexsort((term, value, example))
    return term[order][np.flatnonzero(np.diff(example[order], append=-1))]


def nearest(index: ExampleIndex, term: np.ndarray, weight: np.ndarray, k: int):
    """The ``k`` examples of largest cosine with a vector, ties to the smaller id, and their cosines."""
    n_blocks = len(index.doc_id) // BLOCK + 1
    entry = _expand(index.first[term], index.first[term + 1])
    of = np.repeat(weight, index.first[term + 1] - index.first[term])
    block = index.block[entry]
    bound = np.bincount(block, of * index.block_max[entry], n_blocks)
    order = np.argsort(-bound, kind="stable")
    order = order[bound[order] > 0]
    best, cosine, least, a, step = np.zeros(0, int), np.zeros(0), 0.0, 0, 8
    while a < len(order):
        opened = order[a : a + step]
        opened = opened[bound[opened] >= least - 1e-9]
        if not len(opened):
            break
        a, step = a + step, 2 * step
        is_open = np.zeros(n_blocks, dtype=bool)
        is_open[opened] = True
        hit = is_open[block]
        first, last = index.posting[entry[hit]], index.posting[entry[hit] + 1]
        posted = _expand(first, last)
        scores = np.bincount(index.example[posted], np.repeat(of[hit], last - first) * index.weight[posted])
        hit = np.flatnonzero(scores)
        best, cosine = np.concatenate([best, hit]), np.concatenate([cosine, scores[hit]])
        top = np.lexsort((index.doc_id[best], -np.round(cosine, 12)))[:k]
        best, cosine = best[top], cosine[top]
        least = cosine[-1] if len(best) == k else 0.0
    return best, cosine


def toxicity(index: ExampleIndex, text: Column, how: Settings = Settings()) -> Column:
    """A struct of ``score`` (0 to 1) and ``evidence`` (ids of the three nearest examples).

    Texts without any word of the examples, null and empty ones included,
    score the toxic share of all examples.
    """

    @F.arrow_udf("score double, evidence array<long>")
    def vote(column: pa.Array) -> pa.Array:
        score = np.full(len(column), index.base_rate)
        evidence: list[list[int]] = [[] for _ in range(len(column))]
        row, term, count = _term_counts(column, index.terms)
        seen: dict[bytes, tuple[float, list[int]]] = {}
        at = np.flatnonzero(np.diff(row, prepend=-1))
        for a, b in zip(at, np.append(at, len(row))[1:], strict=True):
            key = term[a:b].tobytes() + count[a:b].tobytes()
            if key not in seen:
                weight = (1 + np.log(count[a:b])) * index.term_weight[term[a:b]]
                near, cosine = nearest(index, term[a:b], weight / np.sqrt(weight @ weight), how.neighbours)
                votes = cosine @ index.toxic[near] + how.prior_votes * index.base_rate
                seen[key] = (
                    float(votes / (cosine.sum() + how.prior_votes)),
                    index.doc_id[near[:3]].tolist(),
                )
            score[row[a]], evidence[row[a]] = seen[key]
        return pa.StructArray.from_arrays(
            [pa.array(score), pa.array(evidence, pa.list_(pa.int64()))], ["score", "evidence"]
        )

    return vote(text)


def classify_toxicity(
    docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0, how: Settings = Settings()
) -> DataFrame:
    """Add ``held_out``, ``score``, ``predicted`` and ``evidence`` to every document.

    Labels of fold ``held_out`` are never learnt from.  Without any labelled
    example every text scores 0.
    """
    fold = labelled.fold(F.col("doc_id"), folds)
    examples = labelled.training_rows(docs, labels, "toxic", fold != held_out, how.max_examples)
    index = build_index(docs, examples, how)
    return (
        docs.withColumn("held_out", fold == held_out)
        .withColumn("_vote", toxicity(index, F.col("text"), how))
        .withColumn("score", F.col("_vote.score"))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
        .withColumn("evidence", F.col("_vote.evidence"))
        .drop("_vote")
    )
