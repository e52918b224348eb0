"""Sentence splitting and lexicon-based sentiment classes.

A sentence's class is 2 plus the summed weights of its words found in a word
list, clamped to 0..4; a message's sentiment is the mean class of the
sentences in the first 250 characters of its body.  The word list is a small
fixed table, so by default it becomes hash-set membership tests inside the
row expression: every message is scored where it lies, with no shuffle.  A
word list too large to inline is joined instead, with the same results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailpulse.config import MAX_CLASS, MAX_INLINE_ROWS, MAX_SENTENCE_CHARS, MIN_CLASS, NEUTRAL_CLASS
from mailpulse.functions.text import sentences, words


def clamp_class(total: Column) -> Column:
    return F.least(F.greatest(total + NEUTRAL_CLASS, F.lit(MIN_CLASS)), F.lit(MAX_CLASS))


@dataclass(frozen=True)
class Lexicon:
    """A weighted word list, inlined by weight when small enough."""

    terms: DataFrame
    by_weight: dict[int, list[str]] | None

    @classmethod
    def build(cls, terms: DataFrame, max_inline: int = MAX_INLINE_ROWS) -> "Lexicon":
        rows = terms.select("term", "weight").where("weight != 0").limit(max_inline + 1).collect()
        if len(rows) > max_inline:
            return cls(terms, None)
        by_weight: dict[int, list[str]] = {}
        for r in rows:
            by_weight.setdefault(int(r.weight), []).append(r.term)
        return cls(terms, by_weight)

    def word_weight(self, word: Column) -> Column:
        expr = F.lit(0)
        for weight, terms in sorted(self.by_weight.items()):
            expr = F.when(word.isin(terms), F.lit(weight)).otherwise(expr)
        return expr

    def sentence_class(self, sentence: Column) -> Column:
        total = F.aggregate(words(sentence), F.lit(0), lambda acc, w: acc + self.word_weight(w))
        return clamp_class(total)


def sentence_split(messages: DataFrame, max_chars: int = MAX_SENTENCE_CHARS) -> DataFrame:
    """(message_id, pos, sentence) for the first ``max_chars`` code points of each body."""
    return messages.select(
        "message_id", F.posexplode(sentences(F.col("body"), max_chars)).alias("pos", "sentence")
    ).withColumn("pos", F.col("pos").cast("int"))


def sentence_scores_by_join(sents: DataFrame, terms: DataFrame) -> DataFrame:
    """(message_id, pos, score) by joining sentence words with the word list."""
    tokens = sents.select("message_id", "pos", F.explode(words(F.col("sentence"))).alias("term"))
    sums = tokens.join(terms.select("term", "weight"), "term").groupBy("message_id", "pos").agg(
        F.sum("weight").alias("total")
    )
    return sents.join(sums, ["message_id", "pos"], "left").select(
        "message_id", "pos", clamp_class(F.coalesce(F.col("total"), F.lit(0))).cast("int").alias("score")
    )


def sentence_score(sents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(message_id, pos, score) for a table of sentences."""
    if lexicon.by_weight is None:
        return sentence_scores_by_join(sents, lexicon.terms)
    return sents.select("message_id", "pos", lexicon.sentence_class(F.col("sentence")).cast("int").alias("score"))


def class_lists(messages: DataFrame, lexicon: Lexicon, max_chars: int = MAX_SENTENCE_CHARS) -> DataFrame:
    """Messages plus ``classes``: the class of each of their sentences, in order."""
    if lexicon.by_weight is not None:
        return messages.withColumn(
            "classes", F.transform(sentences(F.col("body"), max_chars), lexicon.sentence_class)
        )
    scores = sentence_scores_by_join(sentence_split(messages, max_chars), lexicon.terms)
    lists = scores.groupBy("message_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("pos", "score"))), lambda s: s["score"]).alias("classes")
    )
    return messages.join(lists, "message_id", "left").withColumn(
        "classes", F.coalesce(F.col("classes"), F.array().cast("array<int>"))
    )


def mean_class(classes: Column) -> Column:
    """Unweighted mean of a class list; NULL for an empty list."""
    n = F.size(classes)
    total = F.aggregate(classes, F.lit(0).cast("long"), lambda acc, c: acc + c)
    return F.when(n > 0, total / n)


def score_messages(messages: DataFrame, lexicon: Lexicon, max_chars: int = MAX_SENTENCE_CHARS) -> DataFrame:
    """The scored table: merged recipients and sentiment, without the body."""
    scored = class_lists(messages, lexicon, max_chars)
    return scored.select(
        "mailbox",
        "message_id",
        "sent_at",
        "senders",
        F.concat("to", "cc", "bcc").alias("recipients"),
        "subject",
        mean_class(F.col("classes")).alias("sentiment"),
    )


def polarity_vote(messages: DataFrame, lexicon: Lexicon, pivots=(0, NEUTRAL_CLASS)) -> DataFrame:
    """(message_id, pivot, vote): sign of (classes above pivot - classes below)."""
    scored = class_lists(messages, lexicon)
    pivot = F.explode(F.array(*[F.lit(p) for p in pivots])).alias("pivot")
    with_pivot = scored.select("message_id", "classes", pivot)
    above = F.size(F.filter("classes", lambda c: c > F.col("pivot")))
    below = F.size(F.filter("classes", lambda c: c < F.col("pivot")))
    return with_pivot.select("message_id", "pivot", F.signum(above - below).cast("int").alias("vote"))


