"""Spam filtering with TF-IDF weights and multinomial naive Bayes.

The model is kept relational: an IDF table and a per-term likelihood table.
Training is a handful of group-bys, scoring is a join on the term and a sum
per document, so neither the vocabulary nor the corpus has to fit on one
machine.  The hashed-feature variant uses Spark ML's ``HashingTF``.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailpulse.config import MAX_INLINE_ROWS, SPAM_THRESHOLD, SPLIT_SEED, TRAIN_FRACTION
from mailpulse.functions.text import hash_fraction_below
from mailpulse.sources.corpus import CORPUS_LOAD_SQL, HAM, SPAM

log = logging.getLogger(__name__)


# Inflections, tried in order; the first that applies wins.  What is left of a
# verb holds a vowel, so "string" and "red" stay.
STEM_RULES = (
    (r"^(.{2,})ie[sd]$", "$1y"),
    (r"^(.*[aeiouy].*s)ses$", "$1s"),
    (r"^(.*[aeiouy].*)eed$", "$1ee"),
    (r"^(.*[aeiouy].*)ing$", "$1"),
    (r"^(.*[aeiouy].*)(?<!e)ed$", "$1"),
    (r"^(.{2,}[^isu])s$", "$1"),
)
# Endings that inflected forms lose or double: run, running; move, moving.
STEM_ENDINGS = ((r"([b-df-hj-np-tv-z])\1$", "$1"), (r"^(.*[aeiouy].*)e$", "$1"))


def stop_word_list(stop_words: DataFrame, limit: int = MAX_INLINE_ROWS) -> list[str] | None:
    """The stop words as a list, or None when there are more than ``limit``."""
    words = [r.word for r in stop_words.select("word").limit(limit + 1).collect()]
    return words if len(words) <= limit else None


# One whole space-separated token that is always dropped: shorter than two
# characters, all digits, or a run of one punctuation mark.  The
# look-arounds pin the match to token boundaries (start, end or a space).
DROPPED_TOKEN = r"(?<![^ ])(?:[^ ]?|[0-9]+|([-,._/@%$!?=:'()])\1*)(?![^ ])"


def token_list(text: Column, stop: list[str], skip_first_line: bool) -> Column:
    """Kept tokens of a text, in order, repeats kept.

    Tokens dropped for their shape are erased with one regular expression
    over the whole text before splitting; stop words are then removed with a
    hash-set membership test.
    """
    if skip_first_line:
        cut = F.instr(text, "\n")
        text = F.when(cut > 0, text.substr(cut + 1, F.length(text)))
    joined = F.regexp_replace(text, "\n", " ")
    tokens = F.array_remove(F.split(F.regexp_replace(joined, DROPPED_TOKEN, ""), " "), "")
    if stop:
        tokens = F.filter(tokens, lambda t: ~t.isin(stop))
    return F.coalesce(tokens, F.array().cast("array<string>"))


def drop_stop_words_by_join(listed: DataFrame, stop_words: DataFrame, key: str) -> DataFrame:
    """Remove stop words from token lists with an anti-join, keeping token order.

    Used when the stop list is too large to inline; each list is rebuilt
    from its own tokens, so a group is never larger than one document.
    """
    tokens = listed.select(key, F.posexplode("tokens").alias("pos", "token"))
    kept = tokens.join(stop_words.select(F.col("word").alias("token")), "token", "left_anti")
    lists = kept.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("pos", "token"))).alias("_t"))
    rebuilt = F.coalesce(F.transform("_t", lambda t: t["token"]), F.array().cast("array<string>"))
    return listed.drop("tokens").join(lists, key, "left").withColumn("tokens", rebuilt).drop("_t")


def corpus_tokenize(
    docs: DataFrame,
    stop_words: DataFrame,
    skip_first_line: bool = True,
    key: str = "doc_id",
    max_inline: int = MAX_INLINE_ROWS,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """(key, carried columns, tokens) after dropping stop words, punctuation runs, short and numeric tokens."""
    stop = stop_word_list(stop_words, max_inline)
    text_col = "text" if "text" in docs.columns else "body"
    if stop is not None:
        return docs.select(key, *carry, token_list(F.col(text_col), stop, skip_first_line).alias("tokens"))
    listed = docs.select(key, *carry, token_list(F.col(text_col), [], skip_first_line).alias("tokens"))
    return drop_stop_words_by_join(listed, stop_words, key)


def stem(token: Column) -> Column:
    """A base form that the inflected forms of a word share; it need not be a word itself."""
    out = token
    for pattern, repl in reversed(STEM_RULES):
        out = F.when(token.rlike(pattern), F.regexp_replace(token, pattern, repl)).otherwise(out)
    for pattern, repl in STEM_ENDINGS:
        out = F.regexp_replace(out, pattern, repl)
    return out


def corpus_stem(tokens: DataFrame) -> DataFrame:
    """Tokens with plurals and verb forms reduced to a common base form."""
    return tokens.withColumn("tokens", F.transform("tokens", stem))


def term_frequency(tokens: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, term, tf): occurrences of each term per document."""
    return tokens.select(key, F.explode("tokens").alias("term")).groupBy(key, "term").agg(
        F.count(F.lit(1)).alias("tf")
    )


def idf_fit(tf: DataFrame, n_docs: int) -> DataFrame:
    """(term, df, idf) with idf = ln((N + 1) / (df + 1)) and no minimum frequency."""
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return df.withColumn("idf", F.log((F.lit(n_docs) + 1.0) / (F.col("df") + 1.0)))


def tfidf_transform(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """(doc_id, term, weight = tf * idf); terms unknown to the IDF table are dropped."""
    return tf.join(idf.select("term", "idf"), "term").select(
        "doc_id", "term", (F.col("tf") * F.col("idf")).alias("weight")
    )


def train_test_split(
    docs: DataFrame, seed: int = SPLIT_SEED, fraction: float = TRAIN_FRACTION, keep_text: bool = False
) -> DataFrame:
    """(doc_id, label, train[, text]): unstratified split by a seeded hash of doc_id."""
    train = hash_fraction_below(F.col("doc_id"), seed, fraction).alias("train")
    return docs.select("doc_id", "label", train, *(["text"] if keep_text else []))


@dataclass(frozen=True)
class SpamModel:
    """priors: (label, prior); terms: (term, idf, ll_spam, ll_ham)."""

    priors: DataFrame
    terms: DataFrame

    def save(self, path: str) -> None:
        self.priors.write.mode("overwrite").parquet(f"{path}/priors")
        self.terms.write.mode("overwrite").parquet(f"{path}/terms")

    @classmethod
    def load(cls, spark, path: str) -> "SpamModel":
        return cls(spark.read.parquet(f"{path}/priors"), spark.read.parquet(f"{path}/terms"))

    def likelihoods(self) -> DataFrame:
        """(label, term, prior, log_likelihood), one row per class and term."""
        long = self.terms.select(
            "term",
            F.explode(
                F.array(
                    F.struct(F.lit(SPAM).alias("label"), F.col("ll_spam").alias("ll")),
                    F.struct(F.lit(HAM).alias("label"), F.col("ll_ham").alias("ll")),
                )
            ).alias("c"),
        ).select("c.label", "term", F.col("c.ll").alias("log_likelihood"))
        return long.join(F.broadcast(self.priors), "label").select("label", "term", "prior", "log_likelihood")


def spam_train(train: DataFrame) -> SpamModel:
    """Multinomial naive Bayes with smoothing 1 on TF-IDF weights of (doc_id, label, tokens).

    A term's IDF is the same in every document, so its weight in a class is
    its IDF times its count there, and one group per term yields both.
    """
    counts = {r.label: r["count"] for r in train.groupBy("label").count().collect()}
    n_docs = sum(counts.values())
    tf = train.select("doc_id", "label", F.explode("tokens").alias("term")).groupBy("doc_id", "label", "term").count()
    in_class = lambda label: F.sum(F.when(F.col("label") == label, F.col("count")).otherwise(0))
    per_term = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"), in_class(SPAM).alias("n_spam"), in_class(HAM).alias("n_ham"))
    idf = F.log((F.lit(n_docs) + 1.0) / (F.col("df") + 1.0))
    weights = per_term.select("term", idf.alias("idf"), (idf * F.col("n_spam")).alias("w_spam"), (idf * F.col("n_ham")).alias("w_ham"))
    totals = weights.agg(F.sum("w_spam").alias("spam"), F.sum("w_ham").alias("ham"), F.count(F.lit(1)).alias("v")).first()
    likelihood = lambda weight, total: F.log((F.col(weight) + 1.0) / F.lit(float(total or 0.0) + totals.v))
    terms = weights.select(
        "term", "idf", likelihood("w_spam", totals.spam).alias("ll_spam"), likelihood("w_ham", totals.ham).alias("ll_ham")
    )
    priors = [(label, math.log((counts.get(label, 0) + 1.0) / (n_docs + 2.0))) for label in (SPAM, HAM)]
    return SpamModel(train.sparkSession.createDataFrame(priors, "label double, prior double"), terms)


def class_scores(tokens: DataFrame, model: SpamModel, key: str) -> DataFrame:
    """Texts with s_spam and s_ham for their tokens: log prior plus the weighted log likelihoods of known terms."""
    pri = {r.label: r.prior for r in model.priors.collect()}
    # A repeated word adds its weight each time. Counting words first would hold every word of every text in memory.
    sums = tokens.select(key, F.explode("tokens").alias("term")).join(model.terms, "term").groupBy(key).agg(
        F.sum(F.col("idf") * F.col("ll_spam")).alias("x_spam"), F.sum(F.col("idf") * F.col("ll_ham")).alias("x_ham")
    )
    others = tokens.drop("tokens")
    return others.join(sums, key, "left").select(
        *others.columns,
        (F.lit(pri[SPAM]) + F.coalesce(F.col("x_spam"), F.lit(0.0))).alias("s_spam"),
        (F.lit(pri[HAM]) + F.coalesce(F.col("x_ham"), F.lit(0.0))).alias("s_ham"),
    )


def spam_probability(s_spam: Column, s_ham: Column) -> Column:
    """exp(s_spam) / (exp(s_spam) + exp(s_ham)), computed without overflow."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(s_ham - s_spam))


def spam_score(tokens: DataFrame, model: SpamModel, key: str = "doc_id") -> DataFrame:
    """(key, carried columns, spam_probability, prediction); ties predict spam."""
    s = class_scores(tokens, model, key)
    return s.select(
        *tokens.drop("tokens").columns,
        spam_probability(F.col("s_spam"), F.col("s_ham")).alias("spam_probability"),
        F.when(F.col("s_spam") >= F.col("s_ham"), F.lit(SPAM)).otherwise(F.lit(HAM)).alias("prediction"),
    )


def spam_accuracy(predictions: DataFrame) -> DataFrame:
    """(n, accuracy): share of rows whose prediction equals the label."""
    return predictions.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    )


def spam_filter(messages: DataFrame, stop_words: DataFrame, model: SpamModel, threshold: float = SPAM_THRESHOLD) -> DataFrame:
    """Messages whose spam probability is below ``threshold``, with that probability."""
    carry = tuple(c for c in messages.columns if c != "message_id")
    tokens = corpus_tokenize(messages, stop_words, skip_first_line=False, key="message_id", carry=carry)
    return spam_score(tokens, model, key="message_id").drop("prediction").where(F.col("spam_probability") < threshold)


def hashed_term_frequency(tokens: DataFrame, num_features: int = 2**20) -> DataFrame:
    """(doc_id, n_tokens, features): raw counts in hashed buckets via Spark ML."""
    from pyspark.ml.feature import HashingTF

    hasher = HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features)
    return hasher.transform(tokens).select("doc_id", F.size("tokens").alias("n_tokens"), "features")


# Tokenising, counting and IDF restated in DuckDB SQL over spam_corpus and
# stop_words.  RE2 has no back-references, so a punctuation run is spelled
# out as one alternative per mark.
CORPUS_TOKENIZE_SQL = f"""
WITH docs AS ({CORPUS_LOAD_SQL}),
stops AS (SELECT list(word) AS words FROM stop_words),
bodies AS (
    SELECT doc_id, CASE WHEN strpos(text, chr(10)) > 0 THEN substr(text, strpos(text, chr(10)) + 1) END AS body
    FROM docs
)
SELECT
    doc_id,
    coalesce(
        list_filter(
            string_split(replace(body, chr(10), ' '), ' '),
            lambda t: length(t) >= 2
                AND NOT regexp_full_match(t, '[0-9]+')
                AND NOT regexp_full_match(t, '-+|,+|\\.+|_+|/+|@+|%+|\\$+|!+|\\?+|=+|:+|''+|\\(+|\\)+')
                AND NOT list_contains(stops.words, t)
        ),
        []
    ) AS tokens
FROM bodies, stops
"""

TERM_FREQUENCY_SQL = f"""
WITH tokens AS ({CORPUS_TOKENIZE_SQL})
SELECT doc_id, term, count(*) AS tf
FROM (SELECT doc_id, unnest(tokens) AS term FROM tokens)
GROUP BY doc_id, term
"""

IDF_FIT_SQL = f"""
WITH tf AS ({TERM_FREQUENCY_SQL}),
n AS (SELECT count(*) AS docs FROM ({CORPUS_LOAD_SQL}))
SELECT term, count(*) AS df, ln((any_value(n.docs) + 1.0) / (count(*) + 1.0)) AS idf
FROM tf, n
GROUP BY term
"""

TFIDF_TRANSFORM_SQL = f"""
WITH tf AS ({TERM_FREQUENCY_SQL}), idf AS ({IDF_FIT_SQL})
SELECT tf.doc_id, tf.term, tf.tf * idf.idf AS weight
FROM tf JOIN idf USING (term)
"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT doc_id, label, CAST(('0x' || substr(md5('11:' || doc_id), 1, 8)) AS UBIGINT) < 0.6 * 4294967296 AS train
FROM ({CORPUS_LOAD_SQL})
"""
