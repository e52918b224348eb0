"""Mixing a corpus to target weights by raking.

Documents fall into cells by source, language and topic.  Iterative
proportional fitting scales the cells' token weights until the total of every
source, language and topic meets its target.  A document is then drawn with
the probability that gives its cell the wanted tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailpulse.session import fresh_dir

DIMENSIONS = ("source", "lang", "topic")

# Words that place a text in a topic.
TOPICS = {
    "law": ("license", "licensed", "copyright", "rights", "law", "court", "permission", "contract"),
    "technology": ("software", "code", "version", "computer", "data", "token", "server", "program"),
    "science": ("research", "study", "theory", "energy", "cell", "species", "experiment", "physics"),
    "business": ("market", "price", "company", "shares", "trade", "bank", "customer", "sales"),
}


def topic(text: Column, topics: dict[str, tuple[str, ...]] = TOPICS) -> Column:
    """The topic of which a text has most distinct words, the first on ties; else ``general``."""
    vocabulary = F.array(*(F.lit(w) for words in topics.values() for w in words))
    found = F.array_intersect(F.split(F.lower(text), r"[^a-z]+"), vocabulary)
    held = lambda words: F.size(F.array_intersect(found, F.array(*map(F.lit, words))))
    ranked = F.array(*(F.struct(held(w).alias("n"), F.lit(-i), F.lit(t).alias("t")) for i, (t, w) in enumerate(topics.items())))
    best = F.array_max(ranked)
    return F.when(best["n"] > 0, best["t"]).otherwise("general")


def stored(table: DataFrame) -> DataFrame:
    """The table, written once and read again: its size is known, so Spark picks the joins that fit it."""
    path = fresh_dir(table.sparkSession, "mix")
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def tempered_targets(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """``value, share``: shares of tokens raised to ``power``, which lifts small groups if below one."""
    sums = cells.groupBy(F.col(dimension).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("part"))
    total = sums.agg(F.sum("part")).first()[0] or 1.0
    return sums.select("value", (F.col("part") / total).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 0.005, most_rounds: int = 50) -> DataFrame:
    """Add ``weight`` to cells with ``tokens``, so that totals by each dimension meet its targets.

    Stops when no weight changes by more than ``tolerance`` of itself, or after
    ``most_rounds`` if targets contradict each other.  Values without a target
    get weight 0.  Each round is written as a table.
    """
    cells = stored(cells.withColumn("weight", F.col("tokens").cast("double")))
    targets = {dimension: stored(wanted) for dimension, wanted in targets.items()}
    for _ in range(most_rounds):
        fitted = cells.withColumn("before", F.col("weight"))
        for dimension, wanted in targets.items():
            sums = fitted.groupBy(F.col(dimension).alias("value")).agg(F.sum("weight").alias("total"))
            scale = sums.join(wanted, "value", "left").select(
                F.col("value").alias(dimension),
                F.when(F.col("total") > 0, F.coalesce("share", F.lit(0.0)) / F.col("total")).otherwise(0.0).alias("scale"),
            )
            fitted = fitted.join(scale, dimension).withColumn("weight", F.col("weight") * F.col("scale")).drop("scale")
        fitted = stored(fitted)
        change = fitted.agg(F.max(F.abs(F.col("weight") - F.col("before")) / F.greatest("before", F.lit(1e-300)))).first()[0]
        cells = fitted.drop("before")
        if change is None or change <= tolerance:
            break
    return cells


def mix_corpus(docs: DataFrame, keep: float = 0.5, power: float = 0.7, seed: int = 1) -> DataFrame:
    """A sample with about ``keep`` of the tokens, raked to tempered targets.

    Adds ``probability``, with which the document was drawn, and ``repeat``,
    how often to train on it: above 1 where a cell has fewer tokens than it
    should give.  The draw is by a hash of the id (of the text where that is
    null), so reruns agree.  A null source or language is a group of its own.
    Texts without words are left out.  The columns are replaced if present.
    """
    group = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    words = F.split(F.trim(F.col("text")), r"\s+")
    placed = docs.select(
        F.struct(*(F.col(c) for c in docs.columns if c not in ("probability", "repeat"))).alias("doc"),
        group("source"), group("lang"), topic(F.col("text")).alias("topic"), F.size(words).alias("tokens"),
    ).where(F.trim("text") != "")
    cells = stored(placed.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")))
    raked = rake(cells, {d: tempered_targets(cells, d, power) for d in DIMENSIONS})
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    rates = stored(raked.select(*DIMENSIONS, (F.col("weight") * total * keep / F.col("tokens")).alias("rate")))
    chance = F.pmod(F.xxhash64(F.coalesce("doc.doc_id", F.xxhash64("doc.text")), F.lit(seed)), F.lit(1 << 40)) / (1 << 40)
    return (
        placed.join(rates, list(DIMENSIONS))
        .where(chance < F.col("rate"))
        .select("doc.*", F.least("rate", F.lit(1.0)).alias("probability"), F.greatest("rate", F.lit(1.0)).alias("repeat"))
    )
