"""Benchmark passages in training texts, found by spaced seeds.

A seed is a fixed mask over neighbouring words: the hash of the kept positions
ignores the others, so it survives substituted words.  Seeds of the benchmark
are joined with seeds at every word of the training texts.  A shared seed fixes
how the two texts line up, and the item is then compared word by word, as a
whole and stretch by stretch.  Short items are searched for by all their words.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailpulse.session import fresh_dir

# With four fifths of the words in place, at least one of these fits into every
# item of SHORT words or more, wherever the substituted words are.
MASKS = ("1111", "11011")
SHORT = 6
SHIFT = 2  # words that may be inserted or missing between a seed and another word


@dataclass(frozen=True)
class Overlap:
    """What counts as a leak: this share of an item's words in place, or this many,

    or this share of any ``stretch`` neighbouring words of it.
    """

    share: float = 0.8
    words: int = 25
    stretch: int = 20


def word_numbers(text: Column) -> Column:
    """A hash for each lower-case run of letters and digits; null gives none."""
    lower = F.lower(F.coalesce(text, F.lit("")))
    words = F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _seeds(texts: DataFrame, masks: dict[str, Column | bool]) -> DataFrame:
    """Add ``at`` (from 0) and ``seed``: one row for each word and mask that fits there and may be used."""
    size = F.size("words")
    last = size - min(len(m.lstrip("=")) for m in masks)
    placed = texts.withColumn("at", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))))
    hashes = []
    for name, used in masks.items():
        mask = name.lstrip("=")
        kept = (F.get("words", F.col("at") + i) for i, keep in enumerate(mask) if keep == "1")
        salt = F.lit(int(mask, 2) * (-1 if name != mask else 1))
        hashes.append(F.when(F.lit(used) & (F.col("at") + len(mask) <= size), F.xxhash64(salt, *kept)))
    return placed.withColumn("seed", F.explode(F.array(*hashes))).where("seed is not null")


def _in_place(item: Column, words: Column, begin: Column, stretch: int) -> Column:
    """How many words of the item stand in place, and how many at most in a stretch of it."""

    def stands(word: Column, i: Column) -> Column:
        near = [F.coalesce(F.get(words, begin + i + s) == word, F.lit(False)) for s in range(-SHIFT, SHIFT + 1)]
        return reduce(or_, near)

    count = lambda flags: F.size(F.filter(flags, lambda x: x))
    parts = lambda flags: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(flags) - stretch + 1, F.lit(1))),
        lambda first: count(F.slice(flags, first, stretch)),
    )
    counted = lambda flags: F.struct(count(flags).alias("matched"), F.array_max(parts(flags)).alias("densest"))
    return F.transform(F.array(F.transform(item, stands)), counted)[0]


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, leak: Overlap = Overlap()
) -> DataFrame:
    """``doc_id, item_id, begin, matched, share`` of every item found in a document.

    ``begin`` is the word of the document where the item would start, ``matched``
    the number of its words found in place, give or take ``SHIFT`` words.  Items
    of fewer than ``SHORT`` words must stand there word for word; null and empty
    ones are never found.  Repeated rows on either side count once.
    """
    keyed = lambda rows, name, key: rows.select(
        name, word_numbers(F.col("text")).alias("words")
    ).withColumn(key, F.xxhash64("words"))
    items, texts = keyed(benchmark, "item_id", "item_key").distinct(), keyed(docs, "doc_id", "text_key")
    size = F.size("words")
    short = [r.n for r in items.select(size.alias("n")).where(F.col("n").between(1, SHORT - 1)).distinct().collect()]
    # A mask named with "=" stands for a whole item.
    masks = {m: size >= SHORT for m in MASKS} | {"=" + "1" * n: size == n for n in sorted(short)}
    seeds = _seeds(items, masks).select("seed", "item_key", F.col("at").alias("item_at")).distinct()
    begin = (F.col("at") - F.col("item_at")).alias("begin")
    hits = _seeds(texts, dict.fromkeys(masks, True)).select("seed", "text_key", "at").join(seeds, "seed")
    # Only places are joined by seed.  Once they are written, Spark knows how
    # many there are, and fetches the words of the texts that have any.
    path = fresh_dir(docs.sparkSession, "benchmark_hits")
    hits.select("text_key", "item_key", begin).distinct().write.parquet(path)
    hits = docs.sparkSession.read.parquet(path)
    both = texts.join(hits, "text_key").join(items.withColumnRenamed("words", "item"), "item_key")
    found = _in_place(F.col("item"), F.col("words"), F.col("begin"), leak.stretch)
    aligned = (
        both.select("doc_id", "item_id", "begin", found.alias("found"), F.size("item").alias("n"))
        .groupBy("doc_id", "item_id", "begin")
        .agg(F.max("found.matched").alias("matched"), F.max("found.densest").alias("densest"), F.max("n").alias("n"))
    )
    n, matched = F.col("n"), F.col("matched")
    enough = (matched >= F.least(F.ceil(n * leak.share), F.lit(leak.words))) | (
        (n >= leak.stretch) & (F.col("densest") >= leak.stretch * leak.share)
    )
    return aligned.where(F.when(n < SHORT, matched == n).otherwise(enough)).select(
        "doc_id", "item_id", "begin", "matched", (matched / n).alias("share")
    )


def contaminated(overlaps: DataFrame) -> DataFrame:
    """One row per document that holds benchmark items: which, and how completely."""
    return overlaps.groupBy("doc_id").agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        F.countDistinct("item_id").alias("n_items"),
        F.max("matched").alias("matched"),
        F.max("share").alias("share"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; rows without an id stay."""
    leaks = benchmark_overlaps(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)
