"""The corpus operators as jobs of ``(spark, data_dir)`` over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailpulse.llm.alignment import BOTH, align_tokenizers, count_links, load_tokenizers
from mailpulse.llm.decontamination import benchmark_overlaps, contaminated
from mailpulse.llm.infilling import move_middles, restored
from mailpulse.llm.inner_products import largest_products
from mailpulse.llm.licenses import scan_licenses, summarise_notices
from mailpulse.llm.mixing import mix_corpus
from mailpulse.llm.neighbours import nearest_neighbours
from mailpulse.llm.pii import describe, find_personal_data
from mailpulse.llm.quality import classify_quality
from mailpulse.llm.repeats import remove_repeats
from mailpulse.llm.simhash import near_duplicates
from mailpulse.llm.toxicity import classify_toxicity
from mailpulse.sources.tables import read_table


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each document reads, learnt from the labelled ones."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    return classify_quality(docs, labels).select("doc_id", "held_out", "score", "predicted")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, with the labelled examples that say so."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    return classify_toxicity(docs, labels).select(
        "doc_id", "held_out", "score", "predicted", "evidence"
    )


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licence notices each document carries."""
    return summarise_notices(scan_licenses(read_table(spark, data_dir, "documents")))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    docs, benchmark = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    return contaminated(benchmark_overlaps(docs, benchmark))


def simhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by SimHash."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that stand earlier, as counts and a digest."""
    cut = remove_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data each document holds, and where."""
    found = find_personal_data(read_table(spark, data_dir, "documents"), "doc_id")
    count = lambda kind: F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, ("email", "ip", "card", "phone")),
        F.sha2(describe(F.col("base")), 256).alias("base_sha256"),
        describe(F.col("spans")).alias("spans"),
    )


def mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sample of the documents mixed to tempered source, language and topic weights."""
    return mix_corpus(read_table(spark, data_dir, "documents"))


def token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers line up in each document.

    ``tokenizer_dir`` holds both vocabularies; by default it is the folder
    that the environment variable TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabularies = load_tokenizers(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    aligned = align_tokenizers(read_table(spark, data_dir, "documents"), *vocabularies)
    digest = F.when(F.size("steps") > 0, F.sha2("groups", 256)).otherwise("")
    described = aligned.select(
        *("doc_id", "first", "second", "steps"),
        F.size("first").cast("long").alias("n_a"),
        F.size("second").cast("long").alias("n_b"),
        F.size(F.filter("steps", lambda s: s == BOTH)).cast("long").alias("n_groups"),
        F.size("steps").cast("long").alias("n_links"),
        digest.alias("groups_sha256"),
    )
    return count_links(described).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.col("best_links").alias("n_best"), F.col("link_counts").alias("count_sum"), "groups_sha256",
    )


def infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with their middle moved to the end, as lengths and digests."""
    moved = move_middles(read_table(spark, data_dir, "documents"))
    original = restored(F.col("output"), F.col("form"))
    return moved.select(
        "doc_id",
        F.col("lines").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original, 256).alias("restored_sha256"),
    )


def inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products with every fiftieth vector."""
    return largest_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
