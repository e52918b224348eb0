"""From raw documents to a training mix, in stages that each write what they keep.

``run`` applies the stages of ``STAGES`` in turn.  Each is a function of
``(spark, docs, data_dir)``; its result is written as a table in the session's
checkpoint folder and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailpulse.llm.decontamination import drop_contaminated
from mailpulse.llm.mixing import mix_corpus
from mailpulse.llm.pii import redact_personal_data
from mailpulse.llm.quality import drop_low_quality
from mailpulse.llm.simhash import drop_near_duplicates
from mailpulse.session import fresh_dir
from mailpulse.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return drop_low_quality(docs, read_table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return redact_personal_data(docs)


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics meet their target weights."""
    return mix_corpus(docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("mixing", mixing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix made from the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
