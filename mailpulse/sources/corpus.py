"""The labelled spam corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A folder named exactly spam or ham directly above a ".txt" file.
LABELLED_PATH = r"(?:^|/)(spam|ham)/[^/]*\.txt$"

SPAM = 0.0
HAM = 1.0


def corpus_load(spam_corpus: DataFrame) -> DataFrame:
    """(doc_id, label, text): spam is 0.0 and ham 1.0; other files are skipped."""
    folder = F.regexp_extract(F.col("path"), LABELLED_PATH, 1)
    return spam_corpus.where(folder != "").select(
        F.col("path").alias("doc_id"),
        F.when(folder == "spam", F.lit(SPAM)).otherwise(F.lit(HAM)).alias("label"),
        "text",
    )


# The corpus load restated in DuckDB SQL.
CORPUS_LOAD_SQL = """
SELECT
    path AS doc_id,
    CAST(CASE WHEN regexp_extract(path, '(?:^|/)(spam|ham)/[^/]*\\.txt$', 1) = 'spam' THEN 0.0 ELSE 1.0 END AS DOUBLE)
        AS label,
    text
FROM spam_corpus
WHERE regexp_matches(path, '(?:^|/)(spam|ham)/[^/]*\\.txt$')
"""
