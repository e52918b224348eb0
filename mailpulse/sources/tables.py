"""Reading the study's input tables from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class MailTables:
    """The raw inputs of the study, each read lazily from ``data_dir``."""

    spark: SparkSession
    data_dir: str

    def _t(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def mail_entries(self) -> DataFrame:
        return self._t("mail_entries")

    @property
    def archive_files(self) -> DataFrame:
        return self._t("archive_files")

    @property
    def custodians(self) -> DataFrame:
        return self._t("custodians")

    @property
    def stock_prices(self) -> DataFrame:
        return self._t("stock_prices")

    @property
    def spam_corpus(self) -> DataFrame:
        return self._t("spam_corpus")

    @property
    def sentiment_terms(self) -> DataFrame:
        return self._t("sentiment_terms")

    @property
    def stop_words(self) -> DataFrame:
        return self._t("stop_words")

    @property
    def archive_volumes(self) -> DataFrame:
        return self._t("archive_volumes")

    @property
    def sentence_labels(self) -> DataFrame:
        return self._t("sentence_labels")
