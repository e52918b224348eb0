"""JSON exports of daily series and of the correlation table, and their readers.

A series export is one JSON array of day objects ordered by date, with null
fields omitted.  The per-mailbox export writes every mailbox in one job, one
array per mailbox folder.  Each array is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailpulse.config import OVERALL_SERIES
from mailpulse.schemas import SERIES_COLUMNS, SERIES_POINT


def _array_json(cols=SERIES_COLUMNS) -> F.Column:
    return F.to_json(F.sort_array(F.collect_list(F.struct(*cols))), {"ignoreNullFields": "true"})


def series_export(series: DataFrame, path: str) -> None:
    """Write the overall series as one JSON array in one text file, replacing ``path``."""
    series.agg(_array_json().alias("value")).coalesce(1).write.mode("overwrite").text(path)


def mailbox_series_export(series: DataFrame, path: str) -> None:
    """Write one JSON array per mailbox under ``path/mailbox=<name>/`` in one job."""
    arrays = series.groupBy("mailbox").agg(_array_json().alias("value"))
    arrays.write.mode("overwrite").partitionBy("mailbox").text(path)


def _no_nan(c: str) -> F.Column:
    return F.when(~F.isnan(F.col(c)), F.col(c)).alias(c)


def read_series(spark: SparkSession, path: str, per_mailbox: bool) -> DataFrame:
    """Read exported arrays back; absent fields and NaN become NULL."""
    fields = list(SERIES_POINT.fields)
    if per_mailbox:
        fields.append(T.StructField("mailbox", T.StringType()))
    df = spark.read.schema(T.StructType(fields)).option("multiLine", "true").json(path)
    mailbox = F.col("mailbox") if per_mailbox else F.lit(OVERALL_SERIES)
    return df.select(
        mailbox.alias("mailbox"), "date", *[_no_nan(c) for c in ("sentiment", "close", "high", "low")]
    )


def series_load(spark: SparkSession, overall_path: str, mailbox_path: str) -> DataFrame:
    """The overall export (as mailbox FULL) unioned with the per-mailbox exports."""
    return read_series(spark, overall_path, False).unionByName(read_series(spark, mailbox_path, True))


def select_series(spark: SparkSession, overall_path: str, mailbox_path: str, name: str) -> DataFrame:
    """The exported series of one mailbox, or the overall one; only its file is read.  Unknown names give no rows."""
    if name == OVERALL_SERIES:
        return read_series(spark, overall_path, False)
    return read_series(spark, mailbox_path, True).where(F.col("mailbox") == name)


def correlation_export(correlations: DataFrame, path: str) -> None:
    """One JSON object keyed by column, then by mailbox."""
    obj = correlations.agg(
        F.map_from_entries(F.collect_list(F.struct("mailbox", "correlation"))).alias("stock_sentiment_corr"),
        F.map_from_entries(F.collect_list(F.struct("mailbox", "points"))).alias("points"),
    )
    obj.select(F.to_json(F.struct("stock_sentiment_corr", "points")).alias("value")).coalesce(1).write.mode(
        "overwrite"
    ).text(path)


def correlation_load(spark: SparkSession, path: str) -> DataFrame:
    """(mailbox, correlation, points) read back from a correlation export."""
    schema = "stock_sentiment_corr map<string,double>, points map<string,long>"
    obj = spark.read.schema(schema).json(path)
    corr = obj.select(F.explode("stock_sentiment_corr").alias("mailbox", "correlation"))
    points = obj.select(F.explode("points").alias("mailbox", "points"))
    return corr.join(points, "mailbox", "full").select("mailbox", "correlation", "points")
