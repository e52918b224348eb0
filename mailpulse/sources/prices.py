"""Daily share prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"


def _parsed_date() -> F.Column:
    return F.to_date(F.try_to_timestamp(F.trim(F.col("date")), F.lit(DATE_FORMAT)))


def price_load(stock_prices: DataFrame) -> DataFrame:
    """(date, close, high, low), one row per trading day with a readable date."""
    parsed = stock_prices.select(
        _parsed_date().alias("date"),
        F.col("close").cast("double"),
        F.col("high").cast("double"),
        F.col("low").cast("double"),
    )
    return parsed.where(F.col("date").isNotNull()).dropDuplicates(["date"])


def price_quarantine(stock_prices: DataFrame) -> DataFrame:
    """Rows whose date cannot be read, with the raw value."""
    return stock_prices.where(_parsed_date().isNull()).select(F.col("date").alias("raw_date"), "close")


# The price load restated in DuckDB SQL; rows equal in date are copies.
PRICE_LOAD_SQL = """
SELECT DISTINCT
    CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) AS date,
    CAST(close AS DOUBLE) AS close,
    CAST(high AS DOUBLE) AS high,
    CAST(low AS DOUBLE) AS low
FROM stock_prices
WHERE try_strptime(trim(date), '%Y-%m-%d') IS NOT NULL
"""
