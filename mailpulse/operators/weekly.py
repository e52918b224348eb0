"""Weekly means of the overall series, their correlation and polynomial trends."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailpulse.operators.stats import series_correlation

WEEK_ZERO = date(1998, 1, 4)
LAST_WEEK = date(2003, 1, 5)


def week_end(d) -> F.Column:
    """The date itself when a Sunday, else the next Sunday."""
    return F.next_day(F.date_sub(d, 1), "Sun")


def weekly_resample(daily: DataFrame, columns=("sentiment", "close")) -> DataFrame:
    """(week_end, means...) from the first to the last week, empty weeks as nulls."""
    weekly = daily.withColumn("week_end", week_end(F.col("date"))).groupBy("week_end").agg(
        *[F.avg(c).alias(c) for c in columns]
    )
    span = weekly.agg(F.min("week_end").alias("lo"), F.max("week_end").alias("hi"))
    weeks = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_end")
    )
    return weeks.join(weekly, "week_end", "left").select("week_end", *columns)


def mailbox_weekly(series: DataFrame) -> DataFrame:
    """(mailbox, week_end, sentiment, close): means over the days of each week in the study window."""
    weekly = series.groupBy("mailbox", week_end(F.col("date")).alias("week_end")).agg(
        F.avg("sentiment").alias("sentiment"), F.avg("close").alias("close")
    )
    return weekly_window(weekly)


def weekly_window(weekly: DataFrame, first: date = WEEK_ZERO, last: date = LAST_WEEK) -> DataFrame:
    return weekly.where(F.col("week_end").between(F.lit(first), F.lit(last)))


def weekly_correlation(weekly: DataFrame) -> DataFrame:
    """Pearson r of weekly close against weekly sentiment inside the study window."""
    return series_correlation(weekly_window(weekly), "close", "sentiment")


def weekly_polynomial_trend(weekly: DataFrame, degree: int = 4) -> DataFrame:
    """Least-squares polynomial trends of weekly sentiment and close, at every week.

    A trend is null when ``degree`` weeks or fewer have a value.
    """
    # Counting weeks from the middle of the window keeps the fit well conditioned.
    half = (LAST_WEEK - WEEK_ZERO).days / 2
    x = F.datediff("week_end", F.lit(WEEK_ZERO)) / half - 1
    powers = array_to_vector(F.array(*[F.pow(x, F.lit(i)) for i in range(1, degree + 1)]))
    fitted = weekly_window(weekly).withColumn("powers", powers)
    for column in ("sentiment", "close"):
        known = fitted.where(F.col(column).isNotNull())
        trend = f"{column}_trend"
        if known.count() > degree:
            fit = LinearRegression(featuresCol="powers", labelCol=column, predictionCol=trend, solver="normal")
            fitted = fit.fit(known).transform(fitted)
        else:
            fitted = fitted.withColumn(trend, F.lit(None).cast("double"))
    return fitted.select("week_end", "sentiment_trend", "close_trend")
