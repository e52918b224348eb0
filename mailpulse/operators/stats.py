"""Correlations, summaries and histograms of daily series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailpulse.config import OVERALL_SERIES, STATS_FIRST_DAY, STATS_LAST_DAY
from mailpulse.operators.ranking import global_rank
from mailpulse.operators.series import date_range_filter, dated


def pearson(x: str, y: str) -> Column:
    """Pearson r over rows with both values; NULL for < 2 rows or zero variance.

    Built from the regression sums rather than ``corr`` so that a constant
    column gives NULL instead of a division error.
    """
    sxy = F.regr_sxy(F.col(y), F.col(x))
    spread = F.sqrt(F.regr_sxx(F.col(y), F.col(x)) * F.regr_syy(F.col(y), F.col(x)))
    return F.try_divide(sxy, spread)


def pair_count(x: str, y: str) -> Column:
    return F.regr_count(F.col(y), F.col(x))


def mailbox_correlation(series: DataFrame, mailboxes: DataFrame) -> DataFrame:
    """(mailbox, correlation, points) of close against raw daily sentiment, 1998-2002."""
    window = date_range_filter(series, STATS_FIRST_DAY, STATS_LAST_DAY)
    per = window.groupBy("mailbox").agg(
        pearson("close", "sentiment").alias("correlation"), pair_count("close", "sentiment").alias("points")
    )
    return mailboxes.select("mailbox").join(per, "mailbox", "left").select(
        "mailbox", "correlation", F.coalesce(F.col("points"), F.lit(0)).cast("long").alias("points")
    )


def correlation_rank(correlations: DataFrame) -> DataFrame:
    """(rank, mailbox, correlation, points): best first, undefined last, then rounded."""
    ranked = global_rank(correlations, [F.desc_nulls_last("correlation"), F.asc("mailbox")])
    return ranked.select("rank", "mailbox", F.bround("correlation", 3).alias("correlation"), "points")


def correlation_report(series: DataFrame, mailboxes: DataFrame) -> DataFrame:
    return correlation_rank(mailbox_correlation(series, mailboxes))


def grouped_correlation(series: DataFrame, groups: DataFrame, x: str, y: str) -> DataFrame:
    """(group columns, correlation, points) of two columns, for every row of ``groups``.

    A column whose values differ by less than 1e-9 has no correlation: what
    spread it shows is rounding.
    """
    keys = groups.columns
    pairs = series.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    varies = [F.max(c) - F.min(c) >= 1e-9 for c in (x, y)]
    per = pairs.groupBy(*keys).agg(
        F.when(varies[0] & varies[1], pearson(x, y)).alias("correlation"), F.count("*").alias("points")
    )
    return groups.join(per, keys, "left").fillna(0, ["points"])


def score_correlations(scored: DataFrame, scores: list[str], mailboxes: DataFrame, prices: DataFrame) -> DataFrame:
    """(mailbox, score, correlation, points): how daily means of several scores follow the close.

    ``scored`` has one column for each score; the company comes as mailbox FULL.
    """
    each = F.explode(F.array(*(F.struct(F.lit(s).alias("score"), F.col(s).cast("double").alias("value")) for s in scores)))
    owner = F.explode(F.array("mailbox", F.lit(OVERALL_SERIES))).alias("mailbox")
    rows = dated(scored, STATS_FIRST_DAY, STATS_LAST_DAY).select("mailbox", "date", each.alias("s"))
    daily = rows.select(owner, "date", "s.*").groupBy("mailbox", "score", "date").agg(F.avg("value").alias("value"))
    names = mailboxes.select(F.explode(F.array("mailbox", F.lit(OVERALL_SERIES))).alias("mailbox")).distinct()
    groups = names.select("mailbox", F.explode(F.array(*map(F.lit, scores))).alias("score"))
    return grouped_correlation(daily.join(prices, "date"), groups, "close", "value")


def series_correlation(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row (correlation, points) for two columns of one series."""
    return df.agg(pearson(x, y).alias("correlation"), pair_count(x, y).alias("points"))


def series_summary(smoothed: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max per column."""
    long = smoothed.select(
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("column"), F.col(src).alias("v")) for name, src in columns.items()])
        ).alias("c")
    ).select("c.*")
    names = smoothed.sparkSession.createDataFrame([(n,) for n in columns], "column string")
    stats = long.where(F.col("v").isNotNull()).groupBy("column").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.percentile("v", F.lit(0.25)).alias("p25"),
        F.percentile("v", F.lit(0.5)).alias("p50"),
        F.percentile("v", F.lit(0.75)).alias("p75"),
        F.max("v").alias("max"),
    )
    return names.join(stats, "column", "left").select(
        "column",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        "p25",
        "p50",
        "p75",
        "max",
    )


def sentiment_histogram(values: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """(bin, lo, hi, n): equal-width bins over the values' own range, all bins output.

    The range is one aggregate row; the value M falls in the last bin and a
    constant column puts everything in bin 1 with width 0.
    """
    v = values.select(F.col(column).alias("v")).where(F.col("v").isNotNull())
    spark = values.sparkSession
    b = v.agg(F.min("v").alias("m"), F.max("v").alias("M")).first()
    if b.m is None:
        return spark.createDataFrame([], "bin int, lo double, hi double, n long")
    m, w = float(b.m), (float(b.M) - float(b.m)) / bins
    raw_bin = F.least(F.lit(bins), 1 + F.floor((F.col("v") - F.lit(m)) / F.lit(w))) if w > 0 else F.lit(1)
    counts = v.select(raw_bin.cast("int").alias("bin")).groupBy("bin").count()
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(m) + (F.col("bin") - 1) * F.lit(w)).alias("lo"),
        (F.lit(m) + F.col("bin") * F.lit(w)).alias("hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("n"),
    )
