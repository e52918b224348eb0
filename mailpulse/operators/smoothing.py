"""Order-dependent smoothing of daily series: exponential weights and gap filling.

Both measure distance in row positions of the series, not calendar days.  A
daily series holds at most one row per calendar day, so each series (the
overall one, or one mailbox's) is a group bounded by the calendar, however
much mail there is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SMOOTHED = "struct<num:double,den:double,means:array<double>>"


def ewm_means(values: Column, span: float) -> Column:
    """Exponentially weighted means of an array, with weights beta**(t - i) over its non-null x_i.

    A fold keeps the weighted sum and the weight total, which is exact and
    cannot overflow.  A null ages the weights and repeats the previous
    result; places before the first value stay null.
    """
    beta = 1.0 - 2.0 / (span + 1.0)

    def step(state: Column, value: Column) -> Column:
        num = state["num"] * beta + F.coalesce(value, F.lit(0.0))
        den = state["den"] * beta + value.isNotNull().cast("double")
        mean = F.when(den > 0, num / den)
        return F.struct(num.alias("num"), den.alias("den"), F.concat(state["means"], F.array(mean)).alias("means")).cast(SMOOTHED)

    start = F.struct(F.lit(0.0).alias("num"), F.lit(0.0).alias("den"), F.array().alias("means")).cast(SMOOTHED)
    return F.aggregate(values, start, step, lambda state: state["means"])


def ewm_smooth(series: DataFrame, keys: list[str], order: str, spans: dict[str, tuple[str, float]]) -> DataFrame:
    """Add exponentially smoothed columns, one series per value of ``keys``.

    ``spans`` maps an output column to (input column, span).  Each series
    becomes one ordered array; its size is bounded by the number of calendar
    days it covers.
    """
    rest = [order, *(c for c in series.columns if c != order and c not in keys)]
    listed = series.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(*rest))).alias("_row"))
    values = lambda source: F.transform("_row", lambda r: F.nanvl(r[source].cast("double"), F.lit(None)))
    smoothed = listed.withColumns({out: ewm_means(values(source), span) for out, (source, span) in spans.items()})
    rows = smoothed.select(*keys, F.inline(F.arrays_zip("_row", *spans)))
    return rows.select(*(F.col(c) if c in keys else F.col(f"_row.{c}") for c in series.columns), *spans)


def linear_interpolate(series: DataFrame, keys: list[str], order: str, column: str, out: str) -> DataFrame:
    """Fill inner gaps of ``column`` linearly by row position.

    Leading nulls stay null and trailing nulls take the last value.  Uses
    window functions partitioned by the series key, so it stays in the JVM.
    """
    w = Window.partitionBy(*keys).orderBy(order) if keys else Window.orderBy(order)
    pos = F.row_number().over(w)
    df = series.withColumn("_pos", pos)
    w = Window.partitionBy(*keys).orderBy("_pos") if keys else Window.orderBy("_pos")
    point = F.when(F.col(column).isNotNull(), F.struct(F.col("_pos").alias("p"), F.col(column).alias("v")))
    prev = F.last(point, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    nxt = F.first(point, ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing))
    df = df.withColumn("_prev", prev).withColumn("_next", nxt)
    a, b = F.col("_prev"), F.col("_next")
    filled = (
        F.when(F.col(column).isNotNull(), F.col(column))
        .when(a.isNotNull() & b.isNotNull(), a["v"] + (b["v"] - a["v"]) * (F.col("_pos") - a["p"]) / (b["p"] - a["p"]))
        .when(a.isNotNull(), a["v"])
    )
    return df.withColumn(out, filled).drop("_pos", "_prev", "_next")
