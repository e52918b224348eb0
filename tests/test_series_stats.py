"""Smoothing, gap filling, correlations, summaries, histograms and weeks.

pandas and numpy serve as independent oracles; Hypothesis draws series
with gaps.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mailpulse.operators import ranking, smoothing, stats, weekly
from mailpulse.operators.series import mailbox_price_join

DAY0 = dt.date(1999, 1, 1)

values = st.lists(st.one_of(st.none(), st.floats(-5, 5, allow_nan=False)), min_size=1, max_size=40)


def series_frame(spark, per_box):
    rows = []
    for box, xs in per_box.items():
        for i, v in enumerate(xs):
            rows.append((box, DAY0 + dt.timedelta(days=i), v))
    return spark.createDataFrame(rows, "mailbox string, date date, v double")


@settings(max_examples=3, deadline=None)
@given(st.lists(values, min_size=10, max_size=10))
def test_smoothing_matches_pandas(spark, drawn):
    spans = {f"s{n}": ("v", n) for n in (5, 50, 100)}
    df = series_frame(spark, {str(i): xs for i, xs in enumerate(drawn)})
    got = smoothing.ewm_smooth(df, ["mailbox"], "date", spans).toPandas().sort_values("date")
    for i, xs in enumerate(drawn):
        x = pd.Series([np.nan if v is None else v for v in xs])
        for out, (_, span) in spans.items():
            expected = x.ewm(span=span, adjust=True, ignore_na=False).mean()
            assert np.allclose(got[got.mailbox == str(i)][out].astype(float), expected, equal_nan=True)


def test_ewm_smooth_per_group_matches_pandas(spark):
    per_box = {"a": [1.0, None, 3.0, 4.0, None], "b": [None, None, 2.0], "c": [5.0]}
    df = series_frame(spark, per_box)
    out = smoothing.ewm_smooth(df, ["mailbox"], "date", {"s": ("v", 5)}).collect()
    got = {}
    for r in out:
        got.setdefault(r.mailbox, []).append((r.date, r.s))
    for box, xs in per_box.items():
        exp = pd.Series([np.nan if v is None else v for v in xs]).ewm(span=5).mean().to_numpy()
        vals = np.array([np.nan if s is None else s for _, s in sorted(got[box])])
        assert np.allclose(vals, exp, equal_nan=True)


def test_ewm_smooth_single_series(spark):
    df = series_frame(spark, {"a": [1.0, 2.0, None, 4.0]}).drop("mailbox")
    out = sorted(smoothing.ewm_smooth(df, [], "date", {"s": ("v", 5)}).collect())
    exp = pd.Series([1.0, 2.0, np.nan, 4.0]).ewm(span=5).mean().to_numpy()
    assert np.allclose([r.s for r in out], exp)


@settings(max_examples=15, deadline=None)
@given(values)
def test_linear_interpolate_matches_pandas(spark, xs):
    df = series_frame(spark, {"a": xs})
    out = smoothing.linear_interpolate(df, ["mailbox"], "date", "v", "f").orderBy("date").collect()
    exp = pd.Series([np.nan if v is None else v for v in xs]).interpolate(method="linear").to_numpy()
    got = np.array([np.nan if r.f is None else r.f for r in out])
    assert np.allclose(got, exp, equal_nan=True)


def test_pearson_matches_numpy_and_handles_degenerate(spark):
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=50), rng.normal(size=50)
    rows = [("a", float(a), float(b)) for a, b in zip(x, y)] + [("b", 1.0, 2.0), ("b", 1.0, 3.0), ("c", 1.0, None)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    out = {r.g: r for r in df.groupBy("g").agg(stats.pearson("x", "y").alias("r"), stats.pair_count("x", "y").alias("n")).collect()}
    assert out["a"].r == pytest.approx(np.corrcoef(x, y)[0, 1])
    assert out["b"].r is None and out["b"].n == 2
    assert out["c"].r is None and out["c"].n == 0


def test_series_summary_matches_pandas(spark):
    v = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, None]
    df = spark.createDataFrame([(x, x * 2 if x else None) for x in v], "a double, b double")
    out = {r.column: r for r in stats.series_summary(df, {"a": "a", "b": "b"}).collect()}
    s = pd.Series(v, dtype="float64").dropna()
    row = out["a"]
    assert row["count"] == len(s) and row.mean == pytest.approx(s.mean()) and row["std"] == pytest.approx(s.std())
    assert (row.p25, row.p50, row.p75) == pytest.approx(tuple(s.quantile([0.25, 0.5, 0.75])))
    assert row["min"] == 1.0 and row["max"] == 9.0


def test_histogram_equal_width_bins(spark):
    v = [0.0, 0.5, 1.0, 9.99, 10.0, None]
    df = spark.createDataFrame([(x,) for x in v], "s double")
    out = stats.sentiment_histogram(df, "s").orderBy("bin").collect()
    assert [r.n for r in out] == [2, 1, 0, 0, 0, 0, 0, 0, 0, 2]
    assert out[0].lo == 0.0 and out[-1].hi == pytest.approx(10.0)
    const = stats.sentiment_histogram(spark.createDataFrame([(1.0,), (1.0,)], "s double"), "s").collect()
    assert sum(r.n for r in const) == 2 and [r.n for r in sorted(const)][0] == 2


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_global_rank_is_dense_and_ordered(spark, parts):
    rows = [(f"m{i:03d}", float((i * 37) % 11) if i % 5 else None) for i in range(60)]
    df = spark.createDataFrame(rows, "mailbox string, correlation double")
    ranked = ranking.global_rank(df, [F.desc_nulls_last("correlation"), F.asc("mailbox")], partitions=parts)
    got = [r.mailbox for r in ranked.orderBy("rank").collect()]
    expected = [m for m, _ in sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))]
    assert got == expected
    assert sorted(r["rank"] for r in ranked.collect()) == list(range(1, 61))


def test_weekly_resample_labels_by_sunday_and_fills_empty_weeks(spark):
    rows = [(dt.date(1999, 1, 4), 1.0, 10.0), (dt.date(1999, 1, 10), 3.0, None), (dt.date(1999, 1, 25), 2.0, 20.0)]
    df = spark.createDataFrame(rows, "date date, sentiment double, close double")
    out = weekly.weekly_resample(df).orderBy("week_end").collect()
    assert [r.week_end for r in out] == [dt.date(1999, 1, 10), dt.date(1999, 1, 17), dt.date(1999, 1, 24), dt.date(1999, 1, 31)]
    assert out[0].sentiment == 2.0 and out[0].close == 10.0
    assert out[1].sentiment is None and out[3].close == 20.0


def test_polynomial_trend_recovers_a_quartic(spark):
    weeks = [weekly.WEEK_ZERO + dt.timedelta(days=7 * i) for i in range(40)]
    poly = lambda x: 1 + 0.5 * x - 0.01 * x**2 + 1e-4 * x**3 - 1e-6 * x**4
    rows = [(w, poly(i), 2 * poly(i)) for i, w in enumerate(weeks)]
    df = spark.createDataFrame(rows, "week_end date, sentiment double, close double")
    out = weekly.weekly_polynomial_trend(df).orderBy("week_end").collect()
    assert np.allclose([r.sentiment_trend for r in out], [poly(i) for i in range(40)], atol=1e-6)


def test_mailbox_grid_has_every_trading_day(spark):
    prices = spark.createDataFrame(
        [(dt.date(2000, 1, 3), 1.0, 1.0, 1.0), (dt.date(2000, 1, 4), 2.0, 2.0, 2.0)],
        "date date, close double, high double, low double",
    )
    boxes = spark.createDataFrame([("a",), ("b",)], "mailbox string")
    daily = spark.createDataFrame([("a", dt.date(2000, 1, 4), 3.0), ("a", dt.date(2000, 1, 8), 1.0)], "mailbox string, date date, sentiment double")
    out = {(r.mailbox, r.date): r for r in mailbox_price_join(daily, boxes, prices).collect()}
    assert len(out) == 5
    assert out[("a", dt.date(2000, 1, 8))].close is None and out[("b", dt.date(2000, 1, 3))].sentiment is None
