"""Golden values on an eleven-bar table spanning a New Year, plus edge cases."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from candlewick.operators import periods, profile
from candlewick.operators.filters import scan_bars
from candlewick.operators.trading_days import request_overviews, trading_days
from candlewick.sources.history import BAR_SCHEMA

D = dt.date

# Two tickers with different calendars across the 2020/2021 year boundary.
GOLDEN = [
    ("AAA", D(2020, 12, 29), 10.0, 12.0, 9.0, 11.0, 100.0),
    ("AAA", D(2020, 12, 30), 11.0, 15.0, 10.0, 14.0, 200.0),
    ("AAA", D(2020, 12, 31), 14.0, 14.0, 8.0, 9.0, 300.0),
    ("AAA", D(2021, 1, 1), 8.0, 11.0, 8.0, 10.0, 50.0),
    ("AAA", D(2021, 1, 4), 10.0, 13.0, 10.0, 12.0, 400.0),
    ("AAA", D(2021, 1, 5), 12.0, 16.0, 11.0, 15.0, 500.0),
    ("BBB", D(2020, 12, 29), 20.0, 22.0, 19.0, 21.0, 1000.0),
    ("BBB", D(2020, 12, 31), 21.0, 25.0, 20.0, 24.0, 1000.0),
    ("BBB", D(2021, 1, 4), 25.0, 26.0, 22.0, 23.0, 10.0),
    ("BBB", D(2021, 1, 5), 23.0, 24.0, 19.0, 20.0, 1000.0),
    ("BBB", D(2021, 1, 6), 20.0, 23.0, 20.0, 22.0, 1000.0),
]


@pytest.fixture()
def bars(spark):
    return spark.createDataFrame(GOLDEN, BAR_SCHEMA)


def by(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def approx(x, rel=1e-4):
    return pytest.approx(x, rel=rel, abs=1e-9)


def _trailing_mean(values, n):
    """Brute force: mean of the non-null values among the last n + 1, as SQL avg defines it."""
    out = []
    for i in range(len(values)):
        window = [x for x in values[max(0, i - n): i + 1] if x is not None]
        if not window:
            out.append(None)
        elif any(math.isnan(x) for x in window):
            out.append(float("nan"))
        else:
            out.append(sum(window) / len(window))
    return out


def test_candles(bars):
    aaa = bars.where(F.col("ticker") == "AAA")
    cal = by(periods.weekly_candles(aaa, week="calendar_week").collect(), "year", "week")
    assert tuple(cal[(2020, 53)][c] for c in ("date", "open", "high", "low", "close", "volume")) == (
        D(2020, 12, 29), 10, 15, 8, 9, 300)
    assert tuple(cal[(2021, 1)][c] for c in ("date", "open", "high", "low", "close", "volume")) == (
        D(2021, 1, 4), 10, 16, 10, 15, 500)
    assert tuple(cal[(2021, 53)][c] for c in ("date", "open", "high", "low", "close", "volume")) == (
        D(2021, 1, 1), 8, 11, 8, 10, 50)
    iso = by(periods.weekly_candles(aaa, week="week").collect(), "iso_year", "week")
    assert tuple(iso[(2020, 53)][c] for c in ("date", "open", "close", "volume")) == (D(2020, 12, 29), 10, 10, 50)
    month = by(periods.monthly_candles(aaa).collect(), "year", "month")
    assert tuple(month[(2021, 1)][c] for c in ("date", "open", "high", "low", "close", "volume")) == (
        D(2021, 1, 1), 8, 16, 8, 15, 500)
    total = by(periods.candles_by_grain(aaa, ("week", "month"), volume="sum").collect(), "grain", "period")
    assert total[("week", "2020-W53")]["volume"] == 650
    assert total[("month", "2020-12")]["volume"] == 600
    assert total[("month", "2021-01")]["volume"] == 950


def test_monthly_returns_and_averages(bars):
    rng = by(periods.periodic_returns(bars, ("month",)).collect(), "ticker", "period")
    oc = by(periods.periodic_returns(bars, ("month",), method="open_close").collect(), "ticker", "period")
    avg = by(periods.period_averages(bars, ("month",)).collect(), "ticker", "period")
    expected = {
        ("AAA", "2020-12"): (40, -10, 11.6667, 11.3333),
        ("AAA", "2021-01"): (87.5, 87.5, 10, 12.3333),
        ("BBB", "2020-12"): (20, 20, 20.5, 22.5),
        ("BBB", "2021-01"): (15, -12, 22.6667, 21.6667),
    }
    for key, (r, o, ao, ac) in expected.items():
        assert rng[key]["return_pct"] == approx(r)
        assert oc[key]["return_pct"] == approx(o)
        assert avg[key]["avg_open"] == approx(ao)
        assert avg[key]["avg_close"] == approx(ac)


def test_profiles(bars):
    desc = by(profile.describe_bars(bars).collect(), "ticker", "measure")[("AAA", "close")]
    assert (desc["n"], desc["mean"], desc["stddev"], desc["min"], desc["max"]) == (
        6, approx(11.8333), approx(2.3166), 9, 15)
    cad = by(profile.detect_periodicity(bars).collect(), "ticker")
    assert cad[("AAA",)]["avg_gap_days"] == approx(1.4)
    assert cad[("AAA",)]["periodicity"] == "1.4 days (non standard)"
    assert cad[("BBB",)]["periodicity"] == "2.0 days (non standard)"


def _rounded(row):
    # Partial aggregates merge in partition order, so only the last bits of a float may move.
    return tuple(float(f"{v:.12g}") if isinstance(v, float) else v for v in row)


# --- edge cases ------------------------------------------------------------------


def mk(spark, rows):
    return spark.createDataFrame(rows, BAR_SCHEMA)


@pytest.mark.parametrize("gap, label", [(1.1, "daily"), (6, "weekly"), (8, "weekly"), (28, "monthly"), (31, "monthly")])
def test_cadence_bounds_inclusive(spark, gap, label):
    # n gaps spanning a whole number of days: 10 gaps over 11 days is 1.1.
    n, total = (10, 11) if gap == 1.1 else (1, int(gap))
    start = D(2021, 1, 1)
    days = [start + dt.timedelta(days=round(i * total / n)) for i in range(n + 1)]
    rows = [("T", d, 1.0, 1.0, 1.0, 1.0, 1.0) for d in days]
    assert profile.detect_periodicity(mk(spark, rows)).first()["periodicity"] == label


def test_null_first_open_and_last_close_stay_null(spark):
    rows = [("P", D(2021, 1, 4), None, 2.0, 0.5, 1.0, 5.0), ("P", D(2021, 1, 5), 1.0, 3.0, 0.5, None, 5.0)]
    c = periods.weekly_candles(mk(spark, rows)).first()
    assert c["open"] is None and c["close"] is None and c["high"] == 3.0


def test_null_volume_dropped_at_zero(spark):
    rows = [("V", D(2021, 1, 4), 1.0, 1.0, 1.0, 1.0, None), ("V", D(2021, 1, 5), 1.0, 1.0, 1.0, 1.0, 0.0)]
    assert periods.filter_min_volume(mk(spark, rows), 0).count() == 1


def test_year_end_week_keys(spark):
    rows = [("W", D(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 1.0), ("W", D(2024, 12, 30), 2.0, 2.0, 2.0, 2.0, 2.0)]
    w = mk(spark, rows)
    assert periods.weekly_candles(w, week="calendar_week").count() == 1
    assert periods.weekly_candles(w, week="week").count() == 2


def test_scan_rejects_empty_range(spark, bars):
    with pytest.raises(ValueError):
        scan_bars(bars, "2021-01-01", "2021-01-01")
    assert scan_bars(bars, "2021-01-01", "2021-01-05", ["AAA"]).count() == 2


def test_overviews_of_ranges_come_from_trading_days(spark):
    first = dt.date(2021, 3, 1)
    days = [0, 1, 4, 30, 31, 400]
    bars = [("A", first + dt.timedelta(day), None if day % 2 else 1.0, 2.0, None, 3.0, 4.0) for day in days] + [("B", first, *[1.0] * 5)]
    bars = spark.createDataFrame(bars, "ticker string, date date, open double, high double, low double, close double, volume double")
    spans = [(a, b) for a in (-5, 0, 1, 2, 31, 32, 400, 401) for b in (-4, 1, 2, 5, 32, 400, 401, 900) if a < b]
    asked = [(i, symbol, first + dt.timedelta(a), first + dt.timedelta(b)) for i, (symbol, (a, b)) in enumerate((s, x) for s in ("A", "none") for x in spans)]
    found = request_overviews(spark.createDataFrame(asked, "request_id long, symbol string, start_date date, end_date date"), trading_days(bars))
    rows = {row["request_id"]: row for row in found.collect()}
    assert len(rows) == len(asked)
    for i, symbol, start, end in asked:
        inside = [day for day in days if symbol == "A" and start <= first + dt.timedelta(day) < end]
        row = rows[i]
        assert (row["n_rows"], row["missing_open"], row["missing_low"], row["missing_close"]) == (len(inside), sum(day % 2 for day in inside), len(inside), 0)
        assert row["first_date"] == (first + dt.timedelta(inside[0]) if inside else None)
        assert row["last_date"] == (first + dt.timedelta(inside[-1]) if inside else None)
        assert row["avg_gap_days"] == ((inside[-1] - inside[0]) / (len(inside) - 1) if len(inside) > 1 else None)
