"""Calendar-period aggregates: candles, periodic returns and period averages.

Each is one ``groupBy(series keys, period)`` aggregate.  "First" and "last"
within a period are ``min_by`` / ``max_by`` ordered by the bare ``date``:
they keep a null value on that bar (a null first open stays null) and,
ordered by a fixed-width key, run as hash aggregates with map-side
combining.  Callers add ``orderBy`` when they want sorted output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.calendar import GRAINS, iso_week, iso_year, page_period_key, period_key
from candlewick.functions.stats import safe_pct_change

SERIES = ("ticker",)
CANDLE_COLUMNS = ("date", "open", "high", "low", "close", "volume")


def _candle_aggs(volume: str) -> list[Column]:
    if volume == "last":
        vol = F.max_by("volume", "date")
    elif volume == "sum":
        vol = F.sum("volume")
    else:
        raise ValueError(f"unknown volume mode {volume!r}; expected 'last' or 'sum'")
    return [
        F.min("date").alias("date"),
        F.min_by("open", "date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "date").alias("close"),
        vol.cast("double").alias("volume"),
    ]


def candles(
    bars: DataFrame,
    period_cols: dict[str, Column],
    keys: Sequence[str] = SERIES,
    volume: str = "last",
) -> DataFrame:
    """OHLC candles per series and period.

    ``period_cols`` names the period columns, e.g. ``{"year": year(date),
    "week": weekofyear(date)}``.  ``date`` is the earliest bar, ``open`` that
    bar's open, ``close`` the latest bar's close, ``high`` / ``low`` the
    extremes with nulls skipped.  ``volume='last'`` takes the latest bar's
    volume, ``volume='sum'`` the period total of non-null volumes.
    """
    groups = [F.col(k) for k in keys] + [c.alias(n) for n, c in period_cols.items()]
    return bars.groupBy(*groups).agg(*_candle_aggs(volume))


def weekly_candles(
    bars: DataFrame, keys: Sequence[str] = SERIES, week: str = "calendar_week", volume: str = "last"
) -> DataFrame:
    """Weekly candles.

    ``week='calendar_week'`` (the page's key) groups by the calendar year and
    the ISO week number, giving ``year, week``: a New-Year week splits in two
    and the last days of some Decembers join week 1 of their own year.
    ``week='week'`` groups by the true ISO week, giving ``iso_year, week``.
    """
    if week == "calendar_week":
        periods = {"year": F.year("date"), "week": iso_week("date")}
    elif week == "week":
        periods = {"iso_year": iso_year("date"), "week": iso_week("date")}
    else:
        raise ValueError(f"unknown week key {week!r}; expected 'calendar_week' or 'week'")
    return candles(bars, periods, keys, volume)


def monthly_candles(bars: DataFrame, keys: Sequence[str] = SERIES, volume: str = "last") -> DataFrame:
    """Monthly candles keyed by ``year, month``."""
    return candles(bars, {"year": F.year("date"), "month": F.month("date")}, keys, volume)


def candles_by_grain(
    bars: DataFrame,
    grains: Sequence[str] = ("week", "month"),
    keys: Sequence[str] = SERIES,
    volume: str = "sum",
) -> DataFrame:
    """Candles at several string-keyed grains in one aggregate: ``(*keys, grain, period, ...)``.

    Each bar is expanded once per grain and aggregated once, so the scan and
    the shuffle are shared by all grains.
    """
    return candles(_with_grains(bars, grains), {"grain": F.col("grain"), "period": F.col("period")},
                   keys, volume)


def _with_grains(bars: DataFrame, grains: Sequence[str]) -> DataFrame:
    for g in grains:
        if g not in GRAINS and g != "calendar_week":
            raise ValueError(f"unknown grain {g!r}")
    tagged = F.explode(
        F.array(*[F.struct(F.lit(g).alias("grain"), period_key("date", g).alias("period")) for g in grains])
    )
    return bars.withColumn("_g", tagged).withColumns(
        {"grain": F.col("_g.grain"), "period": F.col("_g.period")}
    ).drop("_g")


def period_return(method: str = "range") -> Column:
    """Aggregate percent return of a period's bars (see :func:`periodic_returns`)."""
    if method == "range":
        return safe_pct_change(F.max("close"), F.min("open"))
    if method == "open_close":
        return safe_pct_change(F.max_by("close", "date"), F.min_by("open", "date"))
    raise ValueError(f"unknown return method {method!r}; expected 'range' or 'open_close'")


def periodic_returns(
    bars: DataFrame,
    grains: Sequence[str] = GRAINS,
    keys: Sequence[str] = SERIES,
    method: str = "range",
) -> DataFrame:
    """Percent return per series, grain and period: ``(*keys, grain, period, return_pct)``.

    ``method='range'`` (the page's formula) compares the period's highest
    close with its lowest open, nulls skipped; ``method='open_close'`` goes
    from the first bar's open to the last bar's close.  Null when a value is
    missing or the base open is 0.
    """
    return (
        _with_grains(bars, grains)
        .groupBy(*keys, "grain", "period")
        .agg(period_return(method).alias("return_pct"))
    )


def page_periodic_returns(
    bars: DataFrame, grain: str | Column, keys: Sequence[str] = SERIES, method: str = "range"
) -> DataFrame:
    """Returns at a dashboard return grain (``weekly``/``monthly`` -> ``yyyy-MM``, ``yearly`` -> ``yyyy``).

    ``grain`` may be a literal or a per-row column (e.g. each request's own
    grain); rows with an unknown grain are dropped.
    """
    return (
        bars.withColumn("period", page_period_key("date", grain))
        .where(F.col("period").isNotNull())
        .groupBy(*keys, "period")
        .agg(period_return(method).alias("return_pct"))
    )


def period_averages(
    bars: DataFrame, grains: Sequence[str] = GRAINS, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Mean open and mean close per series, grain and period, in one shared aggregate."""
    return (
        _with_grains(bars, grains)
        .groupBy(*keys, "grain", "period")
        .agg(F.avg("open").alias("avg_open"), F.avg("close").alias("avg_close"))
    )


def page_period_averages(bars: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """The page's average tables: grains ``weekly`` and ``monthly`` (both keyed ``yyyy-MM``) and ``yearly``.

    The ``weekly`` and ``monthly`` rows are equal by construction, so one
    month aggregate serves both and is duplicated after the shuffle.
    """
    avgs = period_averages(bars, ("month", "year"), keys)
    page_grain = F.explode(
        F.when(F.col("grain") == "month", F.array(F.lit("weekly"), F.lit("monthly"))).otherwise(
            F.array(F.lit("yearly"))
        )
    )
    return avgs.select(*keys, page_grain.alias("grain"), "period", "avg_open", "avg_close")


def filter_min_volume(bars: DataFrame, min_volume: float | str | Column = 0) -> DataFrame:
    """Bars whose volume reaches ``min_volume``; a null volume never does.

    ``min_volume`` may be a number or a per-row column (each request's own).
    """
    threshold = F.col(min_volume) if isinstance(min_volume, str) else (
        min_volume if isinstance(min_volume, Column) else F.lit(min_volume)
    )
    return bars.where(F.col("volume") >= threshold)


def mean_periodic_return(
    bars: DataFrame,
    grains: Sequence[str] = GRAINS,
    keys: Sequence[str] = SERIES,
    min_volume: float = 0,
) -> DataFrame:
    """Unweighted mean of each series' periodic returns per grain, after the volume filter.

    ``(*keys, grain, n_periods, avg_return_pct)``; ``n_periods`` counts
    periods with a non-null return.
    """
    rets = periodic_returns(filter_min_volume(bars, min_volume), grains, keys)
    return rets.groupBy(*keys, "grain").agg(
        F.count("return_pct").alias("n_periods"),
        F.avg("return_pct").alias("avg_return_pct"),
    )
