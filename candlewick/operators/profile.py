"""Table profiles per series: descriptive statistics, missing values and cadence.

All are single aggregates per series with map-side combining.  The mean gap
between consecutive bars is computed without a window: over a series' sorted
distinct dates the consecutive differences telescope, so their mean is
``(last - first) / (n - 1)`` -- exactly the integer sum divided by the count
that a ``lag`` window followed by ``avg`` would produce.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.stats import periodicity_label

SERIES = ("ticker",)
MEASURES = ("open", "high", "low", "close", "volume")


def describe_bars(
    bars: DataFrame, keys: Sequence[str] = SERIES, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """``(*keys, measure, n_rows, n, mean, stddev, min, max)`` with typed values.

    ``stddev`` is the sample deviation (divisor ``n - 1``), null when ``n < 2``;
    the others are null when ``n`` is 0.
    """
    return describe_long(describe_wide(bars, keys, measures), keys, measures)


def describe_wide(
    bars: DataFrame, keys: Sequence[str] = SERIES, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """One row per series with ``n_rows`` and ``<measure>__{n,mean,stddev,min,max}`` columns."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for m in measures:
        aggs += [
            F.count(m).alias(f"{m}__n"),
            F.avg(m).alias(f"{m}__mean"),
            F.stddev_samp(m).alias(f"{m}__stddev"),
            F.min(m).alias(f"{m}__min"),
            F.max(m).alias(f"{m}__max"),
        ]
    return bars.groupBy(*keys).agg(*aggs)


def describe_long(
    wide: DataFrame, keys: Sequence[str] = SERIES, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Reshape :func:`describe_wide` to one row per series and measure.

    Null counts (a series joined in without bars) read as 0.
    """
    return wide.select(
        *keys, F.coalesce(F.col("n_rows"), F.lit(0)).alias("n_rows"),
        F.inline(_measure_structs(measures)),
    ).select(*keys, "measure", "n_rows", "n", "mean", "stddev", "min", "max")


def _measure_structs(measures: Sequence[str]) -> Column:
    return F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.coalesce(F.col(f"{m}__n"), F.lit(0)).alias("n"),
                F.col(f"{m}__mean").cast("double").alias("mean"),
                F.col(f"{m}__stddev").cast("double").alias("stddev"),
                F.col(f"{m}__min").cast("double").alias("min"),
                F.col(f"{m}__max").cast("double").alias("max"),
            )
            for m in measures
        ]
    )


def missing_values(
    bars: DataFrame, keys: Sequence[str] = SERIES, columns: Sequence[str] = MEASURES
) -> DataFrame:
    """``(*keys, column_name, n_missing)``: rows where each column is null."""
    return missing_long(missing_wide(bars, keys, columns), keys, columns)


def missing_wide(
    bars: DataFrame, keys: Sequence[str] = SERIES, columns: Sequence[str] = MEASURES
) -> DataFrame:
    """One row per series with the null count of each column."""
    return bars.groupBy(*keys).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])


def missing_long(
    wide: DataFrame, keys: Sequence[str] = SERIES, columns: Sequence[str] = MEASURES
) -> DataFrame:
    """Reshape :func:`missing_wide` to ``(*keys, column_name, n_missing)``; null counts read as 0."""
    filled = wide.select(*keys, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in columns])
    return filled.unpivot(list(keys), list(columns), "column_name", "n_missing")


def gap_stats(dates_first: Column, dates_last: Column, n_dates: Column) -> Column:
    """Mean calendar gap from a series' first and last date and its number of distinct dates."""
    return F.when(
        n_dates >= 2, F.datediff(dates_last, dates_first).cast("double") / (n_dates - 1)
    )


def detect_periodicity(
    bars: DataFrame, keys: Sequence[str] = SERIES, carry: dict[str, Column] | None = None
) -> DataFrame:
    """``(*keys, n_dates, avg_gap_days, periodicity)`` from the series' distinct dates.

    ``avg_gap_days`` is null with fewer than two dates and ``periodicity`` is
    then ``N/A``; see :func:`candlewick.functions.stats.periodicity_label`.
    ``carry`` adds further aggregates of the same group (name -> expression).
    """
    carry = carry or {}
    prof = bars.groupBy(*keys).agg(
        F.min("date").alias("_first"),
        F.max("date").alias("_last"),
        F.count_distinct("date").alias("n_dates"),
        *[expr.alias(name) for name, expr in carry.items()],
    )
    gap = gap_stats(F.col("_first"), F.col("_last"), F.col("n_dates"))
    return prof.select(
        *keys,
        *carry,
        "n_dates",
        gap.alias("avg_gap_days"),
    ).withColumn("periodicity", periodicity_label("avg_gap_days"))


def bar_overview(bars: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """One row per series: bar count, first / last day, missing measures and cadence.

    ``bars`` holds one bar per series and date, so the bar count is the
    number of distinct dates and one aggregate serves the whole profile.
    """
    prof = bars.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        *[F.count_if(F.col(m).isNull()).alias(f"missing_{m}") for m in MEASURES],
    )
    gap = gap_stats(F.col("first_date"), F.col("last_date"), F.col("n_rows"))
    return prof.withColumn("avg_gap_days", gap).withColumn(
        "periodicity", periodicity_label("avg_gap_days")
    )
