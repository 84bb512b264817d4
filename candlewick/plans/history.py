"""Jobs over every ticker's whole bar history and over the raw downloads.

Each job takes ``(spark, folder)`` -- the folder holding the tables -- and
returns a lazy DataFrame.  They are the dashboard's per-stock computations
run for all tickers at once: one plan, keyed by ticker, instead of one
download-and-collect per stock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.calendar import GRAINS, period_key
from candlewick.operators import correlation, periods, profile, series, topk
from candlewick.operators.filters import scan_bars as scan_bar_range
from candlewick.operators.filters import watchlist_bars as restrict_to_watchlists
from candlewick.operators.ranking import best_per_group
from candlewick.plans.tables import TableSet, work_dir
from candlewick.sources import downloads as dl
from candlewick.sources.requests import DEFAULT_END, DEFAULT_START, validate_requests
from candlewick.sources.watchlists import DEFAULT_WATCHLIST

BAR_COLUMNS = ("ticker", "date", "open", "high", "low", "close", "volume")


# --- raw downloads -----------------------------------------------------------


def typed_download_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable downloaded line with typed values, one row per download line."""
    return dl.typed_download_bars(TableSet(spark, folder).downloads()).select(*dl.TYPED_COLUMNS)


def reject_download_rows(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Downloaded lines whose date cannot be read, with the reason, written to ``<root>/quarantine`` and read back."""
    path = (root or work_dir(spark, "reject_download_rows")) + "/quarantine"
    dl.rejected_download_lines(TableSet(spark, folder).downloads()).write.parquet(path)
    return spark.read.parquet(path)


def download_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per download: lines, usable lines and usable lines missing each measure."""
    return dl.download_quality(TableSet(spark, folder).downloads())


def download_periodicity(spark: SparkSession, folder: str) -> DataFrame:
    """Cadence of each download's distinct usable dates."""
    # Unusable lines have a null date, which the distinct-date count skips: a
    # download without a single usable line still gets its row, with 0 dates.
    lines = dl.parse_lines(TableSet(spark, folder).downloads())
    cad = profile.detect_periodicity(lines, keys=("download_id",), carry={"symbol": F.min("ticker")})
    return cad.select("download_id", "symbol", "n_dates", "avg_gap_days", "periodicity")


# --- the bar history ---------------------------------------------------------


def current_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """One current bar per ticker and day, latest load winning, NaN read as null."""
    return TableSet(spark, folder).current_history()


def validate_analysis_requests(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Each request's checks: valid flag, first failed check, normalised grains.

    Rejected requests are written to ``<root>/quarantine`` with their reason.
    """
    checked = validate_requests(TableSet(spark, folder).requests())
    checked.where(~F.col("valid")).write.parquet((root or work_dir(spark, "validate_analysis_requests")) + "/quarantine")
    return checked


def scan_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Bars of the default universe's tickers over the page's default range."""
    t = TableSet(spark, folder)
    tickers = t.watchlists().where(F.col("watchlist_id") == DEFAULT_WATCHLIST).select(
        F.col("symbol").alias("ticker")
    )
    return scan_bar_range(t.bars(), DEFAULT_START, DEFAULT_END, tickers).select(*BAR_COLUMNS)


def watchlist_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Bars of each watchlist entry's symbol, reported by the entry's name and position."""
    t = TableSet(spark, folder)
    return restrict_to_watchlists(t.bars(), t.watchlists())


def filter_min_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Bars meeting the ranking's default minimum volume of 0 (null volume dropped)."""
    return periods.filter_min_volume(TableSet(spark, folder).bars(), 0).select(*BAR_COLUMNS)


def bar_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker: bar count, first / last day, missing measures and cadence."""
    return profile.bar_overview(TableSet(spark, folder).bars())


def describe_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptive statistics of the five measures per ticker."""
    return profile.describe_bars(TableSet(spark, folder).bars())


def date_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Previous bar date and day gap for every bar."""
    return series.date_gaps(TableSet(spark, folder).bars()).select(
        "ticker", "date", "prev_date", "gap_days"
    )


def time_series_features(spark: SparkSession, folder: str) -> DataFrame:
    """The page's per-bar features over every ticker's history (20-bar trailing mean)."""
    feats = series.time_series_features(TableSet(spark, folder).bars(), ma_preceding=20)
    return feats.select(
        "ticker", "date", "close", "prev_close", "daily_change", "month_first_close",
        "monthly_change", "daily_return", "volatility", "moving_avg",
    )


def worst_drawdowns(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticker's deepest fall from a previous high, and when it began, bottomed and was made good."""
    return series.worst_drawdown(TableSet(spark, folder).bars())


def metric_series(spark: SparkSession, folder: str) -> DataFrame:
    """Long ``(ticker, date, metric, value)`` table of the five measures."""
    return series.metric_series(TableSet(spark, folder).bars())


def period_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every bar labelled with its month, year, ISO week and calendar-year week."""
    return TableSet(spark, folder).bars().select(
        "ticker", "date",
        *[period_key("date", g).alias(g) for g in ("month", "year", "week", "calendar_week")],
    )


def cap_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticker's 2,000 earliest bars."""
    return topk.cap_rows(TableSet(spark, folder).bars(), 2000).select(*BAR_COLUMNS)


def first_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticker's 40 earliest bars, ranked."""
    return topk.first_rows(TableSet(spark, folder).bars(), 40).select(
        "ticker", "rank", *BAR_COLUMNS[1:]
    )


def last_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticker's 40 latest bars, newest first."""
    return topk.last_rows(TableSet(spark, folder).bars(), 40).select(
        "ticker", "rank", *BAR_COLUMNS[1:]
    )


def top_daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticker's five best same-day returns with a percent label."""
    return topk.top_daily_returns(TableSet(spark, folder).bars(), 5)


# --- calendar aggregates -----------------------------------------------------


def weekly_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly candles keyed by calendar year and ISO week number, last bar's volume."""
    return periods.weekly_candles(TableSet(spark, folder).bars(), week="calendar_week")


def iso_weekly_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly candles on true ISO weeks, last bar's volume."""
    return periods.weekly_candles(TableSet(spark, folder).bars(), week="week")


def monthly_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly candles, last bar's volume."""
    return periods.monthly_candles(TableSet(spark, folder).bars())


def candles_total_volume(spark: SparkSession, folder: str) -> DataFrame:
    """ISO-weekly and monthly candles whose volume is the period total."""
    return periods.candles_by_grain(TableSet(spark, folder).bars(), ("week", "month"), volume="sum")


def periodic_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Highest-close-over-lowest-open return per ticker, ISO week, month and year."""
    return periods.periodic_returns(TableSet(spark, folder).bars(), GRAINS, method="range")


def periodic_returns_open_close(spark: SparkSession, folder: str) -> DataFrame:
    """First-open-to-last-close return per ticker, ISO week, month and year."""
    return periods.periodic_returns(TableSet(spark, folder).bars(), GRAINS, method="open_close")


def period_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Mean open and close per ticker, ISO week, month and year."""
    return periods.period_averages(TableSet(spark, folder).bars(), GRAINS)


def mean_periodic_return(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticker's mean periodic return per grain after the default volume filter."""
    return periods.mean_periodic_return(TableSet(spark, folder).bars(), GRAINS, min_volume=0)


def best_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """For every universe and grain, its ticker with the highest mean periodic return.

    A ticker's score does not depend on the universe, so scores are computed
    once per ticker and grain, then joined to the (much smaller) membership
    table -- bars are never copied per universe.
    """
    t = TableSet(spark, folder)
    scores = periods.mean_periodic_return(t.bars(), GRAINS, min_volume=0).where(
        F.col("avg_return_pct").isNotNull()
    )
    cand = t.members().join(scores, "ticker")
    return best_per_group(cand, ["watchlist_id", "grain"]).select(
        "watchlist_id", "grain", "ticker", "name", "avg_return_pct"
    )


# --- correlation ---------------------------------------------------------------


def column_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker, the 5 x 5 correlation matrix of open, close, high, low and volume."""
    return correlation.column_correlation(TableSet(spark, folder).bars())


def _member_series(t: TableSet, key: str) -> tuple[DataFrame, DataFrame]:
    """Each universe's series, a row each, and its members.  A stock's bars are packed before its universes multiply them."""
    members = t.members().select("watchlist_id", "ticker")
    bars = t.bars().select("ticker", "date", "close")
    if key == "row_num":
        bars = series.row_number_by_date(bars)
    return members.join(correlation.packed_series(bars, ["ticker"], key), "ticker"), members


def ticker_correlation_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Per universe, the close correlation of every ordered ticker pair on shared days."""
    data, members = _member_series(TableSet(spark, folder), "date")
    pairs = correlation.pairwise_correlation(data, ["watchlist_id"], "date", roster=members)
    return correlation.mirror_pairs(pairs.drop("shared"), ["watchlist_id"])


def ticker_correlation_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Per universe, the close correlation of every ordered ticker pair lined up by row number."""
    data, members = _member_series(TableSet(spark, folder), "row_num")
    pairs = correlation.pairwise_correlation(data, ["watchlist_id"], "row_num", roster=members)
    return correlation.mirror_pairs(pairs.drop("shared"), ["watchlist_id"])


def position_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Each universe's closes lined up by row number, padded with nulls."""
    t = TableSet(spark, folder)
    return correlation.position_alignment(t.members().select("watchlist_id", "ticker"), t.bars())


def all_ticker_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Close correlation of every ticker pair sharing at least one day."""
    t = TableSet(spark, folder)
    tickers = t.history().select("symbol").distinct().count()
    pairs = correlation.pairwise_correlation(t.bars().select("ticker", "date", "close"), [], "date", members=tickers)
    return pairs.select("ticker_a", "ticker_b", "n", "corr")


def approx_ticker_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Close correlation of every ticker pair that shares a day, where a small error is accepted.

    Double precision costs hardly more than single precision here, and keeps
    correlations whose spread is small beside their distance from the mean.
    """
    return all_ticker_correlation(spark, folder).select("ticker_a", "ticker_b", F.col("corr").alias("corr_estimate"))
