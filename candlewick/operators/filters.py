"""Bar selection: a ticker set and date range, universes, and minimum volume.

Filters on ``ticker`` and ``date`` are plain predicates on the bar table's
grouping keys, so Catalyst pushes them through the history reduction down
to the Parquet scan (see ``PushedFilters`` in ``explain``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.periods import filter_min_volume  # re-exported for callers

__all__ = ["scan_bars", "select_universe", "watchlist_bars", "filter_min_volume"]


def scan_bars(
    bars: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    tickers: Sequence[str] | DataFrame | None = None,
) -> DataFrame:
    """Bars of ``tickers`` with ``start <= date < end``.

    ``tickers`` is a list of symbols or a one-column DataFrame of them (then a
    semi-join, broadcast by adaptive execution only when it is measured to be
    small).  A start not before the end is an error, raised before anything
    is read.
    """
    if start is not None and end is not None:
        s, e = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
        if s >= e:
            raise ValueError(f"start {s} must be earlier than end {e}")
    out = bars
    if start is not None:
        out = out.where(F.col("date") >= F.lit(dt.date.fromisoformat(str(start))))
    if end is not None:
        out = out.where(F.col("date") < F.lit(dt.date.fromisoformat(str(end))))
    if tickers is None:
        return out
    if isinstance(tickers, DataFrame):
        wanted = tickers.select(F.col(tickers.columns[0]).alias("ticker")).distinct()
        return out.join(wanted, "ticker", "left_semi")
    return out.where(F.col("ticker").isin(list(tickers)))


def select_universe(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Bars of a universe's tickers with its ``name`` and ``position`` (one row per member)."""
    return bars.join(universe.select("ticker", "name", "position"), "ticker")


def watchlist_bars(bars: DataFrame, watchlists: DataFrame) -> DataFrame:
    """One row per watchlist entry and bar of its symbol, with the entry's name and position.

    A symbol twice in one list yields a row per entry; an entry whose symbol
    has no bars yields none.
    """
    entries = watchlists.select(
        "watchlist_id", "entry_id", "position", F.col("display_name").alias("name"),
        F.col("symbol").alias("ticker"),
    )
    return entries.join(bars.select("ticker", "date", "close", "volume"), "ticker").select(
        "watchlist_id", "entry_id", "position", "name", "ticker", "date", "close", "volume"
    )
