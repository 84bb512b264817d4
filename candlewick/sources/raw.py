"""Raw downloaded frames: canonical column names, a ticker tag and typed values.

A market-data download arrives as a frame with a date column, the price and
volume columns under labels such as ``Close``, ``Close_AAPL`` or a
flattened two-level label ``('Close', 'AAPL')``, possibly extra columns, and
no ticker.  These operators turn it into the bar table's shape while
passing any extra columns through.

Two-level labels hold the ticker, so no two tickers' frames have the same
columns.  :func:`load_frames` therefore takes many frames as one table, in which
each row has its cells by label.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions.parsing import nan_to_null, parse_decimal, usable_date

CANONICAL = {
    "date": "date", "open": "open", "high": "high", "low": "low", "close": "close",
    "adj close": "adj_close", "adj_close": "adj_close", "volume": "volume",
}
MEASURES = ("open", "high", "low", "close", "adj_close", "volume")
BAR_MEASURES = ("open", "high", "low", "close", "volume")
# A two-level label written as text: both levels in brackets, each in quotes of either kind.
TUPLE_LABEL = r"""^\(\s*(['"])(.*?)\1\s*,"""


def shared_ticker(labels: list[str]) -> str | None:
    """The ticker that ends the measures' labels, as in ``Close_AAPL``; None if there is no such ticker.

    It is the ending that most measures have, and at least two.  Labels such as
    ``Open_Interest`` beside them are columns of their own.
    """
    keys = {label.strip().lower() for label in labels} - {"adj_close"}
    if keys & (CANONICAL.keys() - {"date"}):
        return None
    endings = Counter(key[len(m) + 1 :] for key in keys for m in BAR_MEASURES if key.startswith(f"{m}_"))
    (ticker, count), (_, next_count) = [*endings.most_common(2), ("", 0), ("", 0)][:2]
    return ticker if count > max(next_count, 1) else None


def canonical_name(label: str, ticker: str | None = None) -> str | None:
    """Canonical bar column for a downloaded label, or None when it is not a bar column.

    ``ticker`` is the suffix that the frame's measures share.  Any other label that
    only begins like a measure is a column of its own.  The first level of a
    two-level label always names its column.
    """
    if m := re.match(TUPLE_LABEL, label):
        return m.group(2).strip().lower().replace(" ", "_")
    key = label.strip().lower()
    return CANONICAL.get(key.removesuffix(f"_{ticker}") if ticker else key)


def normalize_columns(raw: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename bar columns to ``date, open, high, low, close, adj_close, volume``; keep the rest.

    ``mapping`` overrides the automatic choice for given labels.
    """
    mapping, ticker = mapping or {}, shared_ticker(raw.columns)
    return raw.select(*(F.col(f"`{c}`").alias(mapping.get(c) or canonical_name(c, ticker) or c) for c in raw.columns))


def tag_ticker(raw: DataFrame, ticker: str | Column) -> DataFrame:
    """Add the ``ticker`` column: a fixed symbol, or a Column (e.g. one derived from the file path)."""
    return raw.withColumn("ticker", F.lit(ticker) if isinstance(ticker, str) else ticker)


def cast_bars(raw: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Typed bars: ``date`` a date, ``measures`` doubles with NaN and unreadable text as null.

    Text dates must be usable ``yyyy-MM-dd`` days; timestamps are truncated
    to their date.  Rows without a ticker or a date are dropped.  One
    projection, so Catalyst folds it into the scan.
    """
    types = dict(raw.dtypes)
    exprs: dict[str, Column] = {}
    if types.get("date") == "string":
        exprs["date"] = usable_date("date")
    elif "date" in types:
        exprs["date"] = F.col("date").cast("date")
    for m in measures:
        if m not in types:
            continue
        exprs[m] = parse_decimal(m) if types[m] == "string" else nan_to_null(F.col(m).cast(T.DoubleType()))
    return raw.withColumns(exprs).where(F.col("ticker").isNotNull() & F.col("date").isNotNull())


def first_level(label: Column) -> Column:
    """The column that a label names: its first level, or all of a plain label, in lower case with ``_`` for blanks."""
    first = F.regexp_extract(label, TUPLE_LABEL, 2)
    return F.replace(F.lower(F.trim(F.when(F.regexp_like(label, F.lit(TUPLE_LABEL)), first).otherwise(label))), F.lit(" "), F.lit("_"))


def load_frames(frames: DataFrame, ticker: str | Column, others: Sequence[str] = ("adj_close",), cells: str = "cells") -> DataFrame:
    """Typed bars of many downloaded frames at once.

    ``cells`` maps each row's column labels to its text, so that every frame can
    have labels of its own.  Returns the other columns of ``frames``, ``ticker``,
    ``date``, the five measures, and the columns ``others`` with their text as it
    was.  Where two labels of a row name one column, the smaller one counts; a column
    that a frame lacks is null.  Rows without a ticker or a usable date are left out.
    """
    named = F.transform(F.array_sort(F.map_entries(cells)), lambda cell: F.struct(first_level(cell["key"]).alias("name"), cell["value"].alias("text")))
    cell = lambda name: F.get(F.filter("_cells", lambda x: x["name"] == name), F.lit(0))["text"].alias(name)
    kept = [c for c in frames.columns if c != cells]
    wide = tag_ticker(frames, ticker).withColumn("_cells", named)
    wide = wide.select(*dict.fromkeys([*kept, "ticker"]), *(cell(name) for name in ("date", *BAR_MEASURES, *others)))
    return cast_bars(wide, BAR_MEASURES)
