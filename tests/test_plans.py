"""Physical plans: filters reach the scan, columns are pruned, shuffles are shared."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from candlewick.plans import history
from compare import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df, mode: str = "simple") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def test_date_range_reaches_the_scan(spark, folder):
    text = plan(history.scan_bars(spark, folder), "formatted")
    assert "GreaterThanOrEqual(trade_date,2020-01-01)" in text
    assert "LessThan(trade_date,2023-12-31)" in text


def test_unused_columns_are_not_read(spark, folder):
    text = plan(history.date_gaps(spark, folder), "formatted")
    assert "ReadSchema: struct<symbol:string,trade_date:date>\n" in text


def test_month_window_shares_the_series_shuffle(spark, folder):
    text = plan(history.time_series_features(spark, folder))
    # One shuffle reduces the history, one clusters each ticker's series; the
    # month window reuses it.
    assert text.count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize("job", [history.time_series_features, history.weekly_candles, history.bar_overview,
                                 history.top_daily_returns,
                                 history.download_quality])
def test_no_python_in_bar_plans(spark, folder, job):
    text = plan(job(spark, folder))
    assert not any(node in text for node in PYTHON_NODES)
