"""Parsing of downloaded text, history reduction and request checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from candlewick.sources import downloads as dl
from candlewick.sources.history import HISTORY_SCHEMA, current_history
from candlewick.sources.raw import cast_bars, load_frames, normalize_columns, tag_ticker
from candlewick.sources.requests import REQUEST_SCHEMA, validate_requests

D = dt.date
TS = dt.datetime


def lines(spark, rows):
    full = [
        (r[0], "SYM.XQ", TS(2023, 1, 2, 9, 0), r[1], r[2], r[3], "2", "1", r[4], "1.5", r[5]) for r in rows
    ]
    return spark.createDataFrame(full, dl.DOWNLOAD_TEXT_SCHEMA)


def test_usable_dates_and_measures(spark):
    # Downloaded text as the downloader writes it, including damaged lines (made up for the test).
    raw = lines(spark, [
        (1, 1, "2021-02-01", "10", "11", "100"),
        (1, 2, "2021-02-02 00:00:00", "n/a", "11", "100.0"),
        (1, 3, "2021-02-03T00:00:00-05:00", " 10 ", "NaN", ""),
        (1, 4, "2021-02-30", "10", "11", "100"),
        (1, 5, "2021/02/05", "10", "11", "100"),
        (1, 6, "  ", "10", "11", "100"),
        (1, 7, None, "10", "11", "100"),
        (1, 8, "<html>\n503 Service Unavailable\n</html>", "10", "11", "100"),
        (1, 9, "2021-02-09x", "0", "1.5d", "7"),
        (1, 1, "2021-02-01", "10", "11", "100"),  # the first line landed twice
    ])
    typed = {r["line_no"]: r for r in dl.typed_download_bars(raw).collect()}
    assert sorted(typed) == [1, 2, 3]
    assert typed[1]["date"] == D(2021, 2, 1) and typed[1]["volume"] == 100.0
    assert typed[2]["open"] is None and typed[2]["volume"] == 100.0
    assert typed[3]["date"] == D(2021, 2, 3) and typed[3]["open"] == 10.0
    assert typed[3]["close"] is None and typed[3]["volume"] is None
    rejected = {r["line_no"]: r["reason"] for r in dl.rejected_download_lines(raw).collect()}
    assert rejected == {4: "invalid_date", 5: "invalid_date", 6: "missing_date", 7: "missing_date",
                        8: "invalid_date", 9: "invalid_date"}
    q = dl.download_quality(raw).first()
    assert (q["n_lines"], q["n_usable"], q["missing_open"], q["missing_close"], q["missing_volume"]) == (9, 3, 1, 1, 1)


def test_zero_and_exotic_numbers(spark):
    raw = lines(spark, [(1, 1, "2021-02-01", "0", "1.5d", "1e3"), (1, 2, "2021-02-02", "-2.5", ".5", "+7")])
    typed = {r["line_no"]: r for r in dl.typed_download_bars(raw).collect()}
    assert typed[1]["open"] == 0.0 and typed[1]["close"] is None and typed[1]["volume"] == 1000.0
    assert typed[2]["open"] == -2.5 and typed[2]["close"] == 0.5 and typed[2]["volume"] == 7.0


def test_latest_download_wins_whole(spark):
    rows = [
        (1, "S", TS(2023, 1, 2), 1, "2021-02-01", "10", "11", "9", "10.5", "10.4", "100"),
        (2, "S", TS(2023, 3, 2), 1, "2021-02-01", "20", None, "19", "20.5", "20.4", "200"),
        (3, "S", TS(2023, 3, 2), 1, "2021-02-01", "30", "31", "29", "30.5", "30.4", "300"),
        (4, "S", TS(2023, 2, 1), 1, "2021-02-01", "40", "41", "39", "40.5", "40.4", "400"),
    ]
    raw = spark.createDataFrame(rows, dl.DOWNLOAD_TEXT_SCHEMA)
    best = dl.latest_download_bars(dl.parse_lines(raw).where(F.col("date").isNotNull())).collect()
    assert len(best) == 1 and best[0]["download_id"] == 3 and best[0]["open"] == 30.0


def test_current_history_latest_load_and_nan(spark):
    rows = [
        ("S", D(2021, 1, 4), 1.0, 2.0, 0.5, 1.5, 10.0, TS(2021, 1, 5)),
        ("S", D(2021, 1, 4), float("nan"), 2.0, 0.5, None, 10.0, TS(2021, 2, 5)),
        ("S", D(2021, 1, 4), float("nan"), 2.0, 0.5, None, 10.0, TS(2021, 2, 5)),
    ]
    cur = current_history(spark.createDataFrame(rows, HISTORY_SCHEMA)).collect()
    assert len(cur) == 1
    assert cur[0]["open"] is None and cur[0]["close"] is None and cur[0]["loaded_at"] == TS(2021, 2, 5)


def test_request_checks_in_order(spark):
    base = dict(requested_at=TS(2024, 1, 1), watchlist_id=0, symbol="S", start_date=D(2020, 1, 1),
                end_date=D(2021, 1, 1), min_volume=0, candle_grain=" Weekly ", return_grain="MONTHLY",
                ma_window=20, pair_a=None, pair_b=None)
    cases = {
        1: {}, 2: {"end_date": D(2020, 1, 1)}, 3: {"min_volume": -1}, 4: {"candle_grain": "hourly"},
        5: {"return_grain": None}, 6: {"ma_window": 51}, 7: {"ma_window": None},
        8: {"end_date": D(2019, 1, 1), "min_volume": -5},
    }
    rows = []
    for rid, change in cases.items():
        r = {**base, **change, "request_id": rid}
        rows.append(tuple(r[f.name] for f in REQUEST_SCHEMA.fields))
    rows.append(rows[0])  # a redelivered copy
    got = {r["request_id"]: r for r in validate_requests(spark.createDataFrame(rows, REQUEST_SCHEMA)).collect()}
    assert len(got) == 8
    assert got[1]["valid"] and got[1]["reason"] is None
    assert (got[1]["candle_grain"], got[1]["return_grain"]) == ("weekly", "monthly")
    assert {k: got[k]["reason"] for k in range(2, 9)} == {
        2: "bad_range", 3: "bad_min_volume", 4: "bad_candle_grain", 5: "bad_return_grain",
        6: "bad_ma_window", 7: "bad_ma_window", 8: "bad_range"}
    assert got[5]["return_grain"] is None


def test_raw_frame_normalisation(spark):
    raw = spark.createDataFrame(
        [("2021-02-01", "10", "12", "9", "11", "100", "x"), ("2021-02-02", "n/a", "12", "9", "11", "100", "x"),
         ("2021-02-03", "10", "12", "9", "NaN", "100", "x"), ("2021-02-30", "10", "12", "9", "11", "100", "x")],
        "`Date` string, `Open_AAA` string, `High_AAA` string, `Low_AAA` string, `Close_AAA` string, "
        "`Volume_AAA` string, note string",
    )
    bars = cast_bars(tag_ticker(normalize_columns(raw), "AAA")).orderBy("date").collect()
    assert [r["date"] for r in bars] == [D(2021, 2, 1), D(2021, 2, 2), D(2021, 2, 3)]
    assert bars[1]["open"] is None and bars[2]["close"] is None and bars[0]["volume"] == 100.0
    assert bars[0]["note"] == "x"


def test_labels_that_only_begin_like_a_measure_stay(spark):
    raw = spark.createDataFrame([("2024-01-02", "1", "2", "3")], ["Date", "Open", "Open_Interest", "Volume_Weighted"])
    assert normalize_columns(raw).columns == ["date", "open", "Open_Interest", "Volume_Weighted"]
    raw = spark.createDataFrame([("2024-01-02", "1", "2", "3")], ["Date", "Open_AAA", "Close_AAA", "Note"])
    assert normalize_columns(raw).columns == ["date", "open", "close", "Note"]
    raw = spark.createDataFrame([("1", "2", "3")], ["Open_AAPL", "Close_AAPL", "Open_Interest"])
    assert normalize_columns(raw).columns == ["open", "close", "Open_Interest"]
    raw = spark.createDataFrame([("1", "2", "3", "4")], ["('Line_No', '')", "('Adj Close', 'A')", "('Open Interest', 'A')", "(\"Close\", \"O'X\")"])
    assert normalize_columns(raw).columns == ["line_no", "adj_close", "open_interest", "close"]


def test_frames_with_labels_of_their_own_load_together(spark):
    # Frames as a downloader hands them over, some damaged (made up for the test).
    frames = [
        (1, "AAA", {"('Date', '')": "2024-01-02", "('Open', 'AAA')": " 1.5 ", "('Close', 'AAA')": "NaN", "('Adj Close', 'AAA')": " NaN ", "('Open Interest', 'AAA')": "7"}),
        (2, "B'B", {"Date": "2024-01-03T00:00:00", "(\"Open\", \"B'B\")": "2", "('Open', 'other')": "9", "Volume": "10.0", "Open_Interest": "8"}),
        (3, "CCC", {"('Date', '')": "2024-02-30", "('Open', 'CCC')": "1"}),
        (4, None, {"('Date', '')": "2024-01-02"}),
        (5, "EEE", None),
        (6, "FFF", {}),
    ]
    raw = spark.createDataFrame(frames, "frame int, asked string, cells map<string,string>")
    got = load_frames(raw, F.col("asked"), others=("adj_close", "open_interest")).orderBy("frame")
    assert got.columns == ["frame", "asked", "ticker", "date", "open", "high", "low", "close", "volume", "adj_close", "open_interest"]
    assert [tuple(row)[2:] for row in got.collect()] == [
        ("AAA", D(2024, 1, 2), 1.5, None, None, None, None, " NaN ", "7"),
        ("B'B", D(2024, 1, 3), 2.0, None, None, None, 10.0, None, "8"),
    ]
