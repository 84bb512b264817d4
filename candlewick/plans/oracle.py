"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is an independent, brute-force statement of one job's result
over the four tables registered as views under their own names
(``bar_downloads``, ``daily_bars``, ``watchlists``, ``analysis_requests``).
The SQL uses windows and self-joins where the Spark plans use aggregates
and blocked matrix products, so agreement checks the plans, not a shared
mistake.  The test suite runs both and compares.

DuckDB dialect notes: ``arg_min_null`` keeps a null value (``min_by`` in
Spark does too); float division by zero is avoided with ``nullif``; NaN
from ``corr`` on a constant series is mapped to null.
"""

from __future__ import annotations

MEASURES = ("open", "high", "low", "close", "volume")
CORR_MEASURES = ("open", "close", "high", "low", "volume")

# --- shared CTEs -------------------------------------------------------------

BARS_CTE = """bars AS (
  SELECT symbol AS ticker, trade_date AS date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
         loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY loaded_at DESC) AS rn
        FROM daily_bars)
  WHERE rn = 1
)"""

CHECKED_REQUESTS_CTE = """checked AS (
  SELECT *,
    CASE
      WHEN NOT coalesce(start_date < end_date, false) THEN 'bad_range'
      WHEN NOT coalesce(min_volume >= 0, false) THEN 'bad_min_volume'
      WHEN NOT coalesce(cg IN ('daily', 'weekly', 'monthly'), false) THEN 'bad_candle_grain'
      WHEN NOT coalesce(rg IN ('weekly', 'monthly', 'yearly'), false) THEN 'bad_return_grain'
      WHEN NOT coalesce(ma_window BETWEEN 5 AND 50, false) THEN 'bad_ma_window'
    END AS reason
  FROM (SELECT *, lower(trim(candle_grain)) AS cg, lower(trim(return_grain)) AS rg
        FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY requested_at) AS rq
              FROM analysis_requests)
        WHERE rq = 1)
),
vreq AS (SELECT * FROM checked WHERE reason IS NULL)"""

REQUEST_BARS_CTE = """rbars AS (
  SELECT r.request_id, b.ticker, b.date, b.open, b.high, b.low, b.close, b.volume
  FROM vreq r JOIN bars b ON b.ticker = r.symbol AND b.date >= r.start_date AND b.date < r.end_date
)"""

DECIMAL_RE = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
DATE_RE = r"^\d{4}-\d{2}-\d{2}([ T].*)?$"


def _measure(c: str) -> str:
    return (f"CASE WHEN regexp_matches(trim({c}), '{DECIMAL_RE}') "
            f"THEN try_cast(trim({c}) AS DOUBLE) END AS {c}")


PARSED_LINES_CTE = f"""lines AS (SELECT DISTINCT ON (download_id, line_no) * FROM bar_downloads),
parsed AS (
  SELECT download_id, line_no, fetched_at, symbol, bar_date,
    CASE WHEN regexp_matches(trim(bar_date), '{DATE_RE}', 's')
         THEN CAST(try_strptime(substr(trim(bar_date), 1, 10), '%Y-%m-%d') AS DATE) END AS date,
    {', '.join(_measure(c) for c in ('open', 'high', 'low', 'close', 'adj_close', 'volume'))}
  FROM lines
)"""


def _label(g: str) -> str:
    return (f"CASE WHEN {g} IS NULL THEN 'N/A' WHEN {g} BETWEEN 0.9 AND 1.1 THEN 'daily' "
            f"WHEN {g} BETWEEN 6 AND 8 THEN 'weekly' WHEN {g} BETWEEN 28 AND 31 THEN 'monthly' "
            f"ELSE printf('%.1f', round({g}, 1)) || ' days (non standard)' END")


def _pct(new: str, base: str) -> str:
    return f"(({new}) - ({base})) / nullif({base}, 0) * 100"


def _corr(x: str, y: str) -> str:
    return (f"CASE WHEN regr_count({y}, {x}) < 2 THEN NULL "
            f"WHEN isnan(corr({y}, {x})) THEN NULL ELSE corr({y}, {x}) END")


def _iso_key() -> str:
    return "printf('%04d-W%02d', isoyear(date), week(date))"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


# --- raw downloads -----------------------------------------------------------

TYPED_DOWNLOAD_BARS_SQL = _with(PARSED_LINES_CTE) + """
SELECT download_id, line_no, fetched_at, symbol AS ticker, date, open, high, low, close, adj_close, volume
FROM parsed WHERE date IS NOT NULL"""

REJECT_DOWNLOAD_ROWS_SQL = _with(PARSED_LINES_CTE) + """
SELECT download_id, line_no, symbol, fetched_at, bar_date,
  CASE WHEN bar_date IS NULL OR trim(bar_date) = '' THEN 'missing_date' ELSE 'invalid_date' END AS reason
FROM parsed WHERE date IS NULL"""

DOWNLOAD_QUALITY_SQL = _with(PARSED_LINES_CTE) + """
SELECT download_id, min(symbol) AS symbol, min(fetched_at) AS fetched_at,
  count(*) AS n_lines, count(date) AS n_usable,
  count(*) FILTER (WHERE date IS NOT NULL AND open IS NULL) AS missing_open,
  count(*) FILTER (WHERE date IS NOT NULL AND high IS NULL) AS missing_high,
  count(*) FILTER (WHERE date IS NOT NULL AND low IS NULL) AS missing_low,
  count(*) FILTER (WHERE date IS NOT NULL AND close IS NULL) AS missing_close,
  count(*) FILTER (WHERE date IS NOT NULL AND volume IS NULL) AS missing_volume
FROM parsed GROUP BY download_id"""

DOWNLOAD_PERIODICITY_SQL = _with(PARSED_LINES_CTE, """d AS (SELECT DISTINCT download_id, date FROM parsed WHERE date IS NOT NULL)""",
                                 """g AS (SELECT download_id, date - lag(date) OVER (PARTITION BY download_id ORDER BY date) AS gap FROM d)""",
                                 """s AS (SELECT download_id, count(*) AS n_dates, avg(gap) AS avg_gap_days FROM g GROUP BY download_id)""",
                                 """ids AS (SELECT download_id, min(symbol) AS symbol FROM parsed GROUP BY download_id)""") + f"""
SELECT ids.download_id, ids.symbol, coalesce(s.n_dates, 0) AS n_dates, s.avg_gap_days,
  {_label('s.avg_gap_days')} AS periodicity
FROM ids LEFT JOIN s USING (download_id)"""

# --- history -----------------------------------------------------------------

CURRENT_DAILY_BARS_SQL = _with(BARS_CTE) + "SELECT ticker, date, open, high, low, close, volume, loaded_at FROM bars"

VALIDATE_ANALYSIS_REQUESTS_SQL = _with(CHECKED_REQUESTS_CTE) + """
SELECT request_id, reason IS NULL AS valid, reason, cg AS candle_grain, rg AS return_grain FROM checked"""

SCAN_BARS_SQL = _with(BARS_CTE) + """
SELECT ticker, date, open, high, low, close, volume FROM bars
WHERE ticker IN (SELECT symbol FROM watchlists WHERE watchlist_id = 0)
  AND date >= DATE '2020-01-01' AND date < DATE '2023-12-31'"""

WATCHLIST_BARS_SQL = _with(BARS_CTE) + """
SELECT w.watchlist_id, w.entry_id, w.position, w.display_name AS name, b.ticker, b.date, b.close, b.volume
FROM watchlists w JOIN bars b ON b.ticker = w.symbol"""

FILTER_MIN_VOLUME_SQL = _with(BARS_CTE) + """
SELECT ticker, date, open, high, low, close, volume FROM bars WHERE volume >= 0"""

BAR_OVERVIEW_SQL = _with(BARS_CTE, """g AS (SELECT *, date - lag(date) OVER (PARTITION BY ticker ORDER BY date) AS gap FROM bars)""") + f"""
SELECT ticker, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date,
  count(*) FILTER (WHERE open IS NULL) AS missing_open, count(*) FILTER (WHERE high IS NULL) AS missing_high,
  count(*) FILTER (WHERE low IS NULL) AS missing_low, count(*) FILTER (WHERE close IS NULL) AS missing_close,
  count(*) FILTER (WHERE volume IS NULL) AS missing_volume,
  avg(gap) AS avg_gap_days, {_label('avg(gap)')} AS periodicity
FROM g GROUP BY ticker"""


def _describe(src: str, key: str, with_rows: str | None = None) -> str:
    parts = []
    for m in MEASURES:
        parts.append(
            f"SELECT {key}, '{m}' AS measure, count(*) AS n_rows, count({m}) AS n, avg({m}) AS mean, "
            f"stddev_samp({m}) AS stddev, min({m}) AS min, max({m}) AS max FROM {src} GROUP BY {key}"
        )
    return "\nUNION ALL\n".join(parts)


DESCRIBE_BARS_SQL = _with(BARS_CTE) + _describe("bars", "ticker")

DATE_GAPS_SQL = _with(BARS_CTE) + """
SELECT ticker, date, lag(date) OVER w AS prev_date, date - lag(date) OVER w AS gap_days
FROM bars WINDOW w AS (PARTITION BY ticker ORDER BY date)"""

TIME_SERIES_FEATURES_SQL = _with(BARS_CTE) + f"""
SELECT ticker, date, close, prev_close, close - prev_close AS daily_change,
  month_first_close, close - month_first_close AS monthly_change,
  {_pct('close', 'open')} AS daily_return, high - low AS volatility, moving_avg
FROM (
  SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close,
    first_value(close) OVER (PARTITION BY ticker, strftime(date, '%Y-%m') ORDER BY date
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS month_first_close,
    avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS moving_avg
  FROM bars)"""

WORST_DRAWDOWNS_SQL = _with(
    BARS_CTE,
    "priced AS (SELECT ticker, date, close FROM bars WHERE close > 0)",
    "highs AS (SELECT *, max(close) OVER (PARTITION BY ticker ORDER BY date) AS high FROM priced)",
    "falls AS (SELECT *, (close - high) / high * 100 AS fall FROM highs)",
    "worst AS (SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fall, date) = 1)",
) + """
SELECT w.ticker, w.fall AS drawdown_pct,
  max(p.date) FILTER (WHERE w.fall < 0 AND p.date < w.date AND p.close = w.high) AS peak_date,
  CASE WHEN w.fall < 0 THEN w.date END AS trough_date,
  min(p.date) FILTER (WHERE w.fall < 0 AND p.date > w.date AND p.close >= w.high) AS recovery_date
FROM worst w JOIN priced p USING (ticker) GROUP BY w.ticker, w.fall, w.date"""

METRIC_SERIES_SQL = _with(BARS_CTE) + "\nUNION ALL\n".join(
    f"SELECT ticker, date, '{m}' AS metric, {m} AS value FROM bars" for m in MEASURES
)

PERIOD_KEYS_SQL = _with(BARS_CTE) + f"""
SELECT ticker, date, strftime(date, '%Y-%m') AS month, strftime(date, '%Y') AS year,
  {_iso_key()} AS week, printf('%04d-W%02d', year(date), week(date)) AS calendar_week
FROM bars"""

CAP_ROWS_SQL = _with(BARS_CTE) + """
SELECT ticker, date, open, high, low, close, volume
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn FROM bars) WHERE rn <= 2000"""

FIRST_ROWS_SQL = _with(BARS_CTE) + """
SELECT ticker, rn AS rank, date, open, high, low, close, volume
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn FROM bars) WHERE rn <= 40"""

LAST_ROWS_SQL = _with(BARS_CTE) + """
SELECT ticker, rn AS rank, date, open, high, low, close, volume
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn FROM bars) WHERE rn <= 40"""


def _top_returns(src: str, key: str) -> str:
    return f"""
SELECT {key}, rn AS rank, date, open, close, daily_return,
  CASE WHEN daily_return IS NOT NULL THEN printf('%.2f%%', daily_return) END AS label
FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY daily_return DESC NULLS LAST, date) AS rn
      FROM (SELECT *, {_pct('close', 'open')} AS daily_return FROM {src}))
WHERE rn <= 5"""


TOP_DAILY_RETURNS_SQL = _with(BARS_CTE) + _top_returns("bars", "ticker")


def _candle_cols(volume: str = "last") -> str:
    vol = "arg_max_null(volume, date)" if volume == "last" else "sum(volume)"
    return (f"min(date) AS date, arg_min_null(open, date) AS open, max(high) AS high, min(low) AS low, "
            f"arg_max_null(close, date) AS close, {vol} AS volume")


WEEKLY_CANDLES_SQL = _with(BARS_CTE) + f"""
SELECT ticker, CAST(year(date) AS INTEGER) AS year, CAST(week(date) AS INTEGER) AS week, {_candle_cols()}
FROM bars GROUP BY ticker, year(date), week(date)"""

ISO_WEEKLY_CANDLES_SQL = _with(BARS_CTE) + f"""
SELECT ticker, CAST(isoyear(date) AS INTEGER) AS iso_year, CAST(week(date) AS INTEGER) AS week, {_candle_cols()}
FROM bars GROUP BY ticker, isoyear(date), week(date)"""

MONTHLY_CANDLES_SQL = _with(BARS_CTE) + f"""
SELECT ticker, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, {_candle_cols()}
FROM bars GROUP BY ticker, year(date), month(date)"""

CANDLES_TOTAL_VOLUME_SQL = _with(BARS_CTE) + f"""
SELECT ticker, 'week' AS grain, {_iso_key()} AS period, {_candle_cols('sum')} FROM bars GROUP BY ticker, {_iso_key()}
UNION ALL
SELECT ticker, 'month' AS grain, strftime(date, '%Y-%m') AS period, {_candle_cols('sum')}
FROM bars GROUP BY ticker, strftime(date, '%Y-%m')"""

GRAIN_KEYS = {"week": _iso_key(), "month": "strftime(date, '%Y-%m')", "year": "strftime(date, '%Y')"}


def _by_grain(src: str, key: str, agg: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT {key}, '{g}' AS grain, {k} AS period, {agg} FROM {src} GROUP BY {key}, {k}"
        for g, k in GRAIN_KEYS.items()
    )


RANGE_RETURN = _pct("max(close)", "min(open)") + " AS return_pct"
OPEN_CLOSE_RETURN = _pct("arg_max_null(close, date)", "arg_min_null(open, date)") + " AS return_pct"

PERIODIC_RETURNS_SQL = _with(BARS_CTE) + _by_grain("bars", "ticker", RANGE_RETURN)

PERIODIC_RETURNS_OPEN_CLOSE_SQL = _with(BARS_CTE) + _by_grain("bars", "ticker", OPEN_CLOSE_RETURN)

PERIOD_AVERAGES_SQL = _with(BARS_CTE) + _by_grain(
    "bars", "ticker", "avg(open) AS avg_open, avg(close) AS avg_close"
)

MEAN_PERIODIC_RETURN_SQL = _with(
    BARS_CTE, "kept AS (SELECT * FROM bars WHERE volume >= 0)",
    "rets AS (" + _by_grain("kept", "ticker", RANGE_RETURN) + ")",
) + """
SELECT ticker, grain, count(return_pct) AS n_periods, avg(return_pct) AS avg_return_pct
FROM rets GROUP BY ticker, grain"""

MEMBERS_CTE = """members AS (
  SELECT watchlist_id, symbol AS ticker, position, display_name AS name
  FROM (SELECT *, row_number() OVER (PARTITION BY watchlist_id, symbol ORDER BY position, entry_id) AS mr
        FROM watchlists)
  WHERE mr = 1
)"""

BEST_TICKER_SQL = _with(
    BARS_CTE, MEMBERS_CTE, "kept AS (SELECT * FROM bars WHERE volume >= 0)",
    "rets AS (" + _by_grain("kept", "ticker", RANGE_RETURN) + ")",
    "scores AS (SELECT ticker, grain, avg(return_pct) AS avg_return_pct FROM rets GROUP BY ticker, grain)",
) + """
SELECT watchlist_id, grain, ticker, name, avg_return_pct FROM (
  SELECT m.watchlist_id, s.grain, m.ticker, m.name, s.avg_return_pct,
    row_number() OVER (PARTITION BY m.watchlist_id, s.grain
                       ORDER BY s.avg_return_pct DESC, m.position, m.ticker) AS pick
  FROM members m JOIN scores s ON s.ticker = m.ticker
  WHERE s.avg_return_pct IS NOT NULL)
WHERE pick = 1"""


def _column_corr(src: str, key: str) -> str:
    parts = []
    for a in CORR_MEASURES:
        for b in CORR_MEASURES:
            parts.append(
                f"SELECT {key}, '{a}' AS col_a, '{b}' AS col_b, regr_count({b}, {a}) AS n, "
                f"{_corr(a, b)} AS corr FROM {src} GROUP BY {key}"
            )
    return "\nUNION ALL\n".join(parts)


COLUMN_CORRELATION_SQL = _with(BARS_CTE) + _column_corr("bars", "ticker")

_PAIR_STATS = f"regr_count(b.close, a.close) AS n, {_corr('a.close', 'b.close')} AS corr"

TICKER_CORRELATION_BY_DATE_SQL = _with(
    BARS_CTE, "syms AS (SELECT DISTINCT watchlist_id, symbol AS ticker FROM watchlists)",
) + f"""
SELECT p.watchlist_id, p.ticker_a, p.ticker_b, coalesce(s.n, 0) AS n, s.corr
FROM (SELECT x.watchlist_id, x.ticker AS ticker_a, y.ticker AS ticker_b
      FROM syms x JOIN syms y ON x.watchlist_id = y.watchlist_id) p
LEFT JOIN (
  SELECT x.watchlist_id, x.ticker AS ticker_a, y.ticker AS ticker_b, {_PAIR_STATS}
  FROM syms x JOIN syms y ON x.watchlist_id = y.watchlist_id
  JOIN bars a ON a.ticker = x.ticker JOIN bars b ON b.ticker = y.ticker AND b.date = a.date
  GROUP BY 1, 2, 3) s
USING (watchlist_id, ticker_a, ticker_b)"""

TICKER_CORRELATION_BY_POSITION_SQL = _with(
    BARS_CTE, "syms AS (SELECT DISTINCT watchlist_id, symbol AS ticker FROM watchlists)",
    "nb AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn FROM bars)",
) + f"""
SELECT p.watchlist_id, p.ticker_a, p.ticker_b, coalesce(s.n, 0) AS n, s.corr
FROM (SELECT x.watchlist_id, x.ticker AS ticker_a, y.ticker AS ticker_b
      FROM syms x JOIN syms y ON x.watchlist_id = y.watchlist_id) p
LEFT JOIN (
  SELECT x.watchlist_id, x.ticker AS ticker_a, y.ticker AS ticker_b, {_PAIR_STATS}
  FROM syms x JOIN syms y ON x.watchlist_id = y.watchlist_id
  JOIN nb a ON a.ticker = x.ticker JOIN nb b ON b.ticker = y.ticker AND b.rn = a.rn
  GROUP BY 1, 2, 3) s
USING (watchlist_id, ticker_a, ticker_b)"""

POSITION_ALIGNMENT_SQL = _with(
    BARS_CTE, "syms AS (SELECT DISTINCT watchlist_id, symbol AS ticker FROM watchlists)",
    "nb AS (SELECT ticker, close, row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn FROM bars)",
    "lens AS (SELECT ticker, count(*) AS len FROM bars GROUP BY ticker)",
    "longest AS (SELECT s.watchlist_id, max(l.len) AS mx FROM syms s JOIN lens l USING (ticker) GROUP BY 1)",
) + """
SELECT s.watchlist_id, CAST(g.rn AS INTEGER) AS row_num, s.ticker, nb.close
FROM syms s JOIN longest USING (watchlist_id)
CROSS JOIN LATERAL (SELECT unnest(generate_series(1, longest.mx)) AS rn) g
LEFT JOIN nb ON nb.ticker = s.ticker AND nb.rn = g.rn"""

ALL_TICKER_CORRELATION_SQL = _with(BARS_CTE) + f"""
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, {_PAIR_STATS}
FROM bars a JOIN bars b ON a.date = b.date AND a.ticker < b.ticker
GROUP BY 1, 2"""

# --- the page, per request ----------------------------------------------------

_REQ = _with(BARS_CTE, CHECKED_REQUESTS_CTE, REQUEST_BARS_CTE)

REQUEST_OVERVIEW_SQL = _with(
    BARS_CTE, CHECKED_REQUESTS_CTE, REQUEST_BARS_CTE,
    "g AS (SELECT *, date - lag(date) OVER (PARTITION BY request_id ORDER BY date) AS gap FROM rbars)",
    "s AS (SELECT request_id, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date, "
    "avg(gap) AS avg_gap_days FROM g GROUP BY request_id)",
) + f"""
SELECT v.request_id, coalesce(s.n_rows, 0) AS n_rows, s.first_date, s.last_date, s.avg_gap_days,
  {_label('s.avg_gap_days')} AS periodicity
FROM vreq v LEFT JOIN s USING (request_id)"""

STREAM_REQUEST_PAGES_SQL = _with(
    BARS_CTE, CHECKED_REQUESTS_CTE, REQUEST_BARS_CTE,
    "g AS (SELECT *, date - lag(date) OVER (PARTITION BY request_id ORDER BY date) AS gap FROM rbars)",
) + f"""
SELECT v.request_id, count(g.date) AS n_rows, min(date) AS first_date, max(date) AS last_date,
  {", ".join(f"count(g.date) FILTER (WHERE {m} IS NULL) AS missing_{m}" for m in MEASURES)},
  avg(gap) AS avg_gap_days, {_label('avg(gap)')} AS periodicity
FROM vreq v LEFT JOIN g USING (request_id) GROUP BY v.request_id"""

REQUEST_MISSING_VALUES_SQL = _REQ + "\nUNION ALL\n".join(
    f"SELECT v.request_id, '{m}' AS column_name, count(r.date) FILTER (WHERE r.{m} IS NULL) AS n_missing "
    f"FROM vreq v LEFT JOIN rbars r USING (request_id) GROUP BY v.request_id"
    for m in MEASURES
)

REQUEST_DESCRIBE_SQL = _REQ + "\nUNION ALL\n".join(
    f"SELECT v.request_id, '{m}' AS measure, count(r.date) AS n_rows, count(r.{m}) AS n, avg(r.{m}) AS mean, "
    f"stddev_samp(r.{m}) AS stddev, min(r.{m}) AS min, max(r.{m}) AS max "
    f"FROM vreq v LEFT JOIN rbars r USING (request_id) GROUP BY v.request_id"
    for m in MEASURES
)

REQUEST_PREVIEW_ROWS_SQL = _REQ + """
SELECT request_id, 'first' AS side, rn AS rank, date, open, high, low, close, volume
FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY date) AS rn FROM rbars) WHERE rn <= 40
UNION ALL
SELECT request_id, 'last' AS side, rn AS rank, date, open, high, low, close, volume
FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY date DESC) AS rn FROM rbars) WHERE rn <= 40"""

REQUEST_LOADED_BARS_SQL = _REQ + """
SELECT request_id, date, open, high, low, close, volume
FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY date) AS rn FROM rbars) WHERE rn <= 2000"""

# The per-request moving average has a per-request frame, stated here as a
# self-join over row numbers.
_REQUEST_FEATURES = _with(
    BARS_CTE, CHECKED_REQUESTS_CTE, REQUEST_BARS_CTE,
    "nb AS (SELECT r.*, v.ma_window, row_number() OVER (PARTITION BY r.request_id ORDER BY r.date) AS rn "
    "FROM rbars r JOIN vreq v USING (request_id))",
    "ma AS (SELECT x.request_id, x.date, avg(y.close) AS moving_avg FROM nb x JOIN nb y "
    "ON y.request_id = x.request_id AND y.rn BETWEEN x.rn - x.ma_window AND x.rn GROUP BY 1, 2)",
    f"""feats AS (
  SELECT nb.request_id, nb.date, nb.close, nb.volume,
    nb.close - lag(nb.close) OVER (PARTITION BY nb.request_id ORDER BY nb.date) AS daily_change,
    nb.close - first_value(nb.close) OVER (PARTITION BY nb.request_id, strftime(nb.date, '%Y-%m') ORDER BY nb.date
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS monthly_change,
    {_pct('nb.close', 'nb.open')} AS daily_return, nb.high - nb.low AS volatility, ma.moving_avg
  FROM nb JOIN ma USING (request_id, date))""",
)

REQUEST_TIME_SERIES_SQL = _REQUEST_FEATURES + """
SELECT request_id, date, close, daily_change, monthly_change, daily_return, volatility, moving_avg FROM feats"""

REQUEST_ROLLING_VOLATILITY_SQL = _with(BARS_CTE, CHECKED_REQUESTS_CTE, REQUEST_BARS_CTE, f"""rets AS (
  SELECT b.request_id, b.date, r.ma_window, {_pct("b.close", "b.open")} AS daily_return FROM rbars b JOIN vreq r USING (request_id)
)""") + """
SELECT request_id, date, daily_return, stddev_samp(daily_return) OVER (
  PARTITION BY request_id ORDER BY date ROWS BETWEEN ma_window PRECEDING AND CURRENT ROW) AS rolling_volatility
FROM rets"""

REQUEST_CHART_SERIES_SQL = _REQUEST_FEATURES + "\nUNION ALL\n".join(
    f"SELECT request_id, date, '{m}' AS metric, {m} AS value FROM feats"
    for m in ("close", "volume", "daily_return", "daily_change", "volatility", "moving_avg")
)

REQUEST_TOP_DAILY_RETURNS_SQL = _REQ + _top_returns("rbars", "request_id")

REQUEST_PERIOD_AVERAGES_SQL = _REQ + "\nUNION ALL\n".join(
    f"SELECT request_id, '{g}' AS grain, {k} AS period, avg(open) AS avg_open, avg(close) AS avg_close "
    f"FROM rbars GROUP BY request_id, {k}"
    for g, k in (("weekly", "strftime(date, '%Y-%m')"), ("monthly", "strftime(date, '%Y-%m')"),
                 ("yearly", "strftime(date, '%Y')"))
)

REQUEST_CANDLES_SQL = _REQ + f"""
SELECT r.request_id, CAST(year(r.date) AS INTEGER) AS year, NULL::INTEGER AS period_no, r.date,
  r.open, r.high, r.low, r.close, r.volume
FROM rbars r JOIN vreq v USING (request_id) WHERE v.cg = 'daily'
UNION ALL
SELECT r.request_id, CAST(year(r.date) AS INTEGER), CAST(week(r.date) AS INTEGER), {_candle_cols()}
FROM rbars r JOIN vreq v USING (request_id) WHERE v.cg = 'weekly'
GROUP BY r.request_id, year(r.date), week(r.date)
UNION ALL
SELECT r.request_id, CAST(year(r.date) AS INTEGER), CAST(month(r.date) AS INTEGER), {_candle_cols()}
FROM rbars r JOIN vreq v USING (request_id) WHERE v.cg = 'monthly'
GROUP BY r.request_id, year(r.date), month(r.date)"""

_PAGE_KEY = "CASE WHEN v.rg = 'yearly' THEN strftime(r.date, '%Y') ELSE strftime(r.date, '%Y-%m') END"

REQUEST_PERIODIC_RETURNS_SQL = _REQ + f"""
SELECT r.request_id, {_PAGE_KEY} AS period, {_pct('max(r.close)', 'min(r.open)')} AS return_pct
FROM rbars r JOIN vreq v USING (request_id) GROUP BY r.request_id, {_PAGE_KEY}"""

REQUEST_BEST_TICKER_SQL = _with(
    BARS_CTE, CHECKED_REQUESTS_CTE, MEMBERS_CTE,
    """cb AS (
  SELECT v.request_id, m.ticker, m.position, m.name, v.rg, b.date, b.open, b.close
  FROM vreq v JOIN members m ON m.watchlist_id = v.watchlist_id
  JOIN bars b ON b.ticker = m.ticker AND b.date >= v.start_date AND b.date < v.end_date
  WHERE b.volume >= v.min_volume)""",
    f"""rets AS (
  SELECT request_id, ticker, position, name,
    {_pct('max(close)', 'min(open)')} AS return_pct
  FROM cb GROUP BY request_id, ticker, position, name,
    CASE WHEN rg = 'yearly' THEN strftime(date, '%Y') ELSE strftime(date, '%Y-%m') END)""",
    "means AS (SELECT request_id, ticker, position, name, avg(return_pct) AS avg_return_pct "
    "FROM rets GROUP BY 1, 2, 3, 4)",
) + """
SELECT request_id, ticker, name, avg_return_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY avg_return_pct DESC, position, ticker) AS pick
  FROM means WHERE avg_return_pct IS NOT NULL)
WHERE pick = 1"""

REQUEST_COLUMN_CORRELATION_SQL = _REQ + "\nUNION ALL\n".join(
    f"SELECT v.request_id, '{a}' AS col_a, '{b}' AS col_b, regr_count(r.{b}, r.{a}) AS n, "
    f"{_corr('r.' + a, 'r.' + b)} AS corr FROM vreq v LEFT JOIN rbars r USING (request_id) GROUP BY v.request_id"
    for a in CORR_MEASURES for b in CORR_MEASURES
)

_PAIR_CTES = _with(
    BARS_CTE, CHECKED_REQUESTS_CTE,
    "pr AS (SELECT * FROM vreq WHERE pair_a IS NOT NULL AND pair_b IS NOT NULL AND pair_a <> pair_b)",
    """al AS (
  SELECT pr.request_id, a.date, a.close AS close_a, b.close AS close_b
  FROM pr JOIN bars a ON a.ticker = pr.pair_a AND a.date >= pr.start_date AND a.date < pr.end_date
  JOIN bars b ON b.ticker = pr.pair_b AND b.date = a.date)""",
)

PAIR_CLOSE_ALIGNMENT_SQL = _PAIR_CTES + "SELECT request_id, date, close_a, close_b FROM al"

REQUEST_PAIR_CORRELATION_SQL = _PAIR_CTES + f"""
SELECT pr.request_id, pr.pair_a AS ticker_a, pr.pair_b AS ticker_b, coalesce(s.n, 0) AS n, s.corr
FROM pr LEFT JOIN (
  SELECT request_id, regr_count(close_b, close_a) AS n, {_corr('close_a', 'close_b')} AS corr
  FROM al GROUP BY request_id) s USING (request_id)"""

REQUEST_WATCHLIST_CORRELATION_SQL = _with(
    BARS_CTE, CHECKED_REQUESTS_CTE,
    "syms AS (SELECT DISTINCT v.request_id, w.symbol AS ticker FROM vreq v JOIN watchlists w USING (watchlist_id))",
    """nb AS (
  SELECT s.request_id, s.ticker, b.close,
    row_number() OVER (PARTITION BY s.request_id, s.ticker ORDER BY b.date) AS rn
  FROM syms s JOIN vreq v USING (request_id)
  JOIN bars b ON b.ticker = s.ticker AND b.date >= v.start_date AND b.date < v.end_date)""",
) + f"""
SELECT p.request_id, p.ticker_a, p.ticker_b, coalesce(s.n, 0) AS n, s.corr
FROM (SELECT x.request_id, x.ticker AS ticker_a, y.ticker AS ticker_b
      FROM syms x JOIN syms y ON x.request_id = y.request_id) p
LEFT JOIN (
  SELECT a.request_id, a.ticker AS ticker_a, b.ticker AS ticker_b, {_PAIR_STATS}
  FROM nb a JOIN nb b ON b.request_id = a.request_id AND b.rn = a.rn
  GROUP BY 1, 2, 3) s
USING (request_id, ticker_a, ticker_b)"""

DEFAULT_UNIVERSE_BEST_STOCK_SQL = _with(
    BARS_CTE, MEMBERS_CTE,
    "u AS (SELECT * FROM members WHERE watchlist_id = 0)",
    """capped AS (
  SELECT * FROM (
    SELECT b.*, row_number() OVER (PARTITION BY b.ticker ORDER BY b.date) AS rn
    FROM bars b WHERE b.ticker IN (SELECT ticker FROM u)
      AND b.date >= DATE '2020-01-01' AND b.date < DATE '2023-12-31')
  WHERE rn <= 2000 AND volume >= 0)""",
    "rets AS (" + "\nUNION ALL\n".join(
        f"SELECT ticker, '{g}' AS grain, {RANGE_RETURN} FROM capped GROUP BY ticker, {k}"
        for g, k in (("weekly", "strftime(date, '%Y-%m')"), ("monthly", "strftime(date, '%Y-%m')"),
                     ("yearly", "strftime(date, '%Y')"))
    ) + ")",
    "means AS (SELECT ticker, grain, avg(return_pct) AS avg_return_pct FROM rets GROUP BY 1, 2)",
) + """
SELECT grain, ticker, name, avg_return_pct FROM (
  SELECT m.grain, m.ticker, u.name, m.avg_return_pct,
    row_number() OVER (PARTITION BY m.grain ORDER BY m.avg_return_pct DESC, u.position, m.ticker) AS pick
  FROM means m JOIN u USING (ticker) WHERE m.avg_return_pct IS NOT NULL)
WHERE pick = 1"""


# --- writing jobs and streams ------------------------------------------------

_WINNERS_CTE = """winners AS (
  SELECT * FROM (
    SELECT symbol AS ticker, date, open, high, low, close, adj_close, volume, download_id, fetched_at,
      row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, download_id DESC, line_no DESC) AS wr
    FROM parsed WHERE date IS NOT NULL)
  WHERE wr = 1
)"""

INGEST_BAR_DOWNLOADS_SQL = _with(PARSED_LINES_CTE, _WINNERS_CTE) + """
SELECT ticker, date, open, high, low, close, adj_close, volume, download_id, fetched_at FROM winners"""

# A stream that has seen every download holds exactly the batch ingest's table.
STREAM_BAR_DOWNLOADS_SQL = INGEST_BAR_DOWNLOADS_SQL

STREAM_WEEKLY_CANDLES_SQL = _with(PARSED_LINES_CTE, _WINNERS_CTE) + f"""
SELECT ticker, CAST(year(date) AS INTEGER) AS year, CAST(week(date) AS INTEGER) AS week, {_candle_cols()}
FROM winners GROUP BY ticker, year(date), week(date)"""

STREAM_REQUEST_VALIDATION_SQL = VALIDATE_ANALYSIS_REQUESTS_SQL

UPSERT_DAILY_BARS_SQL = _with(BARS_CTE, PARSED_LINES_CTE, _WINNERS_CTE, """cands AS (
  SELECT ticker, date, open, high, low, close, volume, 'history' AS source, loaded_at AS version_at, 0 AS pri
  FROM bars
  UNION ALL
  SELECT ticker, date, open, high, low, close, volume, 'download', fetched_at, 1 FROM winners
)""") + """
SELECT ticker, date, open, high, low, close, volume, source, version_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY version_at DESC, pri DESC) AS ur FROM cands)
WHERE ur = 1"""

# Stopping and restarting the merge must not change what one full run writes.
RESUME_BAR_INGEST_SQL = UPSERT_DAILY_BARS_SQL

REQUEST_TOP_PERIODS_SQL = f"""
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY return_pct DESC NULLS LAST, period) AS rank, period, return_pct
FROM ({REQUEST_PERIODIC_RETURNS_SQL})"""

# --- upkeep --------------------------------------------------------------------

# Every needed day is listed, then runs of consecutive days are found.
PLAN_SYMBOL_DOWNLOADS_SQL = _with(CHECKED_REQUESTS_CTE, """needs AS (
  SELECT request_id, symbol AS ticker, start_date, end_date FROM vreq
  UNION SELECT request_id, pair_a, start_date, end_date FROM vreq WHERE pair_a <> pair_b
  UNION SELECT request_id, pair_b, start_date, end_date FROM vreq WHERE pair_a <> pair_b
  UNION SELECT r.request_id, w.symbol, r.start_date, r.end_date FROM vreq r JOIN watchlists w USING (watchlist_id)
)""", """days AS (
  SELECT DISTINCT ticker, CAST(unnest(generate_series(start_date, end_date - 1, INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT DISTINCT ticker, start_date, end_date FROM needs WHERE ticker IS NOT NULL)
)""", """runs AS (
  SELECT ticker, min(day) AS start_date, max(day) + 1 AS end_date
  FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY ticker ORDER BY day) AS INTEGER) AS run FROM days)
  GROUP BY ticker, run
)""") + """
SELECT r.ticker, r.start_date, r.end_date, count(DISTINCT n.request_id) AS n_requests
FROM runs r JOIN needs n ON n.ticker = r.ticker AND n.start_date >= r.start_date AND n.end_date <= r.end_date
GROUP BY r.ticker, r.start_date, r.end_date"""

RECONCILE_DOWNLOADS_SQL = _with(BARS_CTE, PARSED_LINES_CTE, _WINNERS_CTE, """days AS (
  SELECT ticker, date FROM bars UNION SELECT ticker, date FROM winners
)""") + """
SELECT d.ticker, count(*) FILTER (w.date IS NULL) AS n_history_only, count(*) FILTER (b.date IS NULL) AS n_download_only,
  count(*) FILTER (b.date IS NOT NULL AND w.date IS NOT NULL) AS n_shared,
  count(*) FILTER (b.date IS NOT NULL AND w.date IS NOT NULL AND b.close IS DISTINCT FROM w.close) AS n_close_differs,
  min(w.close / nullif(b.close, 0)) AS min_close_ratio, max(w.close / nullif(b.close, 0)) AS max_close_ratio
FROM days d LEFT JOIN bars b USING (ticker, date) LEFT JOIN winners w USING (ticker, date)
GROUP BY d.ticker"""

REQUEST_OUTDATED_RESULTS_SQL = _with(BARS_CTE, CHECKED_REQUESTS_CTE, REQUEST_BARS_CTE, """past AS (
  SELECT r.request_id, d.trade_date AS date, max(d.loaded_at) AS loaded_at
  FROM vreq r JOIN daily_bars d ON d.symbol = r.symbol AND d.trade_date >= r.start_date AND d.trade_date < r.end_date
    AND d.loaded_at <= r.requested_at
  GROUP BY ALL
)""", """old AS (
  SELECT DISTINCT p.request_id, p.date, """ + ", ".join(f"CASE WHEN isnan(d.{m}) THEN NULL ELSE d.{m} END AS {m}" for m in MEASURES) + """
  FROM past p JOIN vreq r USING (request_id)
  JOIN daily_bars d ON d.symbol = r.symbol AND d.trade_date = p.date AND d.loaded_at = p.loaded_at
)""", """counts AS (
  SELECT b.request_id, count(o.date) AS n_then, count(*) AS n_now,
    count(*) FILTER (o.date IS NOT NULL AND (""" + " OR ".join(f"b.{m} IS DISTINCT FROM o.{m}" for m in MEASURES) + """)) AS n_revised
  FROM rbars b LEFT JOIN old o USING (request_id, date) GROUP BY b.request_id
)""") + """
SELECT request_id, coalesce(n_then, 0) AS n_then, coalesce(n_now, 0) AS n_now, coalesce(n_revised, 0) AS n_revised,
  coalesce(n_now > n_then OR n_revised > 0, false) AS outdated
FROM vreq LEFT JOIN counts USING (request_id)"""

UNIVERSE_PERIOD_RETURNS_SQL = _with(BARS_CTE, MEMBERS_CTE, "rets AS (" + _by_grain("bars", "ticker", RANGE_RETURN) + ")") + """
SELECT m.watchlist_id, c.grain, c.period, m.position, m.ticker, r.return_pct
FROM (SELECT DISTINCT watchlist_id, grain, period FROM members JOIN rets USING (ticker)) c
JOIN members m USING (watchlist_id)
LEFT JOIN rets r ON r.ticker = m.ticker AND r.grain = c.grain AND r.period = c.period"""


def oracle_queries() -> dict[str, str]:
    """Query name -> reference SQL, for every job whose result SQL can state."""
    return {
        name[: -len("_SQL")].lower(): sql
        for name, sql in globals().items()
        if name.endswith("_SQL") and isinstance(sql, str)
    }
