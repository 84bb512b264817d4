"""Dashboard requests: the sidebar parameters of each page run, checked as the page does.

A request names a universe (watchlist), a selected stock, a half-open date
range ``[start_date, end_date)``, a minimum volume for the ranking, a candle
grain, a return grain, a moving-average window and a stock pair.  The page
refuses to run a request whose parameters fail its checks; this module
expresses those checks as one column expression so they run inside the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Choices offered by the page's sidebar.
CANDLE_GRAINS = ("daily", "weekly", "monthly")
RETURN_GRAINS = ("weekly", "monthly", "yearly")
MA_WINDOW_MIN, MA_WINDOW_MAX = 5, 50

# The sidebar's default date range, half-open.
DEFAULT_START = dt.date(2020, 1, 1)
DEFAULT_END = dt.date(2023, 12, 31)

# Check order; the first failing check names the rejection.
CHECKS = ("bad_range", "bad_min_volume", "bad_candle_grain", "bad_return_grain", "bad_ma_window")

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("watchlist_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("min_volume", T.LongType()),
        T.StructField("candle_grain", T.StringType()),
        T.StructField("return_grain", T.StringType()),
        T.StructField("ma_window", T.IntegerType()),
        T.StructField("pair_a", T.StringType()),
        T.StructField("pair_b", T.StringType()),
    ]
)

VALIDATION_COLUMNS = ("request_id", "valid", "reason", "candle_grain", "return_grain")


def read_requests(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read dashboard requests with their declared schema."""
    return spark.read.schema(REQUEST_SCHEMA).format(fmt).load(path)


def _rejection(candle: Column, ret: Column) -> Column:
    ma = F.col("ma_window")
    return (
        F.when(~F.coalesce(F.col("start_date") < F.col("end_date"), F.lit(False)), F.lit("bad_range"))
        .when(~F.coalesce(F.col("min_volume") >= 0, F.lit(False)), F.lit("bad_min_volume"))
        .when(~F.coalesce(candle.isin(*CANDLE_GRAINS), F.lit(False)), F.lit("bad_candle_grain"))
        .when(~F.coalesce(ret.isin(*RETURN_GRAINS), F.lit(False)), F.lit("bad_return_grain"))
        .when(
            ~F.coalesce(ma.between(MA_WINDOW_MIN, MA_WINDOW_MAX), F.lit(False)),
            F.lit("bad_ma_window"),
        )
    )


def checked_requests(requests: DataFrame) -> DataFrame:
    """Every request with its grains normalised and ``valid`` / ``reason`` added.

    Grains are trimmed and lower-cased (null stays null).  ``reason`` names
    the first failed check in the order of :data:`CHECKS`; it is null for a
    valid request.  All other request columns are kept, so valid rows feed
    the page plans directly.  Row-wise only: no shuffle.
    """
    candle = F.lower(F.trim(F.col("candle_grain")))
    ret = F.lower(F.trim(F.col("return_grain")))
    reason = _rejection(candle, ret)
    return (
        requests.withColumns({"candle_grain": candle, "return_grain": ret})
        .withColumn("reason", reason)
        .withColumn("valid", F.col("reason").isNull())
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """One validation row per ``request_id``: ``request_id, valid, reason, candle_grain, return_grain``.

    Redelivered requests are identical copies, so one row per id is kept.
    """
    return checked_requests(requests.dropDuplicates(["request_id"])).select(*VALIDATION_COLUMNS)


def valid_requests(requests: DataFrame) -> DataFrame:
    """The valid requests, one per ``request_id``, with all their (normalised) parameters."""
    return (
        checked_requests(requests.dropDuplicates(["request_id"]))
        .where(F.col("valid"))
        .drop("valid", "reason")
    )
