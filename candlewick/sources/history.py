"""The appended bar history and the canonical bar schema.

Nightly loads append bars; a load can land twice and a bar can be loaded
again later with revised values.  :func:`current_bars` reduces the history
to one bar per ticker-day, the latest load winning, with NaN read as null.
That reduced table -- ``ticker, date, open, high, low, close, volume`` -- is
the input of nearly every operator in :mod:`candlewick.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions.parsing import nan_to_null

PRICE_MEASURES = ("open", "high", "low", "close")
MEASURES = ("open", "high", "low", "close", "volume")

BAR_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType(), False),
        T.StructField("date", T.DateType(), False),
        *[T.StructField(m, T.DoubleType(), True) for m in MEASURES],
    ]
)

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        *[T.StructField(m, T.DoubleType()) for m in MEASURES],
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)


def read_daily_bars(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the appended bar history with its declared schema."""
    return spark.read.schema(HISTORY_SCHEMA).format(fmt).load(path)


def current_history(history: DataFrame) -> DataFrame:
    """One row per ``(symbol, trade_date)``: the latest load, values taken whole.

    Returns ``ticker, date, open, high, low, close, volume, loaded_at`` with
    NaN measures turned into null.  Rows sharing symbol, day and load time
    are copies, so any of them may win a tie.  One aggregate per measure keeps
    this a hash aggregate, which combines repeated loads before the shuffle.
    """
    latest = [F.max_by(m, "loaded_at").alias(m) for m in MEASURES]
    bars = history.groupBy(F.col("symbol").alias("ticker"), F.col("trade_date").alias("date")).agg(
        *latest, F.max("loaded_at").alias("loaded_at")
    )
    return bars.select("ticker", "date", *[nan_to_null(F.col(m)).alias(m) for m in MEASURES], "loaded_at")


def current_bars(history: DataFrame) -> DataFrame:
    """The current bar table (``ticker, date`` and five measures) from the history."""
    return current_history(history).drop("loaded_at")


def load_bars(spark: SparkSession, path: str) -> DataFrame:
    """Read a bar history file and reduce it to current bars."""
    return current_bars(read_daily_bars(spark, path))
