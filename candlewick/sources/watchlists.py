"""Ticker universes (watchlists): ordered lists of symbols with display names.

Watchlist 0 is the dashboard's default universe.  A symbol can sit twice in
one list; the operators that need one row per symbol keep its smallest
position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_WATCHLIST = 0

WATCHLIST_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("watchlist_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("symbol", T.StringType()),
    ]
)


def read_watchlists(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read watchlist entries with their declared schema."""
    return spark.read.schema(WATCHLIST_SCHEMA).format(fmt).load(path)


def universe_members(watchlists: DataFrame) -> DataFrame:
    """One row per ``(watchlist_id, ticker)``: its first position and the name stored there.

    Ties on position (the same symbol twice at one position) go to the
    smaller entry id.
    """
    first = F.min_by(F.struct("position", "display_name", "entry_id"),
                     F.struct("position", "entry_id"))
    return (
        watchlists.groupBy("watchlist_id", F.col("symbol").alias("ticker"))
        .agg(first.alias("f"))
        .select(
            "watchlist_id",
            "ticker",
            F.col("f.position").alias("position"),
            F.col("f.display_name").alias("name"),
        )
    )
