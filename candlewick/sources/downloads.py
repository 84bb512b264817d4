"""Raw bar downloads: typed lines, quarantined lines, and the latest bar per day.

A download fetches one symbol over a date range; every bar line lands as
text.  Lines can land twice (identical copies share ``download_id`` and
``line_no``), the same symbol-day is fetched by many downloads, and later
downloads can carry revised values.  The rules here are:

* a line is *usable* when its trimmed ``bar_date`` starts with a real
  ``yyyy-MM-dd`` day followed by nothing, a space or ``T``;
* measures are trimmed decimal text; anything else reads as null;
* per ``(ticker, date)`` the line of the download with the latest
  ``fetched_at`` wins, ties going to the larger ``download_id`` (then the
  later line), and its values are taken whole.

Winner selection is an ordinary aggregate (``max_by`` over a sortable
struct), so Spark combines map-side before the shuffle and a symbol that
dominates the downloads never lands in one task as raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions.parsing import date_problem, parse_decimal, usable_date

MEASURES = ("open", "high", "low", "close", "adj_close", "volume")

# Downloads are read as text: the downloader writes prices as strings, and a
# declared schema keeps a dirty file from changing column types.
DOWNLOAD_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("download_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("bar_date", T.StringType()),
        T.StructField("open", T.StringType()),
        T.StructField("high", T.StringType()),
        T.StructField("low", T.StringType()),
        T.StructField("close", T.StringType()),
        T.StructField("adj_close", T.StringType()),
        T.StructField("volume", T.StringType()),
    ]
)

TYPED_COLUMNS = (
    "download_id", "line_no", "fetched_at", "ticker", "date",
    "open", "high", "low", "close", "adj_close", "volume",
)

BAR_TABLE_COLUMNS = (
    "ticker", "date", "open", "high", "low", "close", "adj_close", "volume",
    "download_id", "fetched_at",
)


def read_bar_downloads(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read landed download lines with the declared all-text schema."""
    return spark.read.schema(DOWNLOAD_TEXT_SCHEMA).format(fmt).load(path)


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One row per ``(download_id, line_no)``: a line that landed twice is the same in all columns and counts once."""
    return raw.distinct()


def parse_lines(raw: DataFrame) -> DataFrame:
    """Typed view of every line, usable or not: ``date`` is null when unusable."""
    return raw.select(
        "download_id",
        "line_no",
        "fetched_at",
        F.col("symbol").alias("ticker"),
        usable_date("bar_date").alias("date"),
        *[parse_decimal(m).alias(m) for m in MEASURES],
    )


def typed_download_bars(raw: DataFrame) -> DataFrame:
    """Every usable downloaded line with typed values, one row per ``(download_id, line_no)``.

    Different downloads of the same day stay separate rows; ``adj_close``
    rides along as an extra measure.
    """
    return parse_lines(distinct_lines(raw)).where(F.col("date").isNotNull())


def rejected_download_lines(raw: DataFrame) -> DataFrame:
    """Lines whose date cannot be read, with ``bar_date`` exactly as given and a reason.

    ``missing_date`` when the date is null or blank, ``invalid_date`` for an
    impossible day, another layout or error-page text.  Bad measures alone do
    not reject a line.
    """
    return (
        distinct_lines(raw)
        .select(
            "download_id", "line_no", "symbol", "fetched_at", "bar_date",
            date_problem("bar_date").alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def _version_order() -> Column:
    """Sort key of a download line: later fetch, then larger download, then later line."""
    return F.struct("fetched_at", "download_id", "line_no")


def latest_download_bars(typed: DataFrame) -> DataFrame:
    """One bar per ``(ticker, date)``: the line of the latest download, taken whole.

    ``typed`` has the columns of :func:`parse_lines` restricted to usable
    lines; repeated copies of a line may stay in, since they cannot change
    the winner.  The result does not depend on row order or partitioning.
    """
    winner = F.max_by(
        F.struct(*[F.col(c) for c in ("open", "high", "low", "close", "adj_close", "volume",
                                        "download_id", "fetched_at")]),
        _version_order(),
    )
    return (
        typed.groupBy("ticker", "date")
        .agg(winner.alias("w"))
        .select("ticker", "date", "w.*")
    )


def download_quality(raw: DataFrame) -> DataFrame:
    """Per download: distinct lines, usable lines and usable lines missing each measure."""
    lines = parse_lines(distinct_lines(raw)).withColumn("symbol", F.col("ticker"))
    usable = F.col("date").isNotNull()
    return lines.groupBy("download_id").agg(
        F.min("symbol").alias("symbol"),
        F.min("fetched_at").alias("fetched_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(usable).alias("n_usable"),
        *[
            F.count_if(usable & F.col(m).isNull()).alias(f"missing_{m}")
            for m in ("open", "high", "low", "close", "volume")
        ],
    )
