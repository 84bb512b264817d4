"""Structured Streaming jobs over landed downloads and requests.

Downloads and requests land as Parquet files in a folder; each job reads
that folder as a stream (oldest files first), so it picks up where it
stopped: the stream's checkpoint records which files were processed and
which micro-batches committed.

* :func:`start_bar_stream` upserts every micro-batch of download lines into
  a bar table (latest download per ticker-day) and can keep weekly candles
  in step.  The per-batch merge is a maximum over a version order, so a
  replayed batch, a repeated line or a late, older download changes nothing.
  Each table version is keyed by the batch id: a batch already committed
  before a stop is skipped on replay.
* :func:`start_request_validation` validates requests as they arrive and
  passes each ``request_id`` on once: ``dropDuplicates`` keeps the seen ids
  in the checkpointed state store, and the file sink's log makes the output
  exactly-once across restarts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from candlewick.functions.calendar import iso_week
from candlewick.operators.periods import weekly_candles
from candlewick.plans.ingest import (
    DOWNLOAD_BAR_SCHEMA,
    download_order,
    merge_into,
    usable_lines,
)
from candlewick.sinks.versioned import VersionedTable
from candlewick.sources import downloads as dl
from candlewick.sources.requests import REQUEST_SCHEMA, VALIDATION_COLUMNS, checked_requests
from candlewick.streaming.state import state_partitions

CANDLE_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("date", T.DateType()),
        *[T.StructField(m, T.DoubleType()) for m in ("open", "high", "low", "close", "volume")],
    ]
)


class BarStreamTables:
    """The tables a bar stream maintains under ``root``: bars, candles and the quarantine."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 8):
        self.root = root.rstrip("/")
        self.bars = VersionedTable(spark, self.root + "/bars", DOWNLOAD_BAR_SCHEMA, buckets=buckets)
        self.candles = VersionedTable(spark, self.root + "/weekly_candles", CANDLE_SCHEMA, buckets=buckets)
        self.quarantine = self.root + "/quarantine"
        self.checkpoint = self.root + "/_checkpoint"


WEEK = ["ticker", "year", "week"]


def with_week(rows: DataFrame) -> DataFrame:
    """``rows`` with the year and ISO week number of their dates."""
    return rows.withColumns({"year": F.year("date"), "week": iso_week("date")})


def changed_weeks(lines: DataFrame) -> DataFrame:
    """The tickers' weeks that ``lines`` have a bar of; which line wins a day does not matter for it."""
    return with_week(lines.select("ticker", "date")).select(WEEK).distinct()


def _merge_batch(tables: BarStreamTables, with_candles: bool):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark, version = tables.bars.spark, batch_id + 1
        # Each attempt writes its own quarantine folder; readers deduplicate
        # lines, so a replayed batch adds nothing.
        dl.rejected_download_lines(batch).write.mode("errorifexists").parquet(
            f"{tables.quarantine}/batch={batch_id}-{uuid.uuid4().hex[:12]}"
        )
        lines = usable_lines(batch)
        if not tables.bars.has_version(version) and not merge_into(tables.bars, lines, version, download_order(), lines.select("ticker", "date")):
            tables.bars.commit(version, spark.createDataFrame([], DOWNLOAD_BAR_SCHEMA))
        if with_candles and not tables.candles.has_version(version):
            # Only weeks with a bar of this batch get a new candle; the others stay as they are.
            touched, changed = tables.bars.buckets_of_version(version), changed_weeks(lines)
            bars = with_week(tables.bars.read(touched)).join(changed, WEEK, "left_semi").drop("year", "week")
            kept = tables.candles.read(touched).join(changed, WEEK, "left_anti").select(CANDLE_SCHEMA.fieldNames())
            tables.candles.commit(version, kept.unionByName(weekly_candles(bars, week="calendar_week")))

    return run


def start_bar_stream(
    spark: SparkSession,
    landing: str,
    root: str,
    with_candles: bool = False,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the download stream from ``landing`` into the tables under ``root``.

    With ``available_now`` the query processes everything landed so far, in
    batches of ``files_per_batch`` files, and stops; otherwise it keeps
    running.  Restarting with the same ``root`` resumes from its checkpoint.
    """
    tables = BarStreamTables(spark, root)
    stream = (
        spark.readStream.schema(dl.DOWNLOAD_TEXT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )
    writer = stream.writeStream.foreachBatch(_merge_batch(tables, with_candles)).option(
        "checkpointLocation", tables.checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_bars(spark: SparkSession, root: str) -> DataFrame:
    """The bar table a download stream maintains, in the ingest job's columns."""
    return BarStreamTables(spark, root).bars.read().select(*dl.BAR_TABLE_COLUMNS)


def stream_candles(spark: SparkSession, root: str) -> DataFrame:
    """The weekly candle table a download stream maintains."""
    return BarStreamTables(spark, root).candles.read()


def start_request_validation(
    spark: SparkSession, landing: str, root: str, files_per_batch: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Validate requests landing in ``landing``; write each request id once under ``root``.

    Output rows go to ``<root>/requests``, partitioned by ``outcome``:
    ``accepted`` rows feed the page, ``rejected`` rows are the quarantine
    with their reason.
    """
    stream = (
        spark.readStream.schema(REQUEST_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )
    checked = checked_requests(stream.dropDuplicates(["request_id"])).select(
        *VALIDATION_COLUMNS,
        F.when(F.col("valid"), F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
    )
    writer = (
        checked.writeStream.format("parquet")
        .option("path", root.rstrip("/") + "/requests")
        .option("checkpointLocation", root.rstrip("/") + "/_checkpoint")
        .partitionBy("outcome")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with state_partitions(spark):
        return writer.start()


def validated_requests(spark: SparkSession, root: str) -> DataFrame:
    """All requests a validation stream has passed on (accepted and rejected)."""
    return spark.read.parquet(root.rstrip("/") + "/requests").select(*VALIDATION_COLUMNS)
