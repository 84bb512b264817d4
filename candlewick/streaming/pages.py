"""The dashboard's overview, served for requests as they arrive.

:func:`start_request_pages` joins every arriving request with the days of its
stock (:mod:`candlewick.operators.trading_days`), so each micro-batch is answered
without a look at the bars, and no answer depends on an earlier one.

``dropDuplicates`` keeps the ids of served requests in the checkpointed state
store, and the file sink's log makes the served table exactly-once across stops.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from candlewick.operators.profile import MEASURES
from candlewick.operators.trading_days import request_overviews, trading_days
from candlewick.sources.requests import REQUEST_SCHEMA, checked_requests
from candlewick.streaming.state import state_partitions

PAGE_COLUMNS = ("request_id", "n_rows", "first_date", "last_date", *(f"missing_{m}" for m in MEASURES), "avg_gap_days", "periodicity")


def start_request_pages(
    spark: SparkSession, landing: str, bars: DataFrame, root: str, files_per_batch: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Serve the overview of every valid request that lands in ``landing``, once each, in ``<root>/pages``.

    The days of ``bars`` are written under ``root`` when the stream starts, and
    every micro-batch reads them from there.  Starting again with the same ``root``
    goes on where the stream stopped, with the bars as they are then.
    """
    root = root.rstrip("/")
    path = f"{root}/trading_days/{uuid.uuid4().hex}"
    trading_days(bars).write.parquet(path)
    stream = spark.readStream.schema(REQUEST_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    valid = checked_requests(stream.dropDuplicates(["request_id"])).where("valid")
    writer = (
        request_overviews(valid, spark.read.parquet(path)).writeStream.format("parquet")
        .option("path", f"{root}/pages")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with state_partitions(spark):
        return writer.start()


def served_pages(spark: SparkSession, root: str) -> DataFrame:
    """The overviews served so far; reading them never meets a half-written batch."""
    return spark.read.parquet(f"{root.rstrip('/')}/pages").select(*PAGE_COLUMNS)
