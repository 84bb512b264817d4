"""The table set a job reads: one folder holding the dashboard's tables as Parquet.

``TableSet(spark, folder)`` reads ``<folder>/<table>.parquet`` for the four
tables -- ``bar_downloads``, ``daily_bars``, ``watchlists`` and
``analysis_requests`` -- each with its declared schema, and derives the
views most jobs start from (current bars, valid requests, universe
members).  Every view is a lazy DataFrame.

:func:`work_dir` picks where jobs write tables: under the session's
``spark.checkpoint.dir``, the shared folder a cluster names for durable
intermediate data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.sources.downloads import read_bar_downloads
from candlewick.sources.history import current_bars, current_history, read_daily_bars
from candlewick.sources.requests import read_requests, valid_requests
from candlewick.sources.watchlists import read_watchlists, universe_members


class TableSet:
    """Lazy readers for the tables stored in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def downloads(self) -> DataFrame:
        return read_bar_downloads(self.spark, self.path("bar_downloads"))

    def history(self) -> DataFrame:
        return read_daily_bars(self.spark, self.path("daily_bars"))

    def current_history(self) -> DataFrame:
        return current_history(self.history())

    def bars(self) -> DataFrame:
        return current_bars(self.history())

    def watchlists(self) -> DataFrame:
        return read_watchlists(self.spark, self.path("watchlists"))

    def members(self) -> DataFrame:
        return universe_members(self.watchlists())

    def requests(self) -> DataFrame:
        return read_requests(self.spark, self.path("analysis_requests"))

    def valid_requests(self) -> DataFrame:
        return valid_requests(self.requests())


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``).

    Raises when the session names none: jobs that write tables need a folder
    every executor can reach, and a machine-local temporary folder is not one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; jobs write their tables under it"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/candlewick/{job}/{uuid.uuid4().hex}"


def input_dir(spark: SparkSession, job: str, inputs: list[DataFrame]) -> str:
    """The folder of ``job`` for the files that ``inputs`` read: the same for every run until a file changes."""
    parts = []
    for table in inputs:
        files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        parts.append(files.agg(F.hex(F.bit_xor(F.xxhash64("*")))).first()[0] or "none")
    return f"{checkpoint_root(spark)}/candlewick/{job}/{'-'.join(parts)}"
