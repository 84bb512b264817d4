"""Writing jobs: idempotent merges, resumable runs and atomic versions."""

from __future__ import annotations

import datetime as dt
import os
import re

from candlewick.plans import history
from compare import data_root

D = dt.date


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rejects_are_written_with_their_reason(spark, scratch):
    folder = os.path.join(data_root(), "sf0.001")
    lines = history.reject_download_rows(spark, folder, scratch + "/lines")
    assert rows(lines) == rows(spark.read.parquet(scratch + "/lines/quarantine")) and lines.count()
    checked = history.validate_analysis_requests(spark, folder, scratch + "/requests")
    written = spark.read.parquet(scratch + "/requests/quarantine")
    assert written.where("reason is null or valid").count() == 0
    assert written.count() == checked.where("not valid").count() > 0
