"""How many partitions a stream keeps its state in."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def state_partitions(spark: SparkSession) -> Iterator[None]:
    """Streams that are first started inside keep their state in no more partitions than tasks run at once.

    Each partition of the state writes its files in every micro-batch, however few rows
    arrive, so more of them only add waves of tasks.  A stream takes the number from its session as it
    starts and keeps it in its checkpoint; afterwards the session has its own number again.
    """
    before = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(PARTITIONS, before)
