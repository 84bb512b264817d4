"""Overviews of date ranges from one row per ticker, without its bars.

How many bars a range has, where it begins and ends, its cadence and its missing
measures depend only on the days that a ticker has bars for, and on which measures
are missing there.  :func:`trading_days` counts both from the first day on, in
lists no longer than the calendar.  The answer for a range is then the difference
of two entries: it costs the same however long the range is, and requests can be
a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.stats import periodicity_label
from candlewick.operators.profile import MEASURES, gap_stats


def trading_days(bars: DataFrame) -> DataFrame:
    """One row per ticker of ``bars``, which holds one bar per ticker and day.

    ``dates`` lists its days in order, and ``missing_<measure>`` how many bars up to
    each of them lack the measure.  ``bars_until`` has the number of bars up to
    each calendar day from the first to the last.
    """
    so_far = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    missing = {f"missing_{m}": F.count_if(F.col(m).isNull()).over(so_far).cast("int") for m in MEASURES}
    listed = bars.select("ticker", "date", *(n.alias(name) for name, n in missing.items())).groupBy("ticker").agg(
        F.array_sort(F.collect_list(F.struct("date", *missing))).alias("_days")
    )
    lists = listed.select("ticker", F.col("_days.date").alias("dates"), *(F.col(f"_days.{name}").alias(name) for name in missing))
    following = lambda day, i: F.coalesce(F.get("dates", i + 1), F.date_add(day, 1))
    until = F.flatten(F.transform("dates", lambda day, i: F.array_repeat(i + 1, F.datediff(following(day, i), day))))
    return lists.withColumn("bars_until", until)


def request_overviews(requests: DataFrame, days: DataFrame) -> DataFrame:
    """The overview of every request: its stock's bars from ``start_date`` to before ``end_date``.

    ``days`` comes from :func:`trading_days`.  Row by row, so ``requests`` can be a
    stream.  A request whose stock or range has no bars counts 0.
    """
    asked = requests.select("request_id", F.col("symbol").alias("ticker"), "start_date", "end_date").join(days, "ticker", "left")

    def before(day: str) -> Column:
        place = F.datediff(day, F.get("dates", F.lit(0))) - 1
        return F.coalesce(F.get("bars_until", F.least(place, F.size("bars_until") - 1)), F.lit(0))

    found = asked.withColumns({"_from": before("start_date"), "_to": before("end_date")}).withColumn("n_rows", F.greatest(F.col("_to") - F.col("_from"), F.lit(0)).cast("long"))
    at = lambda name, place: F.coalesce(F.get(name, place), F.lit(0))
    found = found.select(
        "request_id", "n_rows",
        F.when(F.col("n_rows") > 0, F.get("dates", F.col("_from"))).alias("first_date"),
        F.when(F.col("n_rows") > 0, F.get("dates", F.col("_to") - 1)).alias("last_date"),
        *((at(f"missing_{m}", F.col("_to") - 1) - at(f"missing_{m}", F.col("_from") - 1)).cast("long").alias(f"missing_{m}") for m in MEASURES),
    )
    found = found.withColumn("avg_gap_days", gap_stats(F.col("first_date"), F.col("last_date"), F.col("n_rows")))
    return found.withColumn("periodicity", periodicity_label("avg_gap_days"))
