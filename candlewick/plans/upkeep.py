"""Jobs that keep the bar history and the dashboard's results current.

They plan what to download, compare downloads with the history before a merge,
find results that newer loads have changed, and lay out returns by universe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.functions.calendar import GRAINS
from candlewick.functions.parsing import nan_to_null
from candlewick.operators import periods
from candlewick.plans.page import MEASURES, request_bars
from candlewick.plans.tables import TableSet
from candlewick.sources import downloads as dl


def plan_symbol_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """The date ranges to download per symbol for all valid requests, merged so that no day is fetched twice.

    A request needs its own symbol, its pair and its whole universe.  Equal ranges are
    counted before they are merged, so a popular symbol has at most one row per pair of dates.
    """
    t = TableSet(spark, folder)
    requests, members = t.valid_requests(), t.members().select("watchlist_id", "ticker").where("ticker is not null")
    span = ["start_date", "end_date"]
    listed = requests.groupBy("watchlist_id", *span).count().join(members, "watchlist_id")
    pair = F.when(F.col("pair_a") != F.col("pair_b"), F.array("pair_a", "pair_b")).otherwise(F.array().cast("array<string>"))
    own = requests.select("watchlist_id", *span, F.explode(F.array_distinct(F.concat(F.array("symbol"), pair))).alias("ticker"))
    own = own.where("ticker is not null").join(members, ["watchlist_id", "ticker"], "left_anti").groupBy("ticker", *span).count()
    ranges = listed.select("ticker", *span, "count").unionByName(own).groupBy("ticker", *span).agg(F.sum("count").alias("n"))
    by_start = Window.partitionBy("ticker").orderBy(*span)
    reached = F.max("end_date").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    merged = ranges.withColumn("apart", F.coalesce(F.col("start_date") > reached, F.lit(True)).cast("int")).withColumn("run", F.sum("apart").over(by_start))
    return merged.groupBy("ticker", "run").agg(
        F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"), F.sum("n").alias("n_requests")
    ).drop("run")


def reconcile_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker: days that only the history or only the downloads have, and how shared days' closes differ.

    A series restated after a split shows in the ratio of the closes.
    """
    t = TableSet(spark, folder)
    old = t.bars().select("ticker", "date", F.col("close").alias("old"), F.lit(True).alias("in_history"))
    latest = dl.latest_download_bars(dl.parse_lines(t.downloads()).where("date is not null"))
    new = latest.select("ticker", "date", F.col("close").alias("new"), F.lit(True).alias("in_downloads"))
    shared = F.col("in_history") & F.col("in_downloads")
    ratio = F.when(F.col("old") != 0, F.col("new") / F.col("old"))
    return old.join(new, ["ticker", "date"], "full").groupBy("ticker").agg(
        F.count_if(F.col("in_downloads").isNull()).alias("n_history_only"),
        F.count_if(F.col("in_history").isNull()).alias("n_download_only"),
        F.count_if(shared).alias("n_shared"),
        F.count_if(shared & ~F.col("old").eqNullSafe(F.col("new"))).alias("n_close_differs"),
        F.min(ratio).alias("min_close_ratio"),
        F.max(ratio).alias("max_close_ratio"),
    )


def request_outdated_results(spark: SparkSession, folder: str) -> DataFrame:
    """Per request: bars of its stock at the time it was made and now, how many were revised since, and whether its results are outdated.

    Each day carries its few loads with a mark for values other than today's, so requests join one row per day.
    """
    t = TableSet(spark, folder)
    load = F.struct("loaded_at", F.struct(*(nan_to_null(m).alias(m) for m in MEASURES)).alias("bar"))
    days = t.history().groupBy(F.col("symbol").alias("ticker"), F.col("trade_date").alias("date")).agg(F.array_sort(F.collect_set(load)).alias("loads"))
    now = F.element_at("loads", -1)["bar"]
    marked = F.transform("loads", lambda x: F.struct(x["loaded_at"].alias("loaded_at"), (~x["bar"].eqNullSafe(now)).alias("revised")))
    bars = request_bars(t.valid_requests(), days.select("ticker", "date", marked.alias("loads")), carry=("requested_at",), values=("date", "loads"))
    then = F.try_element_at(F.filter("loads", lambda x: x["loaded_at"] <= F.col("requested_at")), F.lit(-1))
    counts = bars.select("request_id", then.alias("then")).groupBy("request_id").agg(
        F.count("then").alias("n_then"), F.count("*").alias("n_now"), F.count_if(F.col("then.revised")).alias("n_revised")
    )
    found = t.valid_requests().select("request_id").join(counts, "request_id", "left").fillna(0)
    return found.withColumn("outdated", (F.col("n_now") > F.col("n_then")) | (F.col("n_revised") > 0))


def universe_period_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Every universe's stocks side by side: each one's return in each week, month and year in which any of them has a bar."""
    t = TableSet(spark, folder)
    members, returns = t.members().select("watchlist_id", "position", "ticker"), periods.periodic_returns(t.bars(), GRAINS)
    covered = members.join(returns, "ticker").select("watchlist_id", "grain", "period").distinct()
    return covered.join(members, "watchlist_id").join(returns, ["ticker", "grain", "period"], "left").select(
        "watchlist_id", "grain", "period", "position", "ticker", "return_pct"
    )
