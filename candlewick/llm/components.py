"""Connected components of a link table, by label passing with shortcuts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.plans.tables import work_dir


def near_labels(links: DataFrame) -> DataFrame:
    """(node, component) in one plan: equal labels mean connected nodes, but a component may have several.

    A node's label is the smallest node that two links lead to, each to the smallest neighbour.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("label"))
    further = labels.select(F.col("node").alias("label"), F.col("label").alias("component"))
    return labels.join(further, "label").select("node", "component")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: long); the component is its smallest node.

    Each round gives every node the smallest label around it, then the label of
    that label, so that the number of rounds grows with the logarithm of the
    longest path.  Rounds pass tables, not plans.  No row holds more than one link.
    """
    spark, path = links.sparkSession, work_dir(links.sparkSession, "components")
    both = links.where("a <> b").select("a", "b").union(links.where("a <> b").select(F.col("b").alias("a"), F.col("a").alias("b")))
    both.distinct().write.parquet(f"{path}/links")
    both = spark.read.parquet(f"{path}/links")
    both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component")).write.parquet(f"{path}/0")
    step = 0
    while True:
        labels = spark.read.parquet(f"{path}/{step}")
        around = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(around, F.col("node") == F.col("a")).select("node", F.col("component").alias("old"), F.least("component", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("component").alias("further"))
        lower.join(jump, "label").select("node", F.least("label", "further").alias("component"), "old").write.parquet(f"{path}/{step + 1}")
        step += 1
        if spark.read.parquet(f"{path}/{step}").where("component <> old").isEmpty():
            return spark.read.parquet(f"{path}/{step}").select("node", "component")
