"""What a micro-batch costs: each download line is moved once, finding its week needs no values, and state has few partitions."""

from __future__ import annotations

import pytest
from candlewick.plans.tables import TableSet
from candlewick.streaming import bars, pages


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ["validation", "pages"])
def test_state_has_no_more_partitions_than_tasks_run_at_once(spark, sf0001, scratch, job):
    name, tasks = "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    before = spark.conf.get(name)
    spark.read.parquet(f"{sf0001}/analysis_requests.parquet").write.parquet(f"{scratch}/landing")
    spark.conf.set(name, str(3 * tasks))
    try:
        if job == "pages":
            query = pages.start_request_pages(spark, f"{scratch}/landing", TableSet(spark, sf0001).bars(), f"{scratch}/out")
        else:
            query = bars.start_request_validation(spark, f"{scratch}/landing", f"{scratch}/out")
        assert spark.conf.get(name) == str(3 * tasks)
    finally:
        spark.conf.set(name, before)
    query.awaitTermination()
    assert {state.numShufflePartitions for batch in query.recentProgress for state in batch.stateOperators} == {tasks}
