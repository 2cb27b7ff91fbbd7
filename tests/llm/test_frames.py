"""Tests for the DataFrame helpers that bound task size and the cost of iterative jobs."""

import pyarrow as pa

from kerbflow.llm import frames
from kerbflow.session import settled
from tests.llm.corpus import get_physical_plan
from tests.settings import configured


def test_skewed_key_is_split_in_join_with_own_aggregate(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    with configured(spark, settings):
        df = spark.range(0, 100_000, 1, 8).selectExpr(
            "id", "if(id % 10 = 0, id, -1) AS key"
        )
        joined_df = df.join(
            frames.prepare_for_skew_join(df.groupBy("key").count()), "key"
        )
        assert len(joined_df.collect()) == 100_000 and "skew=true" in get_physical_plan(
            joined_df
        )


def test_rebatch_bounds_batch_size_without_splitting_groups():
    keys = sorted(i % 50 for i in range(400))
    table = pa.table({"key": keys, "value": [b"x" * 84] * len(keys)})
    batches = list(
        frames.rebatch_by_group(table.to_batches(33), ["key"], "value", size=2000)
    )
    assert [key for batch in batches for key in batch["key"].tolist()] == keys
    assert all(len(batch) in (8, 16, 24) for batch in batches)


def test_size_estimate_is_stable_across_iterations(spark):
    df, estimates = spark.range(10), set()
    for _ in range(3):
        df = settled(df.join(df, "id"))
        estimates.add(
            str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        )
    assert len(estimates) == 1 and df.count() == 10
