"""Measure shuffle writes for the Spark jobs run in a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class StageMetrics:
    """Shuffle write totals across the executed stages."""

    shuffled_rows: int = 0
    shuffled_bytes: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[StageMetrics]:
    """Yield shuffle metrics for the ``with`` block, populated when the block exits."""
    metrics = StageMetrics()
    last_stage_id = max(
        (s.stageId() for s in _iter_recent_stages(spark, most=1)), default=-1
    )
    yield metrics
    for stage in _iter_recent_stages(spark):
        if stage.stageId() <= last_stage_id:
            break
        metrics.shuffled_rows += stage.shuffleWriteRecords()
        metrics.shuffled_bytes += stage.shuffleWriteBytes()


def _iter_recent_stages(spark: SparkSession, most: int = 10_000) -> Iterator:
    """Iterate over up to ``most`` stages retained in Spark's status store, newest first."""
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = jvm_context.statusStore().stageList(
        None, False, False, empty_quantiles, None
    )
    return (stages.apply(index) for index in range(min(stages.size(), most)))
