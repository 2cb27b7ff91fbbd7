"""Streaming sinks that append to a table or commit each micro-batch as a table version.

Every sink takes an optional trigger ``interval``. If set, the query keeps running and triggers a
micro-batch at that interval. Otherwise it processes the available input and then stops.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbflow.functions.clock import format_interval
from kerbflow.session import state_on_disk
from kerbflow.storage.appended import AppendedTable
from kerbflow.storage.versioned import Progress, VersionedTable

# PySpark starts the Py4J callback server for foreachBatch on first use, which is not thread-safe.
_FOREACH_BATCH_SETUP_LOCK = Lock()


def start_append_sink(
    stream_df: DataFrame, table: AppendedTable, interval: timedelta | None = None
) -> StreamingQuery:
    """Append a stream's rows to a table."""
    return table.start(_build_stream_writer(stream_df, interval), stream_df.schema)


def start_sum_sink(
    stream_df: DataFrame,
    table: VersionedTable,
    sum_fn: Callable[[DataFrame], DataFrame],
    interval: timedelta | None = None,
    after_batch: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Incrementally aggregate a stream with ``sum_fn``, adding each batch to the table's sums.

    All state is in the table, so the query is stateless and late rows are never dropped.
    Only the partitions affected by a batch are read and rewritten.
    """

    def merge_sums(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return sum_fn(existing_df.unionByName(updates_df))

    def commit(batch_df: DataFrame, progress: Progress) -> None:
        table.merge(sum_fn(batch_df), merge_sums, progress)
        if after_batch:
            after_batch()

    table.create(sum_fn(stream_df).schema)
    return start_idempotent_sink(stream_df, table, commit, interval)


def start_upsert_sink(
    aggregate_df: DataFrame,
    table: VersionedTable,
    key_cols: Sequence[str],
    partition_expr: Column,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Upsert the new and changed rows of a streaming aggregate into a table.

    Use this when the partition cannot be derived from the key. The aggregation state acts as an
    index: ``partition_expr`` yields the partitions that may hold a row, and only those are
    rewritten. The state has one row per key, so it is stored on disk.
    """

    def upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        join_condition = [
            existing_df[name].eqNullSafe(updates_df[name]) for name in key_cols
        ]
        return existing_df.join(updates_df, join_condition, "left_anti").unionByName(
            updates_df
        )

    def commit(updates_df: DataFrame, progress: Progress) -> None:
        table.merge(updates_df, upsert, progress, partition_expr)

    table.create(aggregate_df.schema)
    with state_on_disk(aggregate_df.sparkSession):
        return start_idempotent_sink(
            aggregate_df, table, commit, interval, output_mode="update"
        )


def start_idempotent_sink(
    stream_df: DataFrame,
    table: VersionedTable,
    commit: Callable[[DataFrame, Progress], None],
    interval: timedelta | None = None,
    output_mode: str = "append",
    from_scratch: bool = False,
) -> StreamingQuery:
    """Call ``commit(batch_df, progress)`` once per micro-batch, even across restarts.

    ``commit`` must save ``progress`` to the table. Spark replays the last batch if it stopped
    before checkpointing it as complete, and the saved progress is used to detect that replay.
    ``from_scratch`` starts from a new checkpoint and ignores the table's saved progress.
    """
    saved_progress = {} if from_scratch else table.manifest().progress
    stream_id = saved_progress.get("stream") or uuid4().hex
    checkpoint = table.folder / "_checkpoints" / stream_id
    if "stream" in saved_progress and not checkpoint.exists():
        raise FileNotFoundError(
            f"{checkpoint.path} is gone, so the stream cannot be resumed"
        )

    def commit_once(batch_df: DataFrame, batch_id: int) -> None:
        progress = {"stream": stream_id, "batch": batch_id}
        if progress.items() <= table.manifest().progress.items():
            # A replayed batch must still run, or a stateful aggregation would be missing its state.
            batch_df.write.save(format="noop", mode="append")
            table.register()
        else:
            commit(batch_df, progress)

    with _FOREACH_BATCH_SETUP_LOCK:
        writer = _build_stream_writer(stream_df, interval).foreachBatch(commit_once)
    return writer.start(outputMode=output_mode, checkpointLocation=checkpoint.path)


def await_termination(query: StreamingQuery) -> None:
    """Wait for a query to terminate, propagating any error. An interrupt stops the query."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _build_stream_writer(
    stream_df: DataFrame, interval: timedelta | None
) -> DataStreamWriter:
    if interval is None:
        return stream_df.writeStream.trigger(availableNow=True)
    return stream_df.writeStream.trigger(processingTime=format_interval(interval))
