"""Table clustering that enables data skipping on pickup date and borough.

Rows are sorted by date and borough, and each file holds a contiguous range. Filters can then use
Parquet statistics to skip whole files, and pages within the remaining ones. Unlike partitioning
by date, this produces evenly sized files regardless of daily trip volume.
"""

from collections.abc import Callable, Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.operators.joins import broadcast_if_small

CLUSTER_KEY = ("pickup_date", "pickup_borough")

# Approximate number of cleaned trips in a 50 MB Parquet file.
ROWS_PER_FILE = 1_000_000

_BATCH_BYTES = 2**24


def cluster_aggregate(df: DataFrame) -> DataFrame:
    """Sort an aggregate (few rows per key) by the `CLUSTER_KEY` and pickup zone columns it has."""
    return df.orderBy(
        [n for n in (*CLUSTER_KEY, "pickup_location_id") if n in df.columns]
    )


def cluster_trips(
    trips: DataFrame,
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
    rows_per_file: int = ROWS_PER_FILE,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Cluster trips by `CLUSTER_KEY`, salting each group across as many tasks as its rows require.

    Partitions are sized by row count because shuffle size is misleading: duplicate trips compress
    to almost nothing, so adaptive query execution would assign any number of them to one task. The
    count reads few columns and produces one row per date and borough.

    ``enrich`` adds columns after the shuffle and must not trigger a shuffle itself. If ``carry``
    limits the shuffled columns, ``enrich`` must restore `CLUSTER_KEY` and ``pickup_ts`` from them.
    """
    group_size = F.col("count")
    row_offset = F.sum(group_size).over(Window.orderBy(*CLUSTER_KEY)) - group_size
    groups = trips.groupBy(*CLUSTER_KEY).count().withColumn("earlier", row_offset)
    groups = broadcast_if_small(groups.toDF("day", "borough", "count", "earlier"))
    (total_rows,) = groups.agg(F.coalesce(F.sum(group_size), F.lit(1))).first()
    num_tasks = max(
        ceil(total_rows / rows_per_file),
        trips.sparkSession.sparkContext.defaultParallelism,
    )
    rows_per_task = ceil(total_rows / num_tasks)

    # The input partition ID spreads out duplicates and, unlike a random salt, is stable on retry.
    salt = F.hash("pickup_ts").cast("long") + F.spark_partition_id()
    task_id = F.floor(F.col("earlier") / rows_per_task) + F.pmod(
        salt, F.ceil(group_size / rows_per_file)
    )
    joined = trips.join(
        groups, F.expr("pickup_date = day AND pickup_borough <=> borough")
    )
    assigned = joined.select(
        *(carry or trips.columns), task_id.cast("int").alias("task")
    )
    return enrich(_repartition_by_task(assigned, num_tasks)).sortWithinPartitions(
        *CLUSTER_KEY, "pickup_ts"
    )


def count_files_by_date_and_borough(stored_trips: DataFrame) -> DataFrame:
    """Return the trip count, revenue and file count per date and borough of a stored table."""
    return stored_trips.groupBy(*CLUSTER_KEY).agg(
        F.count("*").alias("trip_count"),
        F.sum("total_amount").alias("total_revenue"),
        F.count_distinct("_metadata.file_path").alias("file_count"),
    )


def _repartition_by_task(df: DataFrame, num_tasks: int) -> DataFrame:
    """Repartition using the ``task`` column as the partition ID, and drop that column.

    Spark's row-based shuffle compresses numeric data poorly, so each task's rows are shuffled as
    compressed Arrow batches. The nested functions do not reference this package, because it may
    not be installed on the executors.
    """
    batch_bytes = _BATCH_BYTES

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            buffered = [first_batch]
            buffered_bytes = first_batch.nbytes
            while (
                buffered_bytes < batch_bytes
                and (next_batch := next(batches, None)) is not None
            ):
                buffered.append(next_batch)
                buffered_bytes += next_batch.nbytes
            batch = pa.concat_batches(buffered)
            task_ids = batch["task"].to_numpy()
            payload = batch.drop_columns("task")
            sort_indices = np.argsort(task_ids, kind="stable")
            unique_task_ids, offsets = np.unique(
                task_ids[sort_indices], return_index=True
            )
            for task_id, row_indices in zip(
                unique_task_ids, np.split(sort_indices, offsets[1:])
            ):
                sink = pa.BufferOutputStream()
                with (
                    pa.CompressedOutputStream(sink, "zstd") as compressed,
                    pa.ipc.new_stream(compressed, payload.schema) as writer,
                ):
                    writer.write(payload.take(row_indices))
                yield pa.record_batch(
                    {"task": np.int32([task_id]), "rows": [bytes(sink.getvalue())]}
                )

    def decompress_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload in batch["rows"]:
                yield from pa.ipc.open_stream(
                    pa.input_stream(payload.as_buffer(), "zstd")
                )

    shuffled = df.mapInArrow(compress_batches, "task int, rows binary").repartitionById(
        num_tasks, "task"
    )
    return shuffled.mapInArrow(decompress_batches, df.drop("task").schema.toNullable())
