"""DataFrame helpers for running NumPy kernels on size-bounded batches and attaching the results."""

from collections.abc import Callable, Iterable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbflow.llm.arrays import to_numpy_columns, lengths_to_offsets, find_runs

Batches = Iterator[pa.RecordBatch]
# Maps a task's batches to lists of result columns (NumPy arrays, Arrow arrays or plain lists).
Kernel = Callable[[Batches], Iterable[list]]

SLICE_BYTES = 2**19
SPANS_TYPE = "array<struct<start: long, end: long>>"
ROW_KEY = ("place", "variant")
ROW_KEY_SCHEMA = "place long, variant long"


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def build_row_key(id_col: str, text_col: str) -> list[Column]:
    """Build the non-null `ROW_KEY` columns, used to sort documents and join results back to them.

    ``place`` is the id, with nulls sorted last. ``variant`` is a hash that distinguishes texts with
    the same id. Rows with the same id and text have the same key, and therefore the same results.
    """
    sort_id = F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1))
    return [
        sort_id.alias("place"),
        F.xxhash64(text_or_empty(text_col)).alias("variant"),
    ]


def join_lookup(
    rows: DataFrame, join_keys: list[Column], lookup: DataFrame
) -> tuple[DataFrame, str]:
    """Left join ``lookup`` to ``rows``, returning the result and the added column's unique name.

    The last column of ``lookup`` holds the values, and the preceding columns match ``join_keys``.
    It must have at most one row per key. Unmatched rows get null.
    """
    *key_cols, value_col = (temp_column_name() for _ in lookup.columns)
    keyed = rows.withColumns(dict(zip(key_cols, join_keys, strict=True)))
    return (
        keyed.join(lookup.toDF(*key_cols, value_col), key_cols, "left").drop(*key_cols),
        value_col,
    )


def prepare_for_skew_join(aggregate: DataFrame) -> DataFrame:
    """Prepare an aggregate to be the small side of a possibly skewed join on its grouping keys.

    Adaptive query execution only splits a hot key if both sides come directly from a shuffle. Spark
    would reuse the aggregate's output partitioning and skip that shuffle unless it is discarded.
    """
    return aggregate.coalesce(2**20)


def temp_column_name() -> str:
    """Return a random column name that will not collide with input columns."""
    return f"_{uuid4().hex[:12]}"


def map_partitions(rows: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Apply ``kernel`` to the Arrow batches of each partition."""
    arrow_schema = _parse_arrow_schema(schema)
    return rows.mapInArrow(
        lambda batches: (
            _build_record_batch(columns, arrow_schema) for columns in kernel(batches)
        ),
        schema,
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    kernel: Callable[[pa.Table, pa.Table], list],
    schema: str,
) -> DataFrame:
    """Cogroup both DataFrames by ``key`` and apply ``kernel`` for each key present in ``left``."""
    arrow_schema = _parse_arrow_schema(schema)

    def apply_kernel(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        batches = (
            [_build_record_batch(kernel(left_group, right_group), arrow_schema)]
            if len(left_group)
            else []
        )
        return pa.Table.from_batches(batches, arrow_schema)

    # Alias the columns to get fresh expression ids, since both sides may share the same lineage.
    right = right.select(*(F.col(name).alias(name) for name in right.columns))
    return (
        left.groupBy(key).cogroup(right.groupBy(key)).applyInArrow(apply_kernel, schema)
    )


def with_computed_columns(
    rows: DataFrame, kernel: Kernel, schema: str, **inputs: Column
) -> DataFrame:
    """Add the columns that ``kernel`` computes from ``inputs``, one output row per input row.

    Only the inputs are serialized to Python, so Spark can still prune the other columns.
    """
    arrow_schema = _parse_arrow_schema(schema)

    def compute(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in kernel(map(pa.RecordBatch.from_struct_array, structs)):
            yield _build_record_batch(columns, arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its output.
    kernel_udf = F.arrow_udf(compute, schema).asNondeterministic()
    result_col = temp_column_name()
    rows = rows.withColumn(
        result_col, kernel_udf(F.struct(*(c.alias(name) for name, c in inputs.items())))
    )
    return rows.withColumns(
        {name: F.col(result_col)[name] for name in arrow_schema.names}
    ).drop(result_col)


def rebatch_by_size(
    batches: Batches, column: str = "text", size: int = SLICE_BYTES
) -> Batches:
    """Slice batches to about ``size`` bytes of ``column`` each, without splitting a value."""
    for batch in batches:
        starts, lengths = find_runs(
            lengths_to_offsets(_estimate_value_bytes(batch[column]))[1:] // size
        )
        yield from map(batch.slice, starts, lengths)


def rebatch_by_group(
    batches: Batches, keys: list[str], column: str, size: int
) -> Batches:
    """Rebatch rows sorted by ``keys`` to about ``size`` bytes of ``column``, keeping groups whole."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        group_starts, _ = find_runs(*to_numpy_columns(rows, *keys))
        boundaries = group_starts[
            find_runs(
                lengths_to_offsets(_estimate_value_bytes(rows[column]))[group_starts]
                // size
            )[0]
        ]
        yield from map(rows.slice, boundaries[:-1], np.diff(boundaries))
        pending = rows.slice(boundaries[-1]) if len(boundaries) else None
    if pending is not None:
        yield pending


def _estimate_value_bytes(column: pa.Array) -> np.ndarray:
    """Estimate each value's size, with a fixed overhead so empty values count toward batch size."""
    return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64) + 16


def _parse_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _build_record_batch(columns: list, arrow_schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(*pair) for pair in zip(columns, arrow_schema.types)],
        schema=arrow_schema,
    )
