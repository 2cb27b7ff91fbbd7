"""Shuffle NumPy arrays between numbered blocks, with one message row per sender and receiver.

A graph iteration moves dozens of small values per node. With one row per value, Spark's per-row
overhead would far exceed the cost of the computation.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.llm import arrays, frames

# (block, payload) pairs. The block is the sender on input and the receiver on output.
Messages = Iterator[tuple[int, Any]]

_MESSAGE_SCHEMA = "block int, sender int, parcel binary"
_BATCH_BYTES = 2**21
_BLOCKS_PER_TASK = 10


def pack_blocks(
    df: DataFrame, func: Callable[[pa.Table], Any], num_blocks: int
) -> DataFrame:
    """Group rows by ``block`` and apply ``func`` to build one payload per block."""

    def pack_partition(batches: frames.Batches) -> Iterator[tuple]:
        chunks = (
            batch.slice(start, length)
            for batch in batches
            for start, length in zip(*arrays.find_runs(batch["block"].to_numpy()))
        )
        for block, group in groupby(chunks, lambda chunk: chunk["block"][0].as_py()):
            yield block, block, func(pa.Table.from_batches(group))

    return _emit_messages(
        _repartition_by_block(df, num_blocks).sortWithinPartitions("block"),
        pack_partition,
    )


def map_blocks(df: DataFrame, func: Callable[[int, Any], Messages]) -> DataFrame:
    """Apply ``func`` to each block's payload without a shuffle and return the messages it emits."""

    def process_partition(batches: frames.Batches) -> Iterator[tuple]:
        for block, _, payload in deserialize_messages(batches):
            yield from (
                (receiver, block, output) for receiver, output in func(block, payload)
            )

    return _emit_messages(df, process_partition)


def shuffle_and_process(
    dfs: list[DataFrame], func: Callable[[int, Messages], Messages], num_blocks: int
) -> DataFrame:
    """Shuffle messages to their blocks, apply ``func`` per block and return the messages it emits.

    A block's messages are ordered by input DataFrame and then by sender. They are streamed, so
    they do not all need to fit in memory.
    """

    def process_partition(batches: frames.Batches) -> Iterator[tuple]:
        for block, rows in groupby(deserialize_messages(batches), itemgetter(0)):
            messages = (row[1:] for row in rows)
            yield from (
                (receiver, block, output) for receiver, output in func(block, messages)
            )

    tagged_dfs = (df.withColumn("side", F.lit(i)) for i, df in enumerate(dfs))
    partitioned_df = _repartition_by_block(
        reduce(DataFrame.union, tagged_dfs), num_blocks
    )
    return _emit_messages(
        partitioned_df.sortWithinPartitions("block", "side", "sender"),
        process_partition,
    )


def fetch_block_rows(
    lookup_df: DataFrame, requests_df: DataFrame, num_blocks: int
) -> DataFrame:
    """Look up the requested positions in each block's arrays and send the rows to the requester."""

    def serve_requests(_: int, messages: Messages) -> Messages:
        _, columns = next(messages)
        for sender, (positions,) in messages:
            yield sender, [column[positions] for column in columns]

    return shuffle_and_process([lookup_df, requests_df], serve_requests, num_blocks)


def split_by_block(
    block_size: int, slots: np.ndarray, *columns: np.ndarray
) -> Messages:
    """Split ascending ``slots`` and their ``columns`` by block, making the slots block-relative."""
    for start, length in zip(*arrays.find_runs(slots // block_size)):
        block, row_slice = int(slots[start]) // block_size, slice(start, start + length)
        yield block, [
            slots[row_slice] - block * block_size,
            *(column[row_slice] for column in columns),
        ]


def concat_payloads(payloads: Iterable) -> list[np.ndarray]:
    """Concatenate the corresponding arrays of several payloads."""
    return [np.concatenate(chunks) for chunks in zip(*payloads)]


def deserialize_messages(batches: frames.Batches) -> Iterator[tuple[int, int, Any]]:
    """Yield the block, sender and unpickled payload of each message."""
    for batch in batches:
        payloads = (
            pickle.loads(serialized.as_buffer()) for serialized in batch["parcel"]
        )
        yield from zip(
            batch["block"].to_pylist(), batch["sender"].to_pylist(), payloads
        )


def _repartition_by_block(df: DataFrame, num_blocks: int) -> DataFrame:
    """Distribute blocks evenly across partitions, since payload size is a poor proxy for work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = -(-num_blocks // (cores * _BLOCKS_PER_TASK))
    return df.repartitionById(max(min(num_blocks, tasks_per_core * cores), 1), "block")


def _emit_messages(
    df: DataFrame, generate_messages: Callable[[frames.Batches], Iterator[tuple]]
) -> DataFrame:
    def serialize_partition(batches: frames.Batches) -> Iterator[list]:
        buffer, buffered_bytes = [], 0
        for block, sender, payload in generate_messages(batches):
            serialized = pickle.dumps(payload, pickle.HIGHEST_PROTOCOL)
            buffer.append((block, sender, serialized))
            buffered_bytes += len(serialized)
            if buffered_bytes >= _BATCH_BYTES:
                yield list(zip(*buffer))
                buffer, buffered_bytes = [], 0
        if buffer:
            yield list(zip(*buffer))

    return frames.map_partitions(df, serialize_partition, _MESSAGE_SCHEMA)
