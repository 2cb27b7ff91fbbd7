"""Count how many of each owner's signatures are shared with another owner.

A corpus has about as many signatures as words, so shuffling one row per signature would move more
data than the text itself. Signatures are instead packed into 16-byte entries, with one row per
batch and hash bucket. Each batch emits a signature only once, which limits skew: even a very
frequent signature has no more entries than there are batches.
"""

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.llm import arrays, frames
from kerbflow.llm.texts import TextBatch, split_at_offsets

# Recommended batch size for map-side aggregation, and the target number of entries per bucket.
FLUSH_BYTES = 2**21
ENTRIES_PER_BUCKET = 2**19

# Sentinel owner for a signature already known to have multiple owners.
_MULTIPLE_OWNERS = np.iinfo(np.int64).min


def count_shared_signatures(
    df: DataFrame,
    extract_entries: Callable[
        [frames.Batches], Iterator[tuple[np.ndarray, np.ndarray]]
    ],
    expected_entries: int,
) -> DataFrame:
    """Return ``owner`` and its ``shared`` count for each owner with at least one shared signature.

    ``extract_entries`` yields 64-bit signatures and their owners. ``shared`` is exact if all of an
    owner's entries are in one batch, and is an upper bound if the owner appears in several.

    ``df`` must have the same row order when a task is retried, because each batch's shuffle output
    depends on which rows it contains.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = num_partitions * (
        1 + expected_entries // (num_partitions * ENTRIES_PER_BUCKET)
    )

    def map_to_buckets(batches: frames.Batches) -> Iterator[list]:
        for signatures, owners in extract_entries(batches):
            entries, owner_counts = _aggregate_signatures(
                signatures.view(np.int64), owners
            )
            for is_count, pairs in ((False, entries), (True, owner_counts)):
                bucket = (arrays.mix_hash64(pairs[:, 0]) % num_buckets).astype(np.int64)
                order = np.argsort(bucket)
                run_starts, run_lengths = arrays.find_runs(bucket[order])
                packed = split_at_offsets(
                    pairs[order].tobytes(), arrays.lengths_to_offsets(16 * run_lengths)
                )
                yield [
                    bucket[order[run_starts]],
                    np.full(len(run_starts), is_count),
                    packed,
                ]

    def reduce_buckets(batches: frames.Batches) -> Iterator[list]:
        for batch in frames.rebatch_by_group(
            batches, ["bucket"], "pairs", frames.SLICE_BYTES
        ):
            packed = TextBatch(batch["pairs"])
            pairs = np.frombuffer(packed.data, np.int64).reshape(-1, 2)
            is_count = np.repeat(
                *arrays.to_numpy_columns(batch, "is_count"), packed.lengths // 16
            )
            yield list(
                np.concatenate(
                    [pairs[is_count], _aggregate_signatures(*pairs[~is_count].T)[1]]
                ).T
            )

    bucketed = frames.map_partitions(
        df, map_to_buckets, "bucket int, is_count boolean, pairs binary"
    )
    shuffled = bucketed.repartitionById(num_partitions, "bucket").sortWithinPartitions(
        "bucket"
    )
    partial_counts = frames.map_partitions(
        shuffled, reduce_buckets, "owner long, shared long"
    )
    return partial_counts.groupBy("owner").agg(F.sum("shared").alias("shared"))


def _aggregate_signatures(
    signatures: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct signature's owner (or `_MULTIPLE_OWNERS`) and shared counts by owner."""
    order = np.argsort(signatures)
    signatures = signatures[order]
    owners = owners[order]
    run_starts, run_lengths = arrays.find_runs(signatures)
    is_shared = np.minimum.reduceat(owners, run_starts) != np.maximum.reduceat(
        owners, run_starts
    )
    entries = np.column_stack(
        [
            signatures[run_starts],
            np.where(is_shared, _MULTIPLE_OWNERS, owners[run_starts]),
        ]
    )

    shared_idx = np.flatnonzero(
        np.repeat(is_shared, run_lengths) & (owners != _MULTIPLE_OWNERS)
    )
    shared_idx = shared_idx[np.argsort(owners[shared_idx], kind="stable")]
    sharing_owners = owners[shared_idx][
        arrays.run_start_mask(owners[shared_idx], signatures[shared_idx])
    ]
    return entries, np.column_stack(np.unique(sharing_owners, return_counts=True))
