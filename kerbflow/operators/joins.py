"""DataFrame join and union helpers that Spark does not provide natively."""

from collections.abc import Iterable, Sequence
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.clock import to_local_epoch_seconds
from kerbflow.session import checkpoint_dataframe
from kerbflow.settings import HOUR

MAX_BROADCAST_BYTES = 32 * 2**20


def range_join(
    df: DataFrame,
    intervals: DataFrame,
    *,
    on: Sequence[str],
    at: str,
    between: tuple[str, str],
    where: Column | None = None,
    how: str = "inner",
    bucket: timedelta = HOUR,
) -> DataFrame:
    """Join each row to the intervals with matching ``on`` keys where ``start <= at < end``.

    Joining on the keys alone would compare every trip in a busy zone with every game played there.
    Instead, each interval is exploded into the time buckets it overlaps, and the bucket is added
    to the join key. A row falls in one bucket, so it matches an interval at most once and the
    result is exact for any ``bucket`` size. A size close to the interval length is fastest.

    ``where`` is an additional join condition, and ``how`` is ``inner`` or ``left``. Apart from
    the join keys, the two sides must not share column names.
    """
    start, end = (F.col(name) for name in between)

    def to_bucket(timestamp: Column) -> Column:
        return F.floor(to_local_epoch_seconds(timestamp) / bucket.total_seconds())

    key_aliases = {key: f"_interval_{key}" for key in on}
    bucket_ids = F.when(start < end, F.sequence(to_bucket(start), to_bucket(end)))
    exploded = intervals.withColumnsRenamed(key_aliases).withColumn(
        "_bucket", F.explode(bucket_ids)
    )
    conditions = [
        *(F.col(key) == F.col(alias) for key, alias in key_aliases.items()),
        to_bucket(F.col(at)) == F.col("_bucket"),
        (start <= F.col(at)) & (F.col(at) < end),
        *([] if where is None else [where]),
    ]
    return df.join(exploded, reduce(and_, conditions), how).drop(
        "_bucket", *key_aliases.values()
    )


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its JSON size is at most ``max_bytes``.

    Spark estimates an aggregate to be about as large as its input, so it starts shuffling the other
    side of a join before it has runtime statistics. Above ``max_bytes``, that shuffle still happens.
    """
    df = checkpoint_dataframe(df)
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return F.broadcast(df) if (size_bytes or 0) <= max_bytes else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)
