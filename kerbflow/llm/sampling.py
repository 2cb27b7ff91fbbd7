"""Bounded, stratified sampling of labelled texts for classifier training."""

from collections import Counter
from collections.abc import Hashable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.frames import text_or_empty
from kerbflow.session import settled

MAX_LABELS = 256


def text_fingerprint_columns(text_col: str) -> list[Column]:
    """Return the ``digest`` and ``size`` columns used in place of the text during sampling."""
    text = text_or_empty(text_col)
    return [F.xxhash64(text).alias("digest"), F.octet_length(text).alias("size")]


def sample_texts(
    docs: DataFrame,
    text_col: str,
    labelled: DataFrame,
    rows_per_label: int,
    max_bytes: int,
) -> tuple[dict[Hashable, list[bytes]], dict[Hashable, int]]:
    """Return a sample and the total count of the distinct, non-empty texts for each label.

    ``labelled`` has a ``label`` and the `text_fingerprint_columns` of eligible rows of ``docs``.
    Each label gets at most ``rows_per_label`` full texts and an equal share of ``max_bytes``. Texts
    are selected in digest order, so the sample does not depend on partitioning. Only the sampled
    texts are shuffled.
    """
    eligible = labelled.filter(F.col("label").isNotNull() & (F.col("size") > 0))
    eligible = settled(eligible.select("label", "digest", "size").distinct())
    totals = dict(
        eligible.groupBy("label").count().orderBy("label").take(MAX_LABELS + 1)
    )
    if len(totals) > MAX_LABELS:
        raise ValueError(f"A classifier takes {MAX_LABELS} labels at most")

    # Digests are uniformly distributed, so this approximates the rank per label without a sort.
    label_total = F.coalesce(
        *(F.when(F.col("label") == k, n) for k, n in totals.items()), F.lit(0)
    )
    approx_rank = (F.col("digest") / 2.0**64 + 0.5) * label_total
    candidates = eligible.orderBy(approx_rank, "digest", "label").take(
        2 * rows_per_label * len(totals)
    )
    row_counts = Counter()
    bytes_used = Counter()
    selected = []
    for row in candidates:
        within_budget = bytes_used[row.label] + row.size <= max_bytes // len(totals)
        if within_budget and row_counts[row.label] < rows_per_label:
            row_counts[row.label] += 1
            bytes_used[row.label] += row.size
            selected.append(row)

    digests = pa.table(
        {"digest": pa.array([row.digest for row in selected], pa.int64())}
    )
    digests_df = F.broadcast(docs.sparkSession.createDataFrame(digests))
    texts = docs.select(
        text_fingerprint_columns(text_col)[0],
        text_or_empty(text_col).cast("binary").alias("text"),
    )
    text_by_digest = dict(texts.join(digests_df, "digest", "semi").distinct().collect())
    sample: dict[Hashable, list[bytes]] = {}
    for row in selected:
        sample.setdefault(row.label, []).append(bytes(text_by_digest[row.digest]))
    return sample, totals
