"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve the input
columns. Empty input produces empty output.
"""

from argparse import ArgumentParser
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.llm.decontamination import drop_contaminated
from kerbflow.llm.jaccard import drop_near_duplicates
from kerbflow.llm.personal_data import redact_personal_data
from kerbflow.llm.quality import drop_low_quality
from kerbflow.llm.queries import (
    load_tokenizer,
    train_quality_classifier,
    read_table,
    ensure_parallelism,
    token_digests,
)
from kerbflow.llm.tokenizer import round_trip
from kerbflow.session import get_shared_folder, start_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty and low-quality documents. Duplicates get the same classification."""
    return drop_low_quality(docs, train_quality_classifier(spark, sf_dir, docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per cluster of exact or near duplicates.

    Documents with null text or no words are always kept.
    """
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with the benchmark. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Preserves all rows and nulls."""
    redacted = redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids with digests of the ids and the decoded text. Null texts have no tokens."""
    return round_trip(ensure_parallelism(docs), load_tokenizer()).select(
        "doc_id", *token_digests(), "token_ids"
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final stage's output.

    Each stage is checkpointed as Parquet under ``output_dir``, so losing an executor recomputes
    at most part of one stage. Defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output_dir = output_dir or f"{get_shared_folder(spark)}/corpus-{uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}.parquet")
        docs = read_table(spark, output_dir, name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    options = parser.parse_args()
    run(start_session("corpus pipeline"), options.tables, options.output)
