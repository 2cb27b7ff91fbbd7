"""Queries that run each operator on a full table, called as ``query(spark, folder)``.

The folder contains Parquet tables: ``documents`` (doc_id, text, lang), ``labels`` (doc_id,
quality), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding). Large values are reported as SHA-256 digests so that runs are cheap to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.llm import (
    decontamination,
    jaccard,
    language,
    main_text,
    neighbour_graph,
    neighbour_recall,
    personal_data,
    quality,
    substrings,
    suffixes,
    tokenizer,
)
from kerbflow.llm.piece_model import PieceModel, read_piece_model

PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` only if it has too few partitions to use all cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def load_tokenizer(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the standard tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return read_piece_model(os.path.join(folder, PIECE_MODEL_FILE))


def train_quality_classifier(
    spark: SparkSession, folder: str, docs: DataFrame
) -> quality.QualityModel:
    """Fit the quality classifier on two thirds of the labels, holding out the rest."""
    labels = read_table(spark, folder, "labels")
    return quality.fit_quality_model(docs, labels.filter(~_in_fold(1, of=3)))


def token_digests() -> list[Column]:
    """Return columns for the token count and the digests of the token IDs and decoded text."""
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        _hash_list("token_ids").alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    ]


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and then decode every document."""
    docs = ensure_parallelism(read_table(spark, folder, "documents"))
    return tokenizer.round_trip(docs, load_tokenizer(tokenizer_dir)).select(
        "doc_id", *token_digests()
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality and flag whether its label was held out from training."""
    docs = read_table(spark, folder, "documents")
    return quality.score_quality(
        docs, train_quality_classifier(spark, folder, docs)
    ).select(
        "doc_id",
        _in_fold(1, of=3).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    docs = read_table(spark, folder, "documents")
    grouped = jaccard.group_near_duplicates(docs, threshold=0.8, shingle_words=5)
    return grouped.select("doc_id", "n_shingles", "component_id", "component_size")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and flag whether it was held out from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _in_fold(0, of=5)
    model = language.fit_language_model(docs.filter(~is_held_out))
    predictions = language.identify_language(ensure_parallelism(docs), model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "lang_share"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the items it matches."""
    docs, items = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.mark_contamination(docs, items, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _hash_list("item_ids").alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report PII per document: counts and a digest of the rule matches, plus all spans."""
    annotated = personal_data.find_personal_data(read_table(spark, folder, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    kinds = [rule.kind for rule in personal_data.PII_RULES]
    return annotated.select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each whose ID is divisible by 20."""
    embeddings = read_table(spark, folder, "embeddings")
    index = neighbour_graph.build_index(embeddings)
    query_vectors = embeddings.filter(F.col("vec_id") % 20 == 0)
    return neighbour_recall.search_to_recall(index, query_vectors, k=20)


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate."""
    extracted = main_text.extract_main_text(read_table(spark, folder, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_shared_lines")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages of 20 or more words, keeping the first, and summarise each document."""
    deduplicated = substrings.remove_repeated_passages(
        read_table(spark, folder, "documents"), min_words=20
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicated substrings of 200 or more bytes and summarise each document."""
    docs = read_table(spark, folder, "documents")
    return suffixes.remove_repeated_bytes(docs, min_bytes=200).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of the string ID, modulo ``of``, is ``fold``. False for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _hash_list(col_name: str) -> Column:
    return F.sha2(F.concat_ws(",", F.col(col_name).cast("array<string>")), 256)
