"""End-to-end tests covering each corpus pipeline stage. The added documents are synthetic."""

import os

import pyarrow.parquet as pq
import sentencepiece

import corpus_pipeline
from kerbflow.llm import queries
from tests.compare import collect_by_key
from tests.llm import plain
from tests.llm.corpus import (
    make_documents,
    read_sample_column,
    with_conflicting_columns,
)


def make_input_folder(docs_df, samples_dir, input_dir):
    docs_df.write.parquet(str(input_dir / "documents.parquet"))
    for name in ("labels", "benchmark"):
        pq.write_table(
            pq.read_table(samples_dir / "sf0.01" / f"{name}.parquet"),
            input_dir / f"{name}.parquet",
        )
    return str(input_dir)


def test_each_stage_processes_full_output_of_previous_stage(spark, samples, tmp_path):
    sample_df = queries.read_table(spark, str(samples / "sf0.01"), "documents")
    texts = read_sample_column(samples, "documents", "doc_id", "text")
    labels = read_sample_column(samples, "labels", "doc_id", "quality")
    high_quality_ids, low_quality_ids = (
        {doc_id for doc_id, label in labels.items() if label == target}
        for target in (1, 0)
    )
    long_text = " ".join(
        word
        for doc_id in sorted(high_quality_ids)
        for word in texts[doc_id].split()[::-1]
    )
    edge_cases_df = make_documents(
        spark, [(-1, None), (-2, ""), (None, f"{long_text} to a@example.org")]
    )
    docs_df = with_conflicting_columns(
        sample_df.union(sample_df).unionByName(edge_cases_df, allowMissingColumns=True),
        "score",
        "n_hit",
    )
    tokens_df = corpus_pipeline.run(
        spark, make_input_folder(docs_df, samples, tmp_path), f"{tmp_path}/out"
    )

    stage_dfs = [
        queries.read_table(spark, f"{tmp_path}/out", name)
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    filtered = collect_by_key(stage_dfs[0].distinct(), "doc_id", "text")
    deduplicated, decontaminated, redacted = (
        collect_by_key(df, "doc_id", "text") for df in stage_dfs[1:-1]
    )
    assert len(high_quality_ids & filtered.keys()) > 0.97 * len(
        high_quality_ids
    ) and len(low_quality_ids & filtered.keys()) < 0.15 * len(low_quality_ids)
    assert all(filtered.values()) and redacted[None].endswith("to <EMAIL>")

    groups = plain.find_near_duplicates(
        {doc_id: text for doc_id, text in filtered.items() if doc_id is not None}
    )
    assert deduplicated.keys() == {
        None,
        *(component_id for _, component_id in groups.values()),
    }
    hits = plain.find_contamination(
        deduplicated,
        read_sample_column(samples, "benchmark", "item_id", "text").items(),
    )
    assert (
        decontaminated
        == {
            doc_id: text for doc_id, text in deduplicated.items() if not hits[doc_id][1]
        }
        != deduplicated
    )
    assert all(
        (redacted[doc_id] != text) == bool(plain.find_pii(text))
        for doc_id, text in decontaminated.items()
    )
    assert stage_dfs[3].filter("n_chars != length(text)").isEmpty()

    model_file = os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE)
    reference_tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_file)
    assert collect_by_key(tokens_df, "doc_id", "token_ids") == {
        doc_id: reference_tokenizer.encode(text) for doc_id, text in redacted.items()
    }


def test_empty_corpus_produces_no_tokens(spark, samples, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, make_input_folder(make_documents(spark, []), samples, tmp_path)
        ).collect()
        == []
    )
