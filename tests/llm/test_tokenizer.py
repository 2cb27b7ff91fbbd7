"""Tests for tokenizer encoding and decoding against the sentencepiece library."""

import os
import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece

from kerbflow.llm import queries, tokenizer
from kerbflow.llm.piece_model import read_piece_model
from tests.compare import collect_by_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    conflicting_columns_preserved,
    get_physical_plan,
    read_sample_column,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"]) / queries.PIECE_MODEL_FILE


@pytest.fixture(scope="module")
def model(model_file):
    return read_piece_model(model_file)


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=str(model_file))


def test_encoding_matches_sentencepiece(model, library, monkeypatch):
    monkeypatch.setattr(tokenizer, "MAX_REMEMBERED", 5000)
    rng, pieces = random.Random(1), list(model.ids)
    alphabets = [
        "ab ",
        " ▁\n\t\r",
        "=-*#.",
        "the0 <s></s><unk><0x41>",
        "é日本語🙂\0�\U0010ffff ",
        pieces,
    ]
    texts = [" " * count + "x" * (count % 3) for count in range(70)] + pieces
    for alphabet in alphabets:
        texts += [
            "".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(1500)
        ]
    encoded = tokenizer.Encoder(model).encode(pa.array(texts))
    assert encoded.tolist() == library.encode(texts)
    assert tokenizer.Decoder(model).decode(encoded).tolist() == list(
        map(library.decode, encoded.tolist())
    )


def test_decoding_matches_sentencepiece(model, library):
    rng = random.Random(2)
    id_pool = [
        *range(300),
        *[0, 1, 2, model.ids[" "]] * 20,
        *rng.sample(range(32000), 100),
    ]
    id_sequences = [rng.choices(id_pool, k=rng.randrange(6)) for _ in range(5000)]
    decoded = tokenizer.Decoder(model).decode(
        pa.array(id_sequences, pa.list_(pa.int32()))
    )
    assert decoded.tolist() == list(map(library.decode, id_sequences))
    with pytest.raises(ValueError, match="between 0 and 31999"):
        tokenizer.Decoder(model).decode(pa.array([[32000]]))


def test_edge_case_rows_round_trip_without_shuffle(spark, model, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "twice"),
        (None, "twice"),
        (9, "ab" * 200_000),
        (9, "a b " * 2**20),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "token_ids", "decoded_text"
    )
    decoded_df = tokenizer.decode(tokenizer.encode(docs_df, model), model)
    actual = decoded_df.collect()
    assert [(row.doc_id, row.decoded_text) for row in actual] == [
        (k, t or "") for k, t in rows
    ]
    assert all(row.token_ids == library.encode(row.text or "") for row in actual)
    assert conflicting_columns_preserved(
        actual
    ) and "Exchange" not in get_physical_plan(decoded_df)


def test_handles_empty_input_and_null_token_ids(spark, model):
    assert tokenizer.round_trip(make_documents(spark, []), model).collect() == []
    tokens_df = spark.sql(
        f"VALUES (NULL), (array(NULL, {model.ids[' the']})) AS t(token_ids)"
    )
    assert [
        row.decoded_text for row in tokenizer.decode(tokens_df, model).collect()
    ] == ["", "the"]


def test_rejects_model_with_normalisation(model_file, tmp_path):
    # Later sections override earlier ones, so append a synthetic one that collapses spaces.
    (tmp_path / "other.model").write_bytes(
        model_file.read_bytes() + b"\x1a\x02\x20\x01"
    )
    with pytest.raises(ValueError, match="no normalisation"):
        read_piece_model(tmp_path / "other.model")


def test_round_trip_query_returns_token_count_and_hashes_per_document(
    spark, samples, library
):
    def summarise_tokens(token_ids):
        texts = (",".join(map(str, token_ids)), library.decode(token_ids))
        return len(token_ids), *(sha256(text.encode()).hexdigest() for text in texts)

    result_df = queries.token_round_trip(spark, str(samples / "sf0.01"))
    texts = read_sample_column(samples, "documents", "doc_id", "text")
    expected = {
        doc_id: summarise_tokens(library.encode(text or ""))
        for doc_id, text in texts.items()
    }
    assert collect_by_key(result_df, *result_df.columns) == expected
