"""Tests for PII rules and bootstrapping. All addresses, numbers and identifiers are synthetic."""

import random
import re
from hashlib import sha256

import pytest

from kerbflow.llm import personal_data, queries
from kerbflow.llm.personal_data import find_personal_data, redact_personal_data
from tests.compare import row_multiset, collect_by_key
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    conflicting_columns_preserved,
    get_physical_plan,
    read_sample_column,
    with_conflicting_columns,
)

CARD_NUMBER = "4111 1111 1111 1111"


def redact_spans(text, spans):
    parts, cursor = [], 0
    for kind, start, end in spans:
        parts += [text[cursor:start], f"<{kind.upper()}>"] if start >= cursor else []
        cursor = max(cursor, end)
    return text and "".join(parts) + text[cursor:]


def test_pii_rules_match_reference_patterns(spark):
    rng = random.Random(1)
    parts = [
        *"0123456789",
        *" .-+@()a_🙂\n",
        "1.2.3.4",
        "255.",
        "256",
        "a@b.c",
        "+1 (555) ",
        CARD_NUMBER,
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(2000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c+d@e.f",
        "a@b.c@d.e",
        "1.2.3.4.5.6.7.8",
        "0" * 12,
        "0" * 20,
    ]
    texts += ["0" * 400 + "1.2.3.4", "é 10.0.0.1 u@10.0.0.2," * 700]
    texts = dict(enumerate(texts))
    results = collect_by_key(
        find_personal_data(make_documents(spark, texts)),
        "doc_id",
        "pii_spans",
        "redacted_text",
    )
    assert results.keys() == texts.keys()
    for doc_id, (spans, redacted_text) in results.items():
        assert [span for span in spans if span.kind != "identifier"] == plain.find_pii(
            texts[doc_id]
        )
        assert redacted_text == redact_spans(texts[doc_id], spans)


def test_long_inputs_avoid_stack_overflow_and_quadratic_backtracking(spark):
    prefixes = [
        "a" * 10**6,
        "1" * 10**6,
        "1 " * 10**5,
        "1-" * 10**5,
        "+1" + "(" * 10**6,
        "a." * 10**5,
    ]
    texts = {doc_id: f"{prefix} x@y.z" for doc_id, prefix in enumerate(prefixes)} | {
        -1: "x@y" + ".z" * 10**5
    }
    result_df = find_personal_data(make_documents(spark, texts))
    assert collect_by_key(result_df, "doc_id", "pii_spans") == {
        doc_id: [("email", 0 if doc_id < 0 else len(text) - 5, len(text))]
        for doc_id, text in texts.items()
    }


@pytest.mark.parametrize("rounds", [1, 3])
def test_bootstrapping_learns_patterns_from_discovered_identifiers(spark, rounds):
    local_numbers = [f"555-01{number:02}" for number in range(9)]
    texts = [f"Please ring +1 202 555 01{number:02} soon" for number in range(60)]
    texts += [f"please ring {number} soon" for number in local_numbers]
    texts += [f"Pager: {number}" for number in local_numbers]
    expected = {
        "please ring (020) 7946 0018 soon": "please ring <IDENTIFIER> soon",
        "It was 555-0100, I think": "It was <IDENTIFIER>, I think",
        "Pager: PX-77812": "Pager: PX-77812" if rounds == 1 else "Pager: <IDENTIFIER>",
        "Order 7781-2231 costs 1234.56": "Order 7781-2231 costs 1234.56",
        texts[0]: "Please ring <PHONE> soon",
    }
    docs_df = make_documents(spark, enumerate([*texts[1:], *expected]))
    results = collect_by_key(
        find_personal_data(docs_df, rounds=rounds), "text", "redacted_text"
    )
    assert {text: results[text] for text in expected} == expected


def test_learns_patterns_from_custom_seeds_but_not_from_one_repeated_value(spark):
    seeds_df = spark.createDataFrame(
        [(f"EMP-{n}00", "staff") for n in range(6)], ["value", "kind"]
    )
    texts = (
        [f"badge EMP-{n}00" for n in range(7)]
        + ["write to a@example.org"] * 50
        + ["write to B-12345"]
    )
    result_df = find_personal_data(make_documents(spark, enumerate(texts)), seeds_df)
    assert row_multiset(result_df, "redacted_text") == {
        "badge <IDENTIFIER>": 7,
        "write to <EMAIL>": 50,
        texts[-1]: 1,
    }


def test_redacts_edge_case_rows_preserving_columns_without_python_udfs(
    spark, monkeypatch
):
    original_settled = personal_data.settled
    plans = []
    monkeypatch.setattr(
        personal_data,
        "settled",
        lambda df: plans.append(get_physical_plan(df)) or original_settled(df),
    )
    rows = [
        (1, f"pay {CARD_NUMBER}"),
        (1, f"pay {CARD_NUMBER}"),
        (1, "other"),
        (None, "at 10.0.0.1"),
        (2, None),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "pii_spans", "kind", "value", "start"
    )
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.columns == docs_df.columns and conflicting_columns_preserved(
        redacted_df.collect()
    )
    expected = {
        (1, "pay <CARD>"): 2,
        (1, "other"): 1,
        (None, "at <IP>"): 1,
        (2, None): 1,
    }
    assert row_multiset(redacted_df, "doc_id", "text") == expected
    assert not re.search(
        "Python|Pandas|InArrow", "".join([*plans, get_physical_plan(redacted_df)])
    )
    assert find_personal_data(make_documents(spark, [])).collect() == []


def test_pii_query_reports_every_document(spark, samples):
    def build_expected_row(text):
        spans = plain.find_pii(text)
        formatted_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in plain.PII_PATTERNS)
        return *counts, sha256(formatted_spans.encode()).hexdigest(), formatted_spans

    result_df = queries.personal_data_spans(spark, str(samples / "sf0.01"))
    texts = read_sample_column(samples, "documents", "doc_id", "text")
    assert collect_by_key(result_df, *result_df.columns) == {
        doc_id: build_expected_row(text) for doc_id, text in texts.items()
    }
