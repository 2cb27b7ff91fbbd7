"""Tests for parsing ride request JSON Lines files. All malformed lines here are synthetic."""

import json
import random

from kerbflow.functions.json_text import infer_field_types, parse_field, parse_object
from kerbflow.sources import feeds, request_files
from tests.compare import row_multiset, collect_by_key
from tests.rows import parse_ts, evaluate_column_function, make_df


def make_request_files_df(spark, **bodies):
    rows = [
        {"file_name": name, "landed_at": parse_ts("2025-01-18"), "body": body}
        for name, body in bodies.items()
    ]
    return make_df(spark, feeds.REQUEST_FILES.schema, rows)


def parse_field_values(spark, field, json_literals):
    body = "\n".join(f'{{"{field}": {value}}}' for value in json_literals)
    parsed_by_line = collect_by_key(
        request_files.parse_lines(make_request_files_df(spark, a=body)),
        "line_no",
        field,
    )
    return {
        value: parsed_by_line[line_no]
        for line_no, value in enumerate(json_literals, start=1)
    }


def is_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def test_object_parsing_matches_strict_json_parser(spark):
    valid_json = (
        '{"id": "a\\"b\\u00e9", "n": -1.5e3, "stops": [1, {"k": null}], "ok": true}'
    )
    texts = [
        valid_json,
        "{}",
        " {} \r",
        "{}{}",
        "{} x",
        "{},{}",
        "{}] x",
        "[{}]",
        "17",
        "null",
        "",
    ]
    texts += ["{'id': 1}", '{"n": NaN}', '{"n": 01}', '{"n": 1,}', '{"n": 1, "n": 2}']
    texts += [valid_json[:length] for length in range(len(valid_json))]
    rng = random.Random(1)
    for _ in range(3_000):
        chars = list(valid_json)
        for _ in range(rng.randint(1, 3)):
            chars[rng.randrange(len(chars))] = rng.choice([*'{}[]",:\\ \t0e.-x', ""])
        texts.append("".join(chars))
    for selected_fields in (None, ["id", "n"]):
        parsed_flags = evaluate_column_function(
            spark,
            "string",
            texts,
            lambda text: parse_object(text, selected_fields).isNotNull(),
        )
        assert [
            text
            for text, is_parsed in zip(texts, parsed_flags)
            if is_parsed != is_json_object(text)
        ] == []

    ids = evaluate_column_function(
        spark, "string", texts, lambda text: parse_field(text, "id", "string")
    )
    assert ids == [
        json.loads(text).get("id") if is_json_object(text) else None for text in texts
    ]


def test_skips_blank_lines_without_renumbering_and_rescues_malformed_lines(spark):
    body = '{"request_id": "a"}\r\n\n \t\n{"request_id": "b\n17\n{"Request_Id": "c", "new": {}}'
    lines_df = request_files.parse_lines(make_request_files_df(spark, a=body, empty=""))
    assert collect_by_key(
        lines_df, "line_no", "is_malformed", "request_id", "_rescued"
    ) == {
        1: (False, "a", None),
        4: (True, None, '{"request_id": "b'),
        5: (True, None, "17"),
        6: (False, None, None),
    }


def test_type_mismatches_and_extra_fields_do_not_mark_valid_json_malformed(spark):
    body = [
        '{"request_id":"b","scenario":{"k":1,"k":2},"passenger_count":3}',
        '{"request_id":"c","end_of_text":"x"}',
        '{"request_id":"d","new":[{"k":1e999,"k":2}],"text_with_error":1,"passenger_count":{}}',
        '{"request_id":"e"},{"end_of_text":"end"}',
    ]
    lines_df = request_files.parse_lines(
        make_request_files_df(spark, a="\n".join(body))
    )
    assert collect_by_key(
        lines_df, "request_id", "is_malformed", "scenario", "passenger_count"
    ) == {
        "b": (False, None, 3),
        "c": (False, None, None),
        "d": (False, None, None),
        None: (True, None, None),
    }


def test_infers_field_type_from_json_literal_syntax(spark):
    json_literals = {
        "a": "1000000000000000000.0",
        "b": "1" * 40,
        "c": "1e2",
        "d": "1e999",
        "e": "-0",
    }
    json_literals |= {"f": '{"k": 1, "k": 2}', "g": '"{}"', "end_of_text": '"true"'}
    line = (
        "{"
        + ", ".join(f'"{name}": {value}' for name, value in json_literals.items())
        + "}"
    )
    inferred_types = collect_by_key(
        infer_field_types(
            request_files.explode_lines(make_request_files_df(spark, a=line))
        ),
        "field_name",
        "inferred_type",
    )
    expected_types = [
        "double",
        "bigint",
        "double",
        "double",
        "bigint",
        "struct",
        "string",
        "string",
    ]
    assert inferred_types == dict(zip(json_literals, expected_types, strict=True))


def test_integer_fields_accept_integers_and_digit_strings(spark):
    rejected_values = [
        "2.0",
        "2e0",
        '"two"',
        '"-2"',
        '" 2"',
        '"2.0"',
        "true",
        "[2]",
        "null",
        "2147483648",
    ]
    cases = {"2": 2, "-2": -2, '"02"': 2, '"2147483648"': None} | dict.fromkeys(
        rejected_values
    )
    assert parse_field_values(spark, "passenger_count", cases) == cases


def test_double_fields_accept_numbers_and_numeric_strings(spark):
    cases = {"7": 7.0, "10.78": 10.78, "1e2": 100.0, '"9.5"': 9.5, '"-1e-2"': -0.01}
    cases |= dict.fromkeys(['"NaN"', '"9.5d"', '""', "true", "{}"])
    assert parse_field_values(spark, "estimated_fare_amount", cases) == cases


def test_string_and_timestamp_fields_accept_only_json_strings(spark):
    string_cases = {
        '"1.0"': "1.0",
        '" Ü\\n"': " Ü\n",
        "1.0": None,
        "true": None,
        '{"a": 1}': None,
    }
    assert parse_field_values(spark, "schema_version", string_cases) == string_cases
    timestamp_cases = {
        '"2025-01-18T17:45:03"': parse_ts("2025-01-18 17:45:03"),
        '"pending"': None,
        "1737": None,
    }
    assert parse_field_values(spark, "event_ts", timestamp_cases) == timestamp_cases


def test_infers_narrowest_common_type_per_field(spark):
    files_df = make_request_files_df(
        spark,
        b='{"n": 1, "x": 1, "promo": 4410, "late": true, "never": null}\n{"cut": 1',
        a='{"n": 123456789012345678901, "x": 1.0, "N": "7", "late": null}\n[{"inner": 1}]',
        c='{"promo": "WINTER", "device": {}, "stops": [], "twice": 1, "twice": 2}',
    )
    fields_df = infer_field_types(request_files.explode_lines(files_df))
    assert collect_by_key(
        fields_df, "field_name", "inferred_type", "value_count", "first_file"
    ) == {
        "n": ("bigint", 2, "a"),
        "N": ("string", 1, "a"),
        "x": ("double", 2, "a"),
        "promo": ("string", 2, "b"),
        "late": ("boolean", 1, "b"),
        "device": ("struct", 1, "c"),
        "stops": ("array", 1, "c"),
        "twice": ("bigint", 1, "c"),
    }


def test_audit_files_counts_records_and_bytes(spark):
    audit_df = request_files.audit_files(
        make_request_files_df(spark, a="{}\n \nÜ", b="")
    )
    assert row_multiset(audit_df) == {("a", 2, 7, False, 2): 1, ("b", 0, 0, True, 2): 1}
