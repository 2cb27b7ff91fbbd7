"""Strict parsing of JSON from external systems.

Each input is validated as a single JSON object without casting any values. Values are kept as raw
tokens, so an invalid value nulls only its own column instead of invalidating the whole row.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType, StringType

from kerbflow.functions.evaluation import with_pushdown_barrier
from kerbflow.functions.labels import first_matching_label

_END, _ERROR = "end_of_text", "text_with_error"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _ERROR,
}
# `17` and `"17"` are identical when read as strings, so prefix JSON strings before parsing.
_STRING_MARKER = "'"
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'

# A field is inferred as the first type compatible with all its values, falling back to string.
_COMPATIBLE_TYPES = {
    "bigint": ("bigint",),
    "double": ("bigint", "double"),
    "boolean": ("boolean",),
    "struct": ("struct",),
    "array": ("array",),
}


def parse_object(text: Column, field_names: Iterable[str] | None = None) -> Column:
    """Parse ``text`` into fields, returning null unless it is exactly one complete JSON object.

    Use `get_token` to look up a field. Passing only the required ``field_names`` is faster.
    """
    marked_json = F.regexp_replace(text, _STRING_PATTERN, f'"{_STRING_MARKER}$1')
    if field_names is None:
        return _parse_strict(marked_json, "map<string, string>", F.lit("end"))
    return _parse_strict(
        marked_json,
        _build_struct_ddl({_STRING_MARKER + name: "string" for name in field_names}),
        F.lit("end"),
    )


def get_token(fields: Column, name: str) -> Column:
    """Return a raw token from a `parse_object` result, for `infer_token_type` or `cast_scalar`."""
    return fields[_STRING_MARKER + name]


def parse_field(text: Column, name: str, schema: str) -> Column:
    """Parse one field of a complete JSON object. Values that do not match ``schema`` become null.

    Nearly all records match the schema. Only the rest fall back to slower variant parsing.
    """
    typed_value, variant = (
        _parse_strict(
            text, _build_struct_ddl({name: field_type}), F.xxhash64(text).cast("string")
        )[name]
        for field_type in (schema, "variant")
    )
    return F.coalesce(typed_value, F.try_variant_get(variant, "$", schema))


def infer_token_type(token: Column) -> Column:
    """Infer a token's type: bigint, double, boolean, string, struct or array. Nulls stay null."""
    return (
        F.when(token.startswith(_STRING_MARKER), "string")
        .when(token.startswith("{"), "struct")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .when(token.rlike(r"\A-?\d+\z"), "bigint")
        .when(token.isNotNull(), "double")
    )


def cast_scalar(token: Column, data_type: DataType) -> Column:
    """Cast a token to a string, integer or double, returning null on a type mismatch.

    Quoted numbers are accepted. No other coercion is applied: ``1.5`` is not an integer, ``true``
    is not a number and ``17`` is not a string.
    """
    if isinstance(data_type, StringType):
        return F.when(token.startswith(_STRING_MARKER), F.substr(token, F.lit(2)))
    if isinstance(data_type, IntegralType):
        pattern = rf"\A[-{_STRING_MARKER}]?\d+\z"
    elif isinstance(data_type, DoubleType):
        pattern = rf"\A{_STRING_MARKER}?-?\d+(\.\d+)?([eE][+-]?\d+)?\z"
    else:
        raise TypeError(f"No JSON scalar reads as {data_type.simpleString()}")
    return F.when(
        token.rlike(pattern), F.ltrim(token, F.lit(_STRING_MARKER)).try_cast(data_type)
    )


def infer_field_types(lines: DataFrame) -> DataFrame:
    """Return the type, value count and first file of each non-null top-level field in ``line``."""
    field_name = F.col("field_name")
    token_type = F.col("kind")
    token_types = (
        lines.withColumn("fields", with_pushdown_barrier(parse_object(F.col("line"))))
        .withColumn("field_name", F.explode(F.array_distinct(F.map_keys("fields"))))
        .select(
            "file_name",
            field_name,
            infer_token_type(F.col("fields")[field_name]).alias("kind"),
        )
    )
    # A string minimum needs a sort, so pre-aggregate per file to leave very few rows to sort.
    counts_per_file = token_types.groupBy(token_types.columns).agg(
        F.count(token_type).alias("values")
    )
    type_checks = (
        (label, F.bool_and(token_type.isin(*types)))
        for label, types in _COMPATIBLE_TYPES.items()
    )
    return (
        counts_per_file.filter(F.col("values") > 0)
        .groupBy(F.substr(field_name, F.lit(2)).alias("field_name"))
        .agg(
            first_matching_label(type_checks, otherwise="string").alias(
                "inferred_type"
            ),
            F.sum("values").alias("value_count"),
            F.min("file_name").alias("first_file"),
        )
    )


def _build_struct_ddl(field_types: Mapping[str, str]) -> str:
    fields = "".join(
        f"`{name}`: {data_type}, " for name, data_type in field_types.items()
    )
    return f"struct<{fields}{_END}: string>"


def _parse_strict(text: Column, schema: str, sentinel: Column) -> Column:
    """Parse ``text``, returning null unless it is exactly one JSON value matching ``schema``.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the text
    is parsed as the first element of an array and accepted only if the next element has
    ``sentinel`` in its `_END` field. The input must not be able to forge that element.
    """
    wrapped_json = F.concat(
        F.lit('{"values":['), text, F.lit(f',{{"{_END}":"'), sentinel, F.lit('"}]}')
    )
    wrapper_schema = f"values array<{schema}>, {_ERROR} string"

    def unwrap_if_valid(parsed: Column) -> Column:
        value, trailer = (F.get(parsed["values"], position) for position in (0, 1))
        return F.when(parsed[_ERROR].isNull() & (trailer[_END] == sentinel), value)

    # Passing the result through a lambda makes Spark parse once instead of once per reference.
    return F.transform(
        F.array(F.from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)),
        unwrap_if_valid,
    )[0]
