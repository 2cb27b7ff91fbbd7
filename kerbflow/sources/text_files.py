"""CSV and JSON Lines readers with schema evolution, since producers add fields without notice."""

from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from kerbflow.functions.bookkeeping import RESCUED, with_lineage
from kerbflow.functions.json_text import infer_field_types
from kerbflow.operators.joins import union_all
from kerbflow.storage.catalog import quote_identifier
from kerbflow.storage.folders import escape_glob_paths

# RFC 4180 CSV options that round-trip whitespace, line breaks and empty strings. Unquoted empty
# fields are read as null; the sentinel `nullValue` prevents quoted ones from becoming null too.
_CSV_OPTIONS = {"header": "true", "escape": '"'}
WRITE_OPTIONS = {
    "csv": {
        **_CSV_OPTIONS,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {"compression": "gzip"},
}
READ_OPTIONS = {
    "csv": {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "nullValue": "\0null\0",
        "columnNameOfCorruptRecord": RESCUED,
    },
    "json": {"columnNameOfCorruptRecord": RESCUED},
}

# Supported types for new columns. Others, such as timestamps or nested values, stay as strings.
_NEW_COLUMN_TYPES = {
    "int": LongType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
}
_RESCUED_FIELD = StructField(RESCUED, StringType())

Columns = dict[str, StructField]


def read_files(
    spark: SparkSession,
    file_format: str,
    paths: Sequence[str],
    known_schema: StructType,
) -> DataFrame:
    """Read files into one DataFrame with the ``known_schema`` columns followed by any new ones.

    Types of new columns are inferred from these files, and missing columns are null. Records that
    do not match the schema keep their raw text in ``_rescued``. Column names are case-insensitive,
    and names starting with an underscore are reserved.
    """
    columns = {
        field.name.lower(): field
        for field in known_schema
        if not field.name.startswith("_")
    }
    scan_files = _scan_csv if file_format == "csv" and paths else _scan_json
    dfs = list(scan_files(spark, paths, columns))
    return union_all(_conform_to_schema(df, columns) for df in dfs)


def _scan_json(
    spark: SparkSession, paths: Sequence[str], columns: Columns
) -> Iterator[DataFrame]:
    escaped_paths = escape_glob_paths(paths)
    lines = spark.read.text(escaped_paths).select(
        F.col("value").alias("line"), "_metadata.file_name"
    )
    _extend_schema(
        columns,
        sorted(
            infer_field_types(lines).select("field_name", "inferred_type").collect()
        ),
    )
    schema = StructType([*columns.values(), _RESCUED_FIELD])
    yield spark.read.load(escaped_paths, "json", schema, **READ_OPTIONS["json"])


def _scan_csv(
    spark: SparkSession, paths: Sequence[str], columns: Columns
) -> Iterator[DataFrame]:
    """Yield one DataFrame per distinct header, because Spark maps CSV fields by position."""
    first_blocks = spark.read.text(escape_glob_paths(paths)).filter(
        "_metadata.file_block_start = 0"
    )
    line_number = F.monotonically_increasing_id().alias("n")
    numbered_lines = first_blocks.select("_metadata.file_path", "value", line_number)
    headers = numbered_lines.groupBy("file_path").agg(
        F.min_by("value", "n").alias("header")
    )
    header_groups = sorted(
        headers.groupBy("header").agg(F.collect_list("file_path")).collect()
    )
    for _, urls in header_groups or [("", paths)]:
        escaped_paths = escape_glob_paths(map(unquote, urls))
        inferred_dtypes = spark.read.load(
            escaped_paths, "csv", inferSchema=True, **READ_OPTIONS["csv"]
        ).dtypes
        _extend_schema(columns, inferred_dtypes)
        ordered_fields = [
            columns.get(name.lower(), StructField(f"_ignored{index}", StringType()))
            for index, (name, _) in enumerate(inferred_dtypes)
        ]
        schema = StructType([*ordered_fields, _RESCUED_FIELD])
        yield spark.read.load(escaped_paths, "csv", schema, **READ_OPTIONS["csv"])


def _extend_schema(
    columns: Columns, inferred_dtypes: Iterable[tuple[str, str]]
) -> None:
    for name, dtype in inferred_dtypes:
        if name and not name.startswith("_"):
            columns.setdefault(
                name.lower(),
                StructField(name, _NEW_COLUMN_TYPES.get(dtype, StringType())),
            )


def _conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    select_exprs = (
        (
            F.col(quote_identifier(field.name))
            if field.name in df.columns
            else F.lit(None).cast(field.dataType).alias(field.name)
        )
        for field in columns.values()
    )
    return with_lineage(df.select(*select_exprs, RESCUED, "_metadata")).drop(
        "_metadata"
    )
