"""Land and parse JSON Lines ride requests, handling malformed lines, bad types and new fields.

A ``files`` DataFrame has ``file_name``, ``landed_at`` and the full file contents in ``body``.
A ``lines`` DataFrame has one non-blank ``line`` per row instead of ``body``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from kerbflow.functions.bookkeeping import RESCUED, get_lineage_columns
from kerbflow.functions.clock import parse_local_time
from kerbflow.functions.evaluation import with_pushdown_barrier
from kerbflow.functions.json_text import parse_object, cast_scalar, get_token
from kerbflow.sources.feeds import REQUESTS
from kerbflow.storage.folders import Folder

# Line numbering loads each file as a single value, so limit output files to a few megabytes.
LINES_PER_FILE = 10_000

# Repartition lines in chunks of this size so a large file is parsed by many tasks.
LINES_PER_RUN = 1_000

_ARRIVAL_COLUMN = "landed_at"
_SINCE_SEPARATOR = "-since-"


def land_requests(requests: DataFrame, folder: Folder) -> None:
    """Write extracted requests to the landing zone in the producer's JSON Lines format.

    Each line keeps its arrival time, and paths sort by it. Previously landed lines are removed
    with a multiset difference, so overlapping extracts neither duplicate nor drop deliveries.
    Only existing batches whose arrival range overlaps the extract's are read for this check.
    """
    min_arrival, max_arrival = _get_arrival_range(requests)
    if min_arrival is None:
        return
    arrival = F.replace(
        F.col(_ARRIVAL_COLUMN).cast("string"), F.lit(" "), F.lit("T")
    ).alias(_ARRIVAL_COLUMN)
    fields = F.struct(arrival, *requests.drop(_ARRIVAL_COLUMN).columns)
    lines = requests.select(
        F.to_json(fields, {"ignoreNullFields": "true"}).alias("value")
    )

    batches = {
        name: name.split("-")
        for name in folder.make().names()
        if _SINCE_SEPARATOR in name
    }
    overlapping_paths = [
        (folder / name).path
        for name, (batch_end, _, batch_start, *_) in batches.items()
        if batch_start <= max_arrival and min_arrival <= batch_end
    ]
    if overlapping_paths:
        lines = lines.exceptAll(folder.spark.read.text(overlapping_paths))
    with folder.staging() as staging_dir:
        # Arrival time is the first JSON field, so sorting the lines orders them by arrival.
        lines.orderBy("value").write.option("maxRecordsPerFile", LINES_PER_FILE).text(
            staging_dir.path
        )
        if overlapping_paths:
            staged_df = folder.spark.read.schema(
                f"{_ARRIVAL_COLUMN} timestamp_ntz"
            ).json(staging_dir.path)
            min_arrival, max_arrival = _get_arrival_range(staged_df)
        if min_arrival is not None:
            staging_dir.move_to(
                folder
                / f"{max_arrival}{_SINCE_SEPARATOR}{min_arrival}-{len(batches) + 1}"
            )


def explode_lines(files: DataFrame) -> DataFrame:
    """Explode each file into non-blank lines with a 1-based ``line_no``."""
    numbered_lines = files.select(
        "*", F.posexplode(_split_body()).alias("line_no", "line")
    )
    records = numbered_lines.drop("body").filter(is_record(F.col("line")))
    return records.withColumn("line_no", F.col("line_no") + 1)


def is_record(line: Column) -> Column:
    """Return whether a line contains any non-whitespace characters."""
    return line.rlike(r"\S")


def parse_request_fields(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse each line into typed request columns, retaining ``passthrough_cols``.

    Values of the wrong type become null. A line that is not a single JSON object gets null fields,
    and its raw text is kept in ``_rescued``. A missing arrival time falls back to the file's.
    """
    schema = StructType.fromDDL(REQUESTS.schema)
    fields = F.col("fields")
    types = {column.name: column.dataType for column in schema} | {
        _ARRIVAL_COLUMN: StringType()
    }
    values = {
        name: cast_scalar(get_token(fields, name), dtype)
        for name, dtype in types.items()
    }
    values["event_ts"] = parse_local_time(values["event_ts"])
    arrival = F.coalesce(
        values.pop(_ARRIVAL_COLUMN).try_cast("timestamp_ntz"), _ARRIVAL_COLUMN
    )
    return lines.withColumn(
        "fields", with_pushdown_barrier(parse_object(F.col("line"), types))
    ).select(
        *passthrough_cols,
        *(value.alias(name) for name, value in values.items()),
        F.when(fields.isNull(), F.col("line")).alias(RESCUED),
        arrival.alias("_landed_at"),
        *get_lineage_columns(lines),
    )


def parse_lines(files: DataFrame) -> DataFrame:
    """Parse files with `parse_request_fields`, adding file name, line number and ``is_malformed``."""
    position_cols = ("file_name", "line_no")
    lines = explode_lines(files).repartition(
        "file_name", F.floor(F.col("line_no") / LINES_PER_RUN)
    )
    parsed_df = parse_request_fields(lines, *position_cols)
    is_malformed = F.col(RESCUED).isNotNull().alias("is_malformed")
    return parsed_df.select(
        *position_cols, is_malformed, *parsed_df.drop(*position_cols).columns
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's record count, byte size and ``is_latest`` flag, plus the file count."""
    return files.select(
        "file_name",
        F.size(F.filter(_split_body(), is_record)).cast("long").alias("record_count"),
        F.octet_length("body").cast("long").alias("size_bytes"),
        _is_newest(files).alias("is_latest"),
        files.select(F.count("*")).scalar().alias("total_files"),
    )


def parse_newest_file(files: DataFrame) -> DataFrame:
    """Parse the latest file to inspect what the producer is currently sending."""
    return parse_lines(files.filter(_is_newest(files)))


def _is_newest(files: DataFrame) -> Column:
    return F.col("file_name") == files.select(F.max("file_name")).scalar()


def _split_body() -> Column:
    return F.split("body", "\n")


def _get_arrival_range(requests: DataFrame) -> list[str | None]:
    """Return the earliest and latest arrival times, formatted for directory names."""
    bounds = requests.agg(F.min(_ARRIVAL_COLUMN), F.max(_ARRIVAL_COLUMN)).first()
    return [ts and f"{ts.year:04}{ts:%m%dT%H%M%S.%f}" for ts in bounds]
