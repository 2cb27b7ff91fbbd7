"""Monthly trip files partitioned as ``year=YYYY/month=MM``, with schema drift across years."""

import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from kerbflow.functions.bookkeeping import RESCUED, get_lineage_columns, with_lineage
from kerbflow.operators.joins import union_all
from kerbflow.session import run_concurrently
from kerbflow.sources.feeds import TRIPS, Month
from kerbflow.storage.folders import Folder, escape_glob_paths
from kerbflow.storage.versioned import CODEC

log = logging.getLogger(__name__)

# Shuffle a month before writing if its files would average fewer rows than this.
MIN_FILE_ROWS = 2**16

_PARTITION_COLUMNS = {"year": "file_year", "month": "file_month"}
_PARTITION_SCHEMA = "year int, month int"


def list_landed_months(folder: Folder) -> dict[Month, str]:
    """The months that have a folder, each with its path like ``year=2024/month=01``."""
    return {
        Month(
            int(year.removeprefix("year=")), int(month.removeprefix("month="))
        ): f"{year}/{month}"
        for year in folder.names("year=")
        for month in (folder / year).names("month=")
    }


def build_month_filter(months: Collection[Month]) -> Column:
    """Build a predicate on the file month of raw trips that can be pushed down to the scan."""
    predicate = F.lit(False)
    for year in sorted({month.year for month in months}):
        month_numbers = [month.month for month in months if month.year == year]
        predicate |= (F.col("file_year") == year) & F.col("file_month").isin(
            month_numbers
        )
    return predicate


def land_months(
    trips: DataFrame, folder: Folder, between_years: Callable[[], object] | None = None
) -> list[Month]:
    """Write trips partitioned by ``file_year`` and ``file_month``, and return the new months.

    Months that have already landed are skipped. New months are staged and then moved into place
    one at a time, so an interruption cannot leave a partial month. Months with enough rows per
    task are written without a shuffle. The rest are rebalanced first, so that each task does not
    write a small file for every month. Large months are written by multiple tasks either way.
    """
    pending_df = trips.filter(~build_month_filter(list_landed_months(folder)))
    direct_months = _find_months_without_shuffle(pending_df)
    shuffle_df = pending_df.filter(~build_month_filter(direct_months)).selectExpr(
        "* EXCEPT (file_year, file_month)",
        "file_year AS year",
        "concat(if(file_month BETWEEN 0 AND 9, '0', ''), file_month) AS month",
    )
    with folder.make().staging() as staged:
        rebalanced_df = shuffle_df.hint("rebalance", *_PARTITION_COLUMNS)
        rebalanced_df.write.parquet(
            staged.path, partitionBy=list(_PARTITION_COLUMNS), compression=CODEC
        )
        for _, year_months in groupby(direct_months, lambda month: month.year):
            run_concurrently(
                folder.spark, partial(_write_month, trips, staged), list(year_months)
            )
        months = list_landed_months(staged)
        for previous, month in pairwise([None, *sorted(months)]):
            if between_years and previous and previous.year != month.year:
                between_years()
            (staged / months[month]).move_to(folder / months[month])
    log.info("Landed %d new months of trips", len(months))
    return sorted(months)


def records(folder: Folder) -> DataFrame:
    """Return one row per landed trip, with only the ``year`` and ``month`` partition columns."""
    return folder.spark.read.schema(_PARTITION_SCHEMA).parquet(folder.path)


def build_inventory(folder: Folder) -> DataFrame:
    """Count months, rows, files and megabytes per year without decoding any data column."""
    records_df = records(folder)
    files_df = records_df.groupBy(
        "year", "month", "_metadata.file_path", "_metadata.file_size"
    ).count()
    return files_df.groupBy(F.col("year").alias("file_year")).agg(
        F.count_distinct("month").alias("month_count"),
        F.sum("count").alias("row_count"),
        F.count("*").alias("file_count"),
        (F.sum("file_size") / 2**20).alias("size_mb"),
    )


def read_months(folder: Folder, months: Collection[Month]) -> DataFrame:
    """Read the landed trips for the given months."""
    landed_months = list_landed_months(folder)
    paths = [
        (folder / landed_months[month]).path
        for month in landed_months
        if month in months
    ]
    return read_files(folder, paths, StructType.fromDDL(TRIPS.schema))


def read_files(folder: Folder, paths: Sequence[str], schema: StructType) -> DataFrame:
    """Read trip files of any schema version, with the columns of ``schema`` plus any new ones.

    Column names are matched in lower case, missing columns are null, and mismatched types are
    cast. If a cast is lossy, the original value is also preserved as text in ``_rescued``.
    """
    scans = [
        scan.withColumnsRenamed(_PARTITION_COLUMNS)
        for scan in _scan_by_schema(folder, paths)
    ]
    types = {
        column.name: column.dataType
        for column in schema
        if not column.name.startswith("_")
    }
    for scan in scans:
        for column in scan.schema:
            types.setdefault(column.name.lower(), column.dataType)
    return union_all(_conform_to_schema(scan, types) for scan in scans)


def _find_months_without_shuffle(trips: DataFrame) -> list[Month]:
    """Return the months that yield large enough files without a shuffle. Reads only two columns."""
    month_cols = list(_PARTITION_COLUMNS.values())
    by_task = trips.select(*month_cols, F.spark_partition_id().alias("task")).groupBy(
        *month_cols, "task"
    )
    sizes = (
        by_task.count().groupBy(month_cols).agg(F.count("*"), F.sum("count")).collect()
    )
    return sorted(
        Month(*key) for *key, tasks, rows in sizes if rows >= tasks * MIN_FILE_ROWS
    )


def _write_month(trips: DataFrame, folder: Folder, month: Month) -> None:
    """Write one month directly, since a partitioned write would sort and spill in every task."""
    month_df = trips.filter(build_month_filter([month])).drop(
        *_PARTITION_COLUMNS.values()
    )
    target = folder / f"year={month.year}" / f"month={month.month:02}"
    month_df.write.parquet(target.path, compression=CODEC)


def _scan_by_schema(folder: Folder, paths: Sequence[str]) -> Iterator[DataFrame]:
    """Split the paths into a small number of scans, each over files with mergeable schemas.

    Executors compare the Parquet footers. Types rarely change and paths sort chronologically, so
    bisection finds each change quickly. A month's files are listed only if their schemas conflict.
    """
    reader = folder.spark.read.options(basePath=folder.path, mergeSchema=True)
    if not paths:
        reader = reader.schema(_PARTITION_SCHEMA)
    try:
        scan = reader.parquet(*escape_glob_paths(paths))
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        if len(paths) == 1:
            month_folder = Folder(folder.spark, paths[0])
            paths = [(month_folder / name).path for name in month_folder.names()]
        sorted_paths = sorted(paths)
        middle = len(paths) // 2
        yield from _scan_by_schema(folder, sorted_paths[:middle])
        yield from _scan_by_schema(folder, sorted_paths[middle:])
    else:
        yield scan


def _conform_to_schema(df: DataFrame, target_types: dict[str, DataType]) -> DataFrame:
    fields = {column.name.lower(): column for column in df.schema}
    cast_cols: dict[str, Column] = {}
    rescued_cols: list[Column] = []
    for name, target_type in target_types.items():
        original = F.col(f"`{fields[name].name}`") if name in fields else F.lit(None)
        cast_cols[name] = original.try_cast(target_type)
        if name in fields and fields[name].dataType != target_type:
            is_lossless = (
                cast_cols[name].try_cast(fields[name].dataType).eqNullSafe(original)
            )
            rescued_cols.append(F.when(~is_lossless, original).alias(name))
    rescued_json = F.to_json(F.struct(*rescued_cols), {"ignoreNullFields": "true"})
    rescued = (
        F.nullif(rescued_json, F.lit("{}"))
        if rescued_cols
        else F.lit(None).cast("string")
    )
    lineage_df = with_lineage(df)
    return lineage_df.select(
        *(column.alias(name) for name, column in cast_cols.items()),
        rescued.alias(RESCUED),
        *get_lineage_columns(lineage_df),
    )
