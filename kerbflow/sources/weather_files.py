"""Parse the weather API's paginated responses and land the readings partitioned by year."""

import logging
from collections.abc import Callable, Collection
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.json_text import parse_field
from kerbflow.operators.joins import broadcast_if_small
from kerbflow.sources.text_files import WRITE_OPTIONS
from kerbflow.storage.folders import Folder, Versions

log = logging.getLogger(__name__)

PAGE_READINGS_SCHEMA = """page_id bigint, result_no int, request_year int, obs_date string,
    station string, datatype string, obs_value double"""

# The station in the API request. The station field of a reading may be missing.
REQUEST_STATION = "request_station"

_RESULTS_SCHEMA = (
    "array<struct<date: string, station: string, datatype: string, value: double>>"
)
_YEAR_PREFIX = "year="


def extract_readings(pages: DataFrame, open_years: Collection[int]) -> DataFrame:
    """Extract the readings of one non-empty fetch per station and year.

    ``open_years`` can still change, so they use the latest fetch. Other years use the earliest.
    Fetches are selected on the key columns alone to avoid shuffling the response bodies.
    """
    latest_if_open = F.when(
        F.col("request_year").isin(*open_years), F.max("fetched_at")
    )
    fetches_df = (
        pages.withColumn(
            "fetched_at", F.when(_count_results() > 0, F.col("fetched_at"))
        )
        .groupBy("station", "request_year")
        .agg(latest_if_open.otherwise(F.min("fetched_at")).alias("fetched_at"))
    )
    results_df = pages.join(
        broadcast_if_small(fetches_df), fetches_df.columns, "left_semi"
    ).select(
        "page_id",
        "request_year",
        F.col("station").alias(REQUEST_STATION),
        F.posexplode(parse_field(F.col("body"), "results", _RESULTS_SCHEMA)).alias(
            "position", "result"
        ),
    )
    return results_df.select(
        "page_id",
        (F.col("position") + 1).alias("result_no"),
        "request_year",
        F.col("result.date").alias("obs_date"),
        "result.station",
        "result.datatype",
        F.col("result.value").alias("obs_value"),
        REQUEST_STATION,
    )


def audit_fetches(pages: DataFrame) -> DataFrame:
    """Reconcile each fetch's API-reported result count with the results on its readable pages.

    Results of duplicate pages count once. ``missing_results`` counts the expected positions that no
    page covers. A closed year lands only once, so a missing page leaves a gap until it is reopened.
    """
    fetch_key = ("station", "request_year", "fetched_at")
    result_count = F.col("results")
    expected_count = F.get_json_object("body", "$.metadata.resultset.count").try_cast(
        "bigint"
    )
    offsets_df = (
        pages.withColumn("results", _count_results())
        .groupBy(*fetch_key, "page_offset")
        .agg(
            F.count("*").alias("pages"),
            F.count_if(result_count.isNull()).alias("unreadable"),
            F.max(F.when(result_count.isNotNull(), expected_count)).alias("announced"),
            F.max(result_count).alias("results"),
        )
    )
    fetch_window = Window.partitionBy(*fetch_key)
    preceding_window = fetch_window.orderBy("page_offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset = F.col("page_offset").cast("long") - 1
    start = F.greatest(
        offset, F.max(offset + result_count).over(preceding_window), F.lit(0)
    )
    end = F.least(
        F.coalesce(offset + result_count, F.lit(0)),
        F.max("announced").over(fetch_window),
    )
    return (
        offsets_df.withColumn("new", F.greatest(end - start, F.lit(0)))
        .groupBy(*fetch_key)
        .agg(
            F.sum("pages").alias("page_count"),
            F.sum("unreadable").alias("unreadable_pages"),
            F.max("announced").alias("announced_results"),
            F.coalesce(F.sum(result_count), F.lit(0)).alias("received_results"),
            (F.max("announced") - F.sum("new")).alias("missing_results"),
        )
        .withColumn("is_complete", F.col("missing_results").eqNullSafe(0))
    )


def land_years(
    readings: DataFrame,
    year_col: Column,
    folder: Folder,
    open_years: Collection[int],
    between_years: Callable[[], object] | None = None,
) -> dict[int, int]:
    """Write readings as gzipped JSON Lines by ``year_col``, and return the rows written per year.

    ``open_years`` are replaced by a new version, which triggers a full refresh on ingestion. Other
    years keep their landed data. For those, readings from API pages only add missing stations.
    """
    closed_years = [
        year for year in _list_landed_years(folder) if year not in open_years
    ]
    pending_df = readings.withColumn("year", year_col)
    if closed_years and REQUEST_STATION in pending_df.columns:
        landed_df = read_years(
            folder, f"{REQUEST_STATION} string, station string", closed_years
        )
        station = F.coalesce(REQUEST_STATION, "station")
        stations_df = landed_df.select(station, _extract_year("_metadata.file_path"))
        stations_df = broadcast_if_small(
            stations_df.toDF(REQUEST_STATION, "year").distinct()
        )
        pending_df = pending_df.join(stations_df, stations_df.columns, "anti")
    else:
        pending_df = pending_df.filter(~F.col("year").isin(closed_years))

    with folder.make().staging() as staged:
        pending_df.write.partitionBy("year").json(staged.path, **WRITE_OPTIONS["json"])
        if not staged.names(_YEAR_PREFIX):
            return {}
        staged_df = folder.spark.read.schema("value string, year int").text(staged.path)
        counts = dict(sorted(staged_df.groupBy("year").count().collect()))
        for year, count in counts.items():
            if between_years and year != min(counts):
                between_years()
            versions = _versions(folder, year)
            current = versions.current()
            target = (
                versions[current] / uuid4().hex
                if year in closed_years
                else versions[current + 1]
            )
            (staged / f"{_YEAR_PREFIX}{year}").move_to(target)
            log.info("Landed %d weather readings for %d", count, year)
    return counts


def read_years(
    folder: Folder, schema: str, years: Collection[int] | None = None
) -> DataFrame:
    """Read the current version of the given years, or of all landed years by default."""
    return folder.spark.read.json(
        _list_current_paths(folder, years), schema, recursiveFileLookup=True
    )


def list_superseded_paths(folder: Folder) -> list[str]:
    """Return the paths of versions superseded by a later version of the same year."""
    year_versions = (_versions(folder, year) for year in _list_landed_years(folder))
    return [
        versions[n].path
        for versions in year_versions
        for n in range(1, versions.current())
    ]


def inventory(folder: Folder) -> DataFrame:
    """Count readings, files and megabytes per landed year without parsing the JSON."""
    lines_df = folder.spark.read.text(
        _list_current_paths(folder), recursiveFileLookup=True
    )
    files_df = lines_df.groupBy("_metadata.file_path", "_metadata.file_size").count()
    return files_df.groupBy(_extract_year("file_path").alias("file_year")).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("file_count"),
        (F.sum("file_size") / 2**20).alias("size_mb"),
    )


def _count_results() -> Column:
    """Count a page's results without parsing their fields. Null if the page is unreadable."""
    return F.array_size(parse_field(F.col("body"), "results", "array<struct<>>"))


def _extract_year(path_col: str) -> Column:
    return F.regexp_extract(path_col, rf".*/{_YEAR_PREFIX}(-?\d+)/", 1).cast("int")


def _list_current_paths(
    folder: Folder, years: Collection[int] | None = None
) -> list[str]:
    year_versions = (
        _versions(folder, year) for year in years or _list_landed_years(folder)
    )
    return [versions[versions.current()].path for versions in year_versions]


def _list_landed_years(folder: Folder) -> list[int]:
    years = (
        int(name.removeprefix(_YEAR_PREFIX)) for name in folder.names(_YEAR_PREFIX)
    )
    return [year for year in years if _versions(folder, year).current()]


def _versions(folder: Folder, year: int) -> Versions:
    return Versions(folder / f"{_YEAR_PREFIX}{year}")
