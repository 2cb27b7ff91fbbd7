"""The landing zone, which stores raw files in their source format for ingestion."""

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from kerbflow.functions.bookkeeping import RESCUED, with_lineage
from kerbflow.functions.clock import to_utc_ntz, utc_to_local
from kerbflow.sources import request_files, text_files, trip_files, weather_files
from kerbflow.sources.feeds import REQUEST_FILES, TRIPS, WEATHER, Feed, Month
from kerbflow.sources.text_files import READ_OPTIONS, WRITE_OPTIONS
from kerbflow.storage.folders import Folder, Versions

log = logging.getLogger(__name__)

_STREAM_OPTIONS = {
    # By default, a stream ignores files more than a week older than the latest it has seen.
    # That would skip a late-arriving month copied in with its original modification time.
    "maxFileAge": "36500d",
    # Split a large backlog into micro-batches so an interruption does not lose hours of work.
    "maxFilesPerTrigger": "10000",
}


class EmptyDeliveryError(ValueError):
    """Raised when a new snapshot of a feed contains no rows."""


class Landing:
    """Landing zone with one directory per feed. Producers write files there or call `publish`."""

    def __init__(self, folder: Folder, time_zone: str) -> None:
        self.spark = folder.spark
        self.folder = folder
        self.time_zone = time_zone

    def folder_of(self, feed: Feed) -> Folder:
        """Return a feed's directory, or the current version's directory for a snapshot feed."""
        versions = Versions(self.folder / feed.name)
        current_version = feed.republished and versions.current()
        return versions[current_version] if current_version else versions.folder

    def edition(self, feed: Feed) -> tuple[str, tuple[str, ...]]:
        """Return a version token that changes when files are replaced, and the superseded paths."""
        folder = self.folder_of(feed)
        superseded = (
            weather_files.list_superseded_paths(folder) if feed == WEATHER else []
        )
        rel_path = folder.path.removeprefix(self.folder.path)
        return f"{rel_path} {len(superseded) or ''}".strip(), tuple(
            f"{path}/" for path in superseded
        )

    def publish(self, feed: Feed, df: DataFrame, allow_empty: bool = False) -> int:
        """Stage a new snapshot, validate it by reading it back, then make it the current version.

        Returns the number of rows read back. Unless ``allow_empty`` is set, an empty snapshot
        raises `EmptyDeliveryError` and leaves the previous version in place.
        """
        with Versions(self.folder / feed.name).publish() as staging_dir:
            df.write.save(
                staging_dir.path, feed.format, **WRITE_OPTIONS.get(feed.format, {})
            )
            row_count = self._load(feed, staging_dir).count()
            if not row_count and not allow_empty:
                raise EmptyDeliveryError(
                    f"{feed.name} has no rows; the published version is kept"
                )
        log.info("Published %s with %d rows", feed.name, row_count)
        return row_count

    def read(self, feed: Feed) -> DataFrame:
        """Read a feed with its declared schema, keeping malformed records in ``_rescued``."""
        return self._load(feed, self.folder_of(feed).make())

    def records(self, feed: Feed) -> DataFrame:
        """Return one row per record in a feed's current files, regardless of their schemas."""
        if feed == WEATHER:
            return weather_files.read_years(self.folder_of(feed), feed.schema)
        return (
            trip_files.records(self.folder_of(feed).make())
            if feed == TRIPS
            else self.read(feed)
        )

    def read_files(
        self, feed: Feed, paths: Sequence[str], known_schema: StructType
    ) -> DataFrame:
        """Read the given feed files with the columns in ``known_schema`` plus any new ones."""
        if feed == TRIPS:
            return trip_files.read_files(self.folder_of(feed), paths, known_schema)
        return text_files.read_files(self.spark, feed.format, paths, known_schema)

    def new_files(self, feed: Feed) -> DataFrame:
        """Stream the ``path`` of each file in a feed without opening the files."""
        schema = "path string, modificationTime timestamp, length long, content binary"
        folder = self.folder_of(feed).make()
        return (
            self._reader(streaming=True)
            .load(folder.path, "binaryFile", schema)
            .select("path")
        )

    def trip_months(self) -> list[Month]:
        """List the available trip file months in ascending order."""
        return sorted(trip_files.list_landed_months(self.folder_of(TRIPS)))

    def trips_of(self, months: Collection[Month]) -> DataFrame:
        """Read raw trips for the given file months without opening other months' files."""
        return trip_files.read_months(self.folder_of(TRIPS).make(), months)

    def request_files(self, streaming: bool = False) -> DataFrame:
        """Return one row per ride request file, with its full contents."""
        return self._request_texts(streaming, wholetext=True).withColumnRenamed(
            "value", "body"
        )

    def request_lines(self, streaming: bool = False) -> DataFrame:
        """Return one row per non-blank request line. Large files are split across tasks."""
        lines = self._request_texts(streaming, wholetext=False).withColumnRenamed(
            "value", "line"
        )
        return lines.filter(request_files.is_record(F.col("line")))

    def ride_requests(self, streaming: bool = False) -> DataFrame:
        """Return one typed row per ride request line, including duplicates and malformed lines."""
        return request_files.parse_request_fields(self.request_lines(streaming))

    def _request_texts(self, streaming: bool, wholetext: bool) -> DataFrame:
        """Read request files as text. ``file_name`` is relative to the feed's directory."""
        folder = self.folder_of(REQUEST_FILES).make()
        text_df = self._reader(streaming).text(folder.path, wholetext, lineSep="\n")
        rel_path = F.substring_index(
            "_metadata.file_path", f"/{REQUEST_FILES.name}/", -1
        )
        modified_at = to_utc_ntz(F.col("_metadata.file_modification_time"))
        return (
            with_lineage(text_df)
            .withColumn("file_name", rel_path)
            .withColumn("landed_at", utc_to_local(modified_at, self.time_zone))
        )

    def _load(self, feed: Feed, folder: Folder) -> DataFrame:
        schema = f"{feed.schema}, {RESCUED} string"
        options = READ_OPTIONS.get(feed.format, {})
        return self._reader(streaming=False).load(
            folder.path, feed.format, schema, **options
        )

    def _reader(self, streaming: bool) -> DataFrameReader | DataStreamReader:
        reader = (
            self.spark.readStream.options(**_STREAM_OPTIONS)
            if streaming
            else self.spark.read
        )
        return reader.option("recursiveFileLookup", True)
