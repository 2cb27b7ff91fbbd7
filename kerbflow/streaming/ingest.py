"""Exactly-once ingestion of landed files into raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbflow.functions.bookkeeping import INGEST_BATCH, INGEST_TS, RESCUED, SOURCE_FILE
from kerbflow.sources.feeds import Feed
from kerbflow.sources.landing import Landing
from kerbflow.storage.versioned import Progress, VersionedTable
from kerbflow.streaming.sinks import await_termination, start_idempotent_sink

_METADATA_SCHEMA = (
    f"{RESCUED} string, {SOURCE_FILE} string, {INGEST_TS} timestamp, {INGEST_BATCH} int"
)


def ingest(
    landing: Landing, feed: Feed, table: VersionedTable, full_refresh: bool = False
) -> None:
    """Append the rows of a feed's new files to its raw table, one partition per micro-batch.

    Files are tracked by path, so a file overwritten in place is not reprocessed. ``full_refresh``
    starts a new checkpoint and rebuilds the table from the current files. A newly published list
    or a replaced weather year triggers this automatically. Readers see the old rows until new
    ones are committed.

    A stream has a fixed schema, but feed schemas drift. The stream therefore only discovers files,
    at most ``maxFilesPerTrigger`` at a time, and each batch reads them with their actual schema.
    """
    edition, superseded = landing.edition(feed)
    source = {"source": edition}
    declared_schema = StructType.fromDDL(f"{feed.schema}, {_METADATA_SCHEMA}")
    previous = table.manifest()
    from_scratch = full_refresh or not source.items() <= previous.progress.items()

    def commit(files_df: DataFrame, progress: Progress) -> None:
        is_first_batch = progress["batch"] == 0
        schema = (
            declared_schema
            if is_first_batch
            else StructType.fromJson(table.manifest().schema)
        )
        paths = [
            file.path
            for file in files_df.collect()
            if not file.path.startswith(superseded)
        ]
        batch_df = landing.read_files(feed, paths, schema)
        write = table.replace if is_first_batch else table.replace_partitions
        write(
            batch_df.withColumn(INGEST_BATCH, F.lit(progress["batch"])),
            progress | source,
        )

    await_termination(
        start_idempotent_sink(
            landing.new_files(feed), table, commit, from_scratch=from_scratch
        )
    )
    if table.manifest().version > previous.version:
        return
    if from_scratch:
        table.clear(declared_schema, source)
    else:
        table.register()
