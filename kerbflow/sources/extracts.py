"""Parquet extracts, one table per feed, used as input for backfills and ad hoc analysis."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.bookkeeping import RESCUED, with_lineage
from kerbflow.functions.clock import parse_local_time
from kerbflow.functions.evaluation import with_pushdown_barrier
from kerbflow.sources.feeds import REQUEST_FILES, REQUESTS, TRIPS, Feed, Month
from kerbflow.sources.request_files import explode_lines
from kerbflow.sources.trip_files import build_month_filter


class Extracts:
    """Reader for ``<folder>/<feed name>.parquet``, which may be a file or a directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def read(self, feed: Feed, streaming: bool = False) -> DataFrame:
        """Read all rows of a feed.

        JSON payloads compress well, so even a small extract can be expensive to parse. Extracts
        with a ``body`` column are repartitioned if they have fewer partitions than there are cores.
        """
        batch_df = self.spark.read.schema(feed.schema).parquet(
            f"{self.folder}/{feed.name}.parquet"
        )
        df = self._stream(feed) if streaming else batch_df
        parallelism = self.spark.sparkContext.defaultParallelism
        if "body" in batch_df.columns and batch_df.rdd.getNumPartitions() < parallelism:
            return df.repartition(parallelism)
        return df

    def trip_months(self) -> list[Month]:
        """List the available trip file months in ascending order."""
        months_df = self.read(TRIPS).select("file_year", "file_month").distinct()
        return sorted(Month(*row) for row in months_df.collect())

    def trips_of(self, months: Collection[Month]) -> DataFrame:
        """Read raw trips for the given file months. Parquet statistics let the scan skip others."""
        return self.read(TRIPS).filter(build_month_filter(months))

    def request_files(self, streaming: bool = False) -> DataFrame:
        """Return one row per ride request file, with its full contents."""
        return with_lineage(self.read(REQUEST_FILES, streaming))

    def request_lines(self) -> DataFrame:
        """Return one row per non-blank line in the ride request files."""
        return explode_lines(self.request_files())

    def ride_requests(self, streaming: bool = False) -> DataFrame:
        """Return one typed row per delivered ride request, including duplicates."""
        return (
            with_lineage(self.read(REQUESTS, streaming))
            .withColumn(
                "event_ts", with_pushdown_barrier(parse_local_time(F.col("event_ts")))
            )
            .withColumn(RESCUED, F.lit(None).cast("string"))
            .withColumnRenamed("landed_at", "_landed_at")
        )

    def _stream(self, feed: Feed) -> DataFrame:
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        pattern = f"{self.folder}/{{{feed.name}}}.parquet"
        return self.spark.readStream.schema(feed.schema).parquet(pattern)
