"""Resolve a query's data source to a lakehouse."""

from datetime import datetime

from pyspark.sql import SparkSession

from kerbflow.plans.lakehouse import Lakehouse
from kerbflow.plans.sandbox import Sandbox
from kerbflow.settings import Settings

Source = str | Lakehouse

# Extracts are a snapshot, so "now" is pinned to the extraction time. For extracts from another
# time or city, pass `Sandbox(spark, folder, settings)` as the source.
EXTRACT_SETTINGS = Settings(as_of=datetime(2025, 1, 18, 18))


def open_source(spark: SparkSession, source: Source) -> Lakehouse:
    """Return the given lakehouse, or open a new sandbox over the given directory of extracts."""
    return (
        source
        if isinstance(source, Lakehouse)
        else Sandbox(spark, source, EXTRACT_SETTINGS)
    )
