"""Lineage and audit metadata columns. Their names start with an underscore."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SOURCE_FILE = "_source_file"
INGEST_TS = "_ingest_ts"
INGEST_BATCH = "_ingest_batch"
UPDATED_TS = "_updated_ts"

# The original text of values that did not match the raw table's schema.
RESCUED = "_rescued"


def with_lineage(source_df: DataFrame) -> DataFrame:
    """Add the source file path and ingestion timestamp to a DataFrame read from files."""
    return source_df.withColumns(
        {SOURCE_FILE: F.col("_metadata.file_path"), INGEST_TS: F.current_timestamp()}
    )


def get_lineage_columns(df: DataFrame) -> list[str]:
    """Return the lineage columns present in ``df``, to propagate to the next layer."""
    return [name for name in (SOURCE_FILE, INGEST_TS) if name in df.columns]


def drop_metadata_columns(df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Drop underscore-prefixed metadata columns, except those listed in ``keep``."""
    return df.drop(
        *(name for name in df.columns if name.startswith("_") and name not in keep)
    )
