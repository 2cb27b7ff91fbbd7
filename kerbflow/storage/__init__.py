"""Parquet table storage with atomic, durable writes.

Spark writes all the data. This package only chooses the output folder, commits the write with an
atomic rename, and registers its location in the catalog.
"""
