"""Entry points for every job, table, view and report: ``query(spark, source) -> DataFrame``.

``source`` is either a directory of extracts, which is opened in a new `Sandbox`, or a `Lakehouse`
whose stored tables are used. Results exclude metadata columns.

The ``sql/`` directory holds plain SQL reference implementations to cross-check most results.
"""
