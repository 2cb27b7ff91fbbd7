"""Serving-layer views for dashboards.

Each view is defined by a file in ``views/`` and stored in the catalog as SQL text, so it always
reflects the current version of its tables. Each file starts with the view's comment and references
tables and the functions ``rounded`` and ``at_least`` through ``{name}`` placeholders.

No view scans trip-level data. The trip views read the rollups, so dashboard query cost is
independent of trip volume.
"""

import re
from collections.abc import Iterable
from functools import partial
from importlib.resources import files

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.numbers import SQL_FUNCTIONS
from kerbflow.operators.joins import union_all
from kerbflow.plans import tables
from kerbflow.plans.lakehouse import Lakehouse
from kerbflow.session import run_concurrently
from kerbflow.storage.catalog import quote_identifier, quote_literal

_VIEW_DEFINITIONS = {
    file.name.removesuffix(".sql"): file.read_text("utf-8")
    for file in (files(__package__) / "views").iterdir()
}

VIEWS = tuple(sorted(_VIEW_DEFINITIONS))


def publish_view(lake: Lakehouse, name: str) -> DataFrame:
    """Create or replace one of `VIEWS` and return it as a DataFrame."""
    comment, _, query = _VIEW_DEFINITIONS[name].partition("\n")
    placeholders = sorted(_get_view_placeholders(name))
    sql_names = dict(
        zip(
            placeholders,
            run_concurrently(
                lake.spark, partial(_resolve_sql_name, lake), placeholders
            ),
            strict=True,
        )
    )
    qualified_name = quote_identifier(lake.namespace("serving"), name)
    lake.spark.sql(
        f"CREATE OR REPLACE VIEW {qualified_name} COMMENT {quote_literal(comment.removeprefix('-- '))} "
        f"AS {query.format_map(sql_names)}"
    )
    return lake.spark.table(qualified_name)


def publish_views(lake: Lakehouse, view_names: Iterable[str] = VIEWS) -> DataFrame:
    """Create or replace the given views and return the row and column count of each."""

    def publish_and_count(name: str) -> DataFrame:
        view_df = publish_view(lake, name)
        return view_df.agg(
            F.lit(name).alias("view_name"),
            F.count("*").alias("row_count"),
            F.lit(len(view_df.columns)).alias("column_count"),
        )

    return union_all(publish_and_count(name) for name in view_names)


def register_all(lake: Lakehouse) -> None:
    """Register stored tables in the catalog, and create missing views whose source tables exist."""
    stored_tables = {
        table.name: lake.sql_name(table) for table in tables.list_stored_tables(lake)
    }
    for name in VIEWS:
        view_exists = lake.spark.catalog.tableExists(
            quote_identifier(lake.namespace("serving"), name)
        )
        if not view_exists and _get_view_placeholders(name) <= {
            *stored_tables,
            *SQL_FUNCTIONS,
        }:
            publish_view(lake, name)


def _get_view_placeholders(view_name: str) -> set[str]:
    return set(re.findall(r"\{(\w+)\}", _VIEW_DEFINITIONS[view_name]))


def _resolve_sql_name(lake: Lakehouse, name: str) -> str:
    if name not in SQL_FUNCTIONS:
        return lake.sql_name(tables.TABLES_BY_NAME[name])
    function_name = quote_identifier(lake.namespace("serving"), name)
    lake.spark.sql(f"CREATE OR REPLACE FUNCTION {function_name} {SQL_FUNCTIONS[name]}")
    return function_name
