"""Build the zone dimension and join it by role, such as pickup or drop-off."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.settings import City

NAME_COLUMNS = ("borough", "zone")
ATTRIBUTE_COLUMNS = (*NAME_COLUMNS, "service_zone", "is_airport", "is_core")


def clean_zones(lookup: DataFrame, city: City) -> DataFrame:
    """Trim the raw lookup's string columns and flag airport and core borough zones."""
    trim_exprs = (
        f"trim({name}) AS {name}" for name in ("borough", "zone_name", "service_zone")
    )
    return lookup.selectExpr("locationid AS location_id", *trim_exprs).withColumns(
        {
            "is_airport": F.col("zone_name").isin(*city.airports),
            "is_core": F.col("borough") == city.core_borough,
        }
    )


def with_zone(
    df: DataFrame,
    zones: DataFrame,
    role: str,
    attributes: Sequence[str] = NAME_COLUMNS,
    after: str | None = None,
) -> DataFrame:
    """Left join on ``<role>_location_id`` to add ``<role>_<attribute>`` columns, null if unmatched.

    The new columns are inserted after the join key, or after the column named by ``after``.
    """
    join_key = f"{role}_location_id"
    column_map = {
        f"{role}_{name}": "zone_name" if name == "zone" else name for name in attributes
    }
    lookup = zones.selectExpr(
        f"location_id AS {join_key}",
        *(f"{column_map[alias]} AS {alias}" for alias in column_map),
    )
    columns = df.columns
    insert_at = columns.index(after or join_key) + 1
    return df.join(lookup, join_key, "left").selectExpr(
        *columns[:insert_at], *column_map, *columns[insert_at:]
    )


def add_catchment_zone_names(catchment: DataFrame, zones: DataFrame) -> DataFrame:
    """Add zone names to each venue's catchment, keeping rows with no match in the lookup."""
    return catchment.join(zones, "location_id", "left").select(
        "venue_name",
        "location_id",
        "borough",
        "zone_name",
        "service_zone",
        "catchment_type",
    )


def search_zones(
    zones: DataFrame, search_terms: Sequence[str], boroughs: Sequence[str]
) -> DataFrame:
    """Return zones in ``boroughs`` or whose name contains a search term (case-insensitive)."""
    zone_name = F.lower("zone_name")
    terms = F.lit([term.lower() for term in search_terms]).cast("array<string>")
    flagged = zones.select(
        "location_id",
        "borough",
        "zone_name",
        "service_zone",
        F.exists(terms, lambda term: zone_name.contains(term))
        .eqNullSafe(True)
        .alias("name_matches"),
        F.col("borough").isin(*boroughs).eqNullSafe(True).alias("in_venue_borough"),
    )
    return flagged.filter(F.col("name_matches") | F.col("in_venue_borough"))
