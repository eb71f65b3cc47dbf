"""The station dimension for all operators, with conformed zones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from farehouse.functions.columns import alias_columns
from farehouse.functions.keys import surrogate_key
from farehouse.functions.parsing import readable_double
from farehouse.functions.zones import zone_key
from farehouse.operators.duplicates import deduplicate_by_key
from farehouse.operators.frames import union_all
from farehouse.operators.joins import lookup_dimension
from farehouse.operators.ranking import get_latest_snapshot
from farehouse.sources.specs import OPERATORS, SOURCE_ORDER

UNMAPPED_ZONE = -1
STATION_KEY = ("operator_code", "station_id")


def conform_zone(
    rows: DataFrame, zones: DataFrame, name_column: str, output_column: str
) -> DataFrame:
    """Add the zone ID for a free-text zone name, or -1 if there is no match."""
    zone_lookup = zones.groupBy(col("zone_key").alias("_zone_key")).agg(
        F.min("zone_id").alias(output_column)
    )
    return (
        lookup_dimension(
            rows.withColumn("_zone_key", zone_key(name_column)),
            zone_lookup,
            ["_zone_key"],
        )
        .drop("_zone_key")
        .fillna({output_column: UNMAPPED_ZONE})
    )


def get_latest_catalogs(station_catalog: DataFrame) -> DataFrame:
    """Return the raw rows of each operator's most recently ingested catalog."""
    known_operator_rows = station_catalog.where(col("operator_code").isin(*OPERATORS))
    return get_latest_snapshot(known_operator_rows, ["operator_code"], "_ingested_at")


def conformed_stations(station_catalog: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per operator and station ID, keeping the first occurrence of duplicates."""
    catalog_rows = (
        get_latest_catalogs(station_catalog)
        .select(
            "operator_code",
            "station_name",
            "line_name",
            *alias_columns(station_id="trim(station_id)", zone_text="trim(zone_text)"),
            "lat",
            "lon",
            "km",
            *SOURCE_ORDER,
        )
        .where("station_id != ''")
    )
    stations = deduplicate_by_key(catalog_rows, STATION_KEY, SOURCE_ORDER)
    return conform_zone(stations, zones, "zone_text", "zone_id").select(
        *STATION_KEY,
        surrogate_key(*STATION_KEY).alias("station_sk"),
        "station_name",
        "line_name",
        "zone_text",
        "zone_id",
        *[readable_double(name).alias(name) for name in ("lat", "lon", "km")],
    )


def with_station(
    rows: DataFrame, stations: DataFrame, id_column: str, **attributes: str
) -> DataFrame:
    """Join station attributes on operator and ``id_column``. Unmatched rows get nulls."""
    lookup = stations.select(
        "operator_code", *alias_columns(**{id_column: "station_id"}, **attributes)
    )
    return lookup_dimension(rows, lookup, ["operator_code", id_column])


def with_zone(
    rows: DataFrame, stations: DataFrame, id_column: str, output_column: str
) -> DataFrame:
    """Join the station's zone ID on operator and ``id_column``. Unmatched rows get -1."""
    return with_station(rows, stations, id_column, **{output_column: "zone_id"}).fillna(
        {output_column: UNMAPPED_ZONE}
    )


def find_unmapped_zones(stations: DataFrame, registry_history: DataFrame) -> DataFrame:
    """Count the stations and card versions using each zone name missing from the zone table."""
    unmapped_stations = stations.where(col("zone_id") == UNMAPPED_ZONE)
    unmapped_cards = registry_history.where(
        f"home_zone_id = {UNMAPPED_ZONE} AND home_zone IS NOT NULL"
    )
    zone_names = union_all(
        [
            unmapped_stations.selectExpr("'estacion' AS origin", "zone_text"),
            unmapped_cards.selectExpr("'padron' AS origin", "home_zone AS zone_text"),
        ]
    )
    return zone_names.groupBy("origin", "zone_text").agg(count("*").alias("row_count"))
