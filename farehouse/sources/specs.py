"""Specifications for the nine sources: ingestion route, file format and column roles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from farehouse.functions.times import iso_day_text, slashed_day_text

OPERATORS = ("TM", "TU", "AM", "MR")

FILE_HASH = "_file_hash"
LINE_NUMBER = "_source_line_number"
ORIGIN_KEY = (FILE_HASH, LINE_NUMBER)
LINEAGE_COLUMNS = (*ORIGIN_KEY, "_source_file", "_batch_id", "_ingested_at")
# Sort order that determines the first occurrence among duplicate records.
SOURCE_ORDER = (LINE_NUMBER, FILE_HASH)


@dataclass(frozen=True)
class Source:
    """Specification for one type of source file.

    Attributes:
        route: the ingestion route: ``batch``, ``cdc`` or ``stream``.
        columns: the data columns in Bronze, in CSV field order.
        header: the CSV header, if its names differ from ``columns``.
        day_column: the raw date or timestamp column to partition by; if unset, the load date is used.
        day_first: whether ``day_column`` uses ``DD/MM/YYYY`` rather than ``YYYY-MM-DD``.
    """

    name: str
    operator_code: str
    route: str
    columns: tuple[str, ...]
    header: tuple[str, ...] = ()
    is_csv: bool = True
    is_catalog: bool = False
    id_column: str | None = None
    key_column: str | None = None
    station_columns: tuple[str, ...] = ()
    time_column: str | None = None
    day_column: str | None = None
    day_first: bool = False

    @property
    def table(self) -> str:
        """The target Bronze table. The four station catalogs share one table."""
        return "station_catalog" if self.is_catalog else self.name

    @property
    def declared_header(self) -> tuple[str, ...]:
        """The column names required in the CSV header."""
        return self.header or self.columns

    def day_partition(self) -> dict[str, Column]:
        """Return ``partition_day`` and a ``default_partition`` flag for load date fallbacks."""
        if self.day_column is None:
            return {"partition_day": load_day(), "default_partition": lit(False)}
        day = (slashed_day_text if self.day_first else iso_day_text)(self.day_column)
        return {
            "partition_day": coalesce(day, load_day()),
            "default_partition": day.isNull(),
        }


def load_day() -> Column:
    """Return the row's load date as a string."""
    return col("_ingested_at").cast("date").cast("string")


BRT = Source(
    "brt_validations",
    "TM",
    "stream",
    (
        "validacion_id",
        "tarjeta",
        "estacion_id",
        "linea",
        "fecha_hora",
        "tarifa",
        "tipo",
    ),
    id_column="validacion_id",
    key_column="tarjeta",
    station_columns=("estacion_id",),
    time_column="fecha_hora",
    day_column="fecha_hora",
)
BUS = Source(
    "bus_transactions",
    "TU",
    "batch",
    (
        "fecha",
        "hora",
        "num_tarjeta",
        "cod_parada",
        "ruta",
        "monto_centavos",
        "cod_estado",
    ),
    key_column="num_tarjeta",
    station_columns=("cod_parada",),
    time_column="hora",
    day_column="fecha",
    day_first=True,
)
CABLE = Source(
    "cable_boardings",
    "AM",
    "stream",
    (
        "boarding_id",
        "user_hash",
        "station_code",
        "axis",
        "timestamp_utc",
        "cabin_number",
        "fare",
    ),
    id_column="boarding_id",
    key_column="user_hash",
    station_columns=("station_code",),
    time_column="timestamp_utc",
    day_column="timestamp_utc",
)
RAIL = Source(
    "rail_trips",
    "MR",
    "batch",
    ("trip_id", "card", "entry_point", "exit_point", "fare_gtq", "duration_s"),
    is_csv=False,
    id_column="trip_id",
    key_column="card",
    station_columns=("entry_point.station", "exit_point.station"),
    time_column="entry_point.ts",
    day_column="entry_point.ts",
)
REGISTRY = Source(
    "registry_log",
    "TM",
    "cdc",
    ("seq", "commit_ts", "op", "tarjeta", "perfil", "zona_residencia", "estado"),
    id_column="seq",
    key_column="tarjeta",
)


def _catalog(name: str, operator_code: str, **header_map: str) -> Source:
    return Source(
        name,
        operator_code,
        "batch",
        tuple(header_map),
        tuple(header_map.values()),
        is_catalog=True,
    )


CATALOGS = (
    _catalog(
        "brt_stations",
        "TM",
        station_id="estacion_id",
        station_name="nombre",
        line_name="linea",
        zone_text="zona",
        lat="lat",
        lon="lon",
    ),
    _catalog(
        "bus_stops",
        "TU",
        station_id="cod_parada",
        station_name="descripcion",
        line_name="ruta",
        zone_text="sector",
    ),
    _catalog(
        "cable_stations",
        "AM",
        station_id="station_code",
        station_name="station_name",
        line_name="axis",
        zone_text="district",
    ),
    _catalog(
        "rail_stations",
        "MR",
        station_id="id_estacion",
        station_name="nombre_estacion",
        zone_text="zona_nombre",
        km="km",
    ),
)
CATALOG_COLUMNS = (
    "station_id",
    "station_name",
    "line_name",
    "zone_text",
    "lat",
    "lon",
    "km",
)

EVENT_FEEDS = (BRT, BUS, CABLE, RAIL)
FEEDS = (*EVENT_FEEDS, REGISTRY)
SOURCES = {source.name: source for source in (*FEEDS, *CATALOGS)}
STREAMING_SOURCES = tuple(
    source for source in SOURCES.values() if source.route == "stream"
)
FILE_SOURCES = tuple(source for source in SOURCES.values() if source.route != "stream")
