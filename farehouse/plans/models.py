"""Warehouse model definitions: the layer, key and dependencies of each table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from farehouse.features import riders
from farehouse.gold import aggregates, dimensions, facts, transfers
from farehouse.silver import (
    events,
    feeds,
    identity,
    quality,
    registry,
    staging,
    stations,
)
from farehouse.silver.timelines import boardings_by_person
from farehouse.sources.specs import EVENT_FEEDS, FEEDS, ORIGIN_KEY

BRONZE = "bronze"
LOOKUP = "lookup"
STAGING = "staging"
SILVER = "silver"
GOLD = "gold"
FEATURES = "features"
# Gold and features cannot read Bronze or staging, so raw rider keys do not propagate past Silver.
_READABLE_LAYERS = {GOLD: {LOOKUP, SILVER, GOLD}, FEATURES: {SILVER}}

STAGED_FEEDS = {feed.name: f"stage_{feed.name}" for feed in FEEDS}
ACCEPTED_FEEDS = {feed.name: f"accepted_{feed.name}" for feed in FEEDS}
ACCEPTED_EVENTS = {feed.name: ACCEPTED_FEEDS[feed.name] for feed in EVENT_FEEDS}
# Maps each reusable intermediate view to the table whose build already computes it.
SHARED_STEPS = {
    "boardings_by_person": "inferred_transfers",
    "boardings_by_hour": "demand_by_zone_hour",
}


@dataclass(frozen=True)
class Recipe:
    """A transformation function with its input tables and options.

    Attributes:
        inputs: One table name per argument, or a mapping of names for a multi-feed argument.
        options: ``Settings`` fields to pass as keyword arguments. ``settings`` passes the whole
            object and ``spark`` passes the session.
    """

    build: Callable[..., DataFrame]
    inputs: list[str | Mapping[str, str]]
    options: list[str] = field(default_factory=list)

    @property
    def input_names(self) -> list[str]:
        """The names of all input tables."""
        groups = [
            [item] if isinstance(item, str) else item.values() for item in self.inputs
        ]
        return [name for group in groups for name in group]


@dataclass(frozen=True)
class Model:
    """The definition of a warehouse table or view.

    Attributes:
        key: Primary key columns; empty for a single-row table.
        is_view: Whether the model is an intermediate view that is never materialized.
        shortcut: Cheaper recipe, used when the staging tables are not all materialized.
        partition_by: Partition column, which enables partition pruning on date filters.
        by_day: Recipe that co-locates each day's rows, so the write needs no shuffle.
        by_person: Cheaper recipe, used when boardings are already sorted for transfer inference.
        by_hour: Even cheaper recipe, used when boardings are already aggregated for hourly demand.
    """

    name: str
    layer: str
    recipe: Recipe
    key: tuple[str, ...] = ()
    is_view: bool = False
    shortcut: Recipe | None = None
    partition_by: str | None = None
    by_day: Recipe | None = None
    by_person: Recipe | None = None
    by_hour: Recipe | None = None


def as_is(table: DataFrame) -> DataFrame:
    """Return the input unchanged, for models that copy another table."""
    return table


def _build_features_by_hour(
    by_person: DataFrame, by_hour: DataFrame, **options
) -> DataFrame:
    return riders.features_by_person(by_person, by_hour=by_hour, **options)


def _make_staging_model(feed: feeds.Feed, build: Callable, *lookups: str) -> Model:
    name = feed.source.name
    return Model(
        STAGED_FEEDS[name],
        STAGING,
        Recipe(build, [name, *lookups], ["settings"]),
        ORIGIN_KEY,
    )


def _make_accepted_model(feed: feeds.Feed) -> Model:
    name = feed.source.name
    return Model(
        ACCEPTED_FEEDS[name],
        SILVER,
        Recipe(partial(staging.accepted_with_flags, feed=feed), [STAGED_FEEDS[name]]),
        ORIGIN_KEY,
        is_view=feed is feeds.REGISTRY,
        shortcut=Recipe(
            partial(staging.accepted_rows, feed=feed), [name], ["settings"]
        ),
    )


_LOOKUP_MODELS = [
    Model("zone_list", LOOKUP, Recipe(as_is, ["zones"]), ("zone_id",)),
    Model("holiday_list", LOOKUP, Recipe(as_is, ["holidays"])),
    Model(
        "stations",
        LOOKUP,
        Recipe(stations.conformed_stations, ["station_catalog", "zones"]),
        stations.STATION_KEY,
    ),
]

_STAGING_MODELS = [
    _make_staging_model(
        feeds.BRT, staging.stage_brt_validations, "stations", "accepted_registry_log"
    ),
    _make_staging_model(feeds.BUS, staging.stage_bus_transactions, "stations"),
    _make_staging_model(feeds.CABLE, staging.stage_cable_boardings, "stations"),
    _make_staging_model(feeds.RAIL, staging.stage_rail_trips, "stations"),
    _make_staging_model(feeds.REGISTRY, staging.stage_registry_log),
]

_SILVER_MODELS = [
    *map(
        _make_accepted_model,
        (feeds.BRT, feeds.BUS, feeds.CABLE, feeds.RAIL, feeds.REGISTRY),
    ),
    Model(
        "quarantine_rows",
        SILVER,
        Recipe(quality.quarantine, [STAGED_FEEDS], ["settings"]),
        ("source_name", *ORIGIN_KEY),
        shortcut=Recipe(
            quality.quarantine_from_bronze,
            [{feed.name: feed.name for feed in FEEDS}],
            ["settings"],
        ),
    ),
    Model(
        "quality_rule_counts",
        SILVER,
        Recipe(quality.rule_counts, [STAGED_FEEDS], ["settings"]),
        ("source_name", "rule_name"),
    ),
    Model(
        "registry_history",
        SILVER,
        Recipe(registry.history, ["accepted_registry_log", "zone_list"]),
        ("card", "version_no"),
    ),
    Model(
        "registry_current",
        SILVER,
        Recipe(registry.current, ["registry_history"]),
        ("card",),
    ),
    Model(
        "registry_counts",
        SILVER,
        Recipe(registry.counts, ["stage_registry_log", "registry_history"]),
    ),
    Model(
        "rider_identity",
        SILVER,
        Recipe(
            identity.rider_identity,
            [ACCEPTED_EVENTS, "accepted_registry_log"],
            ["settings"],
        ),
        ("operator_code", "raw_key"),
    ),
    Model(
        "boardings",
        SILVER,
        Recipe(events.boardings, [ACCEPTED_EVENTS], ["settings"]),
        is_view=True,
    ),
    Model(
        "boardings_by_day",
        SILVER,
        Recipe(partial(events.boardings, by_day=True), [ACCEPTED_EVENTS], ["settings"]),
        is_view=True,
    ),
    Model(
        "unified_events",
        SILVER,
        Recipe(events.unified_events, ["boardings", "stations"]),
        ("event_sk",),
        partition_by="event_date",
        by_day=Recipe(events.unified_events, ["boardings_by_day", "stations"]),
    ),
    Model(
        "boardings_by_hour",
        SILVER,
        Recipe(aggregates.boardings_by_hour, ["unified_events"]),
        is_view=True,
    ),
    Model(
        "boardings_by_person",
        SILVER,
        Recipe(boardings_by_person, ["unified_events"]),
        is_view=True,
        by_hour=Recipe(boardings_by_person, ["unified_events", "boardings_by_hour"]),
    ),
]

_GOLD_MODELS = [
    Model("dim_station", GOLD, Recipe(as_is, ["stations"]), stations.STATION_KEY),
    Model(
        "dim_date",
        GOLD,
        Recipe(dimensions.dim_date, ["unified_events", "holiday_list"]),
        ("calendar_date",),
        by_hour=Recipe(dimensions.dim_date, ["boardings_by_hour", "holiday_list"]),
    ),
    Model(
        "dim_hour",
        GOLD,
        Recipe(dimensions.dim_hour, ["unified_events"], ["peak_factor"]),
        ("hour_sk",),
        by_hour=Recipe(
            partial(dimensions.dim_hour, weight="boardings"),
            ["boardings_by_hour"],
            ["peak_factor"],
        ),
    ),
    Model(
        "dim_operator",
        GOLD,
        Recipe(dimensions.dim_operator, [], ["spark"]),
        ("operator_code",),
    ),
    Model(
        "dim_rider",
        GOLD,
        Recipe(dimensions.dim_rider, ["rider_identity"]),
        ("rider_sk",),
    ),
    Model(
        "fact_boarding",
        GOLD,
        Recipe(facts.fact_boarding, ["unified_events", "stations"]),
        ("event_sk",),
        partition_by="date_sk",
        by_day=Recipe(facts.fact_boarding, ["unified_events", "stations"]),
    ),
    Model(
        "fact_trip",
        GOLD,
        Recipe(facts.fact_trip, ["accepted_rail_trips", "stations"], ["settings"]),
        ("event_sk",),
        partition_by="date_sk",
        by_day=Recipe(
            facts.fact_trip_by_day, ["accepted_rail_trips", "stations"], ["settings"]
        ),
    ),
    Model(
        "demand_by_zone_hour",
        GOLD,
        Recipe(aggregates.demand_by_zone_hour, ["unified_events"]),
        aggregates.DEMAND_GRAIN,
        by_hour=Recipe(as_is, ["boardings_by_hour"]),
    ),
    Model(
        "zone_coverage",
        GOLD,
        Recipe(aggregates.zone_coverage, ["unified_events", "stations", "zone_list"]),
        ("zone_id",),
        by_hour=Recipe(
            partial(aggregates.zone_coverage, weight="boardings"),
            ["boardings_by_hour", "stations", "zone_list"],
        ),
    ),
    Model(
        "mode_combinations",
        GOLD,
        Recipe(aggregates.mode_combinations, ["unified_events"]),
        ("combination",),
        by_person=Recipe(aggregates.mode_combinations, ["boardings_by_person"]),
    ),
    Model(
        "inferred_transfers",
        GOLD,
        Recipe(transfers.inferred_transfers, ["unified_events"], ["transfer_minutes"]),
        ("from_operator", "to_operator", "event_hour"),
        by_person=Recipe(
            transfers.count_transfers, ["boardings_by_person"], ["transfer_minutes"]
        ),
    ),
    Model(
        "rail_case_zones",
        GOLD,
        Recipe(
            aggregates.rail_case_zones, ["zone_coverage", "zone_list"], ["case_zones"]
        ),
        ("zone_id",),
    ),
    Model(
        "rail_od_matrix",
        GOLD,
        Recipe(aggregates.rail_od_matrix, ["accepted_rail_trips", "stations"]),
        aggregates.ZONE_PAIR,
    ),
]

_FEATURE_MODELS = [
    Model(
        "rider_features",
        FEATURES,
        Recipe(riders.rider_features, ["unified_events"], ["cutoff", "peak_factor"]),
        ("person_id",),
        by_person=Recipe(
            riders.features_by_person,
            ["boardings_by_person"],
            ["cutoff", "peak_factor"],
        ),
        by_hour=Recipe(
            _build_features_by_hour,
            ["boardings_by_person", "boardings_by_hour"],
            ["cutoff", "peak_factor"],
        ),
    )
]

MODELS = {
    model.name: model
    for model in (
        *_LOOKUP_MODELS,
        *_STAGING_MODELS,
        *_SILVER_MODELS,
        *_GOLD_MODELS,
        *_FEATURE_MODELS,
    )
}


def list_tables_in_layers(*layers: str) -> list[str]:
    """Return the names of the tables in the given layers, excluding views."""
    return [m.name for m in MODELS.values() if m.layer in layers and not m.is_view]


def get_layer(name: str) -> str:
    """Return a table's layer, defaulting to Bronze for tables without a model."""
    return MODELS[name].layer if name in MODELS else BRONZE


def find_layering_violations(models: Iterable[Model] = MODELS.values()) -> list[str]:
    """Return a message for each model input that comes from a disallowed layer."""
    return [
        f"{model.name} ({model.layer}) reads {name} ({get_layer(name)})"
        for model in models
        if model.layer in _READABLE_LAYERS
        for name in model.recipe.input_names
        if get_layer(name) not in _READABLE_LAYERS[model.layer]
    ]
