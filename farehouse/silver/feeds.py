"""Type conversions and data quality rules for each feed.

A rule's name is stored with the rows that fail it, so names must stay stable. Reject rules are
listed in priority order: the first one that a row fails is its primary quarantine reason.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql.functions import substring, trim, upper, when

from farehouse.errors import SetupError
from farehouse.functions import parsing
from farehouse.functions.columns import Expression
from farehouse.functions.keys import NO_CARD, is_well_formed
from farehouse.functions.times import utc_to_local
from farehouse.operators.rules import Rule
from farehouse.settings import Settings
from farehouse.sources import specs


@dataclass(frozen=True)
class Feed:
    """Staging configuration for one feed.

    Attributes:
        texts: maps each staged name to a raw column or SQL expression; values are trimmed.
        typed: builds the columns parsed from ``texts``, plus the ``key_ok`` key format check.
        columns: the staged business columns.
        details: additional columns stored in staging and Silver that few jobs need.
        identity: the ``texts`` columns that form the deduplication key.
        row_rules: reject rules evaluated on each row independently.
        repeat_rule: rejects duplicates, keeping the first occurrence.
        optional_rules: reject rules enabled by settings; they have the lowest priority.
        warnings: rules that flag a row without rejecting it.
    """

    source: specs.Source
    texts: dict[str, str]
    typed: Callable[[Settings], dict[str, Expression]]
    columns: tuple[str, ...]
    row_rules: tuple[Rule, ...]
    details: dict[str, str] = field(default_factory=dict)
    identity: tuple[str, ...] = ()
    repeat_rule: Rule | None = None
    optional_rules: tuple[Rule, ...] = ()
    warnings: tuple[Rule, ...] = ()

    @property
    def reject_rules(self) -> tuple[Rule, ...]:
        """All reject rules, in priority order."""
        duplicate_rules = (self.repeat_rule,) if self.repeat_rule else ()
        return (*self.row_rules, *duplicate_rules, *self.optional_rules)


EVENT_RULES = (
    Rule(
        "llave_formato_invalido",
        "NOT key_ok",
        "The rider key lacks the operator's format.",
    ),
    Rule(
        "fecha_invalida", "ts_local IS NULL", "The event time is missing or unreadable."
    ),
    Rule(
        "fecha_futura",
        "date(ts_local) > date(_ingested_at)",
        "The event is dated after the day on which it was loaded.",
    ),
    Rule(
        "monto_invalido",
        "amount IS NULL OR amount < 0",
        "The amount is missing, unreadable or negative.",
    ),
)
UNLISTED_STATION = Rule(
    "estacion_sin_catalogo",
    "station_listed IS NULL",
    "The station is not in the newest catalog.",
)
DOUBLE_READ = Rule(
    "posible_doble_lectura",
    "recent_event_id != event_id",
    "The card was read at this station moments before, under another id.",
)
UNREGISTERED_CARD = Rule(
    "tarjeta_sin_padron",
    "card_registered IS NULL",
    "The registry knows nothing of the card.",
)
DURATION_MISMATCH = Rule(
    "duracion_no_coincide",
    "abs(duration_s - bigint(exit_ts - ts_local)) > 1",
    "The declared duration is more than a second off the gates' clocks.",
)


def _make_duplicate_rule(name: str, description: str) -> Rule:
    return Rule(name, "is_repeat", description)


BRT = Feed(
    specs.BRT,
    texts={
        "event_id": "validacion_id",
        "rider_key": "tarjeta",
        "station_id": "estacion_id",
        "kind": "tipo",
        "time_text": "fecha_hora",
        "amount_text": "tarifa",
    },
    typed=lambda settings: {
        "key_ok": is_well_formed("rider_key", "TM"),
        "ts_local": parsing.parse_timestamp("time_text", " "),
        "amount": parsing.readable_money("amount_text"),
    },
    columns=("event_id", "rider_key", "station_id", "kind", "ts_local", "amount"),
    details={"line_name": "trim(linea)"},
    identity=("event_id",),
    row_rules=EVENT_RULES,
    repeat_rule=_make_duplicate_rule(
        "duplicado_torniquete", "An earlier line has this validation id."
    ),
    warnings=(DOUBLE_READ, UNLISTED_STATION, UNREGISTERED_CARD),
)

BUS = Feed(
    specs.BUS,
    texts={
        "rider_key": "num_tarjeta",
        "station_id": "nullif(trim(cod_parada), '')",
        "route": "ruta",
        "kind": "cod_estado",
        "date_text": "fecha",
        "time_text": "hora",
        "amount_text": "monto_centavos",
    },
    typed=lambda settings: {
        "key_ok": is_well_formed("rider_key", "TU"),
        "ts_local": parsing.parse_date_and_time("date_text", "time_text"),
        "amount": parsing.cents_to_money(parsing.readable_int("amount_text")),
    },
    columns=("rider_key", "station_id", "route", "kind", "ts_local", "amount"),
    identity=(
        "time_text",
        "rider_key",
        "date_text",
        "station_id",
        "route",
        "amount_text",
        "kind",
    ),
    row_rules=(
        *EVENT_RULES,
        Rule("cod_parada_nulo", "station_id IS NULL", "The payment names no stop."),
    ),
    repeat_rule=_make_duplicate_rule(
        "duplicado_exacto", "An earlier line is equal in every field."
    ),
    warnings=(
        Rule(
            "parada_sin_catalogo",
            "station_id IS NOT NULL AND station_listed IS NULL",
            "The stop is not in the newest catalog.",
        ),
    ),
)


def _parse_cable_columns(settings: Settings) -> dict[str, Expression]:
    ts_utc = parsing.parse_timestamp("time_text", "T", suffix="Z")
    return {
        "key_ok": is_well_formed("rider_key", "AM"),
        "cabin_number": parsing.readable_int("cabin_text"),
        "ts_utc": ts_utc,
        "ts_local": utc_to_local(ts_utc, settings.local_zone),
        "amount": parsing.readable_money("amount_text"),
    }


CABLE = Feed(
    specs.CABLE,
    texts={
        "event_id": "boarding_id",
        "rider_key": "user_hash",
        "station_id": "station_code",
        "cabin_text": "cabin_number",
        "time_text": "timestamp_utc",
        "amount_text": "fare",
    },
    typed=_parse_cable_columns,
    columns=(
        "event_id",
        "rider_key",
        "station_id",
        "cabin_number",
        "ts_utc",
        "ts_local",
        "amount",
    ),
    details={"line_name": "trim(axis)"},
    identity=("event_id",),
    row_rules=EVENT_RULES,
    repeat_rule=_make_duplicate_rule(
        "duplicado_boarding", "An earlier line has this boarding id."
    ),
    warnings=(UNLISTED_STATION,),
)

RAIL = Feed(
    specs.RAIL,
    texts={
        "event_id": "trip_id",
        "rider_key": "card",
        "station_id": "entry_point.station",
        "time_text": "entry_point.ts",
        "exit_station_id": "exit_point.station",
        "exit_time_text": "exit_point.ts",
        "duration_text": "duration_s",
        "amount_text": "fare_gtq",
    },
    typed=lambda settings: {
        "key_ok": is_well_formed("rider_key", "MR"),
        "ts_local": parsing.parse_timestamp("time_text", "T"),
        "exit_ts": parsing.parse_timestamp("exit_time_text", "T"),
        "duration_s": parsing.readable_int("duration_text"),
        "amount": parsing.readable_money("amount_text"),
    },
    columns=(
        "event_id",
        "rider_key",
        "station_id",
        "ts_local",
        "exit_station_id",
        "exit_ts",
        "duration_s",
        "amount",
    ),
    identity=("event_id",),
    row_rules=(
        *EVENT_RULES,
        Rule(
            "viaje_sin_salida", "exit_ts IS NULL", "The trip has no readable exit time."
        ),
        Rule(
            "salida_antes_de_entrada",
            "exit_ts < ts_local",
            "The exit precedes the entry.",
        ),
    ),
    repeat_rule=_make_duplicate_rule(
        "duplicado_viaje", "An earlier line has this trip id."
    ),
    warnings=(
        DURATION_MISMATCH,
        replace(
            UNLISTED_STATION,
            condition=(
                "station_listed IS NULL OR (exit_station_id IS NOT NULL AND exit_listed IS NULL)"
            ),
        ),
    ),
)


def parse_operation(text: Expression) -> Column:
    """Parse a case-insensitive INSERT, UPDATE or DELETE prefix; return null if none matches."""
    prefix = substring(upper(trim(text)), 1, 6)
    return when(prefix.isin("INSERT", "UPDATE", "DELETE"), prefix)


REGISTRY = Feed(
    specs.REGISTRY,
    texts={
        "seq_text": "seq",
        "time_text": "commit_ts",
        "op_text": "op",
        "card": "tarjeta",
        "profile": "perfil",
        "home_zone": "zona_residencia",
        "card_state": "estado",
    },
    typed=lambda settings: {
        "key_ok": is_well_formed("card", "TM"),
        "seq": parsing.readable_long("seq_text"),
        "commit_ts": parsing.parse_timestamp("time_text"),
        "op": parse_operation("op_text"),
    },
    columns=("seq", "commit_ts", "op", "card", "profile", "home_zone", "card_state"),
    row_rules=(
        Rule(
            "llave_centinela", f"card = '{NO_CARD}'", "The change belongs to no card."
        ),
        Rule(
            "llave_formato_no_tm",
            f"NOT key_ok AND card IS DISTINCT FROM '{NO_CARD}'",
            "The key is missing or is not a rapid-bus card.",
        ),
        Rule(
            "operacion_desconocida",
            "op IS NULL",
            "The change is no insert, update or delete.",
        ),
        Rule(
            "secuencia_invalida",
            "seq IS NULL",
            "The sequence number is missing or unreadable.",
        ),
    ),
)


def get_feeds(settings: Settings) -> dict[str, Feed]:
    """Return the five feeds keyed by name, with any optional rules enabled in ``settings``."""
    bus = BUS
    if settings.declined_codes:
        if not all(re.fullmatch(r"[\w-]+", code) for code in settings.declined_codes):
            raise SetupError("declined codes may hold only letters, digits and hyphens")
        codes = ", ".join(f"'{code}'" for code in settings.declined_codes)
        declined_rule = Rule(
            "transaccion_rechazada", f"kind IN ({codes})", "The payment was declined."
        )
        bus = replace(BUS, optional_rules=(declined_rule,))
    return {feed.source.name: feed for feed in (BRT, bus, CABLE, RAIL, REGISTRY)}
