"""The warehouse's data tests. Each check returns the rows that violate it.

Checks that need only totals of a large table share a summary of it. Each run draws its summaries
from the tables under test, never from an aggregate that the build has stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, pmod, xxhash64

from farehouse.functions.columns import alias_columns, total
from farehouse.operators import rules
from farehouse.operators.counting import row_counts
from farehouse.operators.frames import create_literal_table, require_empty, union_all
from farehouse.operators.sieve import might_contain
from farehouse.operators.tasks import with_small_partitions
from farehouse.session import map_parallel
from farehouse.silver import quality, stations
from farehouse.sources.specs import EVENT_FEEDS, FEEDS, OPERATORS, REGISTRY
from farehouse.sources.tables import Tables
from farehouse.storage.scratch import materialize, delete_materialized
from farehouse.storage.table import FileSet, Table

ERROR, WARN = "error", "warn"
# Picks the results of ``run_checks`` that should stop a release.
IS_FAILED_ERROR = f"severity = '{ERROR}' AND NOT passed"
# Among this many different keys, two share a 64-bit hash in one group of two trillion.
_KEYS_PER_GROUP = 4096
_FACT_TABLES = ["fact_boarding", "fact_trip"]
_FACT_GRAIN = ("operator_code", "date_sk", "hour_sk")
_IS_FUTURE = "date(ts_local) > date(_ingested_at)"

Summary = Callable[[Tables], DataFrame]


@dataclass(frozen=True)
class Check:
    """A test over the Bronze and warehouse tables. Only errors make a build fail."""

    violations: Callable[[Tables], DataFrame]
    severity: str = ERROR

    @property
    def name(self) -> str:
        """The name under which the check is reported."""
        return self.violations.__name__


@dataclass(frozen=True)
class _Summarized:
    """Tables that come with a stored copy of each summary."""

    tables: Tables
    stored: Mapping[Summary, DataFrame]

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


def _union_tables(
    tables: Tables, names: list[str], part: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_all(
        part(tables[name]).withColumn("table_name", lit(name)) for name in names
    )


def _get_accepted_tables(tables: Tables) -> dict[str, DataFrame]:
    return {feed.name: tables[f"accepted_{feed.name}"] for feed in EVENT_FEEDS}


def _accepted_counts(tables: Tables) -> DataFrame:
    future_rows = f"count_if({_IS_FUTURE})"
    return row_counts(
        _get_accepted_tables(tables),
        "source_name",
        "accepted_rows",
        future_rows=future_rows,
    )


def _event_hours(tables: Tables) -> DataFrame:
    hours = tables["unified_events"].groupBy("operator_code", "event_hour")
    return hours.agg(*alias_columns(count="count(*)", amount="sum(amount)"))


def _fact_hours(tables: Tables) -> DataFrame:
    hours = _union_tables(tables, _FACT_TABLES, lambda rows: rows).groupBy(
        "table_name", *_FACT_GRAIN
    )
    return hours.agg(
        *alias_columns(
            count="count(*)", boardings="sum(boardings)", amount="sum(amount)"
        )
    )


def _persons(tables: Tables) -> DataFrame:
    return (
        tables["unified_events"]
        .groupBy("person_id")
        .agg(*alias_columns(first_day="min(event_date)"))
    )


_SUMMARIES = (_accepted_counts, _event_hours, _fact_hours, _persons)


def _get_summary(tables: Tables, summary: Summary) -> DataFrame:
    """The stored copy in a run of all checks, and a lazy plan for a check on its own."""
    return (
        tables.stored[summary] if isinstance(tables, _Summarized) else summary(tables)
    )


def _union_hourly_summaries(tables: Tables) -> DataFrame:
    events = _get_summary(tables, _event_hours).withColumn(
        "table_name", lit("unified_events")
    )
    return union_all([events, _get_summary(tables, _fact_hours)])


def _find_mismatched_totals(expected: DataFrame, found: DataFrame) -> DataFrame:
    """Both frames have a label and a number. Returns the labels whose sums differ."""
    return (
        union_all([expected.toDF("label", "expected"), found.toDF("label", "found")])
        .groupBy("label")
        .agg(*alias_columns(expected=total("expected"), found=total("found")))
        .where("expected != found")
    )


def event_keys(tables: Tables) -> DataFrame:
    """Event keys are present and unique.

    Keys are dealt into small groups and shuffled as eight-byte hashes. A group with as many
    different hashes as rows is sound. Only if there are others are the keys read again, and those
    of these groups compared in full.
    """
    keys = _union_tables(
        tables, ["unified_events", *_FACT_TABLES], lambda rows: rows.select("event_sk")
    )
    if isinstance(tables, _Summarized):
        row_count = _union_hourly_summaries(tables).agg(total("count")).first()[0]
    else:
        row_count = keys.count()
    group = pmod(
        xxhash64("table_name", "event_sk"), lit(row_count // _KEYS_PER_GROUP + 1)
    )
    short_hash = "IF(event_sk IS NULL, NULL, xxhash64(event_sk, table_name))"
    suspects = materialize(
        with_small_partitions(
            keys.select(*alias_columns(key_group=group, short_hash=short_hash)),
            row_count,
        )
        .groupBy("key_group")
        .agg(*alias_columns(is_sound="size(collect_set(short_hash)) = count(*)"))
        .where("NOT is_sound")
        .select(xxhash64("key_group").alias("hash"))
    )
    is_suspect = (
        lit(False) if suspects.isEmpty() else might_contain(xxhash64(group), suspects)
    )
    counts = (
        keys.where(is_suspect)
        .groupBy("event_sk", "table_name")
        .agg(*alias_columns(copies="count(*)"))
    )
    return counts.where("copies > 1 OR event_sk IS NULL")


def operator_codes(tables: Tables) -> DataFrame:
    """Only the four operators appear. Events and facts are searched if their totals show others."""
    is_unknown = ~col("operator_code").isin(*OPERATORS).eqNullSafe(True)
    suspects = (
        _union_hourly_summaries(tables)
        .where(is_unknown)
        .select("table_name")
        .distinct()
    )
    names = [row.table_name for row in suspects.collect()]
    names += ["demand_by_zone_hour", "dim_operator", "dim_station", "dim_rider"]
    return _union_tables(
        tables, names, lambda rows: rows.select("operator_code")
    ).where(is_unknown)


def fact_links(tables: Tables) -> DataFrame:
    """Every key in a fact, unless null, is in its dimension."""
    key_of = {
        "dim_operator": "operator_code",
        "dim_date": "date_sk",
        "dim_hour": "hour_sk",
        "dim_station": "station_sk",
        "dim_rider": "rider_sk",
    }

    def links(fact: DataFrame) -> DataFrame:
        pairs = [
            f"'{dimension}', string({column})"
            for dimension, key in key_of.items()
            for column in fact.columns
            if column.endswith(key)
        ]
        keys = f"stack({len(pairs)}, {', '.join(pairs)}) AS (dimension, key)"
        return fact.selectExpr(keys, "table_name", "count")

    other_keys = [
        tables[name]
        .drop(*_FACT_GRAIN)
        .withColumns({"table_name": lit(name), "count": lit(1)})
        for name in _FACT_TABLES
    ]
    used = union_all(
        map(links, [_get_summary(tables, _fact_hours), *other_keys])
    ).dropna()
    known = union_all(
        tables[dimension].selectExpr(
            f"'{dimension}' AS dimension", f"string({key}) AS key"
        )
        for dimension, key in key_of.items()
    )
    uses = used.groupBy("dimension", "key", "table_name").agg(
        *alias_columns(count="sum(count)")
    )
    return uses.join(known, ["dimension", "key"], "left_anti")


def layer_balance(tables: Tables) -> DataFrame:
    """Each Bronze row is either accepted or quarantined."""
    bronze = {feed.name: tables[feed.name] for feed in FEEDS}
    changes = {REGISTRY.name: rules.filter_accepted(tables["stage_registry_log"])}
    events = _get_summary(tables, _accepted_counts)
    balance = quality.reconcile_row_counts(
        bronze, changes, tables["quarantine_rows"], counted=[events]
    )
    return balance.where("difference != 0 AND source_name != 'total'")


def rule_totals(tables: Tables) -> DataFrame:
    """The rule counts add up to the quarantine, rule by rule."""
    quarantined = tables["quarantine_rows"]
    counts = tables["quality_rule_counts"]
    return _find_mismatched_totals(
        quarantined.selectExpr("concat(source_name, ' ', main_rule)", "1L"),
        counts.selectExpr("concat(source_name, ' ', rule_name)", "quarantined"),
    )


def event_total(tables: Tables) -> DataFrame:
    """Each operator has as many boardings as accepted rows."""
    accepted = _get_summary(tables, _accepted_counts).select(
        "source_name", "accepted_rows"
    )
    return _find_mismatched_totals(
        accepted.replace({feed.name: feed.operator_code for feed in EVENT_FEEDS}),
        _get_summary(tables, _event_hours).select("operator_code", "count"),
    )


def aggregate_totals(tables: Tables) -> DataFrame:
    """The fact and the aggregates neither lose nor double a boarding, a cent or a person."""
    measures = {
        "fact_boarding": ["boardings", "bigint(amount * 100)"],
        "demand_by_zone_hour": ["boardings", "bigint(amount * 100)"],
        "mode_combinations": ["boardings", "persons"],
    }

    def labelled(rows: DataFrame, *names: str) -> DataFrame:
        pairs = [
            f"'{name} {sql}', bigint({sql})" for name in names for sql in measures[name]
        ]
        return rows.selectExpr(f"stack({len(pairs)}, {', '.join(pairs)})")

    sums = _get_summary(tables, _event_hours).agg(
        *alias_columns(boardings="sum(count)", amount="sum(amount)")
    )
    persons = _get_summary(tables, _persons).agg(*alias_columns(persons="count(*)"))
    fact = _get_summary(tables, _fact_hours).where("table_name = 'fact_boarding'")
    found = union_all(
        labelled(fact if name in _FACT_TABLES else tables[name], name)
        for name in measures
    )
    return _find_mismatched_totals(
        labelled(union_all([sums, persons]), *measures), found
    )


def registry_balance(tables: Tables) -> DataFrame:
    """Cards are active or removed, as the current table has them; changes apply or are rejected."""
    counts = tables["registry_counts"]
    current = tables["registry_current"].selectExpr(
        "IF(active, 'active', 'removed')", "1L"
    )
    return _find_mismatched_totals(
        counts.selectExpr(
            "stack(4, 'cards', cards_before, 'changes', changes, "
            "'active', cards_active, 'removed', cards_removed)"
        ),
        counts.selectExpr(
            "stack(2, 'cards', cards_active + cards_removed, 'changes', quarantined + applied)"
        ).union(current),
    )


def one_current_version(tables: Tables) -> DataFrame:
    """Each card has exactly one current version."""
    cards = (
        tables["registry_history"]
        .groupBy("card")
        .agg(*alias_columns(current="count_if(is_current)"))
    )
    return cards.where("current != 1")


def version_numbers(tables: Tables) -> DataFrame:
    """A card's versions are numbered from 1 without gaps or repeats."""
    numbering = alias_columns(
        first="min(version_no)",
        last="max(version_no)",
        numbers="count(DISTINCT version_no)",
        versions="count(*)",
    )
    cards = tables["registry_history"].groupBy("card").agg(*numbering)
    return cards.where("first != 1 OR last != versions OR numbers != versions")


def version_order(tables: Tables) -> DataFrame:
    """Each version ends after it begins. Two changes with one sequence number break this."""
    history = tables["registry_history"].where("valid_to_seq <= valid_from_seq")
    return history.select("card", "version_no", "valid_from_seq", "valid_to_seq")


def future_dates(tables: Tables) -> DataFrame:
    """No accepted event is dated after its load. The feeds are searched if any was counted."""
    columns = ["_file_hash", "_source_line_number", "ts_local", "_ingested_at"]
    events = quality.union_feeds(_get_accepted_tables(tables), *columns)
    is_sound = _get_summary(tables, _accepted_counts).where("future_rows > 0").isEmpty()
    return events.limit(0) if is_sound else events.where(_IS_FUTURE)


def feature_grain(tables: Tables) -> DataFrame:
    """The features have exactly one row for each person who boarded by the cutoff."""
    features = tables["rider_features"]
    cutoff = coalesce(features.agg(F.max("cutoff_date")).scalar(), "first_day")
    persons = _get_summary(tables, _persons).where(col("first_day") <= cutoff)
    return _find_mismatched_totals(
        persons.selectExpr("person_id", "1L"), features.selectExpr("person_id", "1L")
    )


def feature_ranges(tables: Tables) -> DataFrame:
    """Trip windows nest, and shares, recency and modes are possible values."""
    sound = (
        "0 <= trips_7d AND trips_7d <= trips_30d AND trips_30d <= trips_90d "
        "AND trips_90d <= trips_total AND coalesce(peak_share, 0) BETWEEN 0 AND 1 "
        f"AND days_since_last >= 0 AND n_modes BETWEEN 1 AND {len(OPERATORS)}"
    )
    return tables["rider_features"].where(f"({sound}) IS NOT TRUE")


def zone_links(tables: Tables) -> DataFrame:
    """Each station's zone is in the zone list."""
    return tables["dim_station"].join(tables["zone_list"], "zone_id", "left_anti")


def service_hours(tables: Tables) -> DataFrame:
    """Boardings fall between 4:00 and 22:59. Many outside suggest a wrong time zone."""
    return (
        _get_summary(tables, _event_hours)
        .where("event_hour NOT BETWEEN 4 AND 22")
        .drop("amount")
    )


def zones_mapped(tables: Tables) -> DataFrame:
    """Every zone text could be conformed."""
    return stations.find_unmapped_zones(
        tables["dim_station"], tables["registry_history"]
    )


CHECKS = (
    Check(event_keys),
    Check(operator_codes),
    Check(fact_links),
    Check(layer_balance),
    Check(rule_totals),
    Check(event_total),
    Check(aggregate_totals),
    Check(registry_balance),
    Check(one_current_version),
    Check(version_numbers),
    Check(version_order),
    Check(future_dates),
    Check(feature_grain),
    Check(feature_ranges),
    Check(zone_links),
    Check(service_hours, WARN),
    Check(zones_mapped, WARN),
)


def run_checks(tables: Tables, findings: Table) -> DataFrame:
    """Run all checks, store each violating row as JSON in ``findings``, and count those rows."""
    spark = findings.spark
    stored = map_parallel(
        spark, lambda summary: materialize(summary(tables), "zstd"), _SUMMARIES
    )
    summarized = _Summarized(tables, dict(zip(_SUMMARIES, stored, strict=True)))

    def run(check: Check) -> FileSet:
        found = check.violations(summarized)
        return findings.write_files(
            found.select(
                *alias_columns(check_name=lit(check.name), finding="to_json(struct(*))")
            )
        )

    findings.commit(*map_parallel(spark, run, CHECKS), replacing=findings.current())
    delete_materialized(*stored)
    listed = [(check.name, check.severity) for check in CHECKS]
    return (
        create_literal_table(spark, listed, "check_name string, severity string")
        .join(findings.read().groupBy("check_name").count(), "check_name", "left")
        .withColumns({"violations": expr("nvl(count, 0)"), "passed": isnull("count")})
        .drop("count")
    )


def enforce_checks(
    spark: SparkSession, tables: Tables, checks: Iterable[Callable[[Tables], DataFrame]]
) -> None:
    """Stop the job unless these checks pass."""

    def run(check: Callable[[Tables], DataFrame]) -> None:
        require_empty(check(tables), f"the check {check.__name__} failed")

    map_parallel(spark, run, checks)
