"""Profile the quality and join coverage of raw rider keys and station codes."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    inline,
    lit,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    trim,
    when,
)

from farehouse.functions.columns import alias_columns, percent, total
from farehouse.functions.keys import parse_card_number, is_well_formed
from farehouse.operators.frames import create_literal_table, union_all
from farehouse.operators.joins import lookup
from farehouse.operators.ranking import get_top_n_per_group
from farehouse.silver.stations import get_latest_catalogs
from farehouse.sources.specs import (
    BRT,
    BUS,
    CABLE,
    CATALOG_COLUMNS,
    EVENT_FEEDS,
    RAIL,
    REGISTRY,
    Source,
)
from farehouse.sources.tables import Tables

# Candidate formats of a card number before hashing, as (prefix, zero-padded width).
_KEY_FORMATS = {
    "plain": ("", 0),
    "tm": ("TC-", 8),
    "tu": ("", 10),
    "mr": ("MR", 7),
    "eight_digits": ("", 8),
}
_HASHES = {"md5": "md5(text)", "sha1": "sha1(text)", "sha256": "sha2(text, 256)"}
_TOKEN_DIGITS = 12


def profile_key_quality(tables: Tables) -> DataFrame:
    """Profile each operator's rider keys for nulls, padding, case variants and format validity."""

    def profile_feed(feed: Source) -> DataFrame:
        key_counts = (
            tables[feed.name].groupBy(col(feed.key_column).alias("key")).count()
        )
        well_formed_count = when(
            is_well_formed(trim("key"), feed.operator_code), col("count")
        )
        return key_counts.agg(
            *alias_columns(
                operator_code=lit(feed.operator_code),
                row_count=total("count"),
                null_keys=total("IF(key IS NULL, count, 0)"),
                distinct_keys="count(key)",
                distinct_normalized="count(DISTINCT upper(trim(key)))",
                padded_rows=total("IF(key != trim(key), count, 0)"),
                well_formed_pct=percent(
                    total(well_formed_count), "sum(IF(key IS NULL, 0, count))"
                ),
            )
        )

    return union_all(map(profile_feed, EVENT_FEEDS))


def measure_key_overlap(tables: Tables) -> DataFrame:
    """Measure the overlap between each pair of key sets, matching on the numeric part of the key.

    A single aggregation flags each number's set membership, which avoids pairwise joins.
    """
    key_sources = {"TM": BRT, "REGISTRY": REGISTRY, "TU": BUS, "MR": RAIL}
    keys = union_all(
        tables[feed.name].select(*alias_columns(key=feed.key_column, key_set=lit(name)))
        for name, feed in key_sources.items()
    )
    set_membership = (
        keys.groupBy(regexp_extract("key", "0*([0-9]+)", 1).alias("number"))
        .agg(
            *alias_columns(**{name: f"any(key_set = '{name}')" for name in key_sources})
        )
        .where("number != ''")
    )
    pair_metrics = [
        alias_columns(
            set_a=lit(a),
            set_b=lit(b),
            size_a=f"count_if({a})",
            size_b=f"count_if({b})",
            shared=f"count_if({a} AND {b})",
            only_a=f"count_if({a} AND NOT {b})",
            only_b=f"count_if({b} AND NOT {a})",
        )
        for a, b in combinations(key_sources, 2)
    ]
    return (
        set_membership.agg(array(*map(struct, pair_metrics)).alias("pairs"))
        .select(inline("pairs"))
        .withColumn("shared_pct", percent("shared", "least(size_a, size_b)"))
    )


def probe_opaque_keys(tables: Tables, brute_force_limit: int = 100_000) -> DataFrame:
    """Count the card numbers whose unkeyed hash matches a cable-car token, exposing only counts.

    Candidates are all known card numbers plus the integers from 1 to ``brute_force_limit``.
    """
    tokens = tables[CABLE.name].selectExpr(
        f"{CABLE.key_column} AS token", "true AS is_hit"
    )
    spark = tokens.sparkSession
    known_numbers = [
        tables[feed.name]
        .select(trim(feed.key_column).alias("key"))
        .where(is_well_formed("key", feed.operator_code))
        .select(parse_card_number("key").alias("id"))
        for feed in (BRT, BUS, RAIL)
    ]
    candidate_numbers = union_all(
        [spark.range(1, brute_force_limit + 1), *known_numbers]
    ).distinct()
    format_exprs = {
        key_format: f"concat('{prefix}', lpad(digits, greatest({width}, length(digits)), '0'))"
        for key_format, (prefix, width) in _KEY_FORMATS.items()
    }
    hash_exprs = {
        name: f"left({digest}, {_TOKEN_DIGITS})" for name, digest in _HASHES.items()
    }
    candidate_tokens = (
        candidate_numbers.selectExpr("string(id) AS digits")
        .unpivot([], alias_columns(**format_exprs), "key_form", "text")
        .unpivot("key_form", alias_columns(**hash_exprs), "hash_name", "token")
    )
    hash_format_pairs = [
        (name, key_format) for name in _HASHES for key_format in _KEY_FORMATS
    ]
    return (
        union_all(
            [
                create_literal_table(
                    spark, hash_format_pairs, "hash_name string, key_form string"
                ),
                lookup(candidate_tokens, tokens.distinct(), ["token"]),
            ]
        )
        .groupBy("hash_name", "key_form")
        .agg(count("is_hit").alias("hits"))
    )


def measure_catalog_coverage(tables: Tables, max_examples: int = 5) -> DataFrame:
    """For each feed's station columns, find the catalog column matching the most distinct values."""
    station_columns = [
        (feed, column) for feed in EVENT_FEEDS for column in feed.station_columns
    ]
    feed_values = union_all(
        tables[feed.name].select(
            *alias_columns(
                station_column=lit(f"{feed.name}.{column}"),
                operator_code=lit(feed.operator_code),
                value=column,
            )
        )
        for feed, column in station_columns
    )
    catalog_values = (
        get_latest_catalogs(tables["station_catalog"])
        .unpivot("operator_code", list(CATALOG_COLUMNS), "catalog_column", "value")
        .groupBy("operator_code", "value")
        .agg(collect_set("catalog_column").alias("found_in"))
    )
    group_keys = ["station_column", "rank", "best_column"]
    match_results = (
        lookup(
            feed_values.dropna().distinct(), catalog_values, ["operator_code", "value"]
        )
        .select(
            "*", posexplode(lit(list(CATALOG_COLUMNS))).alias("rank", "best_column")
        )
        .withColumn(
            "is_orphan", expr("array_contains(found_in, best_column) IS NOT TRUE")
        )
    )
    default_candidates = create_literal_table(
        feed_values.sparkSession,
        [
            (f"{feed.name}.{column}", 0, CATALOG_COLUMNS[0])
            for feed, column in station_columns
        ],
        "station_column string, rank int, best_column string",
    )
    scores = (
        union_all([match_results, default_candidates])
        .groupBy(*group_keys)
        .agg(
            *alias_columns(
                distinct_values="count(value)", orphans="count_if(is_orphan)"
            )
        )
    )
    orphan_examples = (
        get_top_n_per_group(
            match_results.where("is_orphan"), group_keys, ["value"], max_examples
        )
        .groupBy(*group_keys)
        .agg(sort_array(collect_list("value")).alias("smallest"))
    )
    coverage = percent("distinct_values - orphans", "distinct_values")
    return (
        get_top_n_per_group(scores, ["station_column"], ["orphans", "rank"], 1)
        .join(orphan_examples, group_keys, "left")
        .select(
            "station_column",
            "best_column",
            "distinct_values",
            "orphans",
            *alias_columns(
                coverage_pct=coalesce(coverage, lit(0.0)),
                orphan_examples="concat_ws('|', smallest)",
            ),
        )
    )


def measure_registry_coverage(tables: Tables, card_states: DataFrame) -> DataFrame:
    """Summarize BRT key coverage, rides on deleted cards and rail-to-BRT key matches in one row."""
    rides = tables[BRT.name].selectExpr(f"trim({BRT.key_column}) AS key", "1 AS ride")
    registry_keys = tables[REGISTRY.name].selectExpr(
        f"trim({REGISTRY.key_column}) AS key", "true AS is_registered"
    )
    converted_rail_keys = registry_keys.where(is_well_formed("key", "MR")).selectExpr(
        "concat('TC-0', substr(key, 3)) AS key", "true AS is_twin"
    )
    deletion_flags = card_states.selectExpr("card AS key", "NOT active AS is_removed")
    key_stats = (
        union_all([rides, registry_keys, converted_rail_keys, deletion_flags])
        .groupBy("key")
        .agg(
            *alias_columns(
                rides="count(ride)",
                riding="key IS NOT NULL AND count(ride) > 0",
                registered="key IS NOT NULL AND count(is_registered) > 0",
                twin="any(is_twin)",
                removed="any(is_removed)",
            )
        )
    )
    return key_stats.agg(
        *alias_columns(
            riding_keys="count_if(riding)",
            registry_keys="count_if(registered)",
            in_both="count_if(riding AND registered)",
            only_riding="count_if(riding AND NOT registered)",
            only_registry="count_if(registered AND NOT riding)",
            covered_pct=percent("count_if(riding AND registered)", "count_if(riding)"),
            rows_unregistered=total("IF(registered, 0, rides)"),
            rows_of_removed=total("IF(removed, rides, 0)"),
            rail_format_keys="count_if(twin)",
            with_twin="count_if(twin AND riding)",
        )
    )
