"""Rider key pseudonymization and identity resolution.

Three operators issue cards that usually have the same number for a given person. With shared
identity enabled, these keys resolve to one ``person_id``. The cable car's opaque tokens are never
linked.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, trim, when

from farehouse.functions.columns import alias_columns
from farehouse.functions.keys import parse_card_number, pseudonymize, secret_column
from farehouse.operators.frames import union_all
from farehouse.settings import Settings
from farehouse.silver.registry import get_latest_card_states

# Labels for the two identity rules, as stored in tables and shown in reports.
SHARED_NUMBER = "numerica_compartida"
OPERATOR_ONLY = "solo_operador"


def build_identity_columns(
    spark: SparkSession, settings: Settings
) -> dict[str, Column]:
    """Build identity column expressions from ``operator_code`` and a well-formed ``rider_key``.

    Events derive their pseudonyms directly from these, avoiding a join with the rider table.
    """
    secret = secret_column(spark, settings.secret)
    has_card_number = col("operator_code") != "AM"
    card_number = parse_card_number("rider_key")
    is_linked = has_card_number & lit(settings.shared_identity)
    rider_sk = pseudonymize(secret, "operator_code", "rider_key")
    person_id = pseudonymize(secret, lit("persona"), card_number)
    return {
        "rider_sk": rider_sk,
        "card_number": when(has_card_number, card_number),
        "person_id": when(is_linked, person_id).otherwise(rider_sk),
        "identity_rule": when(is_linked, SHARED_NUMBER).otherwise(OPERATOR_ONLY),
    }


def rider_identity(
    accepted: Mapping[str, DataFrame], accepted_changes: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per rider key found in the boardings or the registry.

    The result contains raw keys, so access to it must be restricted.
    """
    boarding_keys = union_all(
        df.select("operator_code", "rider_key") for df in accepted.values()
    )
    registered_cards = get_latest_card_states(accepted_changes).selectExpr(
        "'TM' AS operator_code", "card AS rider_key", "profile", "active"
    )
    keys = boarding_keys.distinct().join(
        registered_cards, ["operator_code", "rider_key"], "full"
    )
    return keys.select(
        "operator_code",
        *alias_columns(
            raw_key="rider_key",
            **build_identity_columns(keys.sparkSession, settings),
            in_registry="active IS NOT NULL",
            current_profile="profile",
            current_active="active",
        ),
    )


def count_persons_by_operator_count(identity: DataFrame) -> DataFrame:
    """Count persons by the number of operators for which they have a rider key."""
    return (
        identity.groupBy("person_id")
        .agg(count_distinct("operator_code").cast("int").alias("operator_count"))
        .groupBy("operator_count")
        .agg(count("*").alias("persons"))
    )


def key_catalog(raw_df: DataFrame, key_column: str) -> DataFrame:
    """Return the distinct non-empty keys in an operator's feed, including from rejected rows."""
    return (
        raw_df.select(trim(key_column).alias("rider_key"))
        .where("rider_key != ''")
        .distinct()
    )


def count_catalog_keys(
    operator_code: str, catalog: DataFrame, accepted: DataFrame
) -> DataFrame:
    """Return one row comparing the catalog's key count with the distinct accepted key count."""
    keys = union_all(
        [
            catalog.withColumn("listed", lit(True)),
            accepted.select("rider_key").distinct().withColumn("listed", lit(False)),
        ]
    )
    return keys.agg(
        *alias_columns(
            operator_code=lit(operator_code),
            catalog_keys="count_if(listed)",
            accepted_keys="count_if(NOT listed)",
        )
    )
