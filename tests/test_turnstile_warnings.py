"""Tests that double-read and unregistered-card warnings share one shuffle of the turnstile reads."""

import pytest

from farehouse.operators.ordered import MIN_GROUP_ROWS_SETTING
from farehouse.settings import Settings
from farehouse.silver.staging import stage_brt_validations
from farehouse.storage.scratch import materialize
from tests.support.shuffles import collect_shuffles
from tests.support.tables import to_sorted_tuples

ROWS = 30_000


@pytest.mark.parametrize("cards", [2, 10_000])
def test_reads_are_shuffled_once_when_registry_is_too_large_to_broadcast(spark, cards):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(MIN_GROUP_ROWS_SETTING, "20")
    # Three synthetic reads per hour, one second apart: two at station A, then one at station B.
    raw_df = session.range(ROWS).selectExpr(
        "string(id) AS validacion_id",
        f"format_string('TC-%08d', id DIV 3 % {cards}) AS tarjeta",
        "IF(id % 3 < 2, 'A', 'B') AS estacion_id",
        "string(timestamp_seconds(id DIV 3 * 3600 + id % 3)) AS fecha_hora",
        *("'L1' AS linea", "'1.00' AS tarifa", "'ENTRADA' AS tipo"),
        *("'f1' AS _file_hash", "id AS _source_line_number"),
        "timestamp_ntz'2025-07-01' AS _ingested_at",
    )
    stations_df = session.sql(
        "SELECT 'TM' AS operator_code, explode(array('A', 'B')) AS station_id"
    )
    changes_df = session.range(0, cards, 2).selectExpr(
        "format_string('TC-%08d', id) AS card"
    )
    staged_df = stage_brt_validations(
        raw_df, materialize(stations_df), changes_df.union(changes_df), Settings()
    )

    shuffle_row_counts = [
        shuffle.rows
        for shuffle in collect_shuffles(staged_df)
        if "_file_hash" in shuffle.columns
    ]
    assert sum(shuffle_row_counts) == ROWS + cards // 2
    double_read_expr = "IF(id % 3 = 1, 'posible_doble_lectura', NULL)"
    unregistered_expr = "IF(id DIV 3 % 2 = 1, 'tarjeta_sin_padron', NULL)"
    expected_df = spark.range(ROWS).selectExpr(
        "id", f"concat_ws(',', {double_read_expr}, {unregistered_expr})"
    )
    assert to_sorted_tuples(
        staged_df, "_source_line_number", "warn_rules"
    ) == to_sorted_tuples(expected_df)
