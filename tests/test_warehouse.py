"""Tests for warehouse table retirement, layering rules and settings."""

import json
import re
import shutil
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from farehouse.bronze.lake import DATA_TABLES
from farehouse.plans import models
from farehouse.plans.views import Views
from farehouse.plans.warehouse import Warehouse
from farehouse.reports.demand import compute_line_demand
from farehouse.settings import DECLINED_CODES, Settings
from farehouse.sources.tables import TableFolder, read_tables
from farehouse.storage.scratch import materialize
from farehouse.storage.table import Table
from tests.support.tables import records, to_sorted_tuples


@pytest.fixture(scope="module")
def inputs(odd):
    folder = TableFolder(odd.spark, odd.folder)
    return read_tables(odd.spark, folder, [*DATA_TABLES, "zones", "holidays"])


def test_all_superseded_folders_are_listed_as_retired(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    df = spark.range(2).selectExpr("id", "'d' AS date_sk")
    tables = [
        warehouse.table("fact_trip"),
        warehouse.key_catalog("TU"),
        warehouse.report("planning/any"),
    ]
    superseded_folders = []
    for table in tables:
        table.replace(df)
        superseded_folders += table.folders()
        table.replace(df)
    assert warehouse.retired_folders() == sorted(superseded_folders)


def test_reading_table_does_not_modify_session_conf(odd):
    session = odd.spark.newSession()
    original_conf = session.conf.getAll
    Views(session, TableFolder(session, odd.folder))["dim_station"].count()
    assert session.conf.getAll == original_conf


def add_duplicate_row(df):
    return df.union(df.limit(1))


def drop_first_row(df):
    return df.offset(1)


def make_column_setter(column, sql_expr):
    return lambda df: df.withColumn(column, expr(sql_expr))


def test_detects_layering_violations_in_gold_and_feature_models():
    assert models.find_layering_violations() == []
    for name, forbidden_input in [
        ("dim_hour", "bus_transactions"),
        ("rider_features", "dim_hour"),
    ]:
        invalid_model = replace(
            models.MODELS[name], recipe=models.Recipe(models.as_is, [forbidden_input])
        )
        assert len(models.find_layering_violations([invalid_model])) == 1


def test_person_id_equals_rider_sk_when_shared_identity_is_disabled(odd, inputs):
    identity_df = Views(odd.spark, inputs, Settings(shared_identity=False))[
        "rider_identity"
    ]
    actual_df = identity_df.selectExpr(
        "person_id = rider_sk", "identity_rule"
    ).distinct()
    assert to_sorted_tuples(actual_df) == [(True, "solo_operador")]


def test_declined_payments_are_quarantined_when_rule_is_enabled(odd, inputs):
    views = Views(odd.spark, inputs, Settings(declined_codes=DECLINED_CODES))
    daily_impact = odd.sql("declined_payment_impact")
    declined_df = views["quarantine_rows"].where("main_rule = 'transaccion_rechazada'")
    assert (
        declined_df.dropna().count() == sum(day["declined"] for day in daily_impact) > 0
    )
    accepted_df = views["accepted_bus_transactions"]
    assert accepted_df.count() == sum(day["accepted_after"] for day in daily_impact)


def test_transfer_window_and_peak_factor_are_configurable(odd, inputs):
    views = Views(odd.spark, inputs, Settings(transfer_minutes=0, peak_factor=25))
    default_transfer_count = sum(
        row["transfers"] for row in odd.sql("inferred_transfers")
    )
    assert (
        0
        < views["inferred_transfers"].agg(F.sum("transfers")).first()[0]
        < default_transfer_count
    )
    assert views["dim_hour"].where("is_peak").isEmpty()
