"""Tests for physical plan properties that determine whether the jobs scale."""

import re

import pytest

from farehouse.plans.models import MODELS
from farehouse.queries.common import create_views
from tests.support.tables import get_query_plan


@pytest.fixture(scope="module")
def views(sample):
    session = sample.spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return create_views(session, sample.folder)


@pytest.mark.parametrize("name", MODELS)
def test_plan_has_no_cross_joins_or_python_udfs(views, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InPandas|InArrow", get_query_plan(views[name])
    )


def test_boardings_use_one_shuffle_per_feed_and_no_joins(views):
    plan = get_query_plan(views["boardings"])
    assert plan.count("Exchange") == 4 and "Join" not in plan


def test_zone_lookup_avoids_sort_merge_join(views):
    assert "SortMergeJoin" not in get_query_plan(views["unified_events"])


def test_unused_columns_are_pruned(views):
    read_schemas = " ".join(
        re.findall(r"ReadSchema: \S+", get_query_plan(views["demand_by_zone_hour"]))
    )
    assert "fecha_hora" in read_schemas and not re.search(
        "_source_file|_batch_id|linea|axis", read_schemas
    )


def test_raw_timestamp_is_parsed_once(views):
    assert (
        get_query_plan(views["accepted_brt_validations"]).count("as timestamp_ntz") == 1
    )
