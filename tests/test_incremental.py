"""Tests for incremental merges: late data, idempotency and failed commits, using synthetic rows."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from farehouse.features import churn
from farehouse.features.riders import backfill, rider_features
from farehouse.plans.incremental import (
    DemandStore,
    HistoryStore,
    filter_by_load_month,
    write_backfill,
)
from farehouse.queries.common import create_views
from farehouse.settings import Settings
from farehouse.sources.specs import BRT, EVENT_FEEDS, REGISTRY
from farehouse.storage import upserts
from farehouse.storage.scratch import materialize
from tests.support.faults import failing_commit
from tests.support.tables import (
    assert_same_rows,
    make_feed_rows,
    make_df,
    get_query_plan,
    records,
    to_sorted_tuples,
)

MARCH, APRIL = date(2025, 3, 1), date(2025, 4, 1)


@pytest.mark.parametrize("recent_share", [0, 100])
def test_late_change_turns_noop_update_into_new_version(
    spark, tmp_path, recent_share, monkeypatch
):
    monkeypatch.setattr(upserts, "_MOST_RECENT_SHARE", recent_share)

    def make_changes_df(file_hash, *updates):
        rows = [
            (seq, None, "UPDATE", "TC-00000001", profile, None, None)
            for seq, profile in updates
        ]
        return make_df(
            spark,
            REGISTRY.name,
            make_feed_rows(REGISTRY.name, *rows, file_hash=file_hash),
        )

    store = HistoryStore(spark, str(tmp_path), make_df(spark, "zones", []), Settings())
    store.merge("first", make_changes_df("a", ("1", "regular"), ("3", "regular")))
    assert to_sorted_tuples(store.read(), "valid_from_seq") == [(1,)]

    late_df = make_changes_df("b", ("2", "senior"), ("?", "senior"))
    with failing_commit(store.quarantine):
        store.merge("late", late_df)
    assert store.merged_loads() == ["first"]
    for _ in range(2):
        store.merge("late", late_df)
    versions = to_sorted_tuples(store.read(), "version_no", "valid_from_seq", "profile")
    assert versions == [(1, 1, "regular"), (2, 2, "senior"), (3, 3, "regular")]
    assert store.quarantine.read().count() == 1 and store.merged_loads() == [
        "first",
        "late",
    ]


def test_late_duplicate_that_sorts_first_restates_demand(odd, tmp_path):
    def make_batch(file_hash, *validations):
        rows = [
            (
                event_id,
                "TC-00000001",
                "1",
                "B1",
                f"2025-03-0{day} 10:00:00",
                fare,
                "ENTRADA",
            )
            for event_id, day, fare in validations
        ]
        feed_rows = make_feed_rows(BRT.name, *rows, file_hash=file_hash)
        return {BRT.name: make_df(odd.spark, BRT.name, feed_rows)}

    stations_df = materialize(create_views(odd.spark, odd.folder)["stations"])
    store = DemandStore(odd.spark, str(tmp_path), stations_df, Settings())
    store.merge(MARCH, make_batch("b", ("1", 1, "1"), ("2", 2, "1")))
    unchanged_folders = store.demand.folders([date(2025, 3, 2)])

    late_batch = make_batch("a", ("1", 3, "5"), ("9", 3, "-1"), ("2", 4, "1"))
    with failing_commit(store.demand):
        store.merge(APRIL, late_batch)
    for _ in range(2):
        store.merge(APRIL, late_batch)
    daily_amounts = to_sorted_tuples(
        store.demand.read().selectExpr("day(event_date)", "amount")
    )
    assert daily_amounts == [(2, Decimal(1)), (3, Decimal(5))]
    assert store.demand.folders([date(2025, 3, 2)]) == unchanged_folders
    restated_df = store.restatements().where(f"load_month = '{APRIL}'")
    assert to_sorted_tuples(restated_df, "boardings_before", "boardings_after") == [
        (0, 1),
        (1, 0),
    ]


def with_fixed_ingestion_date(df):
    return df.withColumn("_ingested_at", lit("2025-07-31").cast("timestamp_ntz"))


def test_new_rows_in_merged_month_update_history_after_failed_commit(odd, tmp_path):
    views = create_views(odd.spark, odd.folder)
    changes_df = with_fixed_ingestion_date(views[REGISTRY.name])
    store = HistoryStore(odd.spark, str(tmp_path), views["zones"], Settings())
    store.merge_by_month(changes_df.where("_source_line_number % 3 = 0"))
    with failing_commit(store.quarantine):
        store.merge_by_month(changes_df.where("_source_line_number % 3 < 2"))
    for _ in range(2):
        store.merge_by_month(changes_df)
        assert_same_rows(records(store.read()), odd.sql("registry_history"))
        assert (
            store.quarantine.read().count()
            == odd.sql("registry_counts")[0]["quarantined"]
        )


def test_new_rows_in_merged_month_update_demand(odd, tmp_path):
    views = create_views(odd.spark, odd.folder)
    feeds = {feed.name: views[feed.name] for feed in EVENT_FEEDS}
    store = DemandStore(
        odd.spark, str(tmp_path), materialize(views["stations"]), Settings()
    )
    partial_feeds = {
        name: df.where("_source_line_number % 2 = 0") for name, df in feeds.items()
    }
    store.merge_by_month(partial_feeds)
    store.merge_by_month(feeds)
    folders = store.demand.folders()
    store.merge_by_month(feeds)
    assert store.demand.folders() == folders
    assert_same_rows(records(store.demand.read()), odd.sql("demand_by_zone_hour"))


def test_load_month_filter_is_pushed_down_as_range_predicate(odd):
    plan = get_query_plan(
        filter_by_load_month(create_views(odd.spark, odd.folder)[BRT.name], MARCH),
        "formatted",
    )
    (pushed_filters,) = [
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    ]
    assert "GreaterThanOrEqual(_ingested_at,2025-03-01" in pushed_filters
    assert "LessThan(_ingested_at,2025-04-01" in pushed_filters


@pytest.fixture(scope="module")
def events(sample):
    return materialize(create_views(sample.spark, sample.folder)["unified_events"])


def test_backfill_is_point_in_time_correct_and_overwrites_only_its_cutoff(
    events, tmp_path
):
    cutoffs = [date(2025, 3, 20), date(2025, 4, 20)]
    full_backfill = to_sorted_tuples(write_backfill(events, str(tmp_path), cutoffs))
    first_cutoff_df = events.where(f"event_date <= '{cutoffs[0]}'")
    assert (
        to_sorted_tuples(write_backfill(first_cutoff_df, str(tmp_path), cutoffs[:1]))
        == full_backfill
    )


def test_fixed_cutoff_features_match_backfill_except_peak_share(events):
    columns = rider_features(events).drop("peak_share").columns
    fixed_cutoff_df = rider_features(events, APRIL)
    backfill_df = backfill(events, [APRIL])
    assert to_sorted_tuples(fixed_cutoff_df, *columns) == to_sorted_tuples(
        backfill_df, *columns
    )


def test_saved_churn_model_reproduces_scores_and_applies_to_later_cutoff(
    events, tmp_path
):
    model_path = f"{tmp_path}/model"
    original_scores = to_sorted_tuples(
        churn.train_and_score(events, model_path), "person_id", "churn_score"
    )
    rescored_df = churn.score(model_path, churn.build_labelled_riders(events))
    assert to_sorted_tuples(rescored_df, "person_id", "churn_score") == original_scores
    later_scores_df = churn.score(model_path, rider_features(events))
    assert (
        later_scores_df.where("churn_score BETWEEN 0 AND 1").count()
        == later_scores_df.count()
        > len(original_scores)
    )
