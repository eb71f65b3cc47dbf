"""Tests for approximate and ML queries against exact results and held-out data."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product

import numpy as np
import pytest

from farehouse.features import churn
from farehouse.features.segments import segment_riders
from farehouse.operators.frames import create_literal_table
from farehouse.queries import gold, reports
from tests.support.tables import records, to_sorted_tuples

QUERIES = [
    reports.approx_distinct_riders,
    reports.approx_trip_time_quantiles,
    reports.transfer_hub_rank,
    gold.rider_churn_model,
    gold.rider_segments,
]


def test_distinct_rider_estimates_are_within_tolerance_for_every_rollup(data):
    person_ids_by_group = defaultdict(list)
    for event in data.sql("unified_events"):
        labels = (
            f"{event['event_date']:%Y-%m}",
            event["operator_code"],
            str(event["zone_id"]),
        )
        for group in product(*[(label, "ALL") for label in labels]):
            person_ids_by_group[group].append(event["person_id"])
    rows = data.rows(reports.approx_distinct_riders)
    assert len(rows) == len(person_ids_by_group)
    for row in rows:
        person_ids = person_ids_by_group[
            row["year_month"], row["operator_code"], row["zone_label"]
        ]
        assert row["boardings"] == len(person_ids)
        assert abs(row["persons_estimate"] - len(set(person_ids))) <= max(
            2, 0.05 * len(set(person_ids))
        )


def test_quantiles_are_observed_durations_within_rank_tolerance(data):
    durations = defaultdict(list)
    for trip in data.sql("boarding_details"):
        if trip["duration_s"] is not None:
            durations[trip["zone_id"], trip["exit_zone_id"]].append(trip["duration_s"])
    rows = data.rows(reports.approx_trip_time_quantiles)
    assert len(rows) == len(durations)
    for row in rows:
        sorted_durations = sorted(durations[row["entry_zone_id"], row["exit_zone_id"]])
        trip_count = len(sorted_durations)
        assert row["trips"] == trip_count
        for quantile, column in [(0.5, "p50_s"), (0.9, "p90_s"), (0.99, "p99_s")]:
            ranks = [
                rank
                for rank, value in enumerate(sorted_durations, start=1)
                if value == row[column]
            ]
            assert (
                min(abs(rank - quantile * trip_count) for rank in ranks)
                <= 0.005 * trip_count + 1
            )


def test_hub_scores_solve_pagerank_equations(data):
    edges = Counter(
        (
            (row["from_operator"], row["from_station"]),
            (row["operator_code"], row["station_id"]),
        )
        for row in data.sql("consecutive_boardings")
        if row["is_change"] and None not in (row["from_station"], row["station_id"])
    )
    node_index = {
        station: i
        for i, station in enumerate({node for edge in edges for node in edge})
    }
    node_count = len(node_index)
    weights = np.zeros((node_count, node_count))
    for (source, target), count in edges.items():
        weights[node_index[target], node_index[source]] = count
    transition_matrix = np.where(
        weights.sum(0) > 0, weights / np.maximum(weights.sum(0), 1), 1 / node_count
    )
    scores = np.linalg.solve(
        np.eye(node_count) - 0.85 * transition_matrix,
        np.full(node_count, 0.15 / node_count),
    )
    expected = [
        {"operator_code": code, "station_id": station, "hub_score": float(scores[i])}
        | {
            "transfers_in": int(weights[i].sum()),
            "transfers_out": int(weights[:, i].sum()),
        }
        for (code, station), i in node_index.items()
    ]
    data.assert_result(reports.transfer_hub_rank, expected)


def _area_under_curve(scores: np.ndarray, labels: np.ndarray) -> float:
    return (np.sign(scores[labels, None] - scores[None, ~labels]).mean() + 1) / 2


def test_churn_model_generalizes_to_held_out_riders(data):
    events = data.sql("unified_events")
    cutoff = max(event["event_date"] for event in events) - timedelta(days=30)
    days_since_last = {}
    active_ids = set()
    retained_ids = set()
    for event in events:
        person_id, age_days = event["person_id"], (cutoff - event["event_date"]).days
        if age_days >= 0:
            days_since_last[person_id] = min(
                age_days, days_since_last.get(person_id, age_days)
            )
        if event["is_transfer"] is False and age_days < 30:
            (active_ids if age_days >= 0 else retained_ids).add(person_id)

    rows = data.rows(gold.rider_churn_model)
    assert sorted(
        (row["person_id"], row["is_test"], row["churned"]) for row in rows
    ) == sorted(
        (person_id, person_id[0] in "0123", person_id not in retained_ids)
        for person_id in active_ids
    )
    assert all(0 <= row["churn_score"] <= 1 for row in rows)

    test_rows = [row for row in rows if row["is_test"]]
    labels = np.array([row["churned"] for row in test_rows])
    if min(labels.sum(), (~labels).sum()) >= 15:
        scores = np.array([row["churn_score"] for row in test_rows])
        recency = np.array([days_since_last[row["person_id"]] for row in test_rows])
        assert (
            _area_under_curve(scores, labels)
            >= _area_under_curve(recency, labels) - 0.02
        )
        assert abs(scores.mean() - labels.mean()) <= 0.05


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def _kmeans_cost(points: np.ndarray, rng: np.random.Generator) -> float:
    centroids = points[[rng.integers(len(points))]]
    while len(centroids) < 5:
        weights = _squared_distances(points, centroids).min(axis=1)
        centroids = np.vstack(
            [centroids, rng.choice(points, p=weights / weights.sum())]
        )
    for _ in range(100):
        labels = _squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return _squared_distances(points, centroids).min(axis=1).sum()


def _assert_near_optimal_clustering(
    features: list[dict], assignments: list[dict]
) -> None:
    points = np.array(
        [
            [np.log1p(f["trips_total"]), np.log1p(f["days_since_last"]), f["n_modes"]]
            + [f["peak_share"] or 0, f["spend_per_trip"] or 0]
            for f in features
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assignment_by_person = {row["person_id"]: row for row in assignments}
    rows = [assignment_by_person.pop(person["person_id"]) for person in features]
    assert not assignment_by_person

    labels = np.array([row["segment"] - 1 for row in rows])
    cluster_sizes = np.bincount(labels)
    assert len(cluster_sizes) <= 5 and list(cluster_sizes) == sorted(
        cluster_sizes, reverse=True
    )
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(len(cluster_sizes))]
    )
    sq_distances = _squared_distances(points, centroids)
    assigned_sq_distances = sq_distances[np.arange(len(points)), labels]
    assert np.allclose(
        [row["distance"] for row in rows], np.sqrt(assigned_sq_distances)
    )
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12).mean() >= 0.95
    rng = np.random.default_rng(0)
    assert assigned_sq_distances.sum() <= 1.1 * min(
        _kmeans_cost(points, rng) for _ in range(10)
    )


def test_segmentation_cost_is_close_to_best_kmeans_run(data):
    _assert_near_optimal_clustering(
        data.sql("rider_features"), data.rows(gold.rider_segments)
    )


def test_segmentation_is_near_optimal_on_large_dataset(spark):
    riders_df = spark.range(0, 25_000, 1, 4).selectExpr(
        "string(id) AS person_id",
        "bigint(exp(2 + randn(1))) AS trips_total",
        "int(pow(rand(2), 3) * 90) AS days_since_last",
        "int(1 + pow(rand(3), 2) * 4) AS n_modes",
        "IF(id % 50 = 0, NULL, rand(4)) AS peak_share",
        "1 + id % 3 + rand(5) AS spend_per_trip",
    )
    _assert_near_optimal_clustering(
        records(riders_df), records(segment_riders(riders_df))
    )


@pytest.mark.parametrize(
    ("trips", "expected"), [([4], [1]), ([900, 1, 901, 1], [2, 1, 3, 1])]
)
def test_fewer_than_k_distinct_points_get_separate_segments(spark, trips, expected):
    schema = (
        "person_id string, trips_total bigint, days_since_last int, n_modes int, "
        "peak_share double, spend_per_trip double"
    )
    riders = [(str(i), count, 0, 1, None, 0.1) for i, count in enumerate(trips)]
    actual = to_sorted_tuples(
        segment_riders(create_literal_table(spark, riders, schema))
    )
    assert actual == [(str(i), segment, 0.0) for i, segment in enumerate(expected)]


@pytest.mark.parametrize("absences", [[1, 20], [3, 3], [0, 1, 2, 25, 29]])
def test_churn_model_trains_on_separable_or_identical_features(spark, absences):
    labelled_rows = [(days, i >= len(absences) / 2) for i, days in enumerate(absences)]
    riders_df = create_literal_table(
        spark, labelled_rows, "days_since_last int, churned boolean"
    )
    constant_columns = [
        "trips_7d",
        "trips_30d",
        "trips_total",
        "active_days",
        "n_modes",
        "peak_share",
    ]
    riders_df = riders_df.selectExpr(
        "*", *[f"1D AS {name}" for name in constant_columns]
    )
    scores = to_sorted_tuples(
        churn.score(churn.train(riders_df), riders_df), "days_since_last", "churn_score"
    )
    assert 0 < scores[0][1] <= scores[-1][1] < 1
