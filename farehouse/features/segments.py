"""Rider segmentation by k-means clustering of travel features."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, broadcast, col, desc, lit, row_number

from farehouse.functions.columns import alias_columns, global_window
from farehouse.session import map_parallel
from farehouse.storage.scratch import materialize

_CLUSTERING_FEATURES = {
    "volume": "ln(1 + trips_total)",
    "absence": "ln(1 + days_since_last)",
    "modes": "double(n_modes)",
    "peak_use": "coalesce(peak_share, 0)",
    "spend": "coalesce(spend_per_trip, 0)",
}


def standardize_features(features: DataFrame) -> DataFrame:
    """Scale the clustering features to zero mean and unit variance; constant features become 0."""
    unscaled = features.select("person_id", *alias_columns(**_CLUSTERING_FEATURES))
    stats_exprs = {
        name: f"struct(avg({name}) AS mean, "
        f"IF(min({name}) < max({name}), stddev_pop({name}), NULL) AS spread)"
        for name in _CLUSTERING_FEATURES
    }
    stats = unscaled.agg(*alias_columns(**stats_exprs)).first()
    return unscaled.withColumns(
        {
            name: (
                (col(name) - stats[name].mean) / stats[name].spread
                if stats[name].spread
                else lit(0.0)
            )
            for name in _CLUSTERING_FEATURES
        }
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(array(*_CLUSTERING_FEATURES)))


def segment_riders(
    features: DataFrame, num_segments: int = 5, num_inits: int = 6
) -> DataFrame:
    """Return each person's k-means segment (1 is the largest) and distance to its centroid.

    K-means converges to a local optimum, so it is fitted on the full dataset with ``num_inits``
    seeds and the model with the lowest training cost is used.
    """
    scaled = materialize(standardize_features(materialize(features)))
    if scaled.isEmpty():
        return scaled.select("person_id", *alias_columns(segment="1", distance="0D"))

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(k=num_segments, seed=seed, maxIter=40, tol=0.01)
        # The default solver fails when there are fewer distinct points than clusters.
        return kmeans.setSolver("row").fit(_with_feature_vector(scaled))

    models = map_parallel(features.sparkSession, fit_kmeans, range(num_inits))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    predictions = best_model.transform(_with_feature_vector(scaled))
    size_window = global_window().orderBy(desc("size"), "first_person")
    # One row per segment.
    centroids = (
        predictions.groupBy("prediction")
        .agg(
            *alias_columns(size="count(*)", first_person="min(person_id)"),
            *[avg(name).alias(f"mean_{name}") for name in _CLUSTERING_FEATURES],
        )
        .withColumn("segment", row_number().over(size_window))
    )
    squared_distance = " + ".join(
        f"pow({name} - mean_{name}, 2)" for name in _CLUSTERING_FEATURES
    )
    return predictions.join(broadcast(centroids), "prediction").select(
        "person_id", "segment", *alias_columns(distance=f"sqrt({squared_distance})")
    )
