"""Churn prediction for active riders."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from farehouse.features.riders import backfill
from farehouse.functions.columns import alias_columns
from farehouse.storage.scratch import materialize

HORIZON_DAYS = 30

# Trip counts are heavy-tailed, so they are log-transformed.
_PREDICTORS = {
    "recency": "double(days_since_last)",
    "log_recency": "ln(1 + days_since_last)",
    "log_trips_7d": "ln(1 + trips_7d)",
    "log_trips_30d": "ln(1 + trips_30d)",
    "log_earlier_trips": "ln(1 + trips_total - trips_30d)",
    "log_active_days": "ln(active_days)",
    "log_missed_trips": "ln(1 + days_since_last * trips_30d / 30)",
    "modes": "double(n_modes)",
    "peak_use": "coalesce(peak_share, 0)",
}
# L2 penalty strength as an equivalent sample size, so it only affects small training sets.
_PRIOR_PSEUDOCOUNT = 2.0


def build_labelled_riders(
    events: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return features and churn labels for riders active ``horizon_days`` before the last event.

    Person IDs are hashes, so their first digit gives a deterministic 25% test split (``is_test``).
    """
    max_event_date = events.agg(F.max("event_date")).first()[0] or date.max
    cutoff = max_event_date - timedelta(days=horizon_days)
    retained_riders = (
        events.where((col("event_date") > cutoff) & ~col("is_transfer"))
        .selectExpr("person_id", "true AS stayed")
        .distinct()
    )
    return (
        backfill(events.drop("zone_id"), [cutoff])
        .where("trips_30d >= 1")
        .join(retained_riders, "person_id", "left")
        .select(
            "*", *alias_columns(is_test="person_id < '4'", churned="stayed IS NULL")
        )
        .drop("stayed")
    )


def train(riders: DataFrame) -> PipelineModel:
    """Fit a logistic regression on ``churned``, or a constant model if there is only one class."""
    rider_count, churned_count = riders.agg(count("*"), count_if("churned")).first()
    if churned_count in (0, rider_count):
        smoothed_rate = (churned_count + 0.5) / (rider_count + 1)
        constant_sql = f"SELECT *, double({smoothed_rate}) AS churn_score FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=constant_sql)])
    predictors = ", ".join(f"{sql} AS {name}" for name, sql in _PREDICTORS.items())
    stages = [
        SQLTransformer(statement=f"SELECT *, {predictors} FROM __THIS__"),
        VectorAssembler(inputCols=list(_PREDICTORS), outputCol="features"),
        GeneralizedLinearRegression(
            family="binomial",
            regParam=_PRIOR_PSEUDOCOUNT / rider_count,
            tol=1e-4,
            predictionCol="churn_score",
        ),
    ]
    return Pipeline(stages=stages).fit(
        riders.withColumn("label", col("churned").cast("double"))
    )


def score(model: PipelineModel | str, features: DataFrame) -> DataFrame:
    """Add ``churn_score`` to features for any cutoff, given a model or a saved model's path."""
    if isinstance(model, str):
        model = PipelineModel.load(model)
    return model.transform(features).select(*features.columns, "churn_score")


def train_and_score(events: DataFrame, model_path: str) -> DataFrame:
    """Train on 75% of the active riders, save the model and score all active riders.

    ``model_path`` must not exist yet. Pass a materialized table as ``events``.
    """
    riders = materialize(build_labelled_riders(events))
    model = train(riders.where("NOT is_test"))
    model.save(model_path)
    return score(model, riders).select("person_id", "is_test", "churned", "churn_score")
