"""Churn prediction for recently active users.

The model is trained on a snapshot taken one horizon earlier, whose labels are known by the cutoff.
No data on or after the cutoff leaks into training.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log1p,
    when,
)

from starhouse.learning.measures import write_measures
from starhouse.scratch import materialize, materialize_observed

RECENT_DAYS = 30


def predict_churn(
    facts: DataFrame, cutoff: date, metrics_path: str, horizon_days: int = 180
) -> DataFrame:
    """Predict next-horizon churn probability for users active in the horizon before ``cutoff``.

    ``lapsed`` is the actual outcome. Writes the ROC AUC to ``metrics_path``.
    """
    daily_activity = materialize(
        facts.groupBy("user_id", "rating_date").count(), "visits"
    )
    history = daily_activity.filter(col("rating_date") < cutoff)
    probability = _fit_churn_model(
        _build_feature_snapshot(history, cutoff - timedelta(horizon_days), horizon_days)
    )
    predictions = _build_feature_snapshot(daily_activity, cutoff, horizon_days).select(
        "user_id", "days_idle", "lapsed", probability.alias("lapse_probability")
    )
    predictions, class_counts = materialize_observed(
        predictions, "lapses", **_outcome_counts()
    )
    roc_auc = compute_roc_auc(predictions) if all(class_counts.values()) else None
    write_measures(facts.sparkSession, metrics_path, roc_area=roc_auc)
    return predictions


def compute_roc_auc(predictions: DataFrame) -> float:
    """Return the ROC AUC: the probability that a churned user scores above a retained user."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="lapse_probability", numBins=0
    )
    return evaluator.evaluate(
        predictions.withColumn("label", col("lapsed").cast("double"))
    )


def _build_feature_snapshot(
    daily_activity: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build features and churn labels for users active in the horizon before ``cutoff``.

    ``habits`` holds the features as of the cutoff.
    """
    age_days = datediff(lit(cutoff), "rating_date")
    days_before_cutoff = when(age_days > 0, age_days)
    in_horizon = age_days.between(1, horizon_days)
    features = [
        F.min(days_before_cutoff),
        F.max(days_before_cutoff),
        count(days_before_cutoff),
        count_if(in_horizon),
        count_if(age_days.between(1, RECENT_DAYS)),
        F.sum(when(in_horizon, col("count"))),
    ]
    return (
        daily_activity.groupBy("user_id")
        .agg(
            F.min(days_before_cutoff).alias("days_idle"),
            (count_if(age_days.between(1 - horizon_days, 0)) == 0).alias("lapsed"),
            array(*map(log1p, features)).alias("habits"),
        )
        .filter(col("days_idle") <= horizon_days)
    )


def _fit_churn_model(snapshot: DataFrame) -> Column:
    """Fit the model and return the churn probability as an expression over ``habits``."""
    snapshot, class_counts = materialize_observed(
        snapshot, "examples", **_outcome_counts()
    )
    if not all(class_counts.values()):
        return lit((class_counts["lapsed"] + 1) / (sum(class_counts.values()) + 2))
    train_df = snapshot.select(
        array_to_vector(col("habits")).alias("features"),
        col("lapsed").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.001, maxIter=20, tol=1e-4).fit(train_df)
    terms = (
        col("habits")[i] * float(weight) for i, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _outcome_counts() -> dict[str, Column]:
    return {"lapsed": count_if("lapsed"), "stayed": count_if(~col("lapsed"))}
