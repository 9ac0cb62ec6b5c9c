"""Purchase and churn predictions for the 30 days after a cutoff date.

Each model is trained at an earlier cutoff, so all training labels are known by the scoring cutoff.
Scoring uses historical features only. Rows after the cutoff only provide labels for evaluation.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    floor,
    isnotnull,
    lit,
    when,
)

from footfall.functions.periods import to_timestamp_ntz
from footfall.operators import classifier
from footfall.operators.streams import JOIN_KEY, with_join_key
from footfall.sources.tables import read_table
from footfall.storage import filesystem
from footfall.storage.scratch import materialize, new_scratch_path

log = logging.getLogger(__name__)

CUTOFF = dt.date(2025, 3, 1)
HORIZON = dt.timedelta(days=30)
SHOPPING_ACTIVITIES = (
    "clicked_campaign",
    "started_session",
    "viewed_product",
    "added_to_cart",
    "made_purchase",
)


@dataclass(frozen=True)
class PredictionTask:
    """The population, features and label of a binary classification task.

    Attributes:
        key: The column that identifies a person.
        label: The name of the label column.
        features: Builds per-person feature aggregates from each row's age in days at the cutoff.
            The age is null for rows after the cutoff, which must be excluded to avoid leakage.
        outcome: Builds the label aggregate from a flag marking rows in the prediction horizon.
        max_idle_days: If set, only people active within this many days are scored.
    """

    key: str
    label: str
    features: Callable[[Column], Mapping[str, Column]]
    outcome: Callable[[Column], Column]
    max_idle_days: int | None = None


def predict(
    events: DataFrame, task: PredictionTask, cutoff: dt.date, model_dir: str | None
) -> DataFrame:
    """Train a model and return each person's actual label and predicted `score`.

    The model and `metrics.json`, which holds the ROC AUC, are saved to `model_dir`. It must be a
    new directory and defaults to a scratch path.
    """
    spark = events.sparkSession
    model_dir = model_dir or new_scratch_path(spark, "model")
    training_df = _build_examples(events, task, cutoff - HORIZON)
    feature_columns = [
        name for name in training_df.columns if name not in (task.key, task.label)
    ]
    classifier.train(training_df, feature_columns, task.label, f"{model_dir}/model")
    scoring_df = _build_examples(events, task, cutoff)
    predictions = materialize(
        classifier.score(scoring_df, feature_columns, f"{model_dir}/model")
    )
    metrics = {"area_under_roc": classifier.area_under_roc(predictions, task.label)}
    filesystem.write_text(spark, f"{model_dir}/metrics.json", json.dumps(metrics))
    log.info("Saved the '%s' model in %s: %s", task.label, model_dir, metrics)
    return predictions


def _build_examples(
    events: DataFrame, task: PredictionTask, cutoff: dt.date
) -> DataFrame:
    is_before_cutoff = col("ts") < to_timestamp_ntz(cutoff)
    age = when(is_before_cutoff, datediff(lit(cutoff), "ts"))
    features = {"idle_days": F.min(age), "known_days": F.max(age), **task.features(age)}
    examples = (
        events.where(
            isnotnull(task.key) & (col("ts") < to_timestamp_ntz(cutoff + HORIZON))
        )
        .groupBy(task.key)
        .agg(
            task.outcome(~is_before_cutoff).cast("int").alias(task.label),
            *(expr.alias(name) for name, expr in features.items()),
        )
    )
    if task.max_idle_days is None:
        return examples.where(isnotnull("idle_days"))
    return examples.where(col("idle_days") <= task.max_idle_days)


def _shopping_features(age: Column) -> dict[str, Column]:
    lookbacks = {"ever": age.isNotNull(), "30_days": age <= 30}
    counts = {
        f"{activity}_{lookback}": count_if(in_lookback & (col("activity") == activity))
        for activity in SHOPPING_ACTIVITIES
        for lookback, in_lookback in lookbacks.items()
    }
    is_customer = bool_or(age.isNotNull() & isnotnull("customer")).cast("int")
    return {**counts, "rows_7_days": count_if(age <= 7), "is_customer": is_customer}


def _usage_features(age: Column) -> dict[str, Column]:
    def count_active_periods(period_index: Column, num_periods: int) -> Column:
        """Count active periods among the last `num_periods`, using one bit per period."""
        bit = when(
            period_index < num_periods, F.pow(2, period_index).cast("bigint")
        ).otherwise(0)
        return bit_count(bit_or(bit))

    return {
        **{f"calls_{days}_days": count_if(age <= days) for days in (7, 14, 30)},
        "calls_ever": count(age),
        "active_days_of_30": count_active_periods(age - 1, 30),
        "active_days_of_60": count_active_periods(age - 1, 60),
        "active_weeks_of_52": count_active_periods(floor((age - 1) / 7), 52),
    }


PURCHASE = PredictionTask(
    key=JOIN_KEY,
    label="purchased",
    features=_shopping_features,
    outcome=lambda in_horizon: bool_or(
        in_horizon & (col("activity") == "made_purchase")
    ),
)
CHURN_TASK = PredictionTask(
    key="email",
    label="churned",
    features=_usage_features,
    outcome=lambda in_horizon: ~bool_or(in_horizon),
    max_idle_days=30,
)


def purchase_propensity_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each person's likelihood of purchasing in the 30 days after the cutoff."""
    activities = with_join_key(read_table(spark, data_dir, "activity_log"))
    return predict(activities, PURCHASE, cutoff, model_dir)


def churn_risk_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Score recently active customers for churn: no model usage in the 30 days after the cutoff."""
    return predict(
        read_table(spark, data_dir, "model_usage"), CHURN_TASK, cutoff, model_dir
    )
