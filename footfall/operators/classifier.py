"""Binary classification on count features with Spark ML."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, log1p

_RIDGE_PENALTY = 0.05
_MAX_ITERATIONS = 30
_TOLERANCE = 1e-4
# Far coarser than the floating-point noise in the coefficients from distributed summation order.
_SCORE_DECIMALS = 6


def train(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str, model_path: str
) -> None:
    """Fit a logistic regression on log-transformed non-negative features and save the model.

    One all-zero example per class is added, as in Laplace smoothing, so that the model is defined
    even if the training data is empty or has only one class.
    """
    pseudo_examples = examples.sparkSession.range(2, numPartitions=1).select(
        *(lit(0).alias(name) for name in feature_cols), col("id").alias(label_col)
    )
    training_df = examples.select(*feature_cols, label_col).unionByName(pseudo_examples)
    estimator = LogisticRegression(
        regParam=_RIDGE_PENALTY, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
    )
    estimator.fit(
        training_df.select(
            _log_feature_vector(feature_cols), col(label_col).alias("label")
        )
    ).save(model_path)


def score(df: DataFrame, feature_cols: Sequence[str], model_path: str) -> DataFrame:
    """Replace the feature columns with `score`, the saved model's positive-class probability."""
    model = LogisticRegressionModel.load(model_path)
    predictions = model.transform(df.select("*", _log_feature_vector(feature_cols)))
    probability = F.round(vector_to_array(col("probability"))[1], _SCORE_DECIMALS)
    return predictions.select(*df.columns, probability.alias("score")).drop(
        *feature_cols
    )


def area_under_roc(predictions: DataFrame, label_col: str) -> float:
    """Return ROC AUC: the probability that a random positive scores above a random negative."""
    return BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol=label_col
    ).evaluate(predictions)


def _log_feature_vector(feature_cols: Sequence[str]) -> Column:
    return array_to_vector(array(*map(log1p, feature_cols))).alias("features")
