"""Linear and logistic MLlib models that are robust to outliers and small training sets.

A fitted model is returned as a column expression, usable on any DataFrame with the same inputs.
"""

import math
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.feature import VarianceThresholdSelector
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_insert,
    array_repeat,
    col,
    expr,
    greatest,
    least,
    lit,
    zip_with,
)

from waylake.scratch import materialize_with_metrics


def clip(value: Column, bound: float) -> Column:
    """Clip a non-null value to ``[-bound, bound]``."""
    return greatest(least(value, lit(bound)), lit(-bound))


def one_hot(index: Column, size: int) -> Column:
    """One-hot encode ``index`` as an array of length ``size``."""
    return array_insert(array_repeat(lit(0.0), size - 1), index.cast("int") + 1, 1.0)


@dataclass(frozen=True, eq=False)
class _Examples:
    """Materialized training rows, with the count, mean and standard deviation of their ``label``.

    ``features`` holds the entries of ``values`` indexed by ``varying``. Constant features, such as
    indicators that are never set, would prevent MLlib from solving the normal equations exactly.
    """

    rows: DataFrame
    varying: list[int]
    count: int
    mean: float
    spread: float

    @classmethod
    def of(cls, df: DataFrame, features: Column, label: Column) -> "_Examples":
        df, label_stats = materialize_with_metrics(
            df.select(features.alias("values"), label.cast("double").alias("label")),
            count=F.count("*"),
            mean=expr("coalesce(avg(label), 0)"),
            spread=expr("coalesce(stddev_pop(label), 0)"),
        )
        if not label_stats["spread"]:
            return cls(df, [], **label_stats)
        df = df.withColumn("vector", array_to_vector(col("values")))
        selector = VarianceThresholdSelector(
            featuresCol="vector", outputCol="features", varianceThreshold=1e-12
        ).fit(df)
        return cls(selector.transform(df), selector.selectedFeatures, **label_stats)

    def score(self, model: Model, values: Column) -> Column:
        """Evaluate the model's linear predictor on the full feature array, before selection."""
        weights = dict(zip(self.varying, model.coefficients.toArray()))
        weights_sql = ", ".join(
            f"{weights.get(i, 0)}D" for i in range(max(weights) + 1)
        )
        terms = zip_with(
            values, expr(f"array({weights_sql})"), lambda value, weight: value * weight
        )
        return aggregate(
            array_compact(terms), lit(model.intercept), lambda acc, x: acc + x
        )


def fit_robust(
    df: DataFrame,
    features: Column,
    label: Column,
    huber_delta: float,
    l2_penalty: float = 1.5,
    passes: int = 3,
) -> Column:
    """Fit ridge regression on a feature array, with linear loss for errors beyond ``huber_delta``.

    Uses iteratively reweighted least squares, with one distributed fit per pass, which converges to
    the Huber estimate. Predicts the mean if the label or all features are constant.
    """
    examples = _Examples.of(df, features, label)
    if not examples.varying:
        return lit(examples.mean)
    estimator = LinearRegression(
        solver="normal",
        weightCol="weight",
        standardization=False,
        regParam=l2_penalty * examples.spread / examples.count,
    )
    weight = lit(1.0)
    for _ in range(passes):
        model = estimator.fit(examples.rows.withColumn("weight", weight))
        error = F.abs(col("label") - examples.score(model, col("values")))
        weight = huber_delta / greatest(error, lit(huber_delta))
    return examples.score(model, features)


def fit_logistic(
    df: DataFrame, features: Column, label: Column, l2_penalty: float = 8.0
) -> Column:
    """Fit ridge logistic regression on a feature array and return the boolean label's log-odds.

    Returns the log-odds of the smoothed base rate if the label or all features are constant.
    """
    examples = _Examples.of(df, features, label)
    if not examples.varying:
        positives = examples.mean * examples.count
        return lit(math.log((positives + 1) / (examples.count - positives + 1)))
    reg_param = l2_penalty / (examples.count * examples.spread**2)
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=reg_param, tol=1e-3
    )
    return examples.score(estimator.fit(examples.rows), features)


def group_effects(
    df: DataFrame, key: str, residual: Column, weight: Column, prior: float
) -> DataFrame:
    """Estimate each key's ``effect`` as total residual over total weight, shrunk by ``prior``.

    Use this for keys whose cardinality is too high for one-hot encoding.
    """
    return df.groupBy(key).agg(
        (F.sum(residual) / (F.sum(weight) + prior)).alias("effect")
    )
