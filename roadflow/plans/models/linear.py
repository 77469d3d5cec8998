"""Linear models fitted with Spark ML and scored as plain column expressions."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, exp, lit

from roadflow.session import cached

# Minimal L2 regularisation keeps the fit well defined under collinearity or perfect separation.
_RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class LinearModel:
    """A fitted intercept and weights keyed by feature name. Features without a weight are ignored."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    def score(self, features: Mapping[str, Column]) -> Column:
        terms = (features[name] * weight for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))

    def probability(self, features: Mapping[str, Column]) -> Column:
        return 1 / (1 + exp(-self.score(features)))


def _fit(
    examples: DataFrame, features: Mapping[str, Column], label: Column, family: str
) -> LinearModel:
    feature_vector = array_to_vector(
        array(*(feature.cast("double") for feature in features.values()))
    )
    with cached(
        examples.select(
            feature_vector.alias("features"), label.cast("double").alias("label")
        )
    ) as training_data:
        count, label_sum, label_varies = training_data.agg(
            F.count("*"), F.sum("label"), F.min("label") < F.max("label")
        ).first()
        if count <= len(features) or not label_varies:
            return _fit_intercept_only(count, label_sum or 0.0, family)
        model = GeneralizedLinearRegression(
            family=family, regParam=_RIDGE_PENALTY, tol=1e-3
        ).fit(training_data)
    return LinearModel(
        model.intercept, dict(zip(features, model.coefficients.tolist()))
    )


def _fit_intercept_only(count: int, label_sum: float, family: str) -> LinearModel:
    """Fit an intercept-only model, used when there are too few examples or the label is constant."""
    if family == "binomial":
        return LinearModel(math.log((label_sum + 0.5) / (count - label_sum + 0.5)))
    return LinearModel(label_sum / max(count, 1))


def fit_least_squares(
    examples: DataFrame, features: Mapping[str, Column], label: Column
) -> LinearModel:
    """Fit a linear regression using the normal equations, which need a single pass over the data."""
    return _fit(examples, features, label, "gaussian")


def fit_logistic(
    examples: DataFrame, features: Mapping[str, Column], label: Column
) -> LinearModel:
    """Fit a logistic regression using IRLS, which needs a few passes where L-BFGS needs dozens."""
    return _fit(examples, features, label, "binomial")
