"""Linear models fitted with MLlib and applied as plain column expressions.

Each fit accepts any number of examples and falls back to an intercept-only model when there is too
little training data.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspring.sources.scratch import materialize_with_metrics, scratch_scope

log = logging.getLogger(__name__)
Features = Mapping[str, Column]

# The ridge penalty has the weight of this many examples, so its effect shrinks as the data grows.
_PRIOR_EXAMPLES = 25.0


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    weights: Mapping[str, float] = field(default_factory=dict)

    def predictor(self, features: Features) -> Column:
        terms = (features[name] * weight for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))


def fit_least_squares(
    examples: DataFrame, features: Features, label: Column
) -> LinearModel:
    """Fit a linear regression that predicts the expected ``label``."""
    with scratch_scope(examples.sparkSession):
        train_df, stats = _materialize_examples(examples, features, label)
        if not stats["varies"]:
            return LinearModel(stats["total"] / max(stats["size"], 1))
        return _fit(_build_estimator("gaussian", stats["size"]), train_df, features)


def fit_log_odds(
    examples: DataFrame,
    features: Features,
    happened: Column,
    prior_examples: float = _PRIOR_EXAMPLES,
) -> LinearModel:
    """Fit a logistic regression that predicts the log-odds of ``happened``."""
    with scratch_scope(examples.sparkSession):
        train_df, stats = _materialize_examples(examples, features, happened)
        if not stats["varies"]:
            return LinearModel(
                math.log((stats["total"] + 0.5) / (stats["size"] - stats["total"] + 4))
            )
        return _fit(
            _build_estimator("binomial", stats["size"], prior_examples),
            train_df,
            features,
        )


def fit_log_rate(
    examples: DataFrame,
    features: Features,
    happened: Column,
    exposure: Column,
    prior_examples: float = _PRIOR_EXAMPLES,
) -> LinearModel:
    """Fit a Poisson regression that predicts the log event rate per unit of ``exposure``."""
    with scratch_scope(examples.sparkSession):
        train_df, stats = _materialize_examples(examples, features, happened, exposure)
        if not stats["varies"]:
            return LinearModel(
                math.log((stats["total"] + 0.5) / (stats["exposure"] + 4))
            )
        train_df = train_df.withColumn("offset", F.log("exposure"))
        estimator = _build_estimator(
            "poisson", stats["size"], prior_examples
        ).setOffsetCol("offset")
        return _fit(estimator, train_df, features)


def _materialize_examples(
    examples: DataFrame,
    features: Features,
    label: Column,
    exposure: Column | None = None,
) -> tuple[DataFrame, dict]:
    """Materialize the training data, which is read repeatedly, and return it with summary stats.

    Constant features are dropped. They would make the normal equations singular, and MLlib would
    then fall back to a solver that stops well before convergence.
    """
    columns = {
        **features,
        "label": label,
        "exposure": F.lit(1) if exposure is None else exposure,
    }
    numeric_df = examples.select(
        *(value.cast("double").alias(name) for name, value in columns.items())
    )
    train_df, metrics = materialize_with_metrics(
        numeric_df,
        size=F.count("*"),
        total=F.sum("label"),
        exposure=F.sum("exposure"),
        **{
            f"varies_{name}": F.min(name) < F.max(name) for name in ("label", *features)
        },
    )
    constant_features = [name for name in features if not metrics[f"varies_{name}"]]
    has_variance = metrics["varies_label"] and len(constant_features) < len(features)
    totals = {name: metrics[name] or 0 for name in ("size", "total", "exposure")}
    return train_df.drop(*constant_features), totals | {"varies": has_variance}


def _build_estimator(
    family: str, size: int, prior_examples: float = _PRIOR_EXAMPLES
) -> GeneralizedLinearRegression:
    return GeneralizedLinearRegression(
        family=family, regParam=prior_examples / size, tol=1e-4
    )


def _fit(estimator: Estimator, examples: DataFrame, features: Features) -> LinearModel:
    feature_cols = [name for name in features if name in examples.columns]
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    model = estimator.fit(assembler.transform(examples))
    weights = dict(
        zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)
    )
    fitted = LinearModel(model.intercept, dict.fromkeys(features, 0.0) | weights)
    log.info("fitted %s", fitted)
    return fitted
