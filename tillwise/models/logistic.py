"""L2-regularised logistic regression, solved to full convergence.

The objective is the summed log loss plus ``l2 / 2`` times the squared weights; the intercept is not
penalised. A single outlier account makes the spend features nearly collinear. On such data, L-BFGS
has not converged after a hundred iterations, while MLlib's iteratively reweighted least squares
(IRLS) needs about ten.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.scores import sigmoid
from tillwise.models.training import FEATURES_COL, TrainingSet, normalise_weights
from tillwise.operators.labels import LABEL
from tillwise.operators.scaling import IDENTITY_SCALING, ScalingParams, fit_scaling
from tillwise.sources.reports import read_report, write_report
from tillwise.sources.tables import create_local_df

log = logging.getLogger(__name__)

# Convergence is quadratic, so the remaining error is far smaller than this step tolerance.
STEP_TOLERANCE = 1e-6
MAX_NEWTON_STEPS = 40
MAX_LBFGS_STEPS = 2000

INTERCEPT = "intercept"
TERMS_SCHEMA = "term string, center double, scale double, coefficient double"


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression: scalings and weights in feature order, plus the intercept."""

    scalings: Mapping[str, ScalingParams]
    weights: Mapping[str, float]
    intercept: float

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LogisticModel":
        """Load a model written by ``save``."""
        saved = read_report(spark, path, f"terms array<struct<{TERMS_SCHEMA}>>").first()
        *features, intercept = saved.terms
        scalings = {row.term: ScalingParams(row.center, row.scale) for row in features}
        return cls(
            scalings,
            {row.term: row.coefficient for row in features},
            intercept.coefficient,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file, overwriting any existing one."""
        fields = ("term", "center", "scale", "coefficient")
        terms = [dict(zip(fields, term, strict=True)) for term in self.terms()]
        write_report(spark, path, {"terms": terms})

    def terms(self) -> list[tuple]:
        """Return one ``TERMS_SCHEMA`` row per feature, followed by the intercept row."""
        features = [
            (name, *self.scalings[name], weight)
            for name, weight in self.weights.items()
        ]
        return [*features, (INTERCEPT, None, None, self.intercept)]

    def score(self, customers: DataFrame) -> DataFrame:
        scaled = _scale_features(self.scalings)
        log_odds = sum(weight * scaled[name] for name, weight in self.weights.items())
        features_df = _with_named_features(customers, tuple(self.weights))
        return features_df.select(
            *customers.columns, sigmoid(log_odds + self.intercept).alias("p")
        )

    def importances(self) -> dict[str, float]:
        return normalise_weights(
            list(self.weights), np.abs(list(self.weights.values()))
        )


def fit_logistic(
    training: TrainingSet, l2: float = 1.0, standardize: bool = True
) -> LogisticModel:
    """Fit a logistic regression to convergence. The training set must contain both classes.

    With ``standardize``, features are first scaled to zero mean and unit population standard
    deviation on the training set.
    """
    names = training.names
    train_df = _with_named_features(training.rows, names)
    scalings = (
        fit_scaling(train_df, names)
        if standardize
        else dict.fromkeys(names, IDENTITY_SCALING)
    )
    inputs = F.array(*_scale_features(scalings).values())
    examples = train_df.select(
        inputs.alias("inputs"), F.col(LABEL).cast("double").alias("label")
    )
    *weights, intercept = _fit_newton(examples, len(names), l2) or _fit_lbfgs(
        examples, l2 / training.size
    )
    return LogisticModel(scalings, dict(zip(names, weights, strict=True)), intercept)


def fit_logistic_terms(training: TrainingSet) -> DataFrame:
    """Fit on standardised features and return the terms, or no rows if a class is missing."""
    terms = fit_logistic(training).terms() if training.has_both_labels else []
    return create_local_df(training.spark, terms, TERMS_SCHEMA)


def _fit_newton(examples: DataFrame, n_features: int, l2: float) -> list[float] | None:
    """Return the IRLS weights followed by the intercept, or None if the solver does not converge.

    The solver's built-in penalty varies with its working weights, so the L2 penalty is applied
    through pseudo-observations instead: one row per feature, with label 1/2, value ``epsilon`` for
    that feature and no intercept. That row's loss is ``log(cosh(epsilon * w / 2))``, which equals
    ``(epsilon * w) ** 2 / 8`` to ten digits.
    """
    epsilon = 1e-5
    penalty_inputs = (epsilon * np.eye(n_features, n_features + 1)).tolist()
    penalty_df = create_local_df(
        examples.sparkSession,
        [(inputs, 0.5, 4 * l2 / epsilon**2) for inputs in penalty_inputs],
        "inputs array<double>, label double, weight double",
    )
    observed = examples.select(
        F.array_append("inputs", 1.0).alias("inputs"), "label", F.lit(1.0)
    )
    train_df = (
        penalty_df.coalesce(1)
        .union(observed)
        .withColumn(FEATURES_COL, array_to_vector("inputs"))
    )
    model = GeneralizedLinearRegression(
        family="binomial",
        weightCol="weight",
        fitIntercept=False,
        maxIter=MAX_NEWTON_STEPS,
        tol=STEP_TOLERANCE,
    ).fit(train_df)
    if model.summary.numIterations >= MAX_NEWTON_STEPS:
        log.warning("Newton steps did not settle; falling back on L-BFGS.")
        return None
    return model.coefficients.toArray().tolist()


def _fit_lbfgs(examples: DataFrame, reg_param: float) -> list[float]:
    """Return the L-BFGS weights followed by the intercept.

    This solver is slower than IRLS, but its line search cannot overshoot.
    """
    estimator = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=MAX_LBFGS_STEPS, tol=0.0
    )
    model = estimator.fit(examples.withColumn(FEATURES_COL, array_to_vector("inputs")))
    return [*model.coefficients.toArray().tolist(), model.intercept]


def _scale_features(scalings: Mapping[str, ScalingParams]) -> dict[str, Column]:
    return {name: scaling.apply(F.col(name)) for name, scaling in scalings.items()}


def _with_named_features(df: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Expand the training feature vector into named columns. Other inputs already have them."""
    if FEATURES_COL not in df.columns:
        return df
    array_df = df.withColumn("_values", vector_to_array(FEATURES_COL))
    return array_df.selectExpr(
        "*", *(f"_values[{i}] AS `{name}`" for i, name in enumerate(names))
    )
