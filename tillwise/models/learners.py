"""Fit model configurations on the training split and score customers with the fitted models."""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.concurrency import ConcurrencyLimiter, map_concurrently
from tillwise.models.boosting import fit_boosted
from tillwise.models.forest import fit_forest
from tillwise.models.logistic import fit_logistic
from tillwise.models.settings import ModelConfig, warn_unsupported_params
from tillwise.models.training import ConstantModel, Model, TrainingSet
from tillwise.operators.labels import LABEL
from tillwise.operators.sampling import SEED
from tillwise.operators.saved_reports import TOP_FEATURES, newest_winner
from tillwise.sources.tables import create_local_df
from tillwise.storage import checkpoint_df

# MLlib assembles trees on the driver. These limits are shared by all threads.
MAX_NODES_IN_PROGRESS = 32_000_000
MAX_FITS_IN_PROGRESS = 32

_node_limiter = ConcurrencyLimiter(MAX_NODES_IN_PROGRESS)


class NoUsableReportError(LookupError):
    """Raised when no saved search report contains a model family and its parameters."""


class BestSearchResult(NamedTuple):
    """The best configuration from a previous hyperparameter search, with its report id."""

    report_id: int
    setting: ModelConfig


def load_best_search_result(reports: DataFrame) -> BestSearchResult:
    """Return the best result from the latest valid search report, skipping malformed reports."""
    latest = newest_winner(reports).first()
    if latest is None:
        raise NoUsableReportError(
            "No search report is a complete JSON object with best_model_type and best_params. "
            "Run the tuning job first."
        )
    params = {
        name: value
        for name, value in json.loads(latest.params).items()
        if name != "model"
    }
    return BestSearchResult(latest.report_id, ModelConfig(latest.family, params))


def build_training_set(
    split_df: DataFrame, feature_names: Sequence[str]
) -> TrainingSet:
    """Build a training set from the non-test rows of a ``stratified_split``."""
    columns = ["customer_id", "is_test", "draw", LABEL, *feature_names]
    return TrainingSet.of(
        split_df.where(~F.col("is_test")).select(*columns), feature_names
    )


def fit(
    training: TrainingSet, setting: ModelConfig, seed: int = SEED, quiet: bool = False
) -> Model:
    """Fit a model configured by ``setting``. Warn about unsupported parameters unless ``quiet``."""
    if not quiet:
        warn_unsupported_params([setting])
    with fit_with_limits(training, setting, seed) as model:
        return model


@contextmanager
def fit_with_limits(
    training: TrainingSet, setting: ModelConfig, seed: int = SEED
) -> Iterator[Model]:
    """Fit and yield a model that counts against the concurrency limits until the context exits."""
    min_nodes = MAX_NODES_IN_PROGRESS // MAX_FITS_IN_PROGRESS
    with _node_limiter.holding(max(setting.most_nodes(training.size), min_nodes)):
        if not training.has_both_labels:
            yield ConstantModel.of(training)
        elif setting.family == "logistic":
            yield fit_logistic(training, float(setting["l2"]))
        elif setting.family == "forest":
            yield fit_forest(training, setting, seed)
        else:
            yield fit_boosted(training, setting, seed)


def fit_all(
    training: TrainingSet, configs: Mapping[str, ModelConfig], seed: int = SEED
) -> dict[str, Model]:
    """Fit several named model configurations concurrently."""
    warn_unsupported_params(configs.values())
    models = map_concurrently(
        training.spark,
        lambda setting: fit(training, setting, seed, quiet=True),
        configs.values(),
    )
    return dict(zip(configs, models, strict=True))


def score_labelled_customers(
    customers: DataFrame, models: Mapping[str, Model]
) -> DataFrame:
    """Score labelled customers with each model.

    Returns checkpointed rows with columns ``model``, ``customer_id``, ``p`` and ``y``.
    """

    def score_with_model(name: str) -> DataFrame:
        scored = models[name].score(customers)
        return checkpoint_df(
            scored.select(
                F.lit(name).alias("model"), "customer_id", "p", F.col(LABEL).alias("y")
            )
        )

    return reduce(
        DataFrame.union,
        map_concurrently(customers.sparkSession, score_with_model, models),
    )


def rank_importances(model: Model) -> dict[str, float]:
    """Return a model's feature importances in descending order, breaking ties by name."""
    return dict(
        sorted(model.importances().items(), key=lambda item: (-item[1], item[0]))
    )


def build_importance_table(
    spark: SparkSession, model: Model, top_n: int = TOP_FEATURES
) -> DataFrame:
    """Return each feature's importance and rank, flagging the ``top_n`` most important."""
    rows = [
        (name, importance, rank, rank <= top_n)
        for rank, (name, importance) in enumerate(
            rank_importances(model).items(), start=1
        )
    ]
    return create_local_df(
        spark, rows, "feature string, importance double, rank int, in_top boolean"
    )
