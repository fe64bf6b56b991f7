"""The training set and fitted model interface shared by all learners."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.labels import LABEL
from tillwise.operators.scaling import feature_array
from tillwise.storage import checkpoint_df

FEATURES_COL = "features"


class Model(Protocol):
    """A fitted classifier."""

    def score(self, customers: DataFrame) -> DataFrame:
        """Add the repurchase probability ``p`` to rows with feature columns or a feature vector."""

    def importances(self) -> dict[str, float]:
        """Return feature importances, which either sum to 1 or are all 0."""


@dataclass(frozen=True)
class TrainingSet:
    """Labelled customers, deterministically partitioned, with ``names`` as a feature vector."""

    rows: DataFrame
    names: tuple[str, ...]
    size: int
    positives: int

    @classmethod
    def of(cls, customers: DataFrame, feature_cols: Sequence[str]) -> "TrainingSet":
        """Build a training set. ``customers`` is scanned twice, so it should be cheap to read.

        MLlib samples by partition and row position. Partitioning and sorting by ``customer_id``
        makes training reproducible across reruns and after executor loss.
        """
        n_rows, n_positives = customers.agg(
            F.count("*"), F.count_if(F.col(LABEL) == 1)
        ).first()
        df = customers.repartition(partition_count(n_rows), "customer_id")
        df = with_feature_vector(
            df.sortWithinPartitions("customer_id"), feature_cols
        ).drop(*feature_cols)
        return cls(checkpoint_df(df), tuple(feature_cols), n_rows, n_positives)

    def fingerprint(self) -> int:
        """Hash the ids, labels and features, ignoring row order and floating-point noise."""
        row_hash = F.xxhash64(
            "customer_id", LABEL, vector_to_array(FEATURES_COL, "float32")
        )
        return self.rows.agg(F.bit_xor(row_hash)).first()[0] or 0

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the training data."""
        return self.rows.sparkSession

    @property
    def has_both_labels(self) -> bool:
        """Whether the training data has both positive and negative examples."""
        return 0 < self.positives < self.size


@dataclass(frozen=True)
class ConstantModel:
    """Fallback model that predicts a constant when the training data has only one class."""

    names: tuple[str, ...]
    rate: float

    @classmethod
    def of(cls, training: TrainingSet) -> "ConstantModel":
        """Build a model that predicts the training set's repurchase rate, or 0.5 if it is empty."""
        return cls(
            training.names, training.positives / training.size if training.size else 0.5
        )

    def score(self, customers: DataFrame) -> DataFrame:
        return customers.withColumn("p", F.lit(self.rate))

    def importances(self) -> dict[str, float]:
        return dict.fromkeys(self.names, 0.0)


def partition_count(n_rows: int) -> int:
    """Return the number of training partitions: 3 for 10,000 rows and 1,000 for a billion.

    On every pass, each task scans its rows and then shuffles large, fixed-size statistics.
    Square-root scaling balances the scan and shuffle costs.
    """
    return max(1, math.isqrt(n_rows // 1000))


def with_feature_vector(customers: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Assemble ``feature_cols`` into a dense MLlib vector column, unless it already exists."""
    if FEATURES_COL in customers.columns:
        return customers
    return customers.withColumn(
        FEATURES_COL, array_to_vector(feature_array(feature_cols))
    )


def normalise_weights(names: Sequence[str], weights: np.ndarray) -> dict[str, float]:
    """Map ``names`` to non-negative ``weights``, normalised to sum to 1 unless they are all 0."""
    return dict(zip(names, (weights / (weights.sum() or 1.0)).tolist(), strict=True))
