"""Sparse multinomial logistic regression, trained by follow-the-regularised-leader.

The update is FTRL-Proximal with elastic-net penalties, from McMahan et al., "Ad Click
Prediction: a View from the Trenches" (2013). Each partition of the examples is trained in its own
task. Spark averages the per-partition accumulators, and only the weights that remain non-zero
after regularisation are collected.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.features import Sparse, iter_chunks
from tillwise.llm.frames import deduplicate_by
from tillwise.llm.texts import offsets_to_segment_ids, segment_sums

# Models with feature ids up to this limit use a lookup table; others use binary search.
MAX_TABLE_FEATURE = 1 << 22

Featuriser = Callable[[pa.Array | pa.ChunkedArray], Sparse]
ExampleTransform = Callable[[Sparse, np.ndarray], tuple[Sparse, np.ndarray]]


@dataclass(frozen=True)
class LinearModel:
    """Per-class weights for the sorted hashed ``features``, the bias and the dense inputs."""

    features: np.ndarray
    weights: np.ndarray
    dense_weights: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table, classes: int, inputs: int) -> "LinearModel":
        """Build from ``feature``, ``label``, ``weight`` rows. Dense ids count down from -1."""
        feature, label, weight = map(
            np.asarray, entries.select(["feature", "label", "weight"])
        )
        is_dense = feature < 0
        features, columns = np.unique(feature[~is_dense], return_inverse=True)
        # Features without a weight all map to an extra column of zeros.
        weights = np.zeros((classes, len(features) + 1), np.float32)
        weights[label[~is_dense], columns] = weight[~is_dense]
        dense_weights = np.zeros((1 + inputs, classes))
        dense_weights[-1 - feature[is_dense], label[is_dense]] = weight[is_dense]
        return cls(features, weights, dense_weights)

    def logits(self, rows: Sparse, inputs: np.ndarray | None = None) -> np.ndarray:
        """Return the per-class logits for each feature row."""
        columns = self._columns(rows.features)
        scores = [
            segment_sums(coefs[columns] * rows.values, rows.offsets)
            for coefs in self.weights
        ]
        logits = np.stack(scores, axis=1) + self.dense_weights[0]
        return logits if inputs is None else logits + inputs @ self.dense_weights[1:]

    def _columns(self, features: np.ndarray) -> np.ndarray:
        if self._table is not None:
            return self._table.take(features, mode="clip")
        columns = np.searchsorted(self.features, features)
        is_known = self.features.take(columns, mode="clip") == features
        return np.where(is_known, columns, len(self.features))

    @cached_property
    def _table(self) -> np.ndarray | None:
        max_feature = self.features.max(initial=0)
        if max_feature > MAX_TABLE_FEATURE:
            return None
        table = np.full(max_feature + 2, len(self.features))
        table[self.features] = np.arange(len(self.features))
        return table


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimiser settings. Small datasets get extra epochs to reach ``min_updates``."""

    rate: float
    l1: float
    l2: float
    smoothing: float = 1.0
    batch_rows: int = 32
    epochs: int = 3
    min_updates: int = 100

    def fit(
        self,
        examples: DataFrame,
        featurise: Featuriser,
        classes: int,
        *,
        models: int = 1,
        inputs: int = 0,
        revise: ExampleTransform | None = None,
    ) -> list[LinearModel]:
        """Fit several ``models`` at once. A model with no examples gets all-zero weights.

        Each example has ``model`` and ``part`` (partition) ids, a sort key ``order``, a ``text``,
        and two arrays: per-class ``target`` probabilities and extra dense ``inputs``. Given a
        partition's feature rows and targets, ``revise`` returns the rows to train on and the index
        of the example each came from.
        """

        def train_partition(partition: pa.Table) -> pa.Table:
            partition = partition.sort_by(
                [("order", "ascending"), ("text", "ascending")]
            )
            targets = to_matrix(partition["target"], classes)
            rows = Sparse.stacked(map(featurise, iter_chunks(partition["text"])))
            rows, example_ids = (
                revise(rows, targets) if revise else (rows, np.arange(len(partition)))
            )
            dense = to_matrix(partition["inputs"], inputs)[example_ids]
            state = self.accumulate(
                _prepend_dense_features(rows, dense), targets[example_ids]
            )
            return state.append_column(
                "model", pa.repeat(partition["model"][0], len(state))
            )

        states = examples.groupBy("model", "part").applyInArrow(
            train_partition,
            "feature long, label long, z double, precision double, model int",
        )
        num_partitions = examples.select("part").distinct().count()
        averaged = states.groupBy("model", "feature", "label").agg(
            *(
                F.try_divide(F.sum(name), F.lit(num_partitions)).alias(name)
                for name in ("z", "precision")
            )
        )
        entries = averaged.where(F.abs("z") > self.l1).toArrow()
        weights = self.weights(entries["z"].to_numpy(), entries["precision"].to_numpy())
        entries = entries.append_column("weight", pa.array(weights))
        entries_by_model = (
            entries.filter(pc.field("model") == model_id) for model_id in range(models)
        )
        return [
            LinearModel.of(model_entries, classes, inputs)
            for model_entries in entries_by_model
        ]

    def weights(self, z: np.ndarray, precision: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the accumulated linear loss plus L1 and L2 penalties."""
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / (self.smoothing / self.rate + precision + self.l2)

    def accumulate(self, rows: Sparse, targets: np.ndarray) -> pa.Table:
        """Train on ``rows`` in order and return ``z`` and ``precision`` per feature and label."""
        features = np.unique(rows.features)
        z, precision = np.zeros((2, len(features), targets.shape[1]))
        starts = range(0, len(targets), self.batch_rows)
        batches = [
            _Batch(rows, targets, features, i, i + self.batch_rows) for i in starts
        ]
        for batch in batches * max(
            self.epochs, math.ceil(self.min_updates / len(batches))
        ):
            old_precision = precision[batch.columns]
            weights = self.weights(z[batch.columns], old_precision)
            gradient = batch.gradient(weights)
            new_precision = np.sqrt(old_precision**2 + (gradient / self.rate) ** 2)
            z[batch.columns] += gradient - (new_precision - old_precision) * weights
            precision[batch.columns] = new_precision
        return pa.table(
            {
                "feature": np.repeat(features, targets.shape[1]),
                "label": np.tile(np.arange(targets.shape[1]), len(features)),
                "z": z.ravel(),
                "precision": precision.ravel(),
            }
        )


class _Batch:
    """A mini-batch of consecutive examples, with the ``columns`` of its active features."""

    def __init__(
        self,
        rows: Sparse,
        targets: np.ndarray,
        features: np.ndarray,
        start: int,
        stop: int,
    ) -> None:
        offsets = rows.offsets[start : stop + 1]
        entries = slice(offsets[0], offsets[-1])
        active_features, self._places = np.unique(
            rows.features[entries], return_inverse=True
        )
        self.columns = np.searchsorted(features, active_features)
        self._offsets = offsets - offsets[0]
        self._values = rows.values[entries]
        self._targets = targets[start:stop]

    def gradient(self, weights: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed cross-entropy loss, by column and class."""
        scores = [
            segment_sums(coefs[self._places] * self._values, self._offsets)
            for coefs in weights.T
        ]
        errors = softmax(np.stack(scores, axis=1)) - self._targets
        row_ids = offsets_to_segment_ids(self._offsets)
        return np.stack(
            [np.bincount(self._places, e[row_ids] * self._values) for e in errors.T], 1
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of lists, all of length ``width``, to a matrix."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def deterministic_uniform(seed: int) -> Column:
    """Hash each ``doc_id`` to a reproducible uniform value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / float(1 << 53)


def stratified_sample(
    docs: DataFrame,
    candidates: DataFrame,
    stratum_size: Column,
    max_rows: int,
    seed: int,
) -> DataFrame:
    """Sample up to ``max_rows`` candidates, joined to their text and deduplicated by id.

    ``stratum_size`` is the size of each candidate's stratum. Strata are balanced as far as their
    sizes allow. Each is downsampled to about ``max_rows`` ids before the sort, and only the sampled
    ids are broadcast.
    """
    priority = deterministic_uniform(seed) * stratum_size
    downsampled = candidates.where(F.col("doc_id").isNotNull() & (priority < max_rows))
    sampled = downsampled.orderBy(priority, *candidates.columns).limit(max_rows)
    return deduplicate_by(
        docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id"), "doc_id"
    )


def to_training_examples(
    docs: DataFrame, target: Column, num_partitions: int, seed: int
) -> DataFrame:
    """Build randomly partitioned and ordered examples for a single model with no dense inputs."""
    return docs.select(
        F.lit(0).alias("model"),
        F.floor(deterministic_uniform(seed + 1) * num_partitions).alias("part"),
        deterministic_uniform(seed + 2).alias("order"),
        "text",
        target.cast("array<double>").alias("target"),
        F.array().cast("array<double>").alias("inputs"),
    )


def _prepend_dense_features(rows: Sparse, inputs: np.ndarray) -> Sparse:
    """Prepend a bias term of 1 and the dense inputs to every row, as features -1, -2 and so on."""
    dense = np.column_stack([np.ones(len(inputs)), inputs])
    num_rows, width = dense.shape
    insertion_points = np.repeat(rows.offsets[:-1], width)
    return Sparse(
        rows.offsets + width * np.arange(num_rows + 1),
        np.insert(
            rows.features, insertion_points, np.tile(-1 - np.arange(width), num_rows)
        ),
        np.insert(rows.values, insertion_points, dense.ravel()),
    )
