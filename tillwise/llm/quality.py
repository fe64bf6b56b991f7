"""A weakly supervised quality classifier that needs no manual labels.

Overlapping heuristics vote on every document. Expectation-maximisation estimates each heuristic's
accuracy from their agreement (Dawid and Skene, 1979), which gives every vote pattern a probability
of being good. These soft labels train a linear scorer on hashed features, which also generalises
to texts that fall between the heuristics' thresholds.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.features import iter_chunks, sanitized_text
from tillwise.llm.frames import materialise, unwrap_rows, wrap_rows
from tillwise.llm.linear import (
    Ftrl,
    LinearModel,
    to_training_examples,
    to_list_array,
    stratified_sample,
    softmax,
)
from tillwise.llm.quality_signals import (
    ABSTAIN,
    GOOD,
    JUNK,
    LABELLERS,
    Labeller,
    hashed_features,
    votes,
)
from tillwise.llm.texts import WORD_PATTERN

# Limits the vote patterns collected to the driver to 3 ** MAX_LABELLERS.
MAX_LABELLERS = 12

MAX_EM_STEPS = 200
EM_TOLERANCE = 1e-8
EXAMPLES_PER_PARTITION = 2_500
LEARNER = Ftrl(rate=1.0, l1=0.05, l2=0.01, epochs=5, min_updates=300)

_VOTES = np.array([JUNK, ABSTAIN, GOOD])


@dataclass(frozen=True)
class LabelModel:
    """Class priors (junk, good) and conditional vote probabilities by class and labeller."""

    prior: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Run expectation-maximisation on the distinct vote patterns and their counts.

        Texts with at least two junk votes are initialised as junk, which breaks class symmetry.
        """
        is_junk = (patterns == JUNK).sum(axis=1) >= 2
        posterior = np.column_stack([is_junk, ~is_junk]).astype(float)
        for _ in range(MAX_EM_STEPS):
            model = cls._maximised(patterns, posterior * counts[:, None])
            posterior, previous = model.posterior(patterns), posterior
            if np.allclose(posterior, previous, rtol=0, atol=EM_TOLERANCE):
                break
        return model

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probabilities of junk and good for each vote pattern."""
        log_lik = np.einsum(
            "plv,clv->pc", patterns[..., None] == _VOTES, np.log(self.chances)
        )
        return softmax(np.log(self.prior) + log_lik)

    def accuracies(self) -> np.ndarray:
        """Return each labeller's estimated accuracy, excluding abstentions."""
        (true_neg, _, false_pos), (false_neg, _, true_pos) = (
            prior * probs.T
            for prior, probs in zip(self.prior, self.chances, strict=True)
        )
        correct = true_neg + true_pos
        return correct / (correct + false_pos + false_neg)

    @classmethod
    def _maximised(
        cls, patterns: np.ndarray, expected_counts: np.ndarray
    ) -> "LabelModel":
        # Smooth with a pseudo-count of 0.5 so that an unseen vote cannot rule out a class.
        counts = (
            np.einsum("plv,pc->clv", patterns[..., None] == _VOTES, expected_counts)
            + 0.5
        )
        class_counts = expected_counts.sum(axis=0) + 0.5
        return cls(
            class_counts / class_counts.sum(),
            counts / counts.sum(axis=2, keepdims=True),
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted ``scorer`` and the ``label_model`` that generated its training labels."""

    label_model: LabelModel
    scorer: LinearModel

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``quality``, the probability that the whole text is good, and the ``kept`` flag.

        Texts with no words, including null and empty ones, score 0. Features are length-normalised,
        so long and short texts are scored alike. ``threshold`` is inclusive. Duplicate rows get the
        same score. Existing ``quality`` and ``kept`` columns are replaced, other columns are
        preserved, and empty input gives empty output.
        """

        @F.arrow_udf("double")
        def predict(texts: pa.Array) -> pa.Array:
            logits = [
                self.scorer.logits(hashed_features(chunk))
                for chunk in iter_chunks(texts)
            ]
            return pa.array(softmax(np.concatenate(logits))[:, 1])

        prob = F.when(
            F.col("text").rlike(WORD_PATTERN), predict(sanitized_text())
        ).otherwise(0.0)
        rows = wrap_rows(docs, chance=prob)
        return unwrap_rows(
            rows, quality=F.col("chance"), kept=F.col("chance") >= threshold
        )


def fit_quality_classifier(
    docs: DataFrame,
    *,
    labellers: Sequence[Labeller] = LABELLERS,
    max_examples: int = 15_000,
    learner: Ftrl = LEARNER,
    seed: int = 42,
) -> QualityClassifier:
    """Fit the label model on all ``docs`` and the scorer on a sample of ``max_examples``."""
    if not 1 <= len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"Give from 1 to {MAX_LABELLERS} labellers.")

    def compute_votes(texts: pa.Array) -> np.ndarray:
        return np.concatenate([votes(chunk, labellers) for chunk in iter_chunks(texts)])

    @F.arrow_udf("array<tinyint>")
    def votes_udf(texts: pa.Array) -> pa.Array:
        return to_list_array(compute_votes(texts))

    texts = docs.select("doc_id", sanitized_text().alias("text"))
    rows = sorted(
        texts.select(votes_udf("text").alias("votes"))
        .groupBy("votes")
        .count()
        .collect()
    )
    patterns = np.array([pattern for pattern, _ in rows]).reshape(
        len(rows), len(labellers)
    )
    counts = np.array([count for _, count in rows])
    label_model = LabelModel.fit(patterns, counts)

    @F.arrow_udf("array<double>")
    def posterior_udf(texts: pa.Array) -> pa.Array:
        return to_list_array(label_model.posterior(compute_votes(texts)))

    num_docs = int(counts.sum())
    sample = stratified_sample(
        texts, texts.select("doc_id"), F.lit(num_docs), max_examples, seed
    )
    num_partitions = math.ceil(min(num_docs, max_examples) / EXAMPLES_PER_PARTITION)
    examples = materialise(
        to_training_examples(sample, posterior_udf("text"), num_partitions, seed),
        "quality",
    )
    [scorer] = learner.fit(examples, hashed_features, classes=2)
    return QualityClassifier(label_model, scorer)
