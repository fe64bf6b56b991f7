"""Multi-label toxicity classification with a chain of linear classifiers.

Each stage takes a text's tokens and the probabilities of the preceding categories as features.
Training uses out-of-fold probabilities, so each stage weights the earlier ones according to how
well they perform on unseen text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.features import Sparse, iter_chunks, sanitized_text, token_hashes
from tillwise.llm.frames import (
    is_small,
    materialise,
    deduplicate_by,
    skew_safe_join,
    unwrap_rows,
    wrap_rows,
)
from tillwise.llm.hashing import splitmix64
from tillwise.llm.linear import (
    Ftrl,
    LinearModel,
    to_list_array,
    to_matrix,
    deterministic_uniform,
    stratified_sample,
    softmax,
)
from tillwise.llm.texts import offsets_to_segment_ids

# Large enough that hash collisions between benign and toxic words are negligible.
FEATURE_BITS = 40

# Words that share a prefix of this many characters are treated as forms of the same stem.
STEM_LENGTH = 5

# Words use the lower half of the feature space, and stems use the upper half.
STEM_FEATURE_OFFSET = 1 << FEATURE_BITS - 1

# Critical value of the G-test at p = 0.001.
MIN_ASSOCIATION = 10.83

LEARNER = Ftrl(rate=2.0, l1=2.0, l2=0.01, epochs=20, min_updates=1_000)


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted classifier chain, with one model in ``links`` for each of the ``categories``."""

    categories: tuple[str, ...]
    links: tuple[LinearModel, ...]

    def score(
        self,
        docs: DataFrame,
        reject: Sequence[str] | None = None,
        threshold: float = 0.5,
    ) -> DataFrame:
        """Add a ``p_<category>`` probability for each category and a ``rejected`` flag.

        A row is rejected if any category in ``reject`` (all by default) scores strictly above
        ``threshold``. Features are binary, so toxic words are not diluted in long texts. Null texts
        are scored as empty, and duplicate rows get the same scores. Existing columns with the
        output names are overwritten and others are preserved. Empty input returns no rows.
        """

        @F.arrow_udf("array<double>")
        def toxicity(texts: pa.Array) -> pa.Array:
            return to_list_array(
                np.concatenate(
                    [self.probabilities(chunk) for chunk in iter_chunks(texts)]
                )
            )

        probs = {
            name: F.col("chances")[index] for index, name in enumerate(self.categories)
        }
        reject_probs = [probs[name] for name in reject or self.categories]
        return unwrap_rows(
            wrap_rows(docs, chances=toxicity(sanitized_text())),
            **{f"p_{name}": prob for name, prob in probs.items()},
            rejected=F.array_max(F.array(*reject_probs)) > threshold,
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per category."""
        rows = binary_token_features(texts)
        probs = np.empty((len(texts), 0))
        for model in self.links:
            probs = np.column_stack([probs, _predict_probability(model, rows, probs)])
        return probs


def fit_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    *,
    folds: int = 3,
    max_examples: int = 10_000,
    learner: Ftrl = LEARNER,
    seed: int = 42,
) -> ToxicityChain:
    """Fit one stage for each of ``categories``, in order. Each is a 0/1 column of ``labels``.

    At most ``max_examples`` labelled documents are used. Rare labels are the most informative, so
    the sample is balanced across label combinations as far as the data allows, and the predicted
    probabilities reflect that distribution. A null label excludes the document from that stage
    only. A stage with no training examples predicts 0.5 for every text.
    """
    sample = _sample_labelled_docs(docs, labels, categories, max_examples, seed).select(
        F.floor(deterministic_uniform(seed + 1) * folds).cast("int").alias("fold"),
        deterministic_uniform(seed + 2).alias("order"),
        sanitized_text().alias("text"),
        "truths",
        F.array().cast("array<double>").alias("inputs"),
    )
    sample = materialise(sample, "toxicity")
    models = []
    for stage in range(len(categories)):
        is_last = stage == len(categories) - 1
        *fold_models, model = _fit_chain_stage(
            sample, stage, 0 if is_last else folds, learner
        )
        models.append(model)
        if not is_last:
            extended = sample.withColumn(
                "inputs", F.array_append("inputs", predict_out_of_fold(fold_models))
            )
            sample = materialise(extended, "toxicity")
    return ToxicityChain(tuple(categories), tuple(models))


def predict_out_of_fold(models: Sequence[LinearModel]) -> Column:
    """Predict each example's probability using the model fitted without its ``fold``."""

    @F.arrow_udf("double")
    def predict_batch(texts: pa.Array, inputs: pa.Array, folds: pa.Array) -> pa.Array:
        rows = Sparse.stacked(map(binary_token_features, iter_chunks(texts)))
        prev_probs = to_matrix(inputs, len(models[0].dense_weights) - 1)
        probs = np.stack(
            [_predict_probability(model, rows, prev_probs) for model in models]
        )
        return pa.array(probs[folds.to_numpy(), np.arange(len(texts))])

    return predict_batch("text", "inputs", "fold")


def binary_token_features(texts: pa.Array | pa.ChunkedArray) -> Sparse:
    """Build binary features for each text's words, symbol runs and stems with multiple forms.

    Inflected and compound toxic words are too sparse in the labelled data to learn individually,
    so their stem is learned instead. A single form is not enough, as benign words can share a stem.
    """
    rows, words, stems = token_hashes(texts, STEM_LENGTH)
    _, unique_idx = np.unique(words ^ splitmix64(rows), return_index=True)
    rows = rows[unique_idx]
    words = words[unique_idx]
    stems = stems[unique_idx]
    _, stem_idx, n_forms = np.unique(
        stems ^ splitmix64(rows), return_index=True, return_counts=True
    )
    multi_form = stem_idx[n_forms > 1]
    features = np.append(
        words % STEM_FEATURE_OFFSET,
        STEM_FEATURE_OFFSET + stems[multi_form] % STEM_FEATURE_OFFSET,
    )
    counts = Sparse.counted(
        len(texts), np.append(rows, rows[multi_form]), features, FEATURE_BITS
    )
    return counts._replace(values=np.ones_like(counts.values))


def select_predictive_features(rows: Sparse, targets: np.ndarray) -> Sparse:
    """Keep the features that a G-test finds significantly more frequent in positive examples.

    Otherwise, thousands of small noisy weights would accumulate in long texts, and benign words
    could outweigh toxic ones.
    """
    is_positive = targets[:, 1] > 0.5
    features, doc_freq = np.unique(rows.features, return_counts=True)
    in_positive = np.repeat(is_positive, np.diff(rows.offsets))
    candidates, pos_freq = np.unique(rows.features[in_positive], return_counts=True)
    doc_freq = doc_freq[np.searchsorted(features, candidates)]

    n_examples = len(targets)
    n_pos = is_positive.sum()
    neg_freq = doc_freq - pos_freq
    observed = np.array(
        [[pos_freq, neg_freq], [n_pos - pos_freq, n_examples - n_pos - neg_freq]]
    )
    expected = observed.sum(axis=0) * observed.sum(axis=1, keepdims=True) / n_examples
    ratios = np.divide(
        observed, expected, out=np.ones(expected.shape), where=observed > 0
    )
    g_statistic = 2 * (observed * np.log(ratios)).sum(axis=(0, 1))
    selected = candidates[
        (g_statistic >= MIN_ASSOCIATION) & (pos_freq > expected[0, 0])
    ]
    return rows.where(np.isin(rows.features, selected))


def _prepare_training_rows(
    rows: Sparse, targets: np.ndarray
) -> tuple[Sparse, np.ndarray]:
    """Select features, then add a word-only copy of each positive example with words and stems.

    Otherwise, stems would absorb their words' weight and texts with a single form would be missed.
    """
    rows = select_predictive_features(rows, targets)
    row_ids = offsets_to_segment_ids(rows.offsets)
    is_stem = rows.features >= STEM_FEATURE_OFFSET
    mixed_ids = np.intersect1d(row_ids[is_stem], row_ids[~is_stem])
    source_ids = np.sort(
        np.append(np.arange(len(targets)), mixed_ids[targets[mixed_ids, 1] > 0.5])
    )
    augmented = rows.take(source_ids)
    is_copy = np.diff(source_ids, prepend=-1) == 0
    is_masked = is_copy[offsets_to_segment_ids(augmented.offsets)] & (
        augmented.features >= STEM_FEATURE_OFFSET
    )
    return augmented.where(~is_masked), source_ids


def _sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int,
    seed: int,
) -> DataFrame:
    label_array = F.array(*(F.col(name).cast("double") for name in categories)).alias(
        "truths"
    )
    labelled = labels.select("doc_id", label_array).where(
        F.exists("truths", F.isnotnull)
    )
    matched = materialise(
        labelled.join(docs.select("doc_id"), "doc_id", "semi"), "labels"
    )
    strata = matched.groupBy("truths").agg(F.count("*").alias("peers"))
    candidates = skew_safe_join(
        matched, strata, ["truths"], "doc_id", small=is_small(strata)
    )
    sample = stratified_sample(docs, candidates, F.col("peers"), max_examples, seed)
    # Duplicate texts would count as independent examples and leak across folds.
    return deduplicate_by(sample, "text")


def _fit_chain_stage(
    sample: DataFrame, stage: int, folds: int, learner: Ftrl
) -> list[LinearModel]:
    """Fit one model per held-out fold, followed by a final model on all examples."""
    label = F.col("truths")[stage]
    examples = (
        sample.where(label.isNotNull())
        .withColumn("model", F.explode(F.lit(list(range(folds + 1)))))
        .where((F.col("model") == folds) | (F.col("model") != F.col("fold")))
        .withColumns({"part": F.lit(0), "target": F.array(1 - label, label)})
    )
    return learner.fit(
        examples,
        binary_token_features,
        classes=2,
        models=folds + 1,
        inputs=stage,
        revise=_prepare_training_rows,
    )


def _predict_probability(
    model: LinearModel, rows: Sparse, prev_probs: np.ndarray
) -> np.ndarray:
    return softmax(model.logits(rows, prev_probs))[:, 1]
