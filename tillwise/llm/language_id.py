"""Language identification from TF-IDF character n-grams, with calibrated probabilities."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.features import Sparse, character_ngrams, iter_chunks, sanitized_text
from tillwise.llm.frames import materialise, unwrap_rows, wrap_rows
from tillwise.llm.linear import (
    Ftrl,
    LinearModel,
    to_training_examples,
    to_list_array,
    deterministic_uniform,
    stratified_sample,
)
from tillwise.llm.texts import segment_sums

UNDETERMINED = "und"
LONGEST_NGRAM = 3
FEATURE_BITS = 18

# Together with the feature count, this bounds the size of the model sent to every task.
MAX_LANGUAGES = 256

EXAMPLES_PER_PARTITION = 1_500
CALIBRATION_FRACTION = 0.15
TEMPERATURES = np.geomspace(0.05, 20, 241)
LEARNER = Ftrl(rate=2.0, l1=0.01, l2=0.01)


@dataclass(frozen=True)
class TfIdf:
    """Converts texts to L2-normalised n-gram TF-IDF vectors with sublinear term frequency."""

    idf: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, num_docs: int) -> "TfIdf":
        """Compute IDF weights from n-gram document frequencies over all ``num_docs`` documents."""

        def count_doc_freqs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            doc_freqs = np.zeros(1 << FEATURE_BITS, np.int64)
            for batch in batches:
                for chunk in iter_chunks(batch["text"]):
                    np.add.at(doc_freqs, _extract_ngrams(chunk).features, 1)
            seen_features = np.flatnonzero(doc_freqs)
            yield pa.record_batch(
                {"feature": seen_features, "holders": doc_freqs[seen_features]}
            )

        partial_counts = docs.select("text").mapInArrow(
            count_doc_freqs, "feature long, holders long"
        )
        total_counts = (
            partial_counts.groupBy("feature")
            .agg(F.sum("holders").alias("holders"))
            .toArrow()
        )
        doc_freqs = np.zeros(1 << FEATURE_BITS)
        doc_freqs[total_counts["feature"].to_numpy()] = total_counts[
            "holders"
        ].to_numpy()
        return cls((1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32))

    def __call__(self, texts: pa.Array | pa.ChunkedArray) -> Sparse:
        counts = _extract_ngrams(texts)
        values = (1 + np.log(counts.values)) * self.idf[counts.features]
        norms = np.sqrt(segment_sums(values**2, counts.offsets)).astype(np.float32)
        return counts._replace(
            values=values / np.repeat(norms, np.diff(counts.offsets))
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language classifier whose logits are divided by ``temperature``."""

    languages: tuple[str, ...]
    tf_idf: TfIdf
    model: LinearModel
    temperature: float = 1.0

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its probability ``score``, using only the full ``text``.

        Null texts and texts without letters get ``und`` and 0, as do all texts if the model has no
        languages. Ties go to the first language in code point order. Duplicate rows get the same
        prediction. Existing ``lang_pred`` and ``score`` columns are replaced; others are preserved.
        """
        can_predict = _has_letter() & F.lit(bool(self.languages))
        scored = wrap_rows(
            docs, logits=F.when(can_predict, self._logits(sanitized_text()))
        )
        max_logit = F.array_max("logits")
        exp_logits = F.transform(
            "logits", lambda logit: F.exp((logit - max_logit) / self.temperature)
        )
        exp_sum = F.aggregate(exp_logits, F.lit(0.0), lambda acc, x: acc + x)
        language = F.get(
            _language_array(self.languages),
            F.array_position("logits", max_logit).cast("int") - 1,
        )
        return unwrap_rows(
            scored,
            lang_pred=F.coalesce(language, F.lit(UNDETERMINED)),
            score=F.coalesce(1 / exp_sum, F.lit(0.0)),
        )

    def calibrated_on(self, examples: DataFrame) -> "LanguageIdentifier":
        """Return an identifier with its temperature fitted to texts and their ``label`` indexes.

        ``examples`` must be bounded in size because its logits are collected to the driver.
        """
        scored = examples.select(self._logits(F.col("text")), "label").collect()
        if not scored:
            return self
        logits, labels = map(np.array, zip(*sorted(scored), strict=True))
        return replace(self, temperature=fit_temperature(logits, labels))

    def _logits(self, text: Column) -> Column:
        @F.arrow_udf("array<double>")
        def language_logits(texts: pa.Array) -> pa.Array:
            chunk_logits = [
                self.model.logits(self.tf_idf(chunk)) for chunk in iter_chunks(texts)
            ]
            return to_list_array(np.concatenate(chunk_logits))

        return language_logits(text)


def fit_language_identifier(
    docs: DataFrame,
    *,
    max_examples: int = 12_000,
    learner: Ftrl = LEARNER,
    seed: int = 42,
) -> LanguageIdentifier:
    """Train on the documents that have a ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all of them. The weights and then the temperature are
    fitted on disjoint splits of a sample of at most ``max_examples``, balanced across languages as
    far as their document counts allow. A duplicate id is sampled only once.
    """
    labelled = docs.where(F.col("lang").isNotNull() & _has_letter())
    labelled = labelled.select("doc_id", "lang", sanitized_text().alias("text"))
    lang_counts = dict(
        sorted(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has over {MAX_LANGUAGES} values.")
    languages = tuple(lang_counts)
    num_docs = sum(lang_counts.values())
    num_classes = max(len(lang_counts), 1)
    tf_idf = TfIdf.fit(labelled, num_docs)

    label = (
        (F.array_position(_language_array(languages), F.col("lang")) - 1)
        .cast("int")
        .alias("label")
    )
    stratum_size = F.lit(list(lang_counts.values())).cast("array<long>")[F.col("label")]
    sample = stratified_sample(
        labelled, labelled.select("doc_id", label), stratum_size, max_examples, seed
    )
    sample = materialise(sample, "languages")
    is_holdout = (deterministic_uniform(seed + 3) < CALIBRATION_FRACTION) & (
        stratum_size * CALIBRATION_FRACTION >= 1
    )

    target = F.array(*(F.col("label") == class_id for class_id in range(num_classes)))
    num_partitions = math.ceil(min(num_docs, max_examples) / EXAMPLES_PER_PARTITION)
    examples = to_training_examples(
        sample.where(~is_holdout), target, num_partitions, seed
    )
    [model] = learner.fit(examples, tf_idf, num_classes)
    return LanguageIdentifier(languages, tf_idf, model).calibrated_on(
        sample.where(is_holdout)
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimises log loss.

    Labels are smoothed with one pseudo-observation. Otherwise a perfectly classified sample would
    push every prediction to full confidence.
    """
    num_examples, num_classes = logits.shape
    targets = (num_examples * np.eye(num_classes)[labels] + 1 / num_classes) / (
        num_examples + 1
    )

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return (
            np.logaddexp.reduce(scaled, axis=1) - (targets * scaled).sum(axis=1)
        ).sum()

    return float(min(TEMPERATURES, key=log_loss))


def _extract_ngrams(texts: pa.Array | pa.ChunkedArray) -> Sparse:
    return character_ngrams(texts, LONGEST_NGRAM, FEATURE_BITS)


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _language_array(languages: tuple[str, ...]) -> Column:
    return F.lit(list(languages)).cast("array<string>")
