import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    assert_preserves_other_columns,
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillwise.llm import toxicity
from tillwise.llm.features import Sparse, character_ngrams
from tillwise.llm.language_id import fit_temperature, fit_language_identifier
from tillwise.llm.linear import Ftrl, deterministic_uniform, stratified_sample, softmax
from tillwise.llm.quality import LabelModel, fit_quality_classifier
from tillwise.llm.tables import read_table
from tillwise.llm.toxicity import fit_toxicity_chain


@pytest.fixture(scope="module")
def awkward(spark):
    # The last text is deliberately invalid UTF-8.
    invalid_utf8_df = spark.sql(
        "SELECT 99L AS doc_id, CAST(X'61FF62' AS string) AS text"
    )
    return with_conflicting_columns(
        documents(spark, make_edge_case_rows()).union(invalid_utf8_df)
    )


@pytest.fixture(scope="module")
def abusive(spark):
    """Synthetic toxic documents: "grub" marks an insult, and an insult with "smash" is a threat."""
    rng = random.Random(0)
    flags = [(rng.random() < 0.3, rng.random() < 0.5) for _ in range(600)]
    rows = [
        (
            i,
            f"{generate_text(i, 40)} {'Grub ' * insult}{'smash' * violent}",
            int(insult),
            int(insult & violent),
        )
        for i, (insult, violent) in enumerate(flags)
    ]
    return documents(spark, rows, "insult int, threat int")


def fraction_matching(df, condition: str) -> float:
    return df.agg(F.avg(F.expr(condition).cast("int"))).first()[0]


def test_ftrl_recovers_true_weight_and_zeroes_noise_features():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(4_000, 6))
    y = rng.random(4_000) < 1 / (1 + np.exp(-2 * x[:, 0]))
    features = Sparse(np.arange(4_001) * 6, np.tile(np.arange(6), 4_000), x.ravel())
    learner = Ftrl(rate=1.0, l1=80, l2=0.1, epochs=2, min_updates=0)
    state = learner.accumulate(features, np.column_stack([~y, y]).astype(float))
    weights = learner.weights(
        state["z"].to_numpy(), state["precision"].to_numpy()
    ).reshape(6, 2)
    assert (
        weights[0, 1] - weights[0, 0] == pytest.approx(2, abs=0.4)
        and not weights[1:].any()
    )


def test_stratified_sample_respects_size_limit_with_duplicate_rows(spark):
    docs = documents(spark, [(i // 5, "text") for i in range(500)] + [(None, "text")])
    ids = [
        row.doc_id
        for row in stratified_sample(
            docs, docs.select("doc_id"), F.lit(100), 50, 1
        ).collect()
    ]
    assert 0 < len(ids) == len(set(ids)) <= 50


def test_ngrams_do_not_cross_document_boundaries():
    counts = character_ngrams(pa.array(["aAa", "", "é", "aa"]), longest=3, bits=18)
    counts_per_doc = np.split(counts.values, counts.offsets[1:-1])
    assert [sorted(doc_counts) for doc_counts in counts_per_doc] == [
        [1, 2, 3],
        [],
        [1],
        [1, 2],
    ]


def test_calibration_recovers_temperature_of_overconfident_logits():
    rng = np.random.default_rng(0)
    logits = 2 * rng.normal(size=(5_000, 3))
    labels = (softmax(logits).cumsum(axis=1) < rng.random((5_000, 1))).sum(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_language_id_handles_held_out_and_edge_case_documents(
    spark, medium_dir, awkward
):
    docs = read_table(spark, medium_dir, "documents")
    identifier = fit_language_identifier(docs.where("doc_id % 2 = 0"))
    test_predictions = identifier.predict(docs.where("doc_id % 2 = 1"))
    accuracy = fraction_matching(test_predictions, "lang = lang_pred")
    assert (
        accuracy > 0.98
        and abs(test_predictions.agg(F.avg("score")).first()[0] - accuracy) < 0.03
    )

    predictions = identifier.predict(awkward)
    assert_preserves_other_columns(predictions, replaced=["score"])
    for row in predictions.select(
        F.trim("text").alias("text"), "lang_pred", "score"
    ).collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (identifier.languages if has_letter else ["und"])
        assert 0.25 <= row.score <= 1 if has_letter else row.score == 0


def test_language_id_learns_rare_language_from_small_sample_and_uses_full_text(spark):
    greek = ("πα", "λο", "μι", "ξε")
    rows = [(i, generate_text(i, 20), "common") for i in range(1_000)] + [
        (2_000, None, "none")
    ]
    rows += [(1_000 + i, generate_text(i, 20, greek), "rare") for i in range(20)] + [
        (2_001, "x", None)
    ]
    identifier = fit_language_identifier(
        documents(spark, rows, "lang string"), max_examples=40
    )
    assert identifier.languages == ("common", "rare")
    mostly_rare_df = documents(
        spark, [(1, f"{generate_text(5, 3)} {generate_text(6, 5_000, greek)}")]
    )
    assert identifier.predict(mostly_rare_df).first().lang_pred == "rare"


def test_later_chain_stages_use_earlier_predictions(abusive, awkward, spark):
    train_df = abusive.where("doc_id < 450")
    test_df = abusive.where("doc_id >= 450")
    partial_labels = train_df.withColumn(
        "threat", F.when(F.col("doc_id") > 20, F.col("threat"))
    )
    chain = fit_toxicity_chain(train_df, partial_labels, ["insult", "threat"])
    scored = chain.score(test_df, reject=["threat"])
    assert (
        fraction_matching(
            scored, "(p_insult > 0.5) = (insult = 1) AND rejected = (threat = 1)"
        )
        == 1
    )
    assert chain.links[1].dense_weights[1, 1] > 0

    long_toxic_df = documents(spark, [(1, f"{generate_text(7, 50_000)} GRUB")])
    assert chain.score(long_toxic_df).first().rejected
    assert fraction_matching(chain.score(awkward), "rejected") == 0
    assert_preserves_other_columns(chain.score(awkward), replaced=[])


def test_toxicity_chain_generalizes_to_unseen_word_forms(spark):
    # Synthetic toxic terms: compounds of "grubb", each of which occurs in only one document.
    def make_text(i: int) -> str:
        return generate_text(i, 40) + (f" grubb{i}a grubb{i}b" if i % 5 == 0 else "")

    docs = documents(
        spark, [(i, make_text(i), int(i % 5 == 0)) for i in range(400)], "insult int"
    )
    train_df = docs.where("doc_id < 300")
    test_df = docs.where("doc_id >= 300")
    chain = fit_toxicity_chain(train_df, train_df, ["insult"])
    assert fraction_matching(chain.score(test_df), "rejected = (insult = 1)") == 1
    single_form_df = documents(
        spark, [(1, f"grubby {generate_text(1, 40)} grubby"), (2, "grubbed")]
    )
    assert fraction_matching(chain.score(single_form_df), "rejected") == 0


def test_positive_examples_are_augmented_with_copies_without_stem_features():
    # Synthetic toxic terms: two forms of "grubb".
    features = toxicity.binary_token_features(
        pa.array(["grubby grubbed"] * 20 + ["fine", ""] * 20)
    )
    augmented, source_indexes = toxicity._prepare_training_rows(
        features, np.eye(2)[[1] * 20 + [0] * 40]
    )
    assert np.bincount(source_indexes).tolist() == [2] * 20 + [1] * 40
    assert np.diff(augmented.offsets).tolist() == [3, 2] * 20 + [0] * 40


def test_out_of_fold_predictions_do_not_leak_labels(spark):
    rows = [
        (i, "grub" if i < 20 else "fine", i // 40, [float(i < 20)]) for i in range(120)
    ]
    sample = documents(spark, rows, "fold int, truths array<double>").withColumns(
        {"order": deterministic_uniform(1), "inputs": F.array().cast("array<double>")}
    )
    *fold_models, full_model = toxicity._fit_chain_stage(sample, 0, 3, toxicity.LEARNER)
    insults = sample.where("text = 'grub'")
    assert insults.select(toxicity.predict_out_of_fold(fold_models)).first()[0] < 0.5
    assert (
        insults.select(toxicity.predict_out_of_fold([full_model] * 3)).first()[0] > 0.5
    )


def test_label_model_em_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.5])
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((20_000, 5)) < accuracies, true_labels, -true_labels)
    votes[rng.random(votes.shape) < 0.3] = 0
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.03)
    assert model.prior[1] == pytest.approx(0.7, abs=0.03)


def test_quality_classifier_matches_held_out_manual_labels(spark, medium_dir, awkward):
    docs = read_table(spark, medium_dir, "documents")
    labels = read_table(spark, medium_dir, "labels").withColumnRenamed(
        "quality", "truth"
    )
    classifier = fit_quality_classifier(docs)
    eval_df = classifier.score(docs).join(labels, "doc_id")
    assert fraction_matching(eval_df.where("truth = 1"), "kept") > 0.98
    assert fraction_matching(eval_df.where("truth = 0"), "kept") < 0.1

    scored = classifier.score(awkward)
    assert_preserves_other_columns(scored, replaced=["kept"])
    assert (
        fraction_matching(
            scored.where("doc_id IN (1, 2, 3)"), "quality = 0 AND NOT kept"
        )
        == 1
    )
    assert fraction_matching(scored, "coalesce(quality BETWEEN 0 AND 1, false)") == 1


def test_models_fit_on_edge_case_rows(awkward):
    labelled = awkward.withColumns({"lang": F.lit("xx"), "toxic": F.lit(0)})
    row_count = awkward.count()
    assert (
        fit_quality_classifier(awkward).score(awkward).where("quality >= 0").count()
        == row_count
    )
    assert (
        fraction_matching(
            fit_toxicity_chain(awkward, labelled, ["toxic"]).score(awkward), "rejected"
        )
        == 0
    )
    predictions = (
        fit_language_identifier(labelled).predict(awkward).select("lang_pred", "score")
    )
    assert set(predictions.collect()) == {("xx", 1), ("und", 0)}


def test_models_fitted_on_empty_input_reject_no_documents(spark):
    empty_df = documents(spark, [], "lang string, toxic int")
    single_doc_df = documents(spark, [(1, "a text")])
    identifier = fit_language_identifier(empty_df)
    chain = fit_toxicity_chain(empty_df, empty_df, ["toxic"])
    classifier = fit_quality_classifier(empty_df)
    assert identifier.predict(single_doc_df).first().lang_pred == "und"
    assert (
        not chain.score(single_doc_df).first().rejected
        and classifier.score(single_doc_df).first().kept
    )
    for transform in (identifier.predict, chain.score, classifier.score):
        assert transform(empty_df).collect() == []
