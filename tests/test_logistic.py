from datetime import date

import numpy as np
import pytest
from tests.samples import SYNTHETIC_FEATURES
from tillwise.models import logistic
from tillwise.models.learners import build_training_set
from tillwise.operators.features import BASE_FEATURES
from tillwise.queries import features
from tillwise.sources.tables import read_table

BASE = list(BASE_FEATURES)
BASE_MODELS = ["p_boost_leaf", "p_boost_depth", "p_forest"]


def test_constant_feature_has_unit_scale_and_zero_weight(planted_split):
    model = logistic.fit_logistic(build_training_set(planted_split, SYNTHETIC_FEATURES))
    assert model.scalings["flat"].scale == 1 and model.weights["flat"] == pytest.approx(
        0, abs=1e-9
    )


def test_fallback_solver_matches_newton_weights(planted_split, monkeypatch, caplog):
    training_set = build_training_set(planted_split, SYNTHETIC_FEATURES)
    newton_model = logistic.fit_logistic(training_set)
    monkeypatch.setattr(logistic, "MAX_NEWTON_STEPS", 1)
    assert logistic.fit_logistic(training_set).weights == pytest.approx(
        newton_model.weights, abs=1e-5
    )
    assert "falling back" in caplog.text


def test_model_save_load_round_trip(spark, planted_split, tmp_path):
    model = logistic.fit_logistic(build_training_set(planted_split, SYNTHETIC_FEATURES))
    model.save(spark, str(tmp_path / "model.json"))
    assert (
        logistic.LogisticModel.load(spark, str(tmp_path / "model.json")).terms()
        == model.terms()
    )
