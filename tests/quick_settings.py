"""Lightweight test settings: models and search spaces with few trees, and low row thresholds."""

import pytest
from tillwise.models.settings import ModelConfig
from tillwise.operators import isotonic, lookup, ordering

STACK_BASES = {
    "forest": ModelConfig("forest", {"trees": 10, "depth": 4}),
    "boost_depth": ModelConfig(
        "boost_depth", {"trees": 10, "depth": 2, "row_share": 0.8}
    ),
    "boost_leaf": ModelConfig(
        "boost_leaf", {"trees": 10, "leaves": 4, "col_share": 0.5}
    ),
}
BASELINES = {"logistic": ModelConfig("logistic"), **STACK_BASES}

PARAM_GRID = {"trees": (5, 10), "leaves": (2, 8), "rate": (0.1,), "row_share": (0.7,)}


def lower_size_thresholds(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower size thresholds so small inputs exercise the large-table code paths."""
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 7)
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(isotonic, "SCORES_PER_STRETCH", 5)
    monkeypatch.setattr(isotonic, "WIDENING", 4)
