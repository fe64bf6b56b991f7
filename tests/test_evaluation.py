import random

import numpy as np
import pandas as pd
import pytest
from tests.comparison import assert_rows_equal
from tillwise.operators import campaigns, evaluation
from tillwise.queries.evaluation import isotonic_recalibration
from tillwise.sources.tables import SCHEMAS, read_table, create_local_df

EXAMPLE_SCORES = [(0.9, 1), (0.8, 0), (0.8, 1), (0.4, 1), (0.3, 0), (0.1, 0)]


def make_single_model_scores(spark, score_label_pairs):
    rows = [
        ("m", customer_id, score, label)
        for customer_id, (score, label) in enumerate(score_label_pairs)
    ]
    return create_local_df(spark, rows, SCHEMAS["holdout_scores"])


def test_leaderboard_matches_hand_computed_metrics(spark):
    leaderboard_df = evaluation.leaderboard(
        make_single_model_scores(spark, EXAMPLE_SCORES)
    )
    assert_rows_equal(
        leaderboard_df, [("m", 6, 3, 0.833333, 0.805556, 0.191667)], tolerance=1e-6
    )


def test_roc_curve_drops_collinear_points(spark):
    roc_df = evaluation.roc_points(
        make_single_model_scores(spark, [(0.9, 1), (0.8, 1), (0.7, 1), (0.6, 0)])
    )
    expected = [(0, None, 0, 0), (1, 0.9, 0, 1 / 3), (2, 0.7, 0, 1), (3, 0.6, 1, 1)]
    assert [
        tuple(row) for row in roc_df.drop("model").orderBy("point_no").collect()
    ] == expected


def test_unprofitable_campaign_targets_no_customers(spark):
    scores_df = make_single_model_scores(spark, [(0.9, 0), (0.8, 1), (0.2, 0)])
    thresholds_df = campaigns.campaign_thresholds(scores_df, costs=[10, 50]).drop(
        "model"
    )
    assert_rows_equal(thresholds_df, [(10, 0.8, 2, 1, 80), (50, None, 0, 0, 0)])


def test_recalibration_of_empty_scores_returns_no_rows(spark, empty_dir):
    assert isotonic_recalibration(spark, empty_dir).collect() == []
