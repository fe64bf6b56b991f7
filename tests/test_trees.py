import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.samples import SYNTHETIC_FEATURES, SYNTHETIC_SCHEMA, make_synthetic_customers
from tillwise.models.learners import fit, build_training_set
from tillwise.models.settings import BINS, ModelConfig, warn_unsupported_params
from tillwise.sources.tables import create_local_df

SETTINGS = [
    ModelConfig("forest", {"trees": 30, "depth": 5, "col_share": 0.7}),
    ModelConfig(
        "boost_depth", {"trees": 50, "depth": 3, "rate": 0.1, "row_share": 0.8}
    ),
    ModelConfig(
        "boost_leaf", {"trees": 40, "leaves": 12, "rate": 0.1, "col_share": 0.7}
    ),
]


@pytest.fixture(scope="module")
def training(planted_split):
    return build_training_set(planted_split, SYNTHETIC_FEATURES)


def score_holdout(model, split_df):
    return model.score(split_df.where("is_test")).toPandas().sort_values("customer_id")


@pytest.mark.parametrize("setting", SETTINGS, ids=lambda setting: setting.family)
def test_tree_models_outperform_single_feature_baseline(spark, training, setting):
    model = fit(training, setting)
    # Use a larger sample: on the 300 holdout customers, AUC varies by almost 0.01 across seeds.
    unseen_df = create_local_df(
        spark, make_synthetic_customers(5200)[1200:], SYNTHETIC_SCHEMA
    )
    scored = model.score(unseen_df).toPandas()
    labels = scored["repurchase"]
    assert (
        brute_force.auc(scored["p"], labels)
        > brute_force.auc(scored["signal"], labels) + 0.03
    )
    assert (
        scored["p"].between(0, 1).all()
        and abs(scored["p"].mean() - labels.mean()) < 0.05
    )

    importances = model.importances()
    assert sum(importances.values()) == pytest.approx(1) and importances["flat"] == 0
    assert importances["noise"] < min(importances["signal"], importances["bump"])


@pytest.mark.parametrize("setting", SETTINGS[:2], ids=lambda setting: setting.family)
def test_fit_is_independent_of_row_order_and_holdout_data(
    planted_split, training, setting
):
    perturbed_df = planted_split.repartition(7).withColumns(
        {
            "repurchase": F.expr("if(is_test, 1 - repurchase, repurchase)"),
            "signal": F.expr("if(is_test, 0, signal)"),
        }
    )
    perturbed_training = build_training_set(perturbed_df, SYNTHETIC_FEATURES)
    models = (fit(training, setting), fit(perturbed_training, setting))
    first, second = (score_holdout(model, planted_split) for model in models)
    assert first["p"].tolist() == second["p"].tolist()


@pytest.mark.parametrize("row_share", [0.8, 1.0])
def test_each_boosting_round_adds_one_tree_at_configured_learning_rate(
    training, row_share
):
    params = {"trees": 25, "depth": 2, "rate": 0.01, "row_share": row_share}
    gbt_model = fit(training, ModelConfig("boost_depth", params)).model
    assert len(gbt_model.trees) == 25 and gbt_model.treeWeights[1:] == [0.01] * 24


def test_leaf_limit_is_rounded_up_to_tree_depth_and_reported(training):
    setting = ModelConfig("boost_leaf", {"trees": 5, "leaves": 12})
    leaf_counts = [
        (tree.numNodes + 1) // 2 for tree in fit(training, setting).model.trees
    ]
    assert 8 < max(leaf_counts) <= 16 and "16" in setting.unhonoured()["leaves"]
    depths = [
        ModelConfig("boost_leaf", {"leaves": n}).tree_depth for n in (31, 32, 63, 127)
    ]
    assert depths == [5, 5, 6, 7]


def test_max_bins_is_configurable(training):
    for params, bins in (({}, BINS), ({"bins": 200}, 200)):
        setting = ModelConfig("forest", {"trees": 2, "depth": 2, **params})
        assert fit(training, setting).groves[0].model.getMaxBins() == bins > 32
        assert str(bins) in setting.unhonoured()["bins"]


def test_deep_forest_is_split_into_subforests_with_different_trees(training):
    first, second = fit(
        training, ModelConfig("forest", {"trees": 51, "depth": 10})
    ).groves
    assert (first.model.getNumTrees, second.model.getNumTrees) == (26, 25)
    assert (first.weight, second.weight) == (26 / 51, 25 / 51)
    assert (
        first.model.trees[0].featureImportances
        != second.model.trees[0].featureImportances
    )


def test_higher_positive_class_weight_increases_scores(planted_split, training):
    low_weight_mean, high_weight_mean = (
        score_holdout(fit(training, ModelConfig("boost_depth", params)), planted_split)[
            "p"
        ].mean()
        for params in (
            {"trees": 20, "depth": 2, "pos_weight": weight} for weight in (0.5, 2)
        )
    )
    assert high_weight_mean > low_weight_mean + 0.15


def test_single_class_training_set_gives_constant_score(planted_split):
    model = fit(
        build_training_set(planted_split.where("repurchase = 0"), SYNTHETIC_FEATURES),
        SETTINGS[0],
    )
    assert set(score_holdout(model, planted_split)["p"]) == {0}
    assert set(model.importances().values()) == {0}


def test_unsupported_params_are_reported(caplog):
    setting = ModelConfig(
        "boost_leaf", {"leaves": 63, "l1": 0, "l2": 0.5, "rate": 0.1, "colour": 3}
    )
    assert set(setting.unhonoured()) == {"leaves", "l2", "colour", "rate", "bins"}
    warn_unsupported_params([setting, setting])
    assert caplog.text.count("boost_leaf l2 ignored") == 1
    assert set(ModelConfig("forest", {"min_split": 6, "min_leaf": 3}).unhonoured()) == {
        "bins"
    }
    assert (
        "min_split"
        in ModelConfig("forest", {"min_split": 7, "min_leaf": 3}).unhonoured()
    )
    assert ModelConfig("logistic").unhonoured() == {}


def test_col_share_of_one_selects_all_features():
    assert ModelConfig("forest", {"col_share": 1}).feature_subset == "1.0"


def test_unknown_model_family_is_rejected():
    with pytest.raises(ValueError, match="Unknown model family"):
        ModelConfig("shrub")
