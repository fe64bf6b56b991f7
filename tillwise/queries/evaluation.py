"""Queries that evaluate stored model scores and individual features."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.models.settings import STACK_BASES
from tillwise.operators import evaluation, isotonic
from tillwise.operators.features import ENRICHED_FEATURES
from tillwise.queries import inputs
from tillwise.queries.features import FEATURE_VECTORS_SQL, enriched_features
from tillwise.sources.tables import read_table


def threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positives and negatives per model and score, with cumulative counts at or above it."""
    return evaluation.threshold_counts(inputs.read_holdout_scores(spark, data_dir))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's exact AUC, average precision and Brier score."""
    return evaluation.leaderboard(inputs.read_holdout_scores(spark, data_dir))


def best_model_and_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by AUC and report their gains over the forest baseline."""
    return evaluation.rank_models(model_leaderboard(spark, data_dir))


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's ROC curve, dropping redundant intermediate points."""
    return evaluation.roc_points(inputs.read_holdout_scores(spark, data_dir))


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed repurchase rates in ten equal-width score bins."""
    return evaluation.calibration(inputs.read_holdout_scores(spark, data_dir)).drop(
        "brier"
    )


def isotonic_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a monotonic mapping from scores to calibrated probabilities for each model."""
    return isotonic.isotonic_recalibration(inputs.read_holdout_scores(spark, data_dir))


def fold_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each base model's per-fold and mean AUC from stored out-of-fold scores."""
    fold_scores_df = read_table(spark, data_dir, "fold_scores")
    return evaluation.fold_auc(
        evaluation.unpivot_scores(fold_scores_df, list(STACK_BASES))
    )


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate AUC of each of the 30 features against the repurchase label."""
    return evaluation.single_feature_auc(
        enriched_features(spark, data_dir), ENRICHED_FEATURES
    )


SCORED_CTE = (
    "scored AS (SELECT * FROM holdout_scores WHERE p IS NOT NULL AND y IS NOT NULL)"
)

# Mann-Whitney form of AUC. Requires columns ``y`` and ``mid_rank`` (ranked by ascending score).
_RANK_SUM_AUC_SQL = """
    (sum(y * mid_rank) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0)
"""
_MID_RANK_SQL = "(rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank"

THRESHOLD_COUNTS_SQL = f"""
    WITH {SCORED_CTE}
    SELECT model, p, count(*) FILTER (y = 1) AS pos, count(*) FILTER (y = 0) AS neg,
        CAST(sum(pos) OVER falling AS BIGINT) AS tp, CAST(sum(neg) OVER falling AS BIGINT) AS fp
    FROM scored GROUP BY model, p WINDOW falling AS (PARTITION BY model ORDER BY p DESC)
"""

MODEL_LEADERBOARD_SQL = f"""
    WITH {SCORED_CTE}
    SELECT model, count(*) AS n, count(*) FILTER (y = 1) AS positives, {_RANK_SUM_AUC_SQL} AS auc,
        avg(precision_here) FILTER (y = 1) AS ap, avg((p - y) ** 2) AS brier
    FROM (
        SELECT *, {_MID_RANK_SQL},
            avg(y) OVER (PARTITION BY model ORDER BY p DESC) AS precision_here
        FROM scored WINDOW rising AS (PARTITION BY model ORDER BY p)
    )
    GROUP BY model
"""

BEST_MODEL_AND_GAIN_SQL = f"""
    WITH board AS ({MODEL_LEADERBOARD_SQL}), forest AS (SELECT * FROM board WHERE model = 'forest')
    SELECT model, auc, CAST(row_number() OVER (ORDER BY auc DESC NULLS LAST, model) AS INT) AS rank,
        rank = 1 AND auc IS NOT NULL AS is_best, auc - (SELECT auc FROM forest) AS auc_gain,
        ap - (SELECT ap FROM forest) AS ap_gain, brier - (SELECT brier FROM forest) AS brier_change
    FROM board
"""

ROC_POINTS_SQL = f"""
    WITH counts AS ({THRESHOLD_COUNTS_SQL}),
    corners AS (
        SELECT model, p, fp / nullif(sum(neg) OVER whole, 0) AS fpr,
            tp / nullif(sum(pos) OVER whole, 0) AS tpr
        FROM counts
        WINDOW whole AS (PARTITION BY model), falling AS (whole ORDER BY p DESC)
        QUALIFY row_number() OVER falling = 1
            OR lead([pos, neg]) OVER falling IS DISTINCT FROM [pos, neg]
    )
    SELECT model, row_number() OVER (PARTITION BY model ORDER BY p DESC) AS point_no,
        p AS threshold, fpr, tpr
    FROM corners
    UNION ALL SELECT model, 0, NULL, 0 * max(fpr), 0 * max(tpr) FROM corners GROUP BY model
"""

CALIBRATION_WITH_BRIER_SQL = f"""
    WITH {SCORED_CTE}
    SELECT model, CAST(len(list_filter(range(1, 10), lambda i: i * 0.1::DOUBLE < p)) AS INT) AS bin,
        count(*) AS n, avg(p) AS mean_p, avg(y) AS rate, avg((p - y) ** 2) AS brier
    FROM scored GROUP BY 1, 2
"""

CALIBRATION_BINS_SQL = f"SELECT * EXCLUDE (brier) FROM ({CALIBRATION_WITH_BRIER_SQL})"

FOLD_AUC_SQL = f"""
    WITH long AS (
        SELECT fold, y, unnest(['boost_leaf', 'boost_depth', 'forest']) AS model,
            unnest([p_boost_leaf, p_boost_depth, p_forest]) AS p
        FROM fold_scores
    ),
    folds AS (
        SELECT model, fold, count(*) AS n, {_RANK_SUM_AUC_SQL} AS auc
        FROM (
            SELECT *, {_MID_RANK_SQL} FROM long WHERE p IS NOT NULL
            WINDOW rising AS (PARTITION BY model, fold ORDER BY p)
        )
        GROUP BY model, fold
    )
    SELECT *, avg(auc) OVER (PARTITION BY model) AS mean_auc FROM folds
"""

SINGLE_FEATURE_AUC_SQL = f"""
    WITH cells AS (
        SELECT repurchase AS y, unnest({list(ENRICHED_FEATURES)}) AS feature, unnest(features) AS x
        FROM ({FEATURE_VECTORS_SQL})
    ),
    ranked AS (
        SELECT *, {_MID_RANK_SQL} FROM cells
        WINDOW rising AS (PARTITION BY feature ORDER BY round(x, 8))
    )
    SELECT feature, {_RANK_SUM_AUC_SQL} AS auc, avg(x) FILTER (y = 1) AS mean_positive,
        avg(x) FILTER (y = 0) AS mean_negative
    FROM (SELECT unnest({list(ENRICHED_FEATURES)}) AS feature) LEFT JOIN ranked USING (feature)
    GROUP BY feature
"""
