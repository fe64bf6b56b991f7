"""Exact quality measures for tables of predictions ``p`` and outcomes ``y``.

Rows that lack either are ignored. All models are measured in the same jobs, and ``by`` names the
non-null columns that tell them apart.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.scores import (
    CALIBRATION_BINS,
    calibration_bin,
    is_scored,
    squared_error,
)
from tillwise.operators.labels import LABEL
from tillwise.operators.ordering import with_row_index, with_running_aggregates
from tillwise.sources.tables import create_local_df
from tillwise.storage import checkpoint_df

BY_MODEL = ("model",)
BASELINE_MODEL = "forest"

# Features are compared at this many decimals, so that rounding noise does not break a tie.
FEATURE_DECIMALS = 8


def class_counts(scores: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """The positives ``pos`` and negatives ``neg`` at each distinct score."""
    return (
        scores.where(is_scored())
        .groupBy(*by, "p")
        .agg(
            F.count_if(F.col("y") == 1).alias("pos"),
            F.count_if(F.col("y") == 0).alias("neg"),
        )
    )


def with_cumulative_counts(
    counts: DataFrame, by: Sequence[str], score: str = "p", maxima: Sequence[str] = ()
) -> DataFrame:
    """Add ``tp`` and ``fp``, the counts at or above each score, and the class totals."""
    return with_running_aggregates(
        counts, by, [score], ["pos", "neg"], maxima
    ).withColumns(
        {
            "tp": F.col("pos_total") - F.col("pos_before"),
            "fp": F.col("neg_total") - F.col("neg_before"),
        }
    )


def threshold_counts(scores: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """The positives and negatives at, and at or above, each distinct score."""
    totals = with_cumulative_counts(class_counts(scores, by), by)
    return totals.select(*by, "p", "pos", "neg", "tp", "fp")


def ranking_metrics() -> list[Column]:
    """Aggregates over threshold counts: ``n``, ``positives``, ``auc`` and ``ap``.

    AUC counts tied pairs half and is null without both classes. Average precision is the step sum,
    not the trapezoid, and is null without positives. Pair counts would overflow a long.
    """
    pos, neg, tp, fp = (
        F.col(name).cast("double") for name in ("pos", "neg", "tp", "fp")
    )
    return [
        F.sum(F.col("pos") + F.col("neg")).alias("n"),
        F.sum("pos").alias("positives"),
        F.try_divide(F.sum(neg * (tp - pos / 2)), F.sum(pos) * F.sum(neg)).alias("auc"),
        F.try_divide(F.sum(pos * (tp / (tp + fp))), F.sum(pos)).alias("ap"),
    ]


def leaderboard(scores: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Size, positives, AUC, average precision and Brier score of every model."""
    p = F.col("p")
    pos = F.col("pos")
    neg = F.col("neg")
    brier = F.sum(pos * (1 - p) * (1 - p) + neg * p * p) / F.sum(pos + neg)
    return (
        threshold_counts(scores, by)
        .groupBy(*by)
        .agg(*ranking_metrics(), brier.alias("brier"))
    )


def rank_models(board: DataFrame, baseline: str = BASELINE_MODEL) -> DataFrame:
    """Rank a leaderboard by AUC, then name, and show what each model gains over ``baseline``."""
    board = checkpoint_df(
        board.withColumn("_worse", F.coalesce(-F.col("auc"), F.lit(1.0)))
    )

    def gain(measure: str) -> Column:
        return (
            F.col(measure)
            - board.where(F.col("model") == baseline).select(measure).scalar()
        )

    return with_row_index(board, [], ["_worse", "model"], "place").select(
        "model",
        "auc",
        (F.col("place") + 1).cast("int").alias("rank"),
        ((F.col("place") == 0) & F.col("auc").isNotNull()).alias("is_best"),
        gain("auc").alias("auc_gain"),
        gain("ap").alias("ap_gain"),
        gain("brier").alias("brier_change"),
    )


def roc_points(scores: DataFrame) -> DataFrame:
    """Each model's ROC curve from the origin, numbered by falling threshold.

    An inner point is left out when the step into it equals the step out of it.
    """
    steps = class_counts(scores).withColumn("step", F.struct("p", "pos", "neg"))
    counted = with_cumulative_counts(steps, BY_MODEL, maxima=["step"])
    next_lower = F.col("step_before")
    is_highest = F.col("tp") + F.col("fp") == F.col("pos") + F.col("neg")
    bends = (next_lower["pos"] != F.col("pos")) | (next_lower["neg"] != F.col("neg"))
    corners = counted.where(is_highest | next_lower.isNull() | bends).select(
        "model",
        F.col("p").alias("threshold"),
        (-F.col("p")).alias("_falling"),
        F.try_divide("fp", "neg_total").alias("fpr"),
        F.try_divide("tp", "pos_total").alias("tpr"),
    )
    point = F.struct((F.col("place") + 1).alias("point_no"), "threshold", "fpr", "tpr")
    # Multiplying by zero keeps the null of a rate whose class is missing.
    origin = F.struct(
        F.col("place").alias("point_no"),
        F.lit(None).cast("double").alias("threshold"),
        (F.col("fpr") * 0).alias("fpr"),
        (F.col("tpr") * 0).alias("tpr"),
    )
    points = F.when(F.col("place") == 0, F.array(origin, point)).otherwise(
        F.array(point)
    )
    return with_row_index(corners, BY_MODEL, ["_falling"], "place").select(
        "model", F.inline(points)
    )


def calibration(scores: DataFrame, bins: int = CALIBRATION_BINS) -> DataFrame:
    """Mean score, observed rate and Brier score in each non-empty bin. Works on streams too."""
    return (
        scores.where(is_scored())
        .groupBy("model", calibration_bin(bins).alias("bin"))
        .agg(
            F.count("*").alias("n"),
            F.avg("p").alias("mean_p"),
            F.avg("y").alias("rate"),
            F.avg(squared_error()).alias("brier"),
        )
    )


def unpivot_scores(wide: DataFrame, models: Sequence[str]) -> DataFrame:
    """Turn the columns ``p_<model>`` into rows of ``model`` and ``p``."""
    columns = {f"p_{model}": model for model in models}
    kept = [name for name in wide.columns if name not in columns]
    return wide.withColumnsRenamed(columns).unpivot(kept, list(models), "model", "p")


def fold_auc(scores: DataFrame) -> DataFrame:
    """The AUC of each model and ``fold``, beside the plain mean over the model's folds."""
    folds = checkpoint_df(
        leaderboard(scores, ["model", "fold"]).select("model", "fold", "n", "auc")
    )
    return folds.join(
        folds.groupBy("model").agg(F.avg("auc").alias("mean_auc")), "model"
    )


def single_feature_auc(customers: DataFrame, names: Sequence[str]) -> DataFrame:
    """The AUC of each feature taken as a score, and its mean in either class.

    An AUC below 0.5 says that low values go with buying again.
    """
    values = F.array(*(F.col(name).cast("double") for name in names))
    table = checkpoint_df(
        customers.select(values.alias("values"), F.col(LABEL).alias("y"))
    )
    cells = table.select("y", F.posexplode("values").alias("place", "value"))
    means = cells.groupBy("place").agg(
        F.avg(F.when(F.col("y") == 1, F.col("value"))).alias("mean_positive"),
        F.avg(F.when(F.col("y") == 0, F.col("value"))).alias("mean_negative"),
    )
    areas = leaderboard(
        cells.withColumn("p", F.round("value", FEATURE_DECIMALS)), ["place"]
    )
    features = create_local_df(
        customers.sparkSession, enumerate(names), "place int, feature string"
    )
    return features.join(areas.join(means, "place"), "place", "left").select(
        "feature", "auc", "mean_positive", "mean_negative"
    )
