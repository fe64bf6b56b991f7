"""Live tables for model monitoring: hyperparameter search progress and score calibration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.evaluation import calibration
from tillwise.operators.trials import TRIAL_KEY, trial_ranking_struct
from tillwise.streaming.live_table import LiveTable


class SearchProgress(LiveTable):
    """Each study's best and highest-numbered trial, after deduplicating on ``TRIAL_KEY``."""

    key = ("study_id",)
    schema = (
        "study_id bigint, trials_done bigint, best_auc double, best_trial_no int, "
        "best_family string, last_trial_no int, last_auc double, last_family string, "
        "elapsed_s double"
    )

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        studies_df = (
            stream_df.drop("params")
            .dropDuplicates(TRIAL_KEY)
            .groupBy("study_id")
            .agg(
                F.count("*").alias("trials_done"),
                F.max(trial_ranking_struct()).alias("best"),
                F.max(
                    F.struct("trial_no", "cv_auc", "model_family", "elapsed_s")
                ).alias("last"),
            )
        )
        return studies_df.select(
            "study_id",
            "trials_done",
            F.col("best.cv_auc").alias("best_auc"),
            F.col("best.trial_no").alias("best_trial_no"),
            F.col("best.model_family").alias("best_family"),
            F.col("last.trial_no").alias("last_trial_no"),
            F.col("last.cv_auc").alias("last_auc"),
            F.col("last.model_family").alias("last_family"),
            "last.elapsed_s",
        )


class Calibration(LiveTable):
    """Each model's mean score, observed rate and Brier score per score bin."""

    key = ("model", "bin")
    schema = "model string, bin int, n bigint, mean_p double, rate double, brier double"
    state_grows = False

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        return calibration(stream_df)
