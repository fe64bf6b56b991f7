"""Summarize a log of hyperparameter search trials.

Trials are deduplicated by study and trial number. A failed trial has a null ``cv_auc``; it counts
as done but is never selected as the best. Ties go to the earliest trial.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.ordering import with_running_aggregates

TRIAL_KEY = ["study_id", "trial_no"]
TOP_TRIALS = 10

STUDY_REPORT_SCHEMA = (
    "study_id bigint, n_trials bigint, n_failed bigint, elapsed_minutes double, "
    "best_trial_no int, best_family string, best_cv_auc double, best_params map<string,string>, "
    "top_trials array<struct<number:int,value:double,family:string,params:map<string,string>>>"
)


def format_params(params: Column) -> Column:
    """Format a parameter map as comma-separated ``name=value`` pairs, sorted by name."""
    entries = F.sort_array(F.map_entries(params))
    return F.array_join(
        F.transform(entries, lambda e: F.concat_ws("=", e["key"], e["value"])), ","
    )


def trial_ranking_struct(*extra_cols: str | Column) -> Column:
    """Build a struct with ``extra_cols`` whose maximum is the best trial; null for failed trials."""
    tiebreaker = (-F.col("trial_no").cast("long")).alias("earlier")
    sort_key = F.struct("cv_auc", tiebreaker, "trial_no", "model_family", *extra_cols)
    return F.when(F.col("cv_auc").isNotNull(), sort_key)


def search_progress(trial_log: DataFrame) -> DataFrame:
    """Return each trial with its study's running best, up to and including that trial."""
    trials = trial_log.dropDuplicates(TRIAL_KEY).select(
        *TRIAL_KEY,
        "model_family",
        "cv_auc",
        "elapsed_s",
        F.lit(1).alias("done"),
        trial_ranking_struct(format_params(F.col("params")).alias("params")).alias(
            "standing"
        ),
    )
    best = F.greatest("standing", "standing_before")
    return with_running_aggregates(
        trials, ["study_id"], ["trial_no"], ["done"], ["standing"]
    ).select(
        *TRIAL_KEY,
        "model_family",
        "cv_auc",
        "elapsed_s",
        (F.col("done_before") + 1).alias("trials_done"),
        best["cv_auc"].alias("best_auc"),
        best["trial_no"].alias("best_trial_no"),
        best["model_family"].alias("best_family"),
        best["params"].alias("best_params"),
    )


def top_trials(trial_log: DataFrame, limit: int = TOP_TRIALS) -> DataFrame:
    """Return the top ``limit`` trials of each study with their ``rank``.

    Spark applies the limit in each task before shuffling by study, so large studies cause no skew.
    """
    rank_window = Window.partitionBy("study_id").orderBy(F.desc("cv_auc"), "trial_no")
    return (
        trial_log.where(F.col("cv_auc").isNotNull())
        .dropDuplicates(TRIAL_KEY)
        .withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= limit)
    )


def study_reports(trial_log: DataFrame) -> DataFrame:
    """Return one nested record per study, matching ``STUDY_REPORT_SCHEMA``."""
    study_stats = (
        trial_log.select(*TRIAL_KEY, "cv_auc", "elapsed_s")
        .dropDuplicates(TRIAL_KEY)
        .groupBy("study_id")
        .agg(
            F.count("*").alias("n_trials"),
            F.count_if(F.col("cv_auc").isNull()).alias("n_failed"),
            (F.max("elapsed_s") / 60).alias("elapsed_minutes"),
        )
    )
    trial = F.struct(
        "rank",
        F.col("trial_no").alias("number"),
        F.col("cv_auc").alias("value"),
        F.col("model_family").alias("family"),
        "params",
    )
    sorted_trials = F.array_sort(
        F.collect_list(trial), lambda a, b: a["rank"] - b["rank"]
    )
    top_trials_by_study = (
        top_trials(trial_log)
        .groupBy("study_id")
        .agg(
            F.transform(sorted_trials, lambda entry: entry.dropFields("rank")).alias(
                "top_trials"
            )
        )
    )
    best = F.get("top_trials", 0)
    return study_stats.join(top_trials_by_study, "study_id", "left").select(
        *study_stats.columns,
        best["number"].alias("best_trial_no"),
        best["family"].alias("best_family"),
        best["value"].alias("best_cv_auc"),
        best["params"].alias("best_params"),
        F.coalesce("top_trials", F.array()).alias("top_trials"),
    )
