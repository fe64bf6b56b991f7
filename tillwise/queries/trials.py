"""Queries on the trial log of past hyperparameter searches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import trials
from tillwise.plans.reporting import report_studies
from tillwise.sources.tables import read_table
from tillwise.storage import scratch_path


def search_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's running best AUC and parameters after every trial."""
    return trials.search_progress(read_table(spark, data_dir, "search_trials"))


def top_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten trials per search, with AUC to four decimals and parameters as text."""
    return trials.top_trials(read_table(spark, data_dir, "search_trials")).select(
        "study_id",
        "rank",
        "trial_no",
        "model_family",
        F.bround("cv_auc", 4).alias("cv_auc"),
        trials.format_params(F.col("params")).alias("params"),
    )


def search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a JSON report for each search, then read the reports back and summarise them."""
    trial_log = read_table(spark, data_dir, "search_trials")
    return report_studies(trial_log, scratch_path(spark, "searches")).select(
        "study_id",
        "n_trials",
        "n_failed",
        "best_trial_no",
        "best_family",
        "best_cv_auc",
        trials.format_params(F.col("best_params")).alias("best_params"),
        F.col("top_trials.number").alias("top_trial_nos"),
        "elapsed_minutes",
    )


RANKED_TRIALS_CTE = """
    trials AS (
        SELECT DISTINCT * REPLACE (array_to_string(
            list_transform(list_sort(map_entries(params)), lambda e: e.key || '=' || e.value), ','
        ) AS params)
        FROM search_trials
    ),
    ranked AS (
        SELECT *, CAST(
            row_number() OVER (PARTITION BY study_id ORDER BY cv_auc DESC, trial_no) AS INT
        ) AS rank
        FROM trials WHERE cv_auc IS NOT NULL
    )
"""

SEARCH_PROGRESS_SQL = f"""
    WITH {RANKED_TRIALS_CTE},
    running AS (
        SELECT trials.* EXCLUDE (params), count(*) OVER so_far AS trials_done,
            min(ranked.rank) OVER so_far AS rank
        FROM trials LEFT JOIN ranked USING (study_id, trial_no)
        WINDOW so_far AS (PARTITION BY study_id ORDER BY trial_no)
    )
    SELECT running.* EXCLUDE (rank), best.cv_auc AS best_auc, best.trial_no AS best_trial_no,
        best.model_family AS best_family, best.params AS best_params
    FROM running LEFT JOIN ranked best USING (study_id, rank)
"""

# Cast to decimal via a string before rounding: multiplying a double by 10,000 can introduce
# floating-point error that moves the value off an exact .5 tie.
TOP_TRIALS_SQL = f"""
    WITH {RANKED_TRIALS_CTE}
    SELECT study_id, rank, trial_no, model_family,
        round_even(CAST(cv_auc::VARCHAR::DECIMAL(30, 20) * 10000 AS DOUBLE), 0) / 10000 AS cv_auc,
        params
    FROM ranked WHERE rank <= 10
"""

SEARCH_REPORT_SQL = f"""
    WITH {RANKED_TRIALS_CTE}
    SELECT study_id, count(*) AS n_trials, count(*) - count(rank) AS n_failed,
        arg_min(trial_no, rank) AS best_trial_no, arg_min(ranked.model_family, rank) AS best_family,
        max(ranked.cv_auc) AS best_cv_auc, arg_min(ranked.params, rank) AS best_params,
        coalesce(list(trial_no ORDER BY rank) FILTER (rank <= 10), []) AS top_trial_nos,
        max(trials.elapsed_s) / 60 AS elapsed_minutes
    FROM trials LEFT JOIN ranked USING (study_id, trial_no) GROUP BY study_id
"""
