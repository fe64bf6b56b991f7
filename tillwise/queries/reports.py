"""Queries that write a run's JSON report or read saved reports."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import saved_reports
from tillwise.plans.reporting import report_stored_scores
from tillwise.queries import inputs
from tillwise.queries.campaigns import DECILE_EXTREMES_SQL
from tillwise.queries.cleaning import CLEANING_SUMMARY_SQL
from tillwise.queries.evaluation import MODEL_LEADERBOARD_SQL
from tillwise.queries.features import REPURCHASE_LABELS_SQL
from tillwise.queries.profiling import TABLE_PROFILE_SQL
from tillwise.sources.tables import read_table
from tillwise.storage import scratch_path


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the metrics report for the raw lines and stored scores, then read it back."""
    raw = inputs.read_raw_lines(spark, data_dir)
    scores = inputs.read_holdout_scores(spark, data_dir)
    return report_stored_scores(raw, scores, scratch_path(spark, "report"))


def headline_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key business metrics from each saved metrics report."""
    return saved_reports.headline_figures(read_table(spark, data_dir, "saved_metrics"))


def saved_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's metric history across the saved metrics reports."""
    return saved_reports.model_metrics(read_table(spark, data_dir, "saved_metrics"))


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most important features in each saved metrics report."""
    return saved_reports.top_features(read_table(spark, data_dir, "saved_metrics"))


def saved_search_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best hyperparameters from each saved search report."""
    return saved_reports.search_params(read_table(spark, data_dir, "saved_searches"))


RUN_REPORT_SQL = f"""
    SELECT model AS final_model, auc, ap, brier, top_decile_rate, bottom_decile_rate,
        n_rows AS rows_raw, duplicates, rows_clean, customers_clean, revenue_cap,
        DATE '2011-06-09' AS cutoff, DATE '2011-12-06' AS label_window_end,
        n_customers, repurchase_rate
    FROM ({TABLE_PROFILE_SQL})
    POSITIONAL JOIN ({CLEANING_SUMMARY_SQL})
    POSITIONAL JOIN (
        SELECT count(*) AS n_customers, avg(repurchase) AS repurchase_rate
        FROM ({REPURCHASE_LABELS_SQL})
    )
    POSITIONAL JOIN (
        SELECT * FROM ({MODEL_LEADERBOARD_SQL}) JOIN ({DECILE_EXTREMES_SQL}) USING (model)
        WHERE auc IS NOT NULL ORDER BY auc DESC, model LIMIT 1
    )
"""

_DOCUMENT_SQL = (
    "if(json_type(try_cast(body AS JSON)) = 'OBJECT', try_cast(body AS JSON), NULL)"
)

HEADLINE_METRICS_SQL = f"""
    WITH reports AS (SELECT *, {_DOCUMENT_SQL} AS doc FROM saved_metrics),
    finals AS (
        SELECT *, CAST(doc AS MAP(VARCHAR, JSON))[doc ->> 'final_model'] AS metrics FROM reports
    )
    SELECT report_id, doc IS NOT NULL AS readable, doc ->> 'final_model' AS final_model,
        CAST(metrics -> 'AUC' AS DOUBLE) AS auc, CAST(metrics -> 'AP' AS DOUBLE) AS ap,
        auc - 0.803 AS auc_gain, CAST(doc -> 'n_customers' AS BIGINT) AS n_customers,
        CAST(doc -> 'repurchase_rate' AS DOUBLE) AS repurchase_rate,
        CAST(doc -> 'top_decile_rate' AS DOUBLE) AS top_decile_rate,
        CAST(doc -> 'bottom_decile_rate' AS DOUBLE) AS bottom_decile_rate
    FROM finals
"""

SAVED_MODEL_METRICS_SQL = f"""
    WITH reports AS (SELECT *, {_DOCUMENT_SQL} AS doc FROM saved_metrics),
    entries AS (SELECT *, unnest(map_entries(CAST(doc AS MAP(VARCHAR, JSON)))) AS e FROM reports)
    SELECT report_id, e.key AS model, saved_at, CAST(e.value -> 'AUC' AS DOUBLE) AS auc,
        CAST(e.value -> 'AP' AS DOUBLE) AS ap, CAST(e.value -> 'Brier' AS DOUBLE) AS brier,
        e.key IS NOT DISTINCT FROM (doc ->> 'final_model') AS is_final
    FROM entries WHERE json_exists(e.value, '$.AUC')
"""

TOP_FEATURES_SQL = f"""
    WITH reports AS (SELECT *, {_DOCUMENT_SQL} AS doc FROM saved_metrics),
    entries AS (
        SELECT *,
            unnest(map_entries(CAST(doc -> 'feature_importance' AS MAP(VARCHAR, DOUBLE)))) AS e
        FROM reports
    )
    SELECT report_id,
        CAST(row_number() OVER (PARTITION BY report_id ORDER BY e.value DESC, e.key) AS INT)
            AS rank,
        e.key AS feature, e.value AS importance
    FROM entries QUALIFY rank <= 15
"""

SAVED_SEARCH_PARAMS_SQL = f"""
    WITH reports AS (SELECT *, {_DOCUMENT_SQL} AS doc FROM saved_searches),
    entries AS (
        SELECT *, unnest(map_entries(CAST(doc -> 'best_params' AS MAP(VARCHAR, JSON)))) AS e
        FROM reports
    )
    SELECT report_id, e.key AS param,
        if(json_type(e.value) = 'VARCHAR', NULL, try_cast(e.value AS DOUBLE)) AS number_value,
        if(json_type(e.value) = 'VARCHAR', e.value ->> '$', NULL) AS text_value,
        doc ->> 'best_model_type' AS model_family,
        CAST(doc -> 'best_cv_auc' AS DOUBLE) AS best_cv_auc
    FROM entries WHERE e.key <> 'model'
"""
