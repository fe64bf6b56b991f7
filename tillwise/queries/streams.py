"""Queries that run a streaming job over a table's backlog and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.cleaning import compute_revenue_cap
from tillwise.queries import inputs
from tillwise.queries.cleaning import CLEAN_LINES_CTE, IN_WINDOW_SQL, IS_HISTORY_SQL
from tillwise.queries.trials import RANKED_TRIALS_CTE
from tillwise.sources.tables import stream_table, table_path
from tillwise.storage import scratch_path, total_bytes
from tillwise.streaming.customers import CustomerProfiles, RepurchaseLabels
from tillwise.streaming.ingest import LineIngest
from tillwise.streaming.live_table import LiveTable
from tillwise.streaming.monitoring import Calibration, SearchProgress
from tillwise.streaming.trading import DailyQuality, MonthlyRevenue


def stream_line_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route lines to the valid or quarantine table and return totals by month and outcome."""
    return LineIngest(spark, scratch_path(spark, "ingest")).run(
        _stream_invoice_lines(spark, data_dir)
    )


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned revenue by month and country, using the full table's revenue cap."""
    revenue_cap = compute_revenue_cap(inputs.valid(spark, data_dir))
    revenue = MonthlyRevenue(spark, scratch_path(spark, "revenue"), revenue_cap)
    return revenue.run(_stream_invoice_lines(spark, data_dir))


def stream_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's current purchase profile from all valid lines."""
    profiles = CustomerProfiles(spark, scratch_path(spark, "profiles"))
    return _process_backlog(profiles, spark, data_dir)


def stream_repurchase_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and first repurchase time for each customer known at the cutoff."""
    revenue_cap = compute_revenue_cap(inputs.valid(spark, data_dir))
    labels = RepurchaseLabels(spark, scratch_path(spark, "labels"), revenue_cap)
    labels.enrol(inputs.read_raw_lines(spark, data_dir))
    return _process_backlog(labels, spark, data_dir)


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, cancellations and duplicates per invoice date."""
    return _process_backlog(
        DailyQuality(spark, scratch_path(spark, "quality")), spark, data_dir
    )


def stream_search_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one progress record per hyperparameter search, with its best and latest trials."""
    progress = SearchProgress(spark, scratch_path(spark, "progress"))
    return progress.run(stream_table(spark, data_dir, "search_trials"))


def stream_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's calibration and squared error per score bin."""
    calibration = Calibration(spark, scratch_path(spark, "calibration"))
    return calibration.run(stream_table(spark, data_dir, "holdout_scores"))


def _process_backlog(table: LiveTable, spark: SparkSession, data_dir: str) -> DataFrame:
    backlog_bytes = total_bytes(spark, table_path(data_dir, "invoice_lines"))
    return table.run(
        _stream_invoice_lines(spark, data_dir), backlog_bytes=backlog_bytes
    )


def _stream_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "invoice_lines")


MONTHLY_OUTCOMES_SQL = f"""
    WITH {CLEAN_LINES_CTE}
    SELECT last_day(invoice_ts) AS month_end, coalesce(reason, 'valid') AS outcome,
        count(*) AS n_lines, sum(revenue) FILTER (reason IS NULL) AS revenue
    FROM judged GROUP BY 1, 2
"""

MONTHLY_COUNTRY_REVENUE_SQL = f"""
    WITH {CLEAN_LINES_CTE}
    SELECT last_day(invoice_ts) AS month_end, country, count(*) AS n_lines,
        CAST(sum(revenue) AS DOUBLE) / 1000 AS revenue_k
    FROM clean WHERE country IS NOT NULL GROUP BY 1, 2
"""

CUSTOMER_PROFILES_SQL = f"""
    WITH {CLEAN_LINES_CTE},
    gaps AS (
        SELECT customer_id, date_sub(
            'day', lag(invoice_ts) OVER (PARTITION BY customer_id ORDER BY invoice_ts), invoice_ts
        ) AS gap
        FROM (SELECT DISTINCT customer_id, invoice_ts FROM valid)
    ),
    intervals AS (SELECT customer_id, coalesce(avg(gap), 999) AS ipi_mean FROM gaps GROUP BY 1)
    SELECT customer_id, min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts,
        count(DISTINCT invoice) AS frequency, count(DISTINCT stock_code) AS n_products,
        count(*) AS n_lines, sum(revenue) AS monetary, ipi_mean
    FROM valid JOIN intervals USING (customer_id) GROUP BY customer_id, ipi_mean
"""

FIRST_REPURCHASES_SQL = f"""
    WITH {CLEAN_LINES_CTE}
    SELECT customer_id, max(CAST({IN_WINDOW_SQL} AS INT)) AS repurchase,
        min(invoice_ts) FILTER ({IN_WINDOW_SQL}) AS first_repurchase_ts
    FROM clean GROUP BY customer_id HAVING bool_or({IS_HISTORY_SQL})
"""

DAILY_QUALITY_SQL = """
    SELECT CAST(invoice_ts AS DATE) AS invoice_date, count(*) AS n_rows,
        count(*) - count(customer_id) AS no_customer,
        count(*) - count(description) AS no_description,
        count(*) FILTER (starts_with(invoice, 'C')) AS cancellations,
        count(*) - count(DISTINCT line) AS duplicates
    FROM invoice_lines line GROUP BY 1
"""

LATEST_SEARCH_PROGRESS_SQL = f"""
    WITH {RANKED_TRIALS_CTE}
    SELECT study_id, count(*) AS trials_done, max(ranked.cv_auc) AS best_auc,
        arg_min(trial_no, rank) AS best_trial_no, arg_min(ranked.model_family, rank) AS best_family,
        max(trial_no) AS last_trial_no, last(trials.cv_auc ORDER BY trial_no) AS last_auc,
        arg_max(trials.model_family, trial_no) AS last_family,
        arg_max(trials.elapsed_s, trial_no) AS elapsed_s
    FROM trials LEFT JOIN ranked USING (study_id, trial_no) GROUP BY study_id
"""
