"""Queries that profile the raw invoice lines before cleaning."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import profiling
from tillwise.plans.exploration import run_exploration
from tillwise.queries import inputs
from tillwise.sources.tables import LINE_TYPES, table_path
from tillwise.storage import scratch_path


def exploration_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration job and return each column's data type and null statistics."""
    lines_path = table_path(data_dir, "invoice_lines")
    return run_exploration(spark, lines_path, scratch_path(spark, "exploration"))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts, time range and number of exact duplicate rows."""
    return profiling.table_profile(inputs.read_raw_lines(spark, data_dir))


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicated invoice lines to help trace data that was loaded twice."""
    return profiling.duplicate_rows(inputs.read_raw_lines(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, standard deviation, min, max and exact quartiles per numeric column."""
    return profiling.numeric_summary(inputs.read_raw_lines(spark, data_dir))


def line_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest invoice lines."""
    return profiling.preview(inputs.read_raw_lines(spark, data_dir))


COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {position} AS position, '{data_type}' AS data_type,
        count({name}) AS non_null, count(*) - count({name}) AS n_null,
        100 * n_null / nullif(count(*), 0) AS null_pct
    FROM invoice_lines
    """ for position, (name, data_type) in enumerate(LINE_TYPES.items()))

TABLE_PROFILE_SQL = """
    SELECT count(*) AS n_rows, 8 AS n_columns, min(invoice_ts) AS first_ts,
        max(invoice_ts) AS last_ts,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_lines)) AS duplicates
    FROM invoice_lines
"""

DUPLICATE_LINES_SQL = """
    SELECT *, count(*) - 1 AS extra_copies FROM invoice_lines GROUP BY ALL HAVING count(*) > 1
"""

NUMERIC_SUMMARY_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std,
        min(x) AS min_value, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
        quantile_cont(x, 0.75) AS q75, max(x) AS max_value
    FROM (SELECT CAST({name} AS DOUBLE) AS x FROM invoice_lines)
    """ for name in ("quantity", "price", "customer_id"))

LINE_PREVIEW_SQL = """
    SELECT CAST(row_number() OVER (
        ORDER BY invoice_ts, invoice, stock_code, description, quantity, price, customer_id, country
    ) AS INT) AS position, *
    FROM invoice_lines QUALIFY position <= 10
"""
