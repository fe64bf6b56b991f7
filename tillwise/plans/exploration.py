"""Exploration job that profiles a new dataset of invoice lines."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import profiling
from tillwise.operators.cleaning import clean_lines
from tillwise.operators.summaries import customer_year_summary
from tillwise.plans.ingestion import load_snapshot_lines
from tillwise.plans.preparation import write_tables


def run_exploration(spark: SparkSession, lines_path: str, output: str) -> DataFrame:
    """Write a fresh snapshot and its profiles to ``output``, and return the column profile."""
    raw_lines = load_snapshot_lines(spark, lines_path, output, refresh=True)
    profile_builders = {
        "column_profile": lambda: profiling.column_profile(raw_lines),
        "line_preview": lambda: profiling.preview(raw_lines),
        "table_profile": lambda: profiling.table_profile(raw_lines),
        "numeric_summary": lambda: profiling.numeric_summary(raw_lines),
        "customer_year_summary": lambda: customer_year_summary(clean_lines(raw_lines)),
    }
    return write_tables(spark, output, profile_builders)["column_profile"]
