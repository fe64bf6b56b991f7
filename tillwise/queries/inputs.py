"""Input readers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.cleaning import clean_lines, filter_valid_lines
from tillwise.operators.features import lines_as_purchases
from tillwise.sources.tables import read_table


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw invoice lines."""
    return read_table(spark, data_dir, "invoice_lines")


def valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read product sales to known customers, including outliers."""
    return filter_valid_lines(read_raw_lines(spark, data_dir))


def read_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read product sales to known customers, excluding outliers."""
    return clean_lines(read_raw_lines(spark, data_dir))


def read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the clean lines in the purchase schema expected by individual feature families."""
    return lines_as_purchases(read_clean_lines(spark, data_dir))


def read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stored model predictions for holdout customers."""
    return read_table(spark, data_dir, "holdout_scores")
