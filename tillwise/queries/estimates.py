"""Approximate queries that trade a bounded error for less shuffling."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import estimates
from tillwise.queries import inputs


def approx_revenue_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the outlier cap with a sketch, with exact counts of retained and trimmed lines."""
    valid_df = inputs.valid(spark, data_dir)
    return estimates.trimming_effect(valid_df, estimates.approx_revenue_cap(valid_df))


def approx_monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's row count, approximate distinct counts and approximate median price."""
    return estimates.approx_monthly_profile(inputs.read_raw_lines(spark, data_dir))


def approx_score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each scored customer a decile, using edges with a rank error of at most 0.0001."""
    return estimates.approx_score_deciles(
        inputs.read_holdout_scores(spark, data_dir)
    ).drop("y")


def approx_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's AUC and average precision to within 0.002, and its exact Brier score."""
    return estimates.approx_leaderboard(inputs.read_holdout_scores(spark, data_dir))
