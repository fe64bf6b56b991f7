"""Measure customer feature drift between consecutive cutoffs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import timestamp_ntz_literal
from tillwise.operators.labels import RollingWindows
from tillwise.operators.ordering import with_running_aggregates
from tillwise.sources.tables import create_local_df

RFM_FEATURES = ("recency", "frequency", "monetary")


def feature_drift(
    customers: DataFrame,
    windows: RollingWindows,
    feature_cols: Sequence[str] = RFM_FEATURES,
) -> DataFrame:
    """Compare consecutive cutoffs by count, mean and Kolmogorov-Smirnov distance (``max_gap``)."""
    cutoffs = sorted(set(windows.cutoffs))
    cutoff_idx = (
        F.array_position(F.array(*map(timestamp_ntz_literal, cutoffs)), F.col("cutoff"))
        - 1
    )
    values = F.array(*(F.col(name).cast("double") for name in feature_cols))
    # Comparison k pairs cutoff k with cutoff k - 1, so each row belongs to up to two comparisons.
    samples = (
        customers.select(
            cutoff_idx.alias("number"), F.posexplode(values).alias("place", "value")
        )
        .withColumn("comparison", F.explode(F.array("number", F.col("number") + 1)))
        .where(F.col("comparison").between(1, len(cutoffs) - 1))
    )
    is_current = F.col("comparison") == F.col("number")
    keys = ["comparison", "place"]
    counts = samples.groupBy(*keys, "value").agg(
        F.count_if(~is_current).alias("old"), F.count_if(is_current).alias("new")
    )

    def weighted_mean(count_col: str) -> Column:
        return F.try_divide(F.sum(F.col(count_col) * F.col("value")), F.sum(count_col))

    def empirical_cdf(count_col: str) -> Column:
        return F.try_divide(
            F.col(f"{count_col}_before") + F.col(count_col), f"{count_col}_total"
        )

    drift = (
        with_running_aggregates(counts, keys, ["value"], ["old", "new"])
        .groupBy(*keys)
        .agg(
            F.sum("old").alias("n_before"),
            F.sum("new").alias("n_now"),
            weighted_mean("old").alias("mean_before"),
            weighted_mean("new").alias("mean_now"),
            F.max(F.abs(empirical_cdf("old") - empirical_cdf("new"))).alias("max_gap"),
        )
    )
    comparisons = create_local_df(
        customers.sparkSession,
        [
            (comparison, feature_idx, cutoff.date(), name)
            for comparison, cutoff in enumerate(cutoffs[1:], start=1)
            for feature_idx, name in enumerate(feature_cols)
        ],
        "comparison bigint, place int, cutoff date, feature string",
    )
    return (
        comparisons.join(drift, keys, "left")
        .fillna(0, ["n_before", "n_now"])
        .drop(*keys)
    )
