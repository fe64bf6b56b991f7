"""Queries for train/test splitting, cross-validation folds and feature scaling."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import sampling
from tillwise.operators.features import BASE_FEATURES
from tillwise.operators.labels import LABEL
from tillwise.operators.scaling import fit_scaling, standardize
from tillwise.queries.features import FEATURES_CTE, base_features, repurchase_labels


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign 25% of the labelled customers to a deterministic, stratified holdout set."""
    split_df = sampling.stratified_split(repurchase_labels(spark, data_dir))
    return split_df.select("customer_id", LABEL, "is_test")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training customers to five stratified folds."""
    split_df = sampling.stratified_split(repurchase_labels(spark, data_dir))
    return split_df.select("customer_id", LABEL, sampling.fold_column().alias("fold"))


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the base features using statistics from the training set only."""
    split_df = sampling.stratified_split(base_features(spark, data_dir))
    scalers = fit_scaling(split_df.where("NOT is_test"), BASE_FEATURES)
    return standardize(split_df, scalers).select(
        "customer_id", LABEL, "is_test", *BASE_FEATURES
    )


SPLIT_CTE = f"""
    {FEATURES_CTE},
    drawn AS (
        SELECT *, count(*) OVER () AS everyone, count(*) FILTER (repurchase = 1) OVER () AS buyers,
            row_number() OVER (
                PARTITION BY repurchase ORDER BY md5('42:' || customer_id)[:15], customer_id
            ) - 1 AS draw
        FROM base
    ),
    split AS (
        SELECT *, (everyone + 3) // 4 AS places,
            (2 * places * buyers + everyone - 1) // (2 * everyone) AS buyer_places,
            draw < if(repurchase = 1, buyer_places, places - buyer_places) AS is_test
        FROM drawn
    )
"""

STRATIFIED_SPLIT_SQL = (
    f"WITH {SPLIT_CTE} SELECT customer_id, repurchase, is_test FROM split"
)

STRATIFIED_FOLDS_SQL = f"""
    WITH {SPLIT_CTE}
    SELECT customer_id, repurchase, CAST(if(is_test, NULL, draw % 5) AS INT) AS fold FROM split
"""

_SCALED_COLUMNS_SQL = ", ".join(f"""
    ({name} - avg({name}) FILTER (NOT is_test) OVER ())
        / coalesce(nullif(stddev_pop({name}) FILTER (NOT is_test) OVER (), 0), 1) AS {name}
    """ for name in BASE_FEATURES)

STANDARDIZED_FEATURES_SQL = f"""
    WITH {SPLIT_CTE} SELECT customer_id, repurchase, is_test, {_SCALED_COLUMNS_SQL} FROM split
"""
