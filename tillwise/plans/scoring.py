"""Scoring job: train at the cutoff, save the model, and score all customers on the latest data."""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import timestamp_ntz_literal
from tillwise.models.logistic import LogisticModel, fit_logistic
from tillwise.models.training import TrainingSet
from tillwise.operators.cleaning import clean_lines
from tillwise.operators.features import BASE_FEATURES, base_features
from tillwise.operators.labels import DEFAULT_WINDOW, LabelWindow, RollingWindows
from tillwise.plans.ingestion import load_current_lines
from tillwise.sources.tables import create_local_df
from tillwise.storage import checkpoint_df, with_scratch_cleanup, materialize_parquet

MODEL_FILE = "model.json"

_SCORES_SCHEMA = "customer_id bigint, as_of date, recency bigint, p double"


@with_scratch_cleanup
def run_scoring(
    spark: SparkSession,
    lines_path: str,
    output: str,
    *,
    window: LabelWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Train and save a logistic model, then write and return ``scores`` for all customers.

    The as-of date is the day after the latest clean line. Customers first seen since the cutoff
    are also scored. If training lacks either class, no model is saved and ``scores`` is empty.
    """
    clean_df = clean_lines(load_current_lines(spark, lines_path, output))
    latest_ts = clean_df.agg(F.max("invoice_ts")).first()[0] or window.cutoff
    as_of = datetime.combine(latest_ts.date() + timedelta(days=1), time.min)
    windows = RollingWindows((window.cutoff, as_of), window.horizon_days)
    features_df = checkpoint_df(base_features(clean_df, windows))
    train_df, inference_df = (
        features_df.where(F.col("cutoff") == timestamp_ntz_literal(cutoff))
        for cutoff in windows.cutoffs
    )

    training_set = TrainingSet.of(train_df, BASE_FEATURES)
    scores_df = create_local_df(spark, [], _SCORES_SCHEMA)
    if training_set.has_both_labels:
        fit_logistic(training_set).save(spark, f"{output}/{MODEL_FILE}")
        predictions_df = LogisticModel.load(spark, f"{output}/{MODEL_FILE}").score(
            inference_df
        )
        scores_df = predictions_df.withColumn(
            "as_of", F.col("cutoff").cast("date")
        ).select(*scores_df.columns)
    return materialize_parquet(scores_df, f"{output}/scores")
