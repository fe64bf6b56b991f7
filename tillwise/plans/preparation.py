"""Shared job steps: load, clean, build features, split and write."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillwise.concurrency import map_concurrently
from tillwise.models.learners import build_training_set
from tillwise.models.training import TrainingSet
from tillwise.operators import cleaning
from tillwise.operators.features import build_feature_table
from tillwise.operators.labels import DEFAULT_WINDOW, LabelWindow
from tillwise.operators.sampling import stratified_split
from tillwise.storage import materialize_parquet


@dataclass(frozen=True)
class PreparedDataset:
    """Raw and clean lines with their labelled features, split into train and test sets."""

    raw: DataFrame
    cap: Decimal | None
    clean: DataFrame
    window: LabelWindow
    split: DataFrame
    training: TrainingSet

    @property
    def held_out(self) -> DataFrame:
        """The holdout customers, which must be excluded from training."""
        return self.split.where("is_test")


def prepare_dataset(
    raw_df: DataFrame, enriched: bool, window: LabelWindow = DEFAULT_WINDOW
) -> PreparedDataset:
    """Clean ``raw_df``, build the 30 enriched or 12 base features, and hold out 25% for testing."""
    cap = cleaning.compute_revenue_cap(cleaning.filter_valid_lines(raw_df))
    clean_df = cleaning.trim_lines(raw_df, cap)
    features_df, feature_names = build_feature_table(clean_df, window, enriched)
    split_df = stratified_split(features_df)
    return PreparedDataset(
        raw_df,
        cap,
        clean_df,
        window,
        split_df,
        build_training_set(split_df, feature_names),
    )


def write_tables(
    spark: SparkSession,
    output: str,
    table_builders: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    """Build and write tables concurrently, overwriting ``output/<name>`` for each."""

    def write_table(name: str) -> DataFrame:
        return materialize_parquet(table_builders[name](), f"{output}/{name}")

    return dict(
        zip(
            table_builders,
            map_concurrently(spark, write_table, table_builders),
            strict=True,
        )
    )
