"""Netting job: compute sales net of cancellations."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.cancellations import (
    match_cancellations_to_sales,
    net_sales,
    unmatched_cancellations,
)
from tillwise.plans.ingestion import load_current_lines
from tillwise.plans.preparation import write_tables
from tillwise.storage import with_scratch_cleanup, scratch_path, materialize_parquet


@with_scratch_cleanup
def run_netting(spark: SparkSession, lines_path: str, output: str) -> DataFrame:
    """Write ``net_sales`` and ``unmatched_cancellations``, and return ``net_sales``."""
    raw_df = load_current_lines(spark, lines_path, output)
    movements_df = materialize_parquet(
        match_cancellations_to_sales(raw_df), scratch_path(spark, "movements")
    )
    table_builders = {
        "net_sales": lambda: net_sales(movements_df),
        "unmatched_cancellations": lambda: unmatched_cancellations(movements_df),
    }
    return write_tables(spark, output, table_builders)["net_sales"]
