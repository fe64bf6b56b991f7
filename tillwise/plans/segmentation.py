"""Segmentation job: assign a score, decile and campaign to every labelled customer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.models.learners import fit, load_best_search_result
from tillwise.operators.campaigns import SEGMENT_BANDS, SegmentBand, with_segment
from tillwise.operators.deciles import decile_edges, decile_rates, with_decile
from tillwise.operators.labels import DEFAULT_WINDOW, LABEL, LabelWindow
from tillwise.plans.ingestion import load_current_lines
from tillwise.plans.preparation import prepare_dataset, write_tables
from tillwise.plans.tuning import tuned_name
from tillwise.sources.reports import read_saved_reports
from tillwise.storage import checkpoint_df, with_scratch_cleanup


@with_scratch_cleanup
def run_segmentation(
    spark: SparkSession,
    lines_path: str,
    reports_path: str,
    output: str,
    *,
    window: LabelWindow = DEFAULT_WINDOW,
    bands: Sequence[SegmentBand] = SEGMENT_BANDS,
) -> DataFrame:
    """Refit the best tuned model, write ``segments`` and ``decile_rates``, and return the segments.

    Decile edges and rates use only the holdout set, because training scores are overly optimistic.
    """
    best_config = load_best_search_result(
        read_saved_reports(spark, reports_path)
    ).setting
    dataset = prepare_dataset(
        load_current_lines(spark, lines_path, output), enriched=True, window=window
    )
    predictions_df = fit(dataset.training, best_config).score(dataset.split)
    model_col = F.lit(tuned_name(best_config)).alias("model")
    scores_df = checkpoint_df(
        predictions_df.select(model_col, "customer_id", LABEL, "is_test", "p")
    )
    deciles_df = with_decile(scores_df, decile_edges(scores_df.where("is_test")))
    table_builders = {
        "decile_rates": lambda: decile_rates(
            deciles_df.where("is_test").withColumnRenamed(LABEL, "y")
        ),
        "segments": lambda: with_segment(deciles_df, bands).drop("model"),
    }
    return write_tables(spark, output, table_builders)["segments"]
