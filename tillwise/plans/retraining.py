"""Retraining job: tune, rebuild the best model from the report, and compare it with baselines."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.models.settings import BASELINES, ModelConfig
from tillwise.operators.labels import DEFAULT_WINDOW, LabelWindow
from tillwise.plans.comparison import run_comparison
from tillwise.plans.tuning import SEARCH_FILE, run_tuning

_SEARCH_RESULT_COLUMNS = ("n_trials", "best_family", "best_cv_auc", "tuned_auc")


def run_retraining(
    spark: SparkSession,
    lines_path: str,
    output: str,
    *,
    window: LabelWindow = DEFAULT_WINDOW,
    baselines: Mapping[str, ModelConfig] = BASELINES,
    **tuning,
) -> DataFrame:
    """Write the tuning and comparison outputs, and return one row per model.

    ``tuning`` is forwarded to ``run_tuning``. The best model is named ``tuned``. Its row includes
    both the comparison's ``auc`` and the search report's ``tuned_auc``, to show whether its
    hyperparameters were restored correctly from the report.
    """
    search_df = run_tuning(spark, lines_path, output, window=window, **tuning)
    report_path = f"{output}/{SEARCH_FILE}"
    comparison_df = run_comparison(
        spark, lines_path, report_path, output, window=window, baselines=baselines
    )
    is_tuned = F.col("is_final")
    search_row = search_df.first()
    dtypes = dict(search_df.dtypes)
    return comparison_df.select(
        F.when(is_tuned, "tuned").otherwise(F.col("model")).alias("model"),
        *("n_features", "n_test", "auc", "ap", "brier"),
        *(
            F.when(is_tuned, search_row[name]).cast(dtypes[name]).alias(name)
            for name in _SEARCH_RESULT_COLUMNS
        ),
    )
