"""Entry point for running a streaming job by name."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.labels import DEFAULT_WINDOW, LabelWindow
from tillwise.sources.tables import read_lines, stream_files
from tillwise.storage import total_bytes
from tillwise.streaming.customers import CustomerProfiles, RepurchaseLabels
from tillwise.streaming.ingest import LineIngest
from tillwise.streaming.monitoring import Calibration, SearchProgress
from tillwise.streaming.trading import DailyQuality, MonthlyRevenue

# Maps each stream name to its job class and the standard table that defines its input schema.
STREAMS = {
    "ingest": (LineIngest, "invoice_lines"),
    "revenue": (MonthlyRevenue, "invoice_lines"),
    "quality": (DailyQuality, "invoice_lines"),
    "profiles": (CustomerProfiles, "invoice_lines"),
    "labels": (RepurchaseLabels, "invoice_lines"),
    "progress": (SearchProgress, "search_trials"),
    "calibration": (Calibration, "holdout_scores"),
}


def run_stream(
    spark: SparkSession,
    stream: str,
    arrivals_path: str,
    output: str,
    *,
    cap: Decimal | None = None,
    history_path: str | None = None,
    window: LabelWindow = DEFAULT_WINDOW,
    every: str | None = None,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Incrementally update a stored table as files arrive, resuming from the previous run.

    ``cap`` applies to the ``revenue`` and ``labels`` streams. ``labels`` initialises its customers
    from ``history_path``, falling back to the lines available on its first run. With
    ``file_format="json"``, ``progress`` consumes the trials logged by the tuning job.
    """
    job_class, table_name = STREAMS[stream]
    location = f"{output}/{stream}"
    if job_class is RepurchaseLabels:
        job = RepurchaseLabels(spark, location, cap, window)
        job.enrol(read_lines(spark, history_path or arrivals_path))
    elif job_class is MonthlyRevenue:
        job = MonthlyRevenue(spark, location, cap)
    else:
        job = job_class(spark, location)
    stream_df = stream_files(
        spark, arrivals_path, table_name, files_per_batch, file_format
    )
    if job_class is LineIngest:
        return job.run(stream_df, every)
    return job.run(stream_df, every, total_bytes(spark, arrivals_path))
