"""Write a run's JSON report and read saved reports as a table."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.sources.tables import REPORT_SCHEMA, create_local_df
from tillwise.storage import list_child_names, write_text


def write_report(spark: SparkSession, path: str, report: Mapping) -> None:
    """Write ``report`` as indented JSON, overwriting any existing file. Dates become strings."""
    write_text(spark, path, json.dumps(report, indent=2, allow_nan=False, default=str))


def read_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read one report as a single row with the fields declared in ``schema``."""
    return spark.read.schema(schema).json(path, multiLine=True, mode="FAILFAST")


def read_saved_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read saved reports into the columns ``report_id``, ``saved_at`` and ``body``.

    ``path`` is either a ``.parquet`` table with that schema, or a JSON file, folder or glob. For
    JSON files, ``report_id`` is a hash of the file path and ``saved_at`` is the modification time.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(REPORT_SCHEMA).parquet(path)
    # List the files explicitly so Spark does not scan partitioned tables in the same folder.
    json_paths = [
        f"{path}/{name}"
        for name in list_child_names(spark, path)
        if name.endswith(".json")
    ]
    if not json_paths and list_child_names(spark, path):
        return create_local_df(spark, [], REPORT_SCHEMA)
    return spark.read.text(
        json_paths or path, wholetext=True, pathGlobFilter="*.json"
    ).select(
        F.shiftrightunsigned(F.xxhash64("_metadata.file_path"), 1).alias("report_id"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("saved_at"),
        F.col("value").alias("body"),
    )
