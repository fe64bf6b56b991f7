"""Schemas and batch and streaming readers for the standard tables."""

import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.session import with_smaller_splits

# A streaming task holds its split of a batch in hash tables, at about 70 times its Parquet size.
STREAM_BYTES_PER_TASK = 8 * 2**20

LINE_TYPES = {
    "invoice": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "bigint",
    "invoice_ts": "timestamp_ntz",
    "price": "decimal(12,3)",
    "customer_id": "bigint",
    "country": "string",
}
LINE_COLUMNS = tuple(LINE_TYPES)
LINE_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in LINE_TYPES.items())

REPORT_SCHEMA = "report_id bigint, saved_at timestamp_ntz, body string"

SCHEMAS = {
    "invoice_lines": LINE_SCHEMA,
    "extract_rows": "sheet_id bigint, row_no bigint, csv_line string",
    "csv_files": "file_id bigint, body string",
    "parquet_parts": "part_id bigint, body binary",
    "holdout_scores": "model string, customer_id bigint, p double, y int",
    "fold_scores": (
        "customer_id bigint, fold int, "
        "p_boost_leaf double, p_boost_depth double, p_forest double, y int"
    ),
    "search_trials": (
        "study_id bigint, trial_no int, model_family string, cv_auc double, "
        "params map<string,string>, elapsed_s double"
    ),
    "saved_searches": REPORT_SCHEMA,
    "saved_metrics": REPORT_SCHEMA,
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a standard table in ``data_dir``. It may be a file or a folder."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a standard table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read Parquet files of raw invoice lines into one DataFrame, matching columns by name."""
    return spark.read.schema(LINE_SCHEMA).parquet(*paths)


def stream_files(
    spark: SparkSession,
    path: str,
    table: str,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream the files that arrive at ``path``, using the schema of a standard table.

    Input splits are capped at ``STREAM_BYTES_PER_TASK`` regardless of the backlog size.
    """
    reader = with_smaller_splits(spark, STREAM_BYTES_PER_TASK).readStream.schema(
        SCHEMAS[table]
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark skips files more than a week older than the newest one it has seen.
    stream_df = reader.option("maxFileAge", "36500d").load(path, file_format)
    # A global temp view rebinds the source to ``spark``, so its queries run and are listed there.
    view_name = f"arrivals_{uuid.uuid4().hex}"
    stream_df.createGlobalTempView(view_name)
    try:
        return spark.readStream.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a standard table from ``data_dir`` as a stream."""
    # The file stream source rejects a single file's path but accepts a glob that matches it.
    return stream_files(spark, table_path(data_dir, f"{{{table}}}"), table)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from a few rows, such as settings or fitted weights."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
