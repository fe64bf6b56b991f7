"""Schemas and a reader for the standard corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a standard corpus table from ``data_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))
