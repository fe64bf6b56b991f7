"""Read CSV files into numbered records in parallel, with support for multiline fields.

Spark's multiline reader processes each file in a single task, so this module reads files as text
lines instead. With well-formed quoting, a line with an odd number of quotes opens a record and the
next such line closes it. A running count of these lines identifies the lines of each record.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.storage import scratch_path, materialize_parquet

_SPLIT_KEY = ["sheet_id", "split"]


def read_csv_records(
    spark: SparkSession, path: str, header_pattern: str = ""
) -> DataFrame:
    """Read CSV files as records with ``sheet_id`` (the file path), ``row_no`` and ``csv_line``.

    ``row_no`` is the number of the record's first line, starting at 0 for the header. A file whose
    first line does not match ``header_pattern`` is treated as headerless and numbered from 1. Blank
    lines between records are dropped, and an unterminated quote does not merge any lines.
    """
    lines = _read_numbered_lines(spark, path, header_pattern)
    single_line_records = lines.where("span IS NULL AND csv_line != ''").drop("span")
    sorted_lines = F.sort_array(F.collect_list(F.struct("row_no", "csv_line")))[
        "csv_line"
    ]
    multiline_records = (
        lines.where("span IS NOT NULL")
        .groupBy("sheet_id", "span")
        .agg(
            F.min("row_no").alias("row_no"),
            F.array_join(sorted_lines, "\n").alias("csv_line"),
        )
    )
    return single_line_records.unionByName(multiline_records.drop("span"))


def _read_numbered_lines(
    spark: SparkSession, path: str, header_pattern: str
) -> DataFrame:
    """Read and number all lines, giving the lines of each multiline record a shared ``span`` ID."""
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("sheet_id"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("serial"),
        (quote_count % 2).alias("odd"),
        F.col("value").alias("csv_line"),
    )
    # Generated IDs depend on how splits are packed into tasks, so materialize to keep them stable.
    lines = materialize_parquet(lines, scratch_path(spark, "sheets"))
    split_window = Window.partitionBy(_SPLIT_KEY).orderBy("serial")
    with_counts = lines.withColumn("odd_in_split", F.sum("odd").over(split_window))

    running_odd = F.col("odd_before") + F.col("odd_in_split")
    span_id = running_odd + running_odd % 2
    is_multiline = ((running_odd % 2 == 1) | (F.col("odd") == 1)) & (
        span_id <= F.col("odd_total")
    )
    return with_counts.join(
        _split_metadata(lines, header_pattern).hint("shuffle_hash"), _SPLIT_KEY
    ).select(
        "sheet_id",
        (F.col("serial") + F.col("shift")).alias("row_no"),
        "csv_line",
        F.when(is_multiline, span_id).alias("span"),
    )


def _split_metadata(lines: DataFrame, header_pattern: str) -> DataFrame:
    """Compute each split's row offset and the preceding and total odd-quote lines in its file."""
    is_header = (F.col("split") == 0) & F.col("csv_line").rlike(header_pattern)
    split_stats = lines.groupBy(_SPLIT_KEY).agg(
        F.min("serial").alias("first_serial"),
        F.count("*").alias("n"),
        F.sum("odd").alias("n_odd"),
        F.min(F.when(is_header, F.col("serial")))
        .eqNullSafe(F.min("serial"))
        .alias("has_header"),
    )
    file_window = Window.partitionBy("sheet_id")
    running_window = file_window.orderBy("split")
    first_row_no = F.when(F.bool_or("has_header").over(running_window), 0).otherwise(1)
    row_offset = (
        first_row_no
        + F.sum("n").over(running_window)
        - F.col("n")
        - F.col("first_serial")
    )
    return split_stats.select(
        *_SPLIT_KEY,
        row_offset.alias("shift"),
        (F.sum("n_odd").over(running_window) - F.col("n_odd")).alias("odd_before"),
        F.sum("n_odd").over(file_window).alias("odd_total"),
    )
