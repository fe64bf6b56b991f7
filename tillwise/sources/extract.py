"""Parse and validate an extract of CSV sheets, each with its own header.

An extract is a DataFrame of ``sheet_id``, ``row_no`` and ``csv_line`` in which row 0 of a sheet is
its header. Headers are parsed into a lookup table of column positions that is joined to the
records, so a single job can load any number of sheets of any length.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions import csv_text
from tillwise.operators.lookup import join_lookup
from tillwise.sources.csv_files import read_csv_records
from tillwise.sources.tables import LINE_COLUMNS, SCHEMAS

# Maps source header names to target column names.
HEADER_TO_COLUMN = {
    "Invoice": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_ts",
    "Price": "price",
    "Customer ID": "customer_id",
    "CustomerID": "customer_id",
    "Country": "country",
}

# Maps each non-string column to its parser and the rejection reason used when parsing fails.
TYPED_COLUMNS = {
    "quantity": (csv_text.parse_integer, "bad_quantity"),
    "invoice_ts": (csv_text.parse_timestamp, "bad_timestamp"),
    "price": (csv_text.parse_price, "bad_price"),
    "customer_id": (csv_text.parse_integer, "bad_customer"),
}

_HEADER_PATTERN = f'(^|,)[ "]*({"|".join(HEADER_TO_COLUMN)})[ "]*(,|$)'


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read an extract from Parquet if the path ends in ``.parquet``, otherwise from CSV files.

    A CSV file is treated as headerless if its first line contains no known column name.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(SCHEMAS["extract_rows"]).parquet(path)
    return read_csv_records(spark, path, header_pattern=_HEADER_PATTERN)


def parse_records(extract: DataFrame) -> DataFrame:
    """Parse records into typed columns and a rejection ``reason`` (null for valid records)."""
    layouts = _parse_headers(extract).select(
        "sheet_id",
        F.size("columns").alias("n_fields"),
        F.struct(*(_column_index(name).alias(name) for name in LINE_COLUMNS)).alias(
            "places"
        ),
    )
    records = join_lookup(
        extract.where(F.col("row_no") > 0),
        layouts,
        ["sheet_id"],
        spread_by="row_no",
        how="left",
    )
    raw_df = (
        records.withColumn("fields", csv_text.split_fields(F.col("csv_line")))
        .withColumns(
            {name: F.get("fields", F.col("places")[name]) for name in LINE_COLUMNS}
        )
        .withColumns(
            {name: csv_text.null_if_missing(F.col(name)) for name in LINE_COLUMNS}
        )
    )
    parsed = {
        f"{name}_value": parse(F.col(name))
        for name, (parse, _) in TYPED_COLUMNS.items()
    }
    reason = F.coalesce(
        F.when(F.col("n_fields").isNull(), "no_header"),
        F.when(F.size("fields") != F.col("n_fields"), "field_count"),
        *(
            F.when(
                F.col(name).isNotNull() & F.col(f"{name}_value").isNull(), reason_code
            )
            for name, (_, reason_code) in TYPED_COLUMNS.items()
        ),
    )
    typed_cols = (
        F.col(f"{c}_value" if c in TYPED_COLUMNS else c).alias(c) for c in LINE_COLUMNS
    )
    # Wrap the record in a generator to block predicate pushdown. Otherwise a downstream filter on
    # the reason would be pushed below the parsing and re-split and re-parse the line per condition.
    record = F.inline(F.array(F.struct(*typed_cols, reason.alias("reason"))))
    return raw_df.withColumns(parsed).select("sheet_id", "row_no", "csv_line", record)


def accepted_lines(extract: DataFrame) -> DataFrame:
    """Return the valid records of all sheets as raw invoice lines, without deduplicating."""
    return parse_records(extract).where(F.col("reason").isNull()).select(*LINE_COLUMNS)


def rejected_records(extract: DataFrame) -> DataFrame:
    """Return invalid records with their location, raw text and first matching rejection reason."""
    rejected = parse_records(extract).where(F.col("reason").isNotNull())
    return rejected.select("sheet_id", "row_no", "reason", "csv_line")


def sheet_audit(extract: DataFrame) -> DataFrame:
    """Compare each sheet's header with the schema and count its accepted and rejected records."""
    counts = (
        parse_records(extract)
        .groupBy("sheet_id")
        .agg(F.count("*").alias("n_records"), F.count("reason").alias("n_rejected"))
    )
    names, columns = (F.coalesce(name, F.array()) for name in ("names", "columns"))
    return (
        _parse_headers(extract)
        .join(counts, "sheet_id", "full")
        .fillna(0, ["n_records", "n_rejected"])
        .select(
            "sheet_id",
            F.col("names").isNotNull().alias("has_header"),
            "n_records",
            (F.col("n_records") - F.col("n_rejected")).alias("n_accepted"),
            "n_rejected",
            F.array_except(F.lit(list(LINE_COLUMNS)), columns).alias("missing_columns"),
            F.filter(names, lambda name: ~name.isin(*HEADER_TO_COLUMN)).alias(
                "unknown_columns"
            ),
        )
    )


def _parse_headers(extract: DataFrame) -> DataFrame:
    """Parse each header into trimmed ``names`` and their target ``columns`` (null if unknown)."""
    mapping = F.create_map(
        *(F.lit(text) for pair in HEADER_TO_COLUMN.items() for text in pair)
    )
    names = F.transform(
        csv_text.split_fields(F.col("csv_line")), lambda name: F.trim(name)
    )
    return (
        extract.where(F.col("row_no") == 0)
        .select("sheet_id", names.alias("names"))
        .withColumn(
            "columns",
            F.transform("names", lambda name: F.try_element_at(mapping, name)),
        )
    )


def _column_index(column: str) -> Column:
    """Return the 0-based header index of ``column``, or -1 if absent so ``F.get`` returns null."""
    return (F.array_position("columns", column) - 1).cast("int")
