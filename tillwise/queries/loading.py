"""Queries on the raw CSV extract and the snapshot built from it."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.plans.ingestion import quarantine_rejects, rebuild_snapshot
from tillwise.sources.extract import sheet_audit
from tillwise.sources.tables import read_table, table_path
from tillwise.storage import scratch_path


def snapshot_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the typed snapshot from the valid records of all sheets and read it back."""
    source_path = table_path(data_dir, "extract_rows")
    return rebuild_snapshot(spark, source_path, scratch_path(spark, "snapshot"))


def extract_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records and read them back with their location and rejection reason."""
    source_path = table_path(data_dir, "extract_rows")
    return quarantine_rejects(spark, source_path, scratch_path(spark, "quarantine"))


def extract_sheet_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing and unknown columns and accepted and rejected record counts per sheet."""
    return sheet_audit(read_table(spark, data_dir, "extract_rows"))


PARSED_EXTRACT_CTE = """
    split AS (
        SELECT *, list_transform(
            regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        ) AS fields
        FROM extract_rows
    ),
    headers AS (
        SELECT sheet_id, list_transform(fields, lambda name: trim(name, ' ')) AS names
        FROM split WHERE row_no = 0
    ),
    texts AS (
        SELECT sheet_id, row_no, csv_line, names,
            list_transform(fields, lambda field: nullif(nullif(field, ''), 'NaN')) AS cells,
            cells[list_position(names, 'Quantity')] AS quantity_text,
            cells[list_position(names, 'InvoiceDate')] AS ts_text,
            cells[list_position(names, 'Price')] AS price_text,
            cells[coalesce(list_position(names, 'Customer ID'), list_position(names, 'CustomerID'))]
                AS customer_text
        FROM split LEFT JOIN headers USING (sheet_id) WHERE row_no > 0
    ),
    records AS (
        SELECT sheet_id, row_no, csv_line,
            cells[list_position(names, 'Invoice')] AS invoice,
            cells[list_position(names, 'StockCode')] AS stock_code,
            cells[list_position(names, 'Description')] AS description,
            try_cast(regexp_extract(quantity_text, '^(-?[0-9]+)([.]0)?$', 1) AS BIGINT) AS quantity,
            if(strftime(try_cast(ts_text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = ts_text,
                try_cast(ts_text AS TIMESTAMP), NULL) AS invoice_ts,
            try_cast(regexp_extract(price_text, '^-?[0-9]+([.][0-9]{1,3})?$') AS DECIMAL(12, 3))
                AS price,
            try_cast(regexp_extract(customer_text, '^(-?[0-9]+)([.]0)?$', 1) AS BIGINT)
                AS customer_id,
            cells[list_position(names, 'Country')] AS country,
            CASE
                WHEN names IS NULL THEN 'no_header'
                WHEN len(cells) <> len(names) THEN 'field_count'
                WHEN quantity_text IS NOT NULL AND quantity IS NULL THEN 'bad_quantity'
                WHEN ts_text IS NOT NULL AND invoice_ts IS NULL THEN 'bad_timestamp'
                WHEN price_text IS NOT NULL AND price IS NULL THEN 'bad_price'
                WHEN customer_text IS NOT NULL AND customer_id IS NULL THEN 'bad_customer'
            END AS reason
        FROM texts
    )
"""

ACCEPTED_RECORDS_SQL = f"""
    WITH {PARSED_EXTRACT_CTE}
    SELECT invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country
    FROM records WHERE reason IS NULL
"""

EXTRACT_REJECTS_SQL = f"""
    WITH {PARSED_EXTRACT_CTE}
    SELECT sheet_id, row_no, reason, csv_line FROM records WHERE reason IS NOT NULL
"""

EXTRACT_SHEET_AUDIT_SQL = f"""
    WITH {PARSED_EXTRACT_CTE},
    sheets AS (
        SELECT sheet_id, names, MAP {{
            'Invoice': 'invoice', 'StockCode': 'stock_code', 'Description': 'description',
            'Quantity': 'quantity', 'InvoiceDate': 'invoice_ts', 'Price': 'price',
            'Customer ID': 'customer_id', 'CustomerID': 'customer_id', 'Country': 'country'
        }} AS known
        FROM (SELECT DISTINCT sheet_id FROM extract_rows) LEFT JOIN headers USING (sheet_id)
    ),
    counts AS (SELECT sheet_id, count(*) AS n, count(reason) AS rejected FROM records GROUP BY ALL)
    SELECT sheet_id, names IS NOT NULL AS has_header, coalesce(n, 0) AS n_records,
        coalesce(n - rejected, 0) AS n_accepted, coalesce(rejected, 0) AS n_rejected,
        list_filter(
            ['invoice', 'stock_code', 'description', 'quantity', 'invoice_ts', 'price',
                'customer_id', 'country'],
            lambda c: list_position(list_transform(names, lambda name: known[name]), c) IS NULL
        ) AS missing_columns,
        list_filter(coalesce(names, []), lambda name: known[name] IS NULL) AS unknown_columns
    FROM sheets LEFT JOIN counts USING (sheet_id)
"""
