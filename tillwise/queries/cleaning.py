"""Data cleaning queries: retained lines, removed lines and removal reasons."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import cleaning, labels
from tillwise.plans.netting import run_netting
from tillwise.queries import inputs
from tillwise.sources.tables import table_path
from tillwise.storage import scratch_path


def line_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add independent cancellation and service charge flags to every raw line."""
    return cleaning.flag_lines(inputs.read_raw_lines(spark, data_dir))


def valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product sales to known customers with their revenue, before outlier trimming."""
    return inputs.valid(spark, data_dir)


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid lines, excluding the top 0.5% by revenue."""
    return inputs.read_clean_lines(spark, data_dir)


def cutoff_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise clean lines by period: history, label window and after the window."""
    return labels.slice_sizes(inputs.read_clean_lines(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw line counts and amounts by the first rule, if any, that removes each line."""
    cap = cleaning.compute_revenue_cap(inputs.valid(spark, data_dir))
    return cleaning.cleaning_funnel(inputs.read_raw_lines(spark, data_dir), cap)


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise cleaning: line and customer counts, revenue cap, and history and window sizes."""
    valid_df = inputs.valid(spark, data_dir)
    return cleaning.cleaning_summary(valid_df, cleaning.compute_revenue_cap(valid_df))


def trim_label_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers who are relabelled or dropped as a result of outlier trimming."""
    valid_df = inputs.valid(spark, data_dir)
    return cleaning.trim_label_impact(valid_df, cleaning.compute_revenue_cap(valid_df))


def net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sale with its cancelled units, net quantity and net revenue."""
    return run_netting(
        spark, table_path(data_dir, "invoice_lines"), scratch_path(spark, "netting")
    )


IS_HISTORY_SQL = "invoice_ts < TIMESTAMP '2011-06-09'"
IN_WINDOW_SQL = "invoice_ts BETWEEN TIMESTAMP '2011-06-09' AND TIMESTAMP '2011-12-06'"

CLEAN_LINES_CTE = """
    flagged AS (
        SELECT *, starts_with(invoice, 'C') AS is_cancel,
            stock_code IS NULL OR regexp_full_match(upper(stock_code), '[A-Z]+')
                OR upper(stock_code) IN ('BANK CHARGES', 'C2', 'TEST001', 'TEST002') AS is_service
        FROM invoice_lines
    ),
    judged AS (
        SELECT * EXCLUDE (is_cancel, is_service),
            CAST(CAST(quantity AS DECIMAL(20, 0)) * price AS DECIMAL(38, 3)) AS revenue,
            CASE
                WHEN is_cancel THEN 'cancellation'
                WHEN is_service THEN 'service'
                WHEN coalesce(quantity, 0) <= 0 THEN 'quantity'
                WHEN coalesce(price, 0) <= 0 THEN 'price'
                WHEN customer_id IS NULL THEN 'no_customer'
            END AS reason
        FROM flagged
    ),
    valid AS (SELECT * EXCLUDE (reason) FROM judged WHERE reason IS NULL),
    cap AS (
        SELECT min(revenue) AS largest_kept,
            min(revenue) + (max(revenue) - min(revenue)) * (max(target) % 1000 / 1000) AS exact
        FROM (
            SELECT revenue, row_number() OVER (ORDER BY revenue) - 1 AS place,
                995 * (count(*) OVER () - 1) AS target
            FROM valid
        )
        WHERE place IN (target // 1000, (target + 999) // 1000)
    ),
    marked AS (SELECT *, revenue <= (SELECT largest_kept FROM cap) AS kept FROM valid),
    clean AS (SELECT * EXCLUDE (kept) FROM marked WHERE kept)
"""

LINE_FLAGS_SQL = f"WITH {CLEAN_LINES_CTE} SELECT * FROM flagged"

VALID_LINES_SQL = f"WITH {CLEAN_LINES_CTE} SELECT * FROM valid"

CLEAN_LINES_SQL = f"WITH {CLEAN_LINES_CTE} SELECT * FROM clean"

CUTOFF_SLICES_SQL = f"""
    WITH {CLEAN_LINES_CTE},
    sliced AS (
        SELECT *, CASE
            WHEN {IS_HISTORY_SQL} THEN 'history' WHEN {IN_WINDOW_SQL} THEN 'window' ELSE 'after'
        END AS slice
        FROM clean
    )
    SELECT slice, count(revenue) AS n_lines, count(DISTINCT invoice) AS n_invoices,
        count(DISTINCT customer_id) AS n_customers, coalesce(sum(revenue), 0) AS revenue,
        min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts
    FROM (VALUES ('history'), ('window'), ('after')) slices(slice) LEFT JOIN sliced USING (slice)
    GROUP BY slice
"""

CLEANING_FUNNEL_SQL = f"""
    WITH {CLEAN_LINES_CTE},
    outcomes AS (
        SELECT invoice, revenue,
            coalesce(reason, if(revenue > (SELECT largest_kept FROM cap), 'outlier', 'kept'))
                AS outcome
        FROM judged
    )
    SELECT outcome, rule_no, count(invoice) AS n_lines,
        count(invoice) / nullif((SELECT count(*) FROM invoice_lines), 0) AS share,
        coalesce(sum(revenue), 0) AS amount
    FROM (
        VALUES ('cancellation', 1), ('service', 2), ('quantity', 3), ('price', 4),
            ('no_customer', 5), ('outlier', 6), ('kept', 7)
    ) rules(outcome, rule_no) LEFT JOIN outcomes USING (outcome)
    GROUP BY outcome, rule_no
"""

CLEANING_SUMMARY_SQL = f"""
    WITH {CLEAN_LINES_CTE}
    SELECT (SELECT count(*) FROM valid) AS rows_valid, count(*) AS rows_clean,
        count(DISTINCT customer_id) AS customers_clean, (SELECT exact FROM cap) AS revenue_cap,
        max(revenue) AS max_kept_revenue, count(*) FILTER ({IS_HISTORY_SQL}) AS history_lines,
        count(*) FILTER ({IN_WINDOW_SQL}) AS window_lines
    FROM clean
"""

TRIM_LABEL_IMPACT_SQL = f"""
    WITH {CLEAN_LINES_CTE},
    untrimmed AS (
        SELECT customer_id, max(CAST({IN_WINDOW_SQL} AS INT)) AS label_untrimmed,
            count(*) FILTER (NOT kept) AS trimmed_lines,
            sum(revenue) FILTER (NOT kept) AS trimmed_revenue
        FROM marked GROUP BY customer_id HAVING bool_or({IS_HISTORY_SQL})
    ),
    trimmed AS (
        SELECT customer_id, max(CAST({IN_WINDOW_SQL} AS INT)) AS label_trimmed
        FROM clean GROUP BY customer_id HAVING bool_or({IS_HISTORY_SQL})
    )
    SELECT customer_id, label_untrimmed, label_trimmed, trimmed_lines, trimmed_revenue
    FROM untrimmed LEFT JOIN trimmed USING (customer_id)
    WHERE label_trimmed IS DISTINCT FROM label_untrimmed
"""

NET_SALES_SQL = f"""
    WITH {CLEAN_LINES_CTE},
    sales AS (
        SELECT customer_id, stock_code, price, invoice_ts, invoice, sum(quantity)::BIGINT AS sold
        FROM valid GROUP BY ALL
    ),
    last_of_instant AS (
        SELECT customer_id, stock_code, price, invoice_ts, max(invoice) AS invoice
        FROM sales GROUP BY ALL
    ),
    reversed AS (
        SELECT sale.*, sum(-line.quantity)::BIGINT AS units
        FROM invoice_lines AS line
        ASOF JOIN last_of_instant AS sale
            ON line.customer_id = sale.customer_id AND line.stock_code = sale.stock_code
            AND line.price = sale.price AND line.invoice_ts >= sale.invoice_ts
        WHERE starts_with(line.invoice, 'C') AND line.quantity < 0
        GROUP BY ALL
    )
    SELECT sales.*, coalesce(units, 0) AS cancelled, greatest(sold - cancelled, 0) AS net_quantity,
        (net_quantity::DECIMAL(20, 0) * price)::DECIMAL(38, 3) AS net_revenue
    FROM sales LEFT JOIN reversed USING (customer_id, stock_code, price, invoice_ts, invoice)
"""
