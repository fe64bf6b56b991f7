"""Queries that summarise revenue and customers."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import labels, summaries
from tillwise.operators.drift import feature_drift
from tillwise.operators.features import baskets, purchase_totals
from tillwise.operators.labels import QUARTERLY_WINDOWS
from tillwise.queries import inputs
from tillwise.queries.cleaning import CLEAN_LINES_CTE
from tillwise.queries.features import (
    FEATURES_CTE,
    ROLLING_FEATURES_CTE,
    repurchase_labels,
)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned revenue by calendar month, filling missing months with zero."""
    return summaries.monthly_revenue(inputs.read_clean_lines(spark, data_dir))


def country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned revenue by country."""
    return summaries.country_revenue(inputs.read_clean_lines(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by cleaned revenue."""
    return summaries.top_countries(inputs.read_clean_lines(spark, data_dir))


def customer_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, invoice count and average order value per customer and calendar year."""
    return summaries.customer_year_summary(inputs.read_clean_lines(spark, data_dir))


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of the repurchase label."""
    return labels.label_balance(repurchase_labels(spark, data_dir))


def rfm_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 40-bin histograms of recency, frequency and log-scaled monetary value."""
    return summaries.rfm_histograms(
        purchase_totals(inputs.read_purchases(spark, data_dir))
    )


def rfm_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the RFM features between consecutive quarterly cutoffs."""
    customers = purchase_totals(
        baskets(inputs.read_clean_lines(spark, data_dir)), QUARTERLY_WINDOWS
    )
    return feature_drift(customers, QUARTERLY_WINDOWS)


MONTHLY_REVENUE_SQL = f"""
    WITH {CLEAN_LINES_CTE},
    calendar AS (
        SELECT last_day(unnest(generate_series(
            date_trunc('month', min(invoice_ts)), max(invoice_ts), INTERVAL 1 MONTH
        ))) AS month_end
        FROM clean
    )
    SELECT month_end, CAST(coalesce(sum(revenue), 0) AS DOUBLE) / 1000 AS revenue_k
    FROM calendar LEFT JOIN clean ON last_day(invoice_ts) = month_end GROUP BY month_end
"""

COUNTRY_REVENUE_SQL = f"""
    WITH {CLEAN_LINES_CTE}
    SELECT country, sum(clean.revenue) AS revenue,
        CAST(sum(clean.revenue) AS DOUBLE) / 1000 AS revenue_k
    FROM clean WHERE country IS NOT NULL GROUP BY country
"""

TOP_COUNTRIES_SQL = f"""
    SELECT country, CAST(row_number() OVER (ORDER BY revenue DESC, country) AS INT) AS rank,
        revenue_k
    FROM ({COUNTRY_REVENUE_SQL}) QUALIFY rank <= 10
"""

CUSTOMER_YEAR_SUMMARY_SQL = f"""
    WITH {CLEAN_LINES_CTE}
    SELECT customer_id, CAST(year(invoice_ts) AS INT) AS year, sum(clean.revenue) AS revenue,
        count(DISTINCT invoice) AS invoices,
        CAST(sum(clean.revenue) AS DOUBLE) / invoices AS avg_ticket
    FROM clean GROUP BY 1, 2
"""

LABEL_BALANCE_SQL = f"""
    WITH {FEATURES_CTE}
    SELECT repurchase, count(*) AS n, count(*) / (SELECT count(*) FROM base) AS share
    FROM base GROUP BY repurchase
"""

RFM_HISTOGRAMS_SQL = f"""
    WITH {FEATURES_CTE},
    cells AS (
        SELECT unnest(['recency', 'frequency', 'log_monetary']) AS feature,
            unnest([recency, frequency, ln(1 + monetary)]) AS x
        FROM base
    ),
    bins AS (
        SELECT feature, CAST(unnest(range(40)) AS INT) AS bin, min(x) = max(x) AS is_constant,
            if(is_constant, min(x) - 0.5, min(x)) AS lowest,
            if(is_constant, 1, max(x) - min(x)) AS width
        FROM cells GROUP BY feature
    )
    SELECT feature, bin, lowest + width * bin / 40 AS lo, lowest + width * (bin + 1) / 40 AS hi,
        count(*) FILTER (if(
            is_constant,
            bin = 20,
            40 * (x - lowest) >= width * bin AND (40 * (x - lowest) < width * (bin + 1) OR bin = 39)
        )) AS n
    FROM bins JOIN cells USING (feature) GROUP BY 1, 2, 3, 4
"""

RFM_DRIFT_SQL = f"""
    WITH {ROLLING_FEATURES_CTE},
    cells AS (
        SELECT cutoff, unnest(['recency', 'frequency', 'monetary']) AS feature,
            unnest([recency, frequency, monetary]) AS x
        FROM base
    ),
    sides AS (
        SELECT cutoff, feature, x, NULL AS x_before, x AS x_now FROM cells
        UNION ALL SELECT cutoff + INTERVAL 3 MONTH, feature, x, x, NULL FROM cells
    ),
    shares AS (
        SELECT *, count(x_before) OVER up_to / nullif(count(x_before) OVER everyone, 0)
            - count(x_now) OVER up_to / nullif(count(x_now) OVER everyone, 0) AS gap
        FROM sides
        WINDOW everyone AS (PARTITION BY cutoff, feature), up_to AS (everyone ORDER BY x)
    ),
    comparisons AS (
        SELECT cutoff, unnest(['recency', 'frequency', 'monetary']) AS feature
        FROM cutoffs WHERE cutoff > (SELECT min(cutoff) FROM cutoffs)
    )
    SELECT CAST(cutoff AS DATE) AS cutoff, feature, count(x_before) AS n_before,
        count(x_now) AS n_now, avg(x_before) AS mean_before, avg(x_now) AS mean_now,
        max(abs(gap)) AS max_gap
    FROM comparisons LEFT JOIN shares USING (cutoff, feature) GROUP BY 1, 2
"""
