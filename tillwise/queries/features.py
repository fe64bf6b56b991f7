"""Queries that compute labels and behavioural features per customer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import features, labels, seasons
from tillwise.operators.labels import LABEL, QUARTERLY_WINDOWS
from tillwise.operators.scaling import feature_array
from tillwise.queries import inputs
from tillwise.queries.cleaning import CLEAN_LINES_CTE


def repurchase_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each customer known at the cutoff by whether they repurchase within 180 days."""
    return labels.repurchase_labels(inputs.read_clean_lines(spark, data_dir))


def customer_top_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most frequent country and distinct country count."""
    return features.country_profile(inputs.read_purchases(spark, data_dir))


def base_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled table of 12 recency, frequency and monetary (RFM) features."""
    return features.base_features(inputs.read_clean_lines(spark, data_dir))


def seasonal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's Q4 seasonality and whether they bought in the prior-year window."""
    return seasons.seasonal_features(inputs.read_clean_lines(spark, data_dir))


def time_habit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most frequent purchase weekday and hour, and their weekend ratio."""
    return features.time_habits(inputs.read_purchases(spark, data_dir))


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's pre-cutoff purchase timestamps, with whole days since the last one."""
    return features.purchase_gaps(inputs.read_purchases(spark, data_dir))


def purchase_interval_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and variability of each customer's inter-purchase intervals."""
    return features.purchase_intervals(inputs.read_purchases(spark, data_dir))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's revenue in the first and second halves of their active period."""
    return features.revenue_trend(
        features.baskets(inputs.read_clean_lines(spark, data_dir))
    )


def recent_invoice_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's invoices in the 30, 60 and 90 days before the cutoff."""
    totals_df = features.purchase_totals(inputs.read_purchases(spark, data_dir))
    return totals_df.select(
        "customer_id", *(f"freq_last{days}d" for days in features.LOOKBACK_DAYS)
    )


def ratio_and_log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the diversity, intensity, interaction and log-scaled spend features."""
    derived_cols = features.ratio_and_log_columns()
    return (
        base_features(spark, data_dir)
        .withColumns(derived_cols)
        .select("customer_id", *derived_cols)
    )


def enriched_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled table of all 30 features."""
    return features.enriched_features(inputs.read_clean_lines(spark, data_dir))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's ID, ordered array of 30 features, and label."""
    vector_col = feature_array(features.ENRICHED_FEATURES).alias("features")
    return enriched_features(spark, data_dir).select("customer_id", vector_col, LABEL)


def rolling_cutoff_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled base features at five quarterly cutoffs, using a shared revenue cap."""
    features_df = features.base_features(
        inputs.read_clean_lines(spark, data_dir), QUARTERLY_WINDOWS
    )
    return features_df.withColumn("cutoff", F.col("cutoff").cast("date"))


# Requires the ``clean`` and ``cutoffs`` CTEs.
_FEATURE_FAMILIES_CTE = """
    history AS (SELECT * FROM clean JOIN cutoffs ON invoice_ts < cutoff),
    buyers AS (
        SELECT DISTINCT cutoff, customer_id, 1 AS bought
        FROM clean JOIN cutoffs ON invoice_ts BETWEEN cutoff AND cutoff + INTERVAL 180 DAY
    ),
    countries AS (
        SELECT cutoff, customer_id,
            first(country ORDER BY country IS NULL, n DESC, country) AS top_country,
            count(country) AS n_countries,
            CAST(top_country IS NOT DISTINCT FROM 'United Kingdom' AS BIGINT) AS is_uk
        FROM (SELECT cutoff, customer_id, country, count(*) AS n FROM history GROUP BY ALL)
        GROUP BY cutoff, customer_id
    ),
    totals AS (
        SELECT cutoff, customer_id,
            date_sub('day', max(invoice_ts), cutoff) AS recency,
            date_sub('day', min(invoice_ts), cutoff) AS tenure,
            count(DISTINCT invoice) AS frequency, count(*) AS n_lines,
            count(DISTINCT stock_code) AS n_products, CAST(sum(revenue) AS DOUBLE) AS monetary,
            monetary / frequency AS avg_ticket, monetary / n_lines AS avg_line,
            avg(quantity) AS avg_qty, coalesce(stddev_samp(revenue), 0) AS std_revenue
        FROM history GROUP BY cutoff, customer_id
    ),
    base AS (
        SELECT totals.*, is_uk, 30 * frequency / greatest(tenure, 1) AS buys_per_month,
            coalesce(bought, 0) AS repurchase
        FROM totals JOIN countries USING (cutoff, customer_id)
            LEFT JOIN buyers USING (cutoff, customer_id)
    ),
    weekdays AS (
        SELECT customer_id, first(weekday ORDER BY n DESC, weekday) AS day_of_week_mode,
            sum(if(weekday >= 5, n, 0)) / sum(n) AS weekend_ratio
        FROM (
            SELECT customer_id, isodow(invoice_ts) - 1 AS weekday, count(*) AS n
            FROM history GROUP BY ALL
        )
        GROUP BY customer_id
    ),
    clock AS (
        SELECT customer_id, first(h ORDER BY n DESC, h) AS hour_mode
        FROM (SELECT customer_id, hour(invoice_ts) AS h, count(*) AS n FROM history GROUP BY ALL)
        GROUP BY customer_id
    ),
    habits AS (
        SELECT customer_id, day_of_week_mode, hour_mode, weekend_ratio
        FROM weekdays JOIN clock USING (customer_id)
    ),
    gaps AS (
        SELECT *, date_sub(
            'day', lag(invoice_ts) OVER (PARTITION BY customer_id ORDER BY invoice_ts), invoice_ts
        ) AS gap_days
        FROM (SELECT DISTINCT customer_id, invoice_ts FROM history)
    ),
    intervals AS (
        SELECT customer_id, coalesce(avg(gap_days), 999) AS ipi_mean,
            coalesce(stddev_samp(gap_days), 0) AS ipi_std,
            if(ipi_mean > 0, ipi_std / ipi_mean, 0) AS ipi_cv
        FROM gaps GROUP BY customer_id
    ),
    trends AS (
        SELECT customer_id, sum(if(late, 0, revenue)) AS early_revenue,
            sum(if(late, revenue, 0)) AS late_revenue,
            if(count(*) = 1, 0, (late_revenue - early_revenue) / sum(revenue)) AS revenue_trend
        FROM (
            SELECT *, 2 * epoch_us(invoice_ts)
                > epoch_us(min(invoice_ts) OVER own) + epoch_us(max(invoice_ts) OVER own) AS late
            FROM history WINDOW own AS (PARTITION BY customer_id)
        )
        GROUP BY customer_id
    ),
    recent AS (
        SELECT customer_id,
            count(DISTINCT invoice) FILTER (invoice_ts >= cutoff - INTERVAL 30 DAY) AS freq_last30d,
            count(DISTINCT invoice) FILTER (invoice_ts >= cutoff - INTERVAL 60 DAY) AS freq_last60d,
            count(DISTINCT invoice) FILTER (invoice_ts >= cutoff - INTERVAL 90 DAY) AS freq_last90d
        FROM history GROUP BY customer_id
    ),
    ratios AS (
        SELECT customer_id, n_products / frequency AS product_diversity,
            monetary / n_products AS revenue_per_product, recency * frequency AS recency_x_freq,
            monetary / greatest(tenure, 1) AS monetary_per_tenure, ln(1 + monetary) AS log_monetary,
            ln(1 + std_revenue) AS log_std_revenue, ln(1 + avg_ticket) AS log_avg_ticket
        FROM base
    )
"""

FEATURES_CTE = f"""
    {CLEAN_LINES_CTE}, cutoffs AS (SELECT TIMESTAMP '2011-06-09' AS cutoff), {_FEATURE_FAMILIES_CTE}
"""

ROLLING_FEATURES_CTE = f"""
    {CLEAN_LINES_CTE},
    cutoffs AS (
        SELECT * FROM generate_series(
            TIMESTAMP '2010-06-09', TIMESTAMP '2011-06-09', INTERVAL 3 MONTH
        ) series(cutoff)
    ),
    {_FEATURE_FAMILIES_CTE}
"""

REPURCHASE_LABELS_SQL = f"WITH {FEATURES_CTE} SELECT customer_id, repurchase FROM base"

CUSTOMER_TOP_COUNTRY_SQL = (
    f"WITH {FEATURES_CTE} SELECT * EXCLUDE (cutoff) FROM countries"
)

BASE_FEATURES_SQL = f"WITH {FEATURES_CTE} SELECT * EXCLUDE (cutoff) FROM base"

TIME_HABIT_FEATURES_SQL = f"WITH {FEATURES_CTE} SELECT * FROM habits"

PURCHASE_GAPS_SQL = f"WITH {FEATURES_CTE} SELECT * FROM gaps"

PURCHASE_INTERVAL_FEATURES_SQL = f"WITH {FEATURES_CTE} SELECT * FROM intervals"

REVENUE_TREND_SQL = f"WITH {FEATURES_CTE} SELECT * FROM trends"

RECENT_INVOICE_COUNTS_SQL = f"WITH {FEATURES_CTE} SELECT * FROM recent"

RATIO_AND_LOG_FEATURES_SQL = f"WITH {FEATURES_CTE} SELECT * FROM ratios"

ENRICHED_FEATURES_SQL = f"""
    WITH {FEATURES_CTE}
    SELECT customer_id, {", ".join(features.ENRICHED_FEATURES)}, repurchase
    FROM base JOIN habits USING (customer_id) JOIN intervals USING (customer_id)
        JOIN trends USING (customer_id) JOIN recent USING (customer_id)
        JOIN ratios USING (customer_id) JOIN countries USING (customer_id, is_uk)
"""

FEATURE_VECTORS_SQL = f"""
    SELECT customer_id, CAST([{", ".join(features.ENRICHED_FEATURES)}] AS DOUBLE[]) AS features,
        repurchase
    FROM ({ENRICHED_FEATURES_SQL})
"""

ROLLING_CUTOFF_FEATURES_SQL = f"""
    WITH {ROLLING_FEATURES_CTE} SELECT * REPLACE (CAST(cutoff AS DATE) AS cutoff) FROM base
"""

SEASONAL_FEATURES_SQL = f"""
    WITH {CLEAN_LINES_CTE},
    customers AS (
        SELECT customer_id, min(invoice_ts)::DATE AS first_day,
            count(DISTINCT invoice) FILTER (month(invoice_ts) >= 10) AS q4_invoices,
            sum(if(month(invoice_ts) >= 10, revenue, 0))::DOUBLE / sum(revenue)::DOUBLE
                AS q4_revenue_share,
            max((invoice_ts BETWEEN TIMESTAMP '2010-06-09' AND TIMESTAMP '2010-12-06')::BIGINT)
                AS bought_year_before
        FROM clean WHERE invoice_ts < TIMESTAMP '2011-06-09' GROUP BY customer_id
    ),
    calendar AS (
        SELECT customer_id, avg((month(day) >= 10)::INT) AS q4_day_share
        FROM customers, unnest(range(first_day, DATE '2011-06-09', INTERVAL 1 DAY)) AS days(day)
        GROUP BY customer_id
    )
    SELECT customer_id, q4_invoices, q4_revenue_share, q4_day_share,
        if(q4_day_share = 0, 1, q4_revenue_share / q4_day_share) AS q4_lift, bought_year_before
    FROM customers JOIN calendar USING (customer_id)
"""
