"""Queries that derive deciles, segments and campaign thresholds from scores."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import campaigns, deciles
from tillwise.operators.features import purchase_totals
from tillwise.operators.labels import labelled_recency
from tillwise.queries import inputs
from tillwise.queries.evaluation import SCORED_CTE, THRESHOLD_COUNTS_SQL
from tillwise.queries.features import FEATURES_CTE


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each scored customer a decile per model, keeping ties in the same decile."""
    return deciles.score_deciles(inputs.read_holdout_scores(spark, data_dir))


def decile_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed repurchase percentage per model and decile."""
    return deciles.decile_rates(score_deciles(spark, data_dir))


def decile_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's top-decile, bottom-decile and base repurchase rates."""
    return deciles.decile_extremes(score_deciles(spark, data_dir))


def recency_decile_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the repurchase rate per recency decile from raw lines, without a model."""
    return deciles.recency_decile_rates(
        labelled_recency(inputs.read_clean_lines(spark, data_dir))
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored customer's segment and campaign action."""
    return campaigns.with_segment(score_deciles(spark, data_dir)).drop("p", "y")


def segment_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each segment's size, repurchase rate, purchase behaviour and historical revenue."""
    segments_df = campaigns.with_segment(score_deciles(spark, data_dir))
    totals_df = purchase_totals(inputs.read_purchases(spark, data_dir))
    return campaigns.segment_value_profile(segments_df, totals_df)


def campaign_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score threshold that maximises campaign profit, per model and contact cost."""
    return campaigns.campaign_thresholds(inputs.read_holdout_scores(spark, data_dir))


# Requires the ``scored`` CTE. Each edge is a lower score and an interpolation offset in tenths.
_DECILES_CTE = """
    sorted AS (SELECT model, list(p ORDER BY p) AS ps FROM scored GROUP BY model),
    edges AS (
        SELECT DISTINCT model, ps[tenths // 10 + 1] AS low,
            if(ps[tenths // 10 + 2] > low, tenths % 10, 0) AS beyond
        FROM (SELECT *, unnest(range(11)) * (len(ps) - 1) AS tenths FROM sorted)
    ),
    placed AS (
        SELECT scored.*,
            CAST(if(count(*) > 1, greatest(count(*) FILTER (low < p) - 1, 0), NULL) AS INT)
                AS decile
        FROM scored JOIN edges USING (model) GROUP BY ALL
    ),
    segments AS (
        SELECT *,
            CASE WHEN decile >= 8 THEN 'vip' WHEN decile >= 5 THEN 'stable'
                WHEN decile >= 0 THEN 'at_risk' END AS segment,
            CASE segment WHEN 'vip' THEN 'loyalty' WHEN 'stable' THEN 'cross_sell'
                WHEN 'at_risk' THEN 'win_back' END AS action
        FROM placed
    )
"""

SCORE_DECILES_SQL = f"WITH {SCORED_CTE}, {_DECILES_CTE} SELECT * FROM placed"

DECILE_RATES_SQL = f"""
    WITH {SCORED_CTE}, {_DECILES_CTE}
    SELECT model, decile, count(*) AS n, count(*) FILTER (y = 1) AS positives,
        100 * positives / n AS rate_pct, min(p) AS min_p, max(p) AS max_p
    FROM placed WHERE decile IS NOT NULL GROUP BY model, decile
"""

DECILE_EXTREMES_SQL = f"""
    WITH {SCORED_CTE}, {_DECILES_CTE},
    ends AS (SELECT model, max(decile) AS top, min(decile) AS bottom FROM placed GROUP BY model)
    SELECT model, avg(y) AS base_rate,
        top AS top_decile, avg(y) FILTER (decile = top) AS top_decile_rate,
        bottom AS bottom_decile, avg(y) FILTER (decile = bottom) AS bottom_decile_rate
    FROM placed JOIN ends USING (model) GROUP BY model, top, bottom
"""

RECENCY_DECILE_RATES_SQL = f"""
    WITH {FEATURES_CTE},
    scored AS (
        SELECT 'recency' AS model, customer_id, recency, 1 / (1 + recency / 180) AS p,
            repurchase AS y
        FROM base
    ),
    {_DECILES_CTE}
    SELECT decile, count(*) AS n, count(*) FILTER (y = 1) AS positives,
        100 * positives / n AS rate_pct, min(recency) AS min_recency, max(recency) AS max_recency
    FROM placed WHERE decile IS NOT NULL GROUP BY decile
"""

CUSTOMER_SEGMENTS_SQL = f"""
    WITH {SCORED_CTE}, {_DECILES_CTE} SELECT * EXCLUDE (p, y) FROM segments
"""

SEGMENT_VALUE_PROFILE_SQL = f"""
    WITH {FEATURES_CTE}, {SCORED_CTE}, {_DECILES_CTE},
    spend AS (SELECT customer_id, sum(revenue) AS spent FROM history GROUP BY customer_id)
    SELECT model, segment, count(*) AS n_customers, avg(p) AS mean_p, avg(y) AS rate,
        count(recency) AS n_with_history, avg(recency) AS mean_recency,
        avg(frequency) AS mean_frequency, coalesce(sum(spent), 0) AS revenue
    FROM segments LEFT JOIN base USING (customer_id) LEFT JOIN spend USING (customer_id)
    WHERE segment IS NOT NULL GROUP BY model, segment
"""

CAMPAIGN_THRESHOLDS_SQL = f"""
    WITH counts AS ({THRESHOLD_COUNTS_SQL}),
    choices AS (
        SELECT model, p AS threshold, tp + fp AS contacted, tp AS reached FROM counts
        UNION SELECT model, NULL, 0, 0 FROM counts
    )
    SELECT model, cost, threshold, contacted, reached, 100 * reached - cost * contacted AS profit
    FROM (SELECT *, unnest([10, 30, 50, 70, 90]) AS cost FROM choices)
    QUALIFY row_number() OVER (
        PARTITION BY model, cost ORDER BY profit DESC, threshold DESC NULLS FIRST
    ) = 1
"""
