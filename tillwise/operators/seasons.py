"""Seasonal features, to identify customers who are otherwise inactive but return every autumn."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import add_days
from tillwise.functions.lines import sum_money
from tillwise.operators.labels import DEFAULT_WINDOW, Windowing

DAYS_IN_Q4 = 92


def seasonal_features(
    lines: DataFrame, window: Windowing = DEFAULT_WINDOW
) -> DataFrame:
    """Compute each customer's Q4 (October to December) seasonality from clean pre-cutoff ``lines``.

    ``q4_lift`` is Q4's share of their revenue divided by its share of the days since their first
    line, or 1 if that period has no Q4 days. ``bought_year_before`` indicates whether they bought
    in the label window shifted back one calendar year.
    """
    invoice_ts = F.col("invoice_ts")
    is_q4 = F.quarter(invoice_ts) == 4
    prior_cutoff = window.start() - F.make_ym_interval(F.lit(1))
    in_prior_window = invoice_ts.between(
        prior_cutoff, add_days(prior_cutoff, window.horizon_days)
    )
    cutoff_day = F.max(window.start()).cast("date")
    first_day = F.min(invoice_ts).cast("date")

    q4_revenue = sum_money(F.when(is_q4, F.col("revenue")))
    revenue_share = q4_revenue.cast("double") / F.sum("revenue").cast("double")
    q4_days = _q4_days_before(cutoff_day) - _q4_days_before(first_day)
    day_share = q4_days / F.greatest(F.datediff(cutoff_day, first_day), F.lit(1))
    return (
        window.history(lines)
        .groupBy(*window.key)
        .agg(
            F.count_distinct(F.when(is_q4, F.col("invoice"))).alias("q4_invoices"),
            revenue_share.alias("q4_revenue_share"),
            day_share.alias("q4_day_share"),
            F.coalesce(F.try_divide(revenue_share, day_share), F.lit(1.0)).alias(
                "q4_lift"
            ),
            F.max(in_prior_window.cast("long")).alias("bought_year_before"),
        )
    )


def _q4_days_before(day: Column) -> Column:
    """Count the Q4 days from year 0 up to, but not including, ``day``."""
    days_since_q4_start = F.datediff(day, F.make_date(F.year(day), F.lit(10), F.lit(1)))
    return DAYS_IN_Q4 * F.year(day) + F.greatest(days_since_q4_start, F.lit(0))
