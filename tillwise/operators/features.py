"""Behavioural features per customer, as of one or more cutoffs.

The data is skewed: one trade account may own a third of all lines, so no step shuffles all of a
customer's lines to one task. Each feature family pre-aggregates by customer and a finer key
(invoice, product, country or day), which distributes that account across the cluster. Window
functions partitioned by customer only run over one row per trading day.

The feature family functions take *purchases*: cleaned rows whose ``n_lines`` is the number of lines
they represent. Both ``lines_as_purchases`` and ``baskets`` return such rows. Features only use rows
before the cutoff.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import add_days, full_days_between
from tillwise.functions.lines import sum_money
from tillwise.operators.labels import (
    DEFAULT_WINDOW,
    LABEL,
    Windowing,
    repurchase_labels,
)
from tillwise.storage import checkpoint_df, scratch_path, materialize_parquet

HOME_COUNTRY = "United Kingdom"
LOOKBACK_DAYS = (30, 60, 90)
DAYS_PER_MONTH = 30

# Mean purchase gap, in days, imputed for customers with only one purchase.
NO_GAP_SENTINEL = 999.0

# Accounts with more purchases than this are salted into join buckets of about this size.
PURCHASES_PER_SALT = 100_000

# Model inputs, in the order of the feature vector.
BASE_FEATURES = (
    "recency",
    "tenure",
    "frequency",
    "n_lines",
    "n_products",
    "monetary",
    "avg_ticket",
    "avg_line",
    "avg_qty",
    "std_revenue",
    "is_uk",
    "buys_per_month",
)
ENRICHED_FEATURES = (
    *BASE_FEATURES,
    "day_of_week_mode",
    "hour_mode",
    "weekend_ratio",
    "ipi_mean",
    "ipi_std",
    "ipi_cv",
    "revenue_trend",
    *(f"freq_last{days}d" for days in LOOKBACK_DAYS),
    "product_diversity",
    "revenue_per_product",
    "recency_x_freq",
    "monetary_per_tenure",
    "n_countries",
    "log_monetary",
    "log_std_revenue",
    "log_avg_ticket",
)


def base_features(lines: DataFrame, window: Windowing = DEFAULT_WINDOW) -> DataFrame:
    """Return the key, ``BASE_FEATURES`` and label per customer with clean pre-cutoff ``lines``."""
    return _build_base_table(lines, baskets(lines), window).select(
        *window.key, *BASE_FEATURES, LABEL
    )


def enriched_features(
    lines: DataFrame, window: Windowing = DEFAULT_WINDOW
) -> DataFrame:
    """Return the ``base_features`` table extended to all ``ENRICHED_FEATURES``."""
    purchases = baskets(lines)
    families = [
        _build_base_table(lines, purchases, window),
        time_habits(purchases, window),
        purchase_intervals(purchases, window),
        revenue_trend(purchases, window),
    ]
    features = _join_feature_families(families, window).withColumns(
        ratio_and_log_columns()
    )
    return features.select(*window.key, *ENRICHED_FEATURES, LABEL)


def build_feature_table(
    lines: DataFrame, window: Windowing = DEFAULT_WINDOW, enriched: bool = True
) -> tuple[DataFrame, tuple[str, ...]]:
    """Return the labelled base or enriched feature table and its ordered feature names."""
    if enriched:
        return enriched_features(lines, window), ENRICHED_FEATURES
    return base_features(lines, window), BASE_FEATURES


def lines_as_purchases(lines: DataFrame) -> DataFrame:
    """Treat each line as a purchase, to avoid materializing baskets for a single feature family."""
    return lines.withColumn("n_lines", F.lit(1))


def baskets(lines: DataFrame) -> DataFrame:
    """Aggregate ``lines`` by customer, invoice, timestamp and country, and materialize the result.

    The result is several times smaller and serves every family except ``line_level_features``.
    """
    totals = lines.groupBy("customer_id", "invoice", "invoice_ts", "country").agg(
        F.count("*").alias("n_lines"),
        F.sum(F.col("quantity").cast("double")).alias("quantity"),
        F.sum("revenue").alias("revenue"),
    )
    return materialize_parquet(totals, scratch_path(lines.sparkSession, "baskets"))


def purchase_totals(
    purchases: DataFrame, window: Windowing = DEFAULT_WINDOW
) -> DataFrame:
    """Compute recency, frequency, spend, their ratios and the invoice count per lookback period.

    ``revenue`` is the exact total and ``monetary`` is the same value cast to double.
    """
    invoices = (
        window.history(purchases)
        .groupBy(*window.key, "invoice")
        .agg(
            F.min("invoice_ts").alias("first_ts"),
            F.max("invoice_ts").alias("last_ts"),
            F.sum("n_lines").alias("n_lines"),
            F.sum(F.col("quantity").cast("double")).alias("quantity"),
            F.sum("revenue").alias("revenue"),
        )
    )
    cutoff = window.start()

    def count_recent_invoices(days: int) -> Column:
        return F.count(
            F.when(F.col("last_ts") >= add_days(cutoff, -days), F.col("invoice"))
        )

    customers = invoices.groupBy(*window.key).agg(
        full_days_between(F.max("last_ts"), cutoff).alias("recency"),
        full_days_between(F.min("first_ts"), cutoff).alias("tenure"),
        F.count("invoice").alias("frequency"),
        *(F.sum(name).alias(name) for name in ("n_lines", "quantity", "revenue")),
        *(
            count_recent_invoices(days).alias(f"freq_last{days}d")
            for days in LOOKBACK_DAYS
        ),
    )
    monetary = F.col("revenue").cast("double")
    return customers.withColumns(
        {
            "monetary": monetary,
            "avg_ticket": monetary / _at_least_one("frequency"),
            "avg_line": monetary / F.col("n_lines"),
            "avg_qty": F.col("quantity") / F.col("n_lines"),
            "buys_per_month": DAYS_PER_MONTH
            * F.col("frequency")
            / _at_least_one("tenure"),
        }
    ).drop("quantity")


def line_level_features(
    lines: DataFrame, window: Windowing = DEFAULT_WINDOW
) -> DataFrame:
    """Compute the distinct product count and line revenue stddev, which need unaggregated lines."""
    return (
        window.history(lines)
        .groupBy(*window.key)
        .agg(
            F.count_distinct("stock_code").alias("n_products"),
            F.coalesce(F.stddev_samp("revenue"), F.lit(0.0)).alias("std_revenue"),
        )
    )


def country_profile(
    purchases: DataFrame,
    window: Windowing = DEFAULT_WINDOW,
    home_country: str = HOME_COUNTRY,
) -> DataFrame:
    """Compute each customer's top country by line count (ties broken by name) and country count."""
    history = window.history(purchases)
    countries = history.groupBy(*window.key, "country").agg(
        F.sum("n_lines").alias("n_lines")
    )
    sort_key = F.struct((-F.col("n_lines")).alias("fewer_lines"), "country")
    top_country = F.min(F.when(F.col("country").isNotNull(), sort_key))["country"]
    return countries.groupBy(*window.key).agg(
        top_country.alias("top_country"),
        F.count("country").alias("n_countries"),
        top_country.eqNullSafe(home_country).cast("long").alias("is_uk"),
    )


def time_habits(purchases: DataFrame, window: Windowing = DEFAULT_WINDOW) -> DataFrame:
    """Compute the modal weekday (Monday is 0), modal hour and weekend ratio, weighted by lines.

    A fixed set of 31 counters per customer allows map-side aggregation and needs a single shuffle.
    """

    def count_lines_by(col_name: str, n_values: int) -> Column:
        count_exprs = ", ".join(
            f"sum(if({col_name} = {i}, n_lines, 0))" for i in range(n_values)
        )
        return F.expr(f"array({count_exprs})")

    def argmax(counts_col: str) -> Column:
        return F.array_position(counts_col, F.array_max(counts_col)) - 1

    histograms = (
        window.history(purchases)
        .withColumns({"weekday": F.weekday("invoice_ts"), "hour": F.hour("invoice_ts")})
        .groupBy(*window.key)
        .agg(
            count_lines_by("weekday", 7).alias("by_weekday"),
            count_lines_by("hour", 24).alias("by_hour"),
            F.sum("n_lines").alias("n_lines"),
        )
    )
    saturday_count = F.col("by_weekday")[5]
    sunday_count = F.col("by_weekday")[6]
    return histograms.select(
        *window.key,
        argmax("by_weekday").alias("day_of_week_mode"),
        argmax("by_hour").alias("hour_mode"),
        ((saturday_count + sunday_count) / F.col("n_lines")).alias("weekend_ratio"),
    )


def with_previous_day_gap(days: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``gap``: whole days from the previous trading day's last purchase to this day's first.

    ``days`` has one row per ``key`` and day, with ``first_ts`` and ``last_ts``. All other gaps are
    intraday and therefore 0, so daily aggregates can be used instead of individual purchases.
    """
    previous_ts = F.lag("last_ts").over(Window.partitionBy(*key).orderBy("first_ts"))
    return days.withColumn("gap", full_days_between(previous_ts, F.col("first_ts")))


def purchase_gaps(
    purchases: DataFrame, window: Windowing = DEFAULT_WINDOW
) -> DataFrame:
    """Return each distinct purchase timestamp with whole days since the customer's previous one."""
    timestamps = (
        _history_with_day(purchases, window)
        .select(*window.key, "day", "invoice_ts")
        .distinct()
    )
    days = with_previous_day_gap(_aggregate_by_day(timestamps, window), window.key)
    gap_days = F.when(F.col("invoice_ts") == F.col("first_ts"), F.col("gap")).otherwise(
        0
    )
    return timestamps.join(days.hint("merge"), [*window.key, "day"]).select(
        *window.key, "invoice_ts", gap_days.alias("gap_days")
    )


def purchase_intervals(
    purchases: DataFrame, window: Windowing = DEFAULT_WINDOW
) -> DataFrame:
    """Compute the mean, sample stddev and coefficient of variation of inter-purchase intervals."""
    n_timestamps = F.count_distinct("invoice_ts").alias("n_instants")
    days = _aggregate_by_day(_history_with_day(purchases, window), window, n_timestamps)
    moments = (
        with_previous_day_gap(days, window.key)
        .groupBy(*window.key)
        .agg(
            (F.sum("n_instants") - 1).cast("double").alias("n"),
            F.sum("gap").alias("total"),
            F.sum(F.col("gap") * F.col("gap")).alias("squares"),
        )
        .fillna(0, ["total", "squares"])
    )
    n, total = F.col("n"), F.col("total")
    mean = F.try_divide(total, n)
    # The sums are integers, so this subtraction loses no precision.
    stddev = F.sqrt(F.try_divide(n * F.col("squares") - total * total, n * (n - 1)))
    return moments.select(
        *window.key,
        F.coalesce(mean, F.lit(NO_GAP_SENTINEL)).alias("ipi_mean"),
        F.coalesce(stddev, F.lit(0.0)).alias("ipi_std"),
        F.coalesce(F.try_divide(stddev, mean), F.lit(0.0)).alias("ipi_cv"),
    )


def with_late_half_flag(
    purchases: DataFrame, window: Windowing = DEFAULT_WINDOW
) -> DataFrame:
    """Return history with ``is_late``, true in the second half of the customer's active period."""
    history = window.history(purchases)
    invoice_ts = F.col("invoice_ts")
    periods = checkpoint_df(
        history.groupBy(*window.key).agg(
            F.min(invoice_ts).alias("first_ts"),
            F.max(invoice_ts).alias("last_ts"),
            F.ceil(F.count("*") / PURCHASES_PER_SALT).alias("_salts"),
        )
    )
    # Only skewed keys are salted, so the broadcast has at most one row per full salt bucket.
    skewed_keys = F.broadcast(
        periods.where(F.col("_salts") > 1).select(*window.key, "_salts")
    )
    salt = F.pmod(F.xxhash64(invoice_ts), F.coalesce("_salts", F.lit(1)))
    salted = history.join(skewed_keys, window.key, "left").withColumn("_salt", salt)
    replicated = periods.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return (
        salted.join(replicated.hint("merge"), [*window.key, "_salt"])
        .withColumn(
            "is_late", invoice_ts - F.col("first_ts") > F.col("last_ts") - invoice_ts
        )
        .drop("_salt", "_salts", "first_ts", "last_ts")
    )


def revenue_trend(
    purchases: DataFrame, window: Windowing = DEFAULT_WINDOW
) -> DataFrame:
    """Compute revenue in each half of the active period and the normalized difference (-1 to 1)."""
    revenue_by_half = (
        with_late_half_flag(purchases, window)
        .groupBy(*window.key)
        .agg(
            sum_money(F.when(~F.col("is_late"), F.col("revenue"))).alias(
                "early_revenue"
            ),
            sum_money(F.when(F.col("is_late"), F.col("revenue"))).alias("late_revenue"),
            F.sum("n_lines").alias("n_lines"),
        )
    )
    early = F.col("early_revenue")
    late = F.col("late_revenue")
    normalized_diff = (late - early).cast("double") / (late + early).cast("double")
    trend = F.when(F.col("n_lines") > 1, normalized_diff).otherwise(0.0)
    return revenue_by_half.withColumn("revenue_trend", trend).drop("n_lines")


def ratio_and_log_columns() -> dict[str, Column]:
    """Return expressions for the features derived solely from a customer's ``BASE_FEATURES``."""
    return {
        "product_diversity": F.col("n_products") / _at_least_one("frequency"),
        "revenue_per_product": F.col("monetary") / F.col("n_products"),
        "recency_x_freq": F.col("recency") * F.col("frequency"),
        "monetary_per_tenure": F.col("monetary") / _at_least_one("tenure"),
        **{
            f"log_{name}": F.log1p(name)
            for name in ("monetary", "std_revenue", "avg_ticket")
        },
    }


def _build_base_table(
    lines: DataFrame, purchases: DataFrame, window: Windowing
) -> DataFrame:
    families = [
        purchase_totals(purchases, window),
        line_level_features(lines, window),
        country_profile(purchases, window),
        repurchase_labels(purchases, window),
    ]
    return _join_feature_families(families, window)


def _join_feature_families(
    families: Sequence[DataFrame], window: Windowing
) -> DataFrame:
    """Sort-merge join the families. Each is aggregated by customer, so no shuffle is added."""
    return reduce(
        lambda acc, family: acc.join(family.hint("merge"), window.key), families
    )


def _history_with_day(purchases: DataFrame, window: Windowing) -> DataFrame:
    return window.history(purchases).withColumn("day", F.col("invoice_ts").cast("date"))


def _aggregate_by_day(
    history: DataFrame, window: Windowing, *aggregates: Column
) -> DataFrame:
    return history.groupBy(*window.key, "day").agg(
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
        *aggregates,
    )


def _at_least_one(col_name: str) -> Column:
    return F.greatest(F.col(col_name), F.lit(1))
