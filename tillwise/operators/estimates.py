"""Approximate versions of exact operators, with known error margins.

They still scan every row, but avoid shuffling one row per distinct value.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import month_end
from tillwise.functions.lines import MONEY
from tillwise.functions.scores import count_edges_below, is_scored, squared_error
from tillwise.operators.cleaning import TRIM_QUANTILE, within_cap
from tillwise.operators.deciles import DECILES
from tillwise.operators.evaluation import (
    BY_MODEL,
    leaderboard,
    ranking_metrics,
    with_cumulative_counts,
)
from tillwise.operators.lookup import join_lookup
from tillwise.storage import checkpoint_df

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
HLL_PRECISION_BITS = 14

METRIC_TOLERANCE = 0.002
BINS_PER_LOG_ODDS = 1024


def approx_revenue_cap(valid_lines: DataFrame) -> Decimal | None:
    """Estimate the revenue cap with a mergeable quantile sketch. Return None for empty input."""
    cap = F.percentile_approx("revenue", float(TRIM_QUANTILE), SKETCH_ACCURACY)
    # The sketch uses doubles, so very large amounts can round past the true min or max. Clamp them.
    return valid_lines.agg(
        F.greatest(F.least(cap, F.max("revenue")), F.min("revenue"))
    ).first()[0]


def trimming_effect(valid_lines: DataFrame, cap: Decimal | None) -> DataFrame:
    """Return one row with exact counts of the lines kept and trimmed at ``cap``."""
    return valid_lines.agg(
        F.count("*").alias("n_valid"),
        F.lit(cap).cast(MONEY).alias("revenue_cap"),
        F.count_if(within_cap(cap)).alias("n_kept"),
        F.count_if(~within_cap(cap)).alias("n_trimmed"),
    )


def approx_monthly_profile(raw: DataFrame) -> DataFrame:
    """Count rows and estimate median price and distinct customers, invoices and products by month."""

    def approx_distinct(col_name: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise skip them.
        value_hash = F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name))
        return F.hll_sketch_estimate(F.hll_sketch_agg(value_hash, HLL_PRECISION_BITS))

    return raw.groupBy(month_end(F.col("invoice_ts")).alias("month_end")).agg(
        F.count("*").alias("n_rows"),
        approx_distinct("customer_id").alias("customers"),
        approx_distinct("invoice").alias("invoices"),
        approx_distinct("stock_code").alias("products"),
        F.percentile_approx("price", 0.5, SKETCH_ACCURACY // 10).alias("median_price"),
    )


def approx_score_deciles(scores: DataFrame) -> DataFrame:
    """Add ``decile`` to scored rows using approximate quantiles. Ties may leave deciles empty."""
    scored = scores.where(is_scored())
    quantiles = [i / DECILES for i in range(1, DECILES)]
    edges = scored.groupBy("model").agg(
        F.percentile_approx("p", quantiles, SKETCH_ACCURACY).alias("edges")
    )
    decile = count_edges_below(
        F.col("p"), [F.get("edges", i) for i in range(len(quantiles))]
    )
    joined = join_lookup(scored, edges, BY_MODEL, spread_by="customer_id")
    return joined.withColumn("decile", decile).drop("edges")


def approx_leaderboard(
    scores: DataFrame, tolerance: float = METRIC_TOLERANCE
) -> DataFrame:
    """Compute the leaderboard with AUC and average precision guaranteed to within ``tolerance``.

    A single pass counts each class in narrow log-odds bins, treating scores in a bin as tied. The
    same counts give an error bound. Models whose scores are concentrated in too few bins to meet
    the tolerance fall back to the exact computation.
    """
    binned = checkpoint_df(_binned_leaderboard(scores))
    within_tolerance = binned.where(F.col("error") <= tolerance).drop("error")
    fallback_models = binned.where(F.col("error") > tolerance).select("model")
    if fallback_models.isEmpty():
        return within_tolerance
    fallback_scores = join_lookup(
        scores, fallback_models, BY_MODEL, spread_by="customer_id"
    )
    return within_tolerance.unionByName(leaderboard(fallback_scores))


def _binned_leaderboard(scores: DataFrame) -> DataFrame:
    p = F.col("p")
    # Log-odds are undefined at 0 and 1, so use sentinels beyond the log-odds of any other double.
    log_odds = F.coalesce(F.log(p) - F.log1p(-p), F.when(p == 0, -800).otherwise(800))
    bins = (
        scores.where(is_scored())
        .groupBy("model", F.floor(log_odds * BINS_PER_LOG_ODDS).alias("bin"))
        .agg(
            F.count_if(F.col("y") == 1).alias("pos"),
            F.count_if(F.col("y") == 0).alias("neg"),
            F.sum(squared_error()).alias("squared_error"),
            (F.min(p) < F.max(p)).alias("is_mixed"),
        )
    )
    pos, neg, tp, fp = (
        F.col(name).cast("double") for name in ("pos", "neg", "tp", "fp")
    )
    ambiguous_pos = F.when(F.col("is_mixed"), pos).otherwise(0.0)
    auc_error = F.try_divide(F.sum(ambiguous_pos * neg) / 2, F.sum(pos) * F.sum(neg))
    # Precision is highest for a positive ranked after its bin's other positives and before its
    # negatives, and lowest in the reverse order.
    best_precision = F.try_divide(tp, tp + fp - neg)
    worst_precision = (tp - pos + 1) / (tp - pos + 1 + fp)
    ap_error = F.try_divide(
        F.sum(ambiguous_pos * (best_precision - worst_precision)), F.sum(pos)
    )
    return (
        with_cumulative_counts(bins, BY_MODEL, "bin")
        .groupBy("model")
        .agg(
            *ranking_metrics(),
            (F.sum("squared_error") / F.sum(pos + neg)).alias("brier"),
            F.greatest(auc_error, ap_error, F.lit(0.0)).alias("error"),
        )
    )
