"""Clean raw invoice lines into the product sales used by all downstream analysis.

Lines are not deduplicated. Cancellations are dropped, but the sales they reverse are kept.
"""

from decimal import ROUND_FLOOR, Context, Decimal, localcontext
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions import lines as rules
from tillwise.operators.labels import DEFAULT_WINDOW, LabelWindow
from tillwise.operators.ordering import quantile_bounds, ranked_values

# Lines above this quantile of revenue are outliers.
TRIM_QUANTILE = Fraction("0.995")

# Python's default precision of 28 digits is below Spark's maximum decimal precision.
_DECIMAL_CONTEXT = Context(prec=60)


def flag_lines(raw: DataFrame) -> DataFrame:
    """Add ``is_cancel`` and ``is_service`` to every line."""
    return raw.withColumns(
        {"is_cancel": rules.is_cancellation(), "is_service": rules.is_service()}
    )


def filter_valid_lines(raw: DataFrame) -> DataFrame:
    """Filter to product sales to known customers and add ``revenue``. Supports streaming."""
    return raw.where(rules.is_valid()).withColumn("revenue", rules.revenue())


def compute_revenue_cap(
    valid_lines: DataFrame, quantile: Fraction = TRIM_QUANTILE
) -> Decimal | None:
    """Compute the exact interpolated revenue quantile in one scan. Return None for empty input."""
    ranked_revenue = ranked_values(valid_lines, [], "revenue")
    low, high, weight_numerator = ranked_revenue.agg(
        *quantile_bounds("revenue", quantile)
    ).first()
    if low is None:
        return None
    with localcontext(_DECIMAL_CONTEXT):
        return low + (high - low) * weight_numerator / quantile.denominator


def within_cap(cap: Decimal | None) -> Column:
    """Return a predicate for revenue at or below ``cap``, always true if ``cap`` is None."""
    if cap is None:
        return F.lit(True)
    # Round down first: Spark would round to the nearest thousandth, which could keep an outlier.
    return F.col("revenue") <= cap.quantize(
        Decimal("0.001"), ROUND_FLOOR, _DECIMAL_CONTEXT
    )


def trim_lines(raw: DataFrame, cap: Decimal | None) -> DataFrame:
    """Return valid lines at or below a precomputed revenue cap. Supports streaming."""
    return filter_valid_lines(raw).where(within_cap(cap))


def clean_lines(raw: DataFrame, quantile: Fraction = TRIM_QUANTILE) -> DataFrame:
    """Return valid lines at or below the revenue ``quantile``, computed over all dates."""
    return trim_lines(raw, compute_revenue_cap(filter_valid_lines(raw), quantile))


def cleaning_funnel(raw: DataFrame, cap: Decimal | None) -> DataFrame:
    """Aggregate line counts and revenue by first failed rule. Unused rules appear with zeros."""
    outcomes = [*rules.rejection_rules(), "outlier", "kept"]
    outcome = F.coalesce(
        rules.rejection_reason(), F.when(within_cap(cap), "kept").otherwise("outlier")
    )
    totals = (
        raw.withColumn("revenue", rules.revenue())
        .groupBy(outcome.alias("outcome"))
        .agg(F.count("*").alias("n_lines"), F.sum("revenue").alias("amount"))
    )

    def build_step(rule_no: int, name: str) -> Column:
        applies = F.col("outcome") == name
        n_lines = F.coalesce(F.sum(F.when(applies, F.col("n_lines"))), F.lit(0))
        return F.struct(
            F.lit(name).alias("outcome"),
            F.lit(rule_no).alias("rule_no"),
            n_lines.alias("n_lines"),
            (n_lines / F.sum("n_lines")).alias("share"),
            rules.sum_money(F.when(applies, F.col("amount"))).alias("amount"),
        )

    steps = F.array(
        *(build_step(rule_no, name) for rule_no, name in enumerate(outcomes, start=1))
    )
    return totals.agg(steps.alias("steps")).select(F.inline("steps"))


def cleaning_summary(
    valid_lines: DataFrame, cap: Decimal | None, window: LabelWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return a one-row summary of trimming at ``cap``, with history and label window counts."""
    is_kept = within_cap(cap)
    return valid_lines.agg(
        F.count("*").alias("rows_valid"),
        F.count_if(is_kept).alias("rows_clean"),
        F.count_distinct(F.when(is_kept, F.col("customer_id"))).alias(
            "customers_clean"
        ),
        F.lit(None if cap is None else float(cap)).cast("double").alias("revenue_cap"),
        F.max(F.when(is_kept, F.col("revenue"))).alias("max_kept_revenue"),
        F.count_if(is_kept & window.is_history()).alias("history_lines"),
        F.count_if(is_kept & window.is_inside()).alias("window_lines"),
    )


def trim_label_impact(
    valid_lines: DataFrame, cap: Decimal | None, window: LabelWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return customers who lose their positive label or all history when trimming at ``cap``."""
    is_kept = within_cap(cap)

    def compute_label(is_included: Column) -> Column:
        has_history = F.bool_or(is_included & window.is_history())
        return F.when(
            has_history, F.bool_or(is_included & window.is_inside()).cast("int")
        )

    customers = valid_lines.groupBy("customer_id").agg(
        compute_label(F.lit(True)).alias("label_untrimmed"),
        compute_label(is_kept).alias("label_trimmed"),
        F.count_if(~is_kept).alias("trimmed_lines"),
        rules.sum_money(F.when(~is_kept, F.col("revenue"))).alias("trimmed_revenue"),
    )
    return customers.where(~F.col("label_untrimmed").eqNullSafe(F.col("label_trimmed")))
