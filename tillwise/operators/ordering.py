"""Running totals, ranks and exact quantiles over groups of any size.

A window partitioned only by model or by class sends each whole group to one task. This module
instead buckets the sort key into ranges of roughly equal row counts. Windows run within a range,
and the totals of preceding ranges are joined in as offsets. Range boundaries come from approximate
quantiles, but they only affect partitioning: every result is exact.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.storage import checkpoint_df

ROWS_PER_RANGE = 100_000
MAX_RANGES = 20_000

_RANGE_COLUMN = "_range"


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    sum_cols: Sequence[str],
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group, in ascending ``order``.

    Each column ``c`` in ``sum_cols`` yields ``c_before``, its sum over the preceding rows, and
    ``c_total``, its sum over the group. Each column in ``maxima`` yields ``c_before``, its maximum
    over the preceding rows, or null if there is none. ``order`` must be unique within a group, and
    its first column must be a finite number. ``df`` is evaluated once, eagerly.
    """
    if not group_cols:
        # Spark warns about every unpartitioned window, even when its input size is bounded.
        grouped = df.withColumn("_all", F.lit(True))
        return with_running_aggregates(grouped, ["_all"], order, sum_cols, maxima).drop(
            "_all"
        )
    df = checkpoint_df(df)
    n_ranges = min(math.ceil(df.count() / ROWS_PER_RANGE), MAX_RANGES)
    if n_ranges <= 1:
        return _with_totals(
            _with_preceding_aggregates(df, group_cols, order, sum_cols, maxima),
            group_cols,
            sum_cols,
        )

    bucketed = _with_range_bucket(df, order[0], n_ranges)
    keys = [*group_cols, _RANGE_COLUMN]
    per_range = bucketed.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in sum_cols),
        *(F.max(name).alias(name) for name in maxima),
    )
    offsets = _with_totals(
        _with_preceding_aggregates(
            per_range, group_cols, [_RANGE_COLUMN], sum_cols, maxima
        ),
        group_cols,
        sum_cols,
    ).select(
        *keys,
        *(f"{name}_total" for name in sum_cols),
        F.struct(
            *(F.col(f"{name}_before").alias(name) for name in (*sum_cols, *maxima))
        ).alias("_in"),
    )

    def apply_offsets(
        columns: Sequence[str], combine: Callable[[Column, Column], Column]
    ) -> dict:
        return {
            f"{c}_before": combine(F.col(f"{c}_before"), F.col("_in")[c])
            for c in columns
        }

    # The rows are already partitioned by the join keys. The hint prevents a broadcast join.
    return (
        _with_preceding_aggregates(bucketed, keys, order, sum_cols, maxima)
        .join(offsets.hint("shuffle_hash"), keys)
        .withColumns(
            apply_offsets(sum_cols, lambda value, offset: value + offset)
            | apply_offsets(maxima, F.greatest)
        )
        .drop(_RANGE_COLUMN, "_in")
    )


def with_row_index(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str], index_col: str
) -> DataFrame:
    """Add ``index_col``, the zero-based row index within each group in ascending ``order``."""
    indexed = with_running_aggregates(
        df.withColumn("_one", F.lit(1)), group_cols, order, ["_one"]
    )
    return indexed.withColumnRenamed("_one_before", index_col).drop(
        "_one", "_one_total"
    )


def top_rows(
    df: DataFrame, order: Sequence[Column], limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows by ``order``, ranked from 1. Each task keeps only its top N."""
    top_n = df.orderBy(*order).limit(limit)
    return top_n.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def ranked_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's distinct non-null values with counts ``n``, ``n_before`` and ``n_total``.

    Values are counted first, so even one that fills a third of the table shuffles one row per task.
    """
    counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("n"))
    )
    return with_running_aggregates(counts, group_cols, [value_col], ["n"])


class QuantileBounds(NamedTuple):
    """Bounds to interpolate from ``low`` to ``high`` with weight ``steps / share.denominator``."""

    low: Column
    high: Column
    steps: Column


def quantile_bounds(value_col: str, share: Fraction) -> QuantileBounds:
    """Return aggregates over ``ranked_values`` for the values around position ``share * (n - 1)``.

    Positions are scaled by the denominator of ``share``, so rounding cannot select a wrong bound.
    """
    position = (F.col("n_total") - 1) * share.numerator
    first_position = F.col("n_before") * share.denominator
    last_position = (F.col("n_before") + F.col("n") - 1) * share.denominator
    return QuantileBounds(
        low=F.max(F.when(first_position <= position, F.col(value_col))),
        high=F.min(F.when(last_position >= position, F.col(value_col))),
        steps=F.max(position % share.denominator),
    )


def quantile(value_col: str, share: Fraction) -> Column:
    """Return the linearly interpolated quantile as a double aggregate over ``ranked_values``."""
    low, high, steps = quantile_bounds(value_col, share)
    return low + (high - low) * (steps / share.denominator)


def _with_range_bucket(df: DataFrame, value_col: str, n_ranges: int) -> DataFrame:
    keyed = df.withColumn("_key", F.col(value_col).cast("double"))
    boundaries = keyed.approxQuantile(
        "_key", [i / n_ranges for i in range(1, n_ranges)], 0.25 / n_ranges
    )
    splits = [-math.inf, *sorted(set(boundaries)), math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol="_key", outputCol=_RANGE_COLUMN
    ).transform(keyed)
    return bucketed.withColumn(_RANGE_COLUMN, F.col(_RANGE_COLUMN).cast("int")).drop(
        "_key"
    )


def _with_preceding_aggregates(
    df: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[str],
    sum_cols: Sequence[str],
    maxima: Sequence[str],
) -> DataFrame:
    preceding = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {
            f"{name}_before": F.coalesce(F.sum(name).over(preceding), F.lit(0))
            for name in sum_cols
        }
        | {f"{name}_before": F.max(name).over(preceding) for name in maxima}
    )


def _with_totals(
    df: DataFrame, partition_cols: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    group_window = Window.partitionBy(*partition_cols)
    return df.withColumns(
        {f"{name}_total": F.sum(name).over(group_window) for name in sum_cols}
    )
