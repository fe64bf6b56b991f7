"""Match cancellations to their original sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.lines import MONEY, is_cancellation, is_valid
from tillwise.operators.sieving import sieve, spread

# Join keys for matching a cancellation to a sale.
PURCHASE_KEYS = ["customer_id", "stock_code", "price"]


def match_cancellations_to_sales(raw: DataFrame) -> DataFrame:
    """Return each invoice's ``units`` (negative for cancellations) and the matching ``sale``.

    A cancellation matches the latest sale at or before its timestamp, with ties going to the last
    invoice. ``sale`` is null if there is no match. The lookup runs within each day and then across
    days to avoid skewed window partitions for large accounts. Purchases with no cancellations skip
    the lookup and are shuffled only once. ``raw`` is scanned several times.
    """
    is_reversal = is_cancellation() & (F.col("quantity") < 0)
    n_rows = raw.count()
    key_hash = F.xxhash64(*PURCHASE_KEYS)
    lines = raw.where(is_valid() | is_reversal).withColumn(
        "day", F.col("invoice_ts").cast("date")
    )
    candidates, uncancelled = sieve(
        lines, key_hash, raw.where(is_reversal).select(key_hash)
    )

    daily_keys = [*PURCHASE_KEYS, "day"]
    movements = _aggregate_movements(spread(candidates, daily_keys, n_rows))
    intraday_window = Window.partitionBy(daily_keys).orderBy("invoice_ts")
    prior_days_window = Window.partitionBy(PURCHASE_KEYS).orderBy("day")
    prior_days_window = prior_days_window.rowsBetween(Window.unboundedPreceding, -1)
    daily = movements.groupBy(daily_keys).agg(F.max("own").alias("last"))
    prior = daily.select(
        *daily_keys, F.max("last").over(prior_days_window).alias("before_today")
    )
    matched = (
        movements.withColumn("today", F.max("own").over(intraday_window))
        .join(prior.hint("merge"), daily_keys, "left")
        .withColumn("sale", F.coalesce("own", "today", "before_today"))
        .drop("own", "today", "before_today")
    )
    sales = _aggregate_movements(
        spread(uncancelled, ["customer_id", "invoice_ts", "invoice"], n_rows)
    )
    return matched.unionByName(sales.withColumnRenamed("own", "sale")).drop("day")


def net_sales(movements: DataFrame) -> DataFrame:
    """Return each sale's quantity and revenue net of cancellations, floored at zero.

    ``movements`` has one row per sale, so only sales with a cancellation are re-aggregated. It is
    scanned several times.
    """
    units = F.col("units")
    sale_keys = [*PURCHASE_KEYS, "invoice_ts", "invoice"]
    matched = movements.where(F.col("sale").isNotNull()).select(
        *PURCHASE_KEYS,
        "sale.*",
        F.greatest(units, F.lit(0)).alias("sold"),
        F.greatest(-units, F.lit(0)).alias("cancelled"),
    )
    key_hash = F.xxhash64(*sale_keys)
    candidates, uncancelled = sieve(
        matched, key_hash, matched.where(F.col("cancelled") > 0).select(key_hash)
    )
    sums = (F.sum(name).alias(name) for name in ("sold", "cancelled"))
    totals = candidates.groupBy(*sale_keys).agg(*sums).unionByName(uncancelled)
    net_quantity = F.greatest(F.col("sold") - F.col("cancelled"), F.lit(0))
    net_revenue = (net_quantity * F.col("price")).cast(MONEY)
    return totals.withColumns(
        {"net_quantity": net_quantity, "net_revenue": net_revenue}
    )


def unmatched_cancellations(movements: DataFrame) -> DataFrame:
    """Return cancellations with no matching prior sale, including those with missing values."""
    return movements.where(F.col("sale").isNull()).select(
        *PURCHASE_KEYS,
        "invoice_ts",
        "invoice",
        (-F.col("units")).alias("cancelled"),
        "n_lines",
    )


def _aggregate_movements(lines: DataFrame) -> DataFrame:
    return (
        lines.groupBy(*PURCHASE_KEYS, "day", "invoice_ts", "invoice")
        .agg(F.sum("quantity").alias("units"), F.count("*").alias("n_lines"))
        .withColumn(
            "own", F.when(F.col("units") > 0, F.struct("invoice_ts", "invoice"))
        )
    )
