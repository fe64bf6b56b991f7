"""Live tables with one row per customer: purchase profiles and repurchase labels."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.lines import MONEY
from tillwise.operators.cleaning import trim_lines, filter_valid_lines
from tillwise.operators.features import NO_GAP_SENTINEL, with_previous_day_gap
from tillwise.operators.labels import DEFAULT_WINDOW, LABEL, LabelWindow
from tillwise.sources.keyed_table import KeyedTable
from tillwise.storage import checkpoint_df
from tillwise.streaming.live_table import LiveTable, is_first_batch, with_batch_time

# Maps each distinct-count column of a profile to the source column it counts.
_DISTINCT_COUNT_COLUMNS = {
    "frequency": "invoice",
    "n_products": "stock_code",
    "n_instants": "instant",
}


class CustomerProfiles(LiveTable):
    """Each customer's totals, distinct counts and mean inter-purchase interval over valid lines.

    State is keyed by customer plus day, timestamp, invoice or product, never by customer alone, so
    state rows stay a fixed size and a skewed customer is spread across all partitions. Intervals are
    recomputed from a changed customer's daily totals, so a late line can split an earlier interval.
    """

    key = ("customer_id",)
    schema = (
        "customer_id bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, frequency bigint, "
        f"n_products bigint, n_lines bigint, monetary {MONEY}, ipi_mean double, n_instants bigint"
    )

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self._days = KeyedTable(
            spark,
            f"{location}/days",
            ["customer_id", "day"],
            "customer_id bigint, day date, first_ts timestamp_ntz, last_ts timestamp_ntz, "
            f"n_lines bigint, monetary {MONEY}",
        )

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        invoice_ts = F.col("invoice_ts")
        lines_df = filter_valid_lines(stream_df).withColumns(
            {"day": invoice_ts.cast("date"), "instant": invoice_ts}
        )
        grains = ["day", *_DISTINCT_COUNT_COLUMNS.values()]
        grouping_sets = [["customer_id", grain] for grain in grains]
        grouped = with_batch_time(lines_df).groupingSets(
            grouping_sets, "customer_id", *grains
        )
        return grouped.agg(
            F.min(invoice_ts).alias("first_ts"),
            F.max(invoice_ts).alias("last_ts"),
            F.count("*").alias("n_lines"),
            F.sum("revenue").alias("monetary"),
            is_first_batch().alias("is_new"),
        )

    def changed_rows(self, updates_df: DataFrame, version: int) -> DataFrame:
        daily_columns = ("first_ts", "last_ts", "n_lines", "monetary")
        # The other grouping sets have a null day, so they collapse to one row per customer here.
        batch_summary_df = checkpoint_df(
            updates_df.groupBy("customer_id", "day").agg(
                *(F.max(name).alias(name) for name in daily_columns),
                *(
                    F.count(F.when(F.col("is_new"), F.col(source_column))).alias(name)
                    for name, source_column in _DISTINCT_COUNT_COLUMNS.items()
                ),
            )
        )
        self._days.upsert(batch_summary_df.where(F.col("day").isNotNull()), version)
        increments_df = batch_summary_df.where(F.col("day").isNull()).select(
            "customer_id", *_DISTINCT_COUNT_COLUMNS
        )
        buckets = self.table.buckets_of(increments_df)
        previous_df = self.table.read(version - 1, buckets).join(
            increments_df, "customer_id", "left_semi"
        )
        counts_df = (
            increments_df.union(previous_df.select(*increments_df.columns))
            .groupBy("customer_id")
            .agg(*(F.sum(name).alias(name) for name in _DISTINCT_COUNT_COLUMNS))
        )
        daily_df = self._days.read(version, buckets).join(
            increments_df, "customer_id", "left_semi"
        )
        totals_df = (
            with_previous_day_gap(daily_df, self.key)
            .groupBy("customer_id")
            .agg(
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
                *(F.sum(name).alias(name) for name in ("n_lines", "monetary", "gap")),
            )
        )
        mean_gap = F.coalesce(
            F.try_divide("gap", F.col("n_instants") - 1), F.lit(NO_GAP_SENTINEL)
        )
        profiles_df = totals_df.fillna(0, ["gap"]).join(counts_df, "customer_id")
        return profiles_df.withColumn("ipi_mean", mean_gap)

    def read(self) -> DataFrame:
        return super().read().drop("n_instants")


class RepurchaseLabels(LiveTable):
    """The first repurchase of each customer known at the cutoff. Call ``enrol`` before starting."""

    key = ("customer_id",)
    schema = f"customer_id bigint, {LABEL} int, first_repurchase_ts timestamp_ntz"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        cap: Decimal | None,
        window: LabelWindow = DEFAULT_WINDOW,
    ) -> None:
        super().__init__(spark, location)
        self.cap = cap
        self.window = window

    def enrol(self, raw_df: DataFrame) -> None:
        """Seed label 0 for each customer with clean history in ``raw_df``, unless already seeded."""
        if self.table.latest_version() < 0:
            history_df = self.window.history(trim_lines(raw_df, self.cap))
            customers_df = history_df.select("customer_id").distinct()
            initial_values = {
                LABEL: F.lit(0),
                "first_repurchase_ts": F.lit(None).cast("timestamp_ntz"),
            }
            self.table.upsert(customers_df.withColumns(initial_values), version=0)

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        if self.table.latest_version() < 0:
            raise RuntimeError(
                "Enrol the known customers before watching for their repurchases."
            )
        return (
            self.window.future(trim_lines(stream_df, self.cap))
            .groupBy("customer_id")
            .agg(
                F.lit(1).alias(LABEL), F.min("invoice_ts").alias("first_repurchase_ts")
            )
        )

    def changed_rows(self, updates_df: DataFrame, version: int) -> DataFrame:
        # State is only committed if the batch is consumed, which a join to an empty table would skip.
        buyers_df = checkpoint_df(updates_df)
        enrolled_df = self.table.read(version - 1, self.table.buckets_of(buyers_df))
        return buyers_df.join(enrolled_df, "customer_id", "left_semi")
