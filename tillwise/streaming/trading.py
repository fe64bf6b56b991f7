"""Live tables of overall sales metrics: monthly revenue and daily data quality."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import month_end
from tillwise.functions.lines import is_cancellation
from tillwise.operators.cleaning import trim_lines
from tillwise.operators.summaries import in_thousands
from tillwise.sources.tables import LINE_COLUMNS
from tillwise.streaming.live_table import LiveTable, is_first_batch, with_batch_time


class MonthlyRevenue(LiveTable):
    """Revenue of clean lines by month and country. Late lines update their invoice month."""

    key = ("month_end", "country")
    schema = "month_end date, country string, n_lines bigint, revenue_k double"
    state_grows = False

    def __init__(self, spark: SparkSession, location: str, cap: Decimal | None) -> None:
        super().__init__(spark, location)
        self.cap = cap

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        return (
            trim_lines(stream_df, self.cap)
            .where(F.col("country").isNotNull())
            .groupBy(month_end(F.col("invoice_ts")).alias("month_end"), "country")
            .agg(F.count("*").alias("n_lines"), in_thousands(F.sum("revenue")))
        )


class DailyQuality(LiveTable):
    """Daily counts of missing values, cancellations and exact duplicates in the raw lines."""

    key = ("invoice_date",)
    schema = (
        "invoice_date date, n_rows bigint, no_customer bigint, no_description bigint, "
        "cancellations bigint, duplicates bigint"
    )

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Aggregate with one state row per day, for its counts, and one per distinct line."""
        date_key = ["invoice_date"]
        # Key each line by its SHA-256 digest to keep long descriptions out of the state store.
        row_struct = F.struct(
            *(F.col(name).cast("string").alias(name) for name in LINE_COLUMNS)
        )
        lines_df = with_batch_time(stream_df).withColumns(
            {
                "invoice_date": F.col("invoice_ts").cast("date"),
                "digest": F.unhex(F.sha2(F.to_json(row_struct), 256)),
            }
        )
        return lines_df.groupingSets(
            [date_key, [*date_key, "digest"]], *date_key, "digest"
        ).agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("customer_id").isNull()).alias("no_customer"),
            F.count_if(F.col("description").isNull()).alias("no_description"),
            F.count_if(is_cancellation()).alias("cancellations"),
            is_first_batch().alias("is_new"),
        )

    def changed_rows(self, updates_df: DataFrame, version: int) -> DataFrame:
        is_daily_total = F.col("digest").isNull()
        count_columns = ("n_rows", "no_customer", "no_description", "cancellations")
        daily_df = updates_df.groupBy("invoice_date").agg(
            *(
                F.max(F.when(is_daily_total, F.col(name))).alias(name)
                for name in count_columns
            ),
            F.count_if(~is_daily_total & F.col("is_new")).alias("new_lines"),
        )
        previous_df = self.table.read(as_of=version - 1).select(
            "invoice_date", (F.col("n_rows") - F.col("duplicates")).alias("known_lines")
        )
        distinct_count = F.col("new_lines") + F.coalesce("known_lines", F.lit(0))
        return daily_df.join(previous_df, "invoice_date", "left").withColumn(
            "duplicates", F.col("n_rows") - distinct_count
        )
