"""Maintain customer totals incrementally by merging each load of lines instead of recomputing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.lines import MONEY
from tillwise.operators.cleaning import filter_valid_lines
from tillwise.plans.ingestion import load_current_lines
from tillwise.sources.keyed_table import KeyedTable
from tillwise.sources.tables import create_local_df
from tillwise.storage import checkpoint_df

_TOTALS_SCHEMA = (
    "customer_id bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, frequency bigint, "
    f"n_lines bigint, monetary {MONEY}, first_load bigint, last_load bigint"
)


class CustomerTotals:
    """Customer totals stored at ``location``.

    Two auxiliary tables track known invoices, so that an invoice split across loads counts once,
    and applied loads. The load record is written last and acts as the commit that makes the load
    visible to readers. Loads must be merged one at a time.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._totals = KeyedTable(
            spark, f"{location}/totals", ["customer_id"], _TOTALS_SCHEMA
        )
        self._invoices = KeyedTable(
            spark,
            f"{location}/invoices",
            ["customer_id", "invoice"],
            "customer_id bigint, invoice string",
        )
        self._loads = KeyedTable(
            spark, f"{location}/loads", ["load_id"], "load_id string", 1
        )

    def read(self) -> DataFrame:
        """Return every customer's totals with their change ``status`` in the latest load."""
        latest_version = self._loads.latest_version()
        status = (
            F.when(F.col("first_load") == latest_version, "inserted")
            .when(F.col("last_load") == latest_version, "updated")
            .otherwise("unchanged")
        )
        totals = self._totals.read(latest_version)
        return totals.withColumn("status", status).drop("first_load", "last_load")

    def merge(self, raw_lines: DataFrame, load_id: str) -> bool:
        """Merge a load's valid lines. Return False without changes if it was already applied."""
        if not self._loads.read().where(F.col("load_id") == load_id).isEmpty():
            return False
        latest_version = self._loads.latest_version()
        version = latest_version + 1
        incoming = self._invoices_of(raw_lines)
        buckets = self._totals.buckets_of(incoming)
        invoices = self._marked_if_new(
            incoming, known=self._invoices.read(latest_version, buckets)
        )
        increments = invoices.withColumns(
            {
                "frequency": F.col("is_new").cast("long"),
                "first_load": F.lit(version).cast("long"),
                "last_load": F.lit(version).cast("long"),
            }
        ).drop("invoice", "is_new")
        affected_ids = invoices.select("customer_id").distinct()
        existing = self._totals.read(latest_version, buckets).join(
            affected_ids, "customer_id", "left_semi"
        )
        merged = (
            increments.unionByName(existing)
            .groupBy("customer_id")
            .agg(*_merge_aggregates())
        )

        self._totals.upsert(merged, version)
        self._invoices.upsert(invoices.where("is_new"), version)
        self._loads.upsert(
            create_local_df(raw_lines.sparkSession, [(load_id,)], self._loads.schema),
            version,
        )
        return True

    @staticmethod
    def _invoices_of(raw_lines: DataFrame) -> DataFrame:
        return checkpoint_df(
            filter_valid_lines(raw_lines)
            .groupBy("customer_id", "invoice")
            .agg(
                F.min("invoice_ts").alias("first_ts"),
                F.max("invoice_ts").alias("last_ts"),
                F.count("*").alias("n_lines"),
                F.sum("revenue").alias("monetary"),
            )
        )

    @staticmethod
    def _marked_if_new(invoices: DataFrame, known: DataFrame) -> DataFrame:
        flagged = invoices.join(
            known.withColumn("is_new", F.lit(False)), known.columns, "left"
        )
        is_new = F.coalesce("is_new", F.col("invoice").isNotNull())
        return checkpoint_df(flagged.withColumn("is_new", is_new))


def run_merge(
    spark: SparkSession, lines_path: str, load_id: str, output: str
) -> DataFrame:
    """Idempotently merge a load of lines into the stored customer totals and return the totals."""
    totals = CustomerTotals(spark, f"{output}/customer_totals")
    totals.merge(load_current_lines(spark, lines_path, output), load_id)
    return totals.read()


def _merge_aggregates() -> list[Column]:
    return [
        *(F.min(name).alias(name) for name in ("first_ts", "first_load")),
        *(F.max(name).alias(name) for name in ("last_ts", "last_load")),
        *(F.sum(name).alias(name) for name in ("frequency", "n_lines", "monetary")),
    ]
