"""Streaming ingestion and validation of invoice lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions.dates import month_end
from tillwise.functions.lines import MONEY, is_valid, rejection_reason
from tillwise.operators.cleaning import filter_valid_lines
from tillwise.sources.tables import LINE_SCHEMA
from tillwise.streaming.live_table import configure_stream_writer


@dataclass(frozen=True)
class LineIngest:
    """Appends valid lines to ``location/valid`` and all others to ``location/quarantine``.

    Each output is a file sink with its own checkpoint. Spark's readers see only the files that a
    sink has committed, so every line appears exactly once, even across restarts.
    """

    spark: SparkSession
    location: str

    def start(
        self, stream_df: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume both streaming queries."""
        outputs = {
            "valid": filter_valid_lines(stream_df),
            "quarantine": stream_df.where(~is_valid()).withColumn(
                "reason", rejection_reason()
            ),
        }
        return [
            configure_stream_writer(
                df.writeStream, f"{self.location}/checkpoints/{name}", every
            ).start(f"{self.location}/{name}", format="parquet")
            for name, df in outputs.items()
        ]

    def run(self, stream_df: DataFrame, every: str | None = None) -> DataFrame:
        """Run until both queries stop or either fails, and return the monthly outcomes."""
        active_queries = self.start(stream_df, every)
        try:
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()
        return self.monthly_outcomes()

    def valid(self) -> DataFrame:
        """Read the valid lines ingested so far, with their revenue."""
        return self._read("valid", f"revenue {MONEY}")

    def quarantine(self) -> DataFrame:
        """Read the lines quarantined so far, with their rejection reason."""
        return self._read("quarantine", "reason string")

    def monthly_outcomes(self) -> DataFrame:
        """Count the lines in both sinks by month and outcome, and sum the valid lines' revenue."""
        lines_df = self.valid().unionByName(self.quarantine(), allowMissingColumns=True)
        return lines_df.groupBy(
            month_end(F.col("invoice_ts")).alias("month_end"),
            F.coalesce("reason", F.lit("valid")).alias("outcome"),
        ).agg(F.count("*").alias("n_lines"), F.sum("revenue").alias("revenue"))

    def _read(self, sink_name: str, extra_column_ddl: str) -> DataFrame:
        reader = self.spark.read.schema(f"{LINE_SCHEMA}, {extra_column_ddl}")
        return reader.parquet(f"{self.location}/{sink_name}")
