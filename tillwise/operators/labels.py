"""Split invoice lines into history and label windows, and build repurchase labels."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import timestamp_ntz_literal, add_days, full_days_between
from tillwise.sources.tables import create_local_df

LABEL = "repurchase"
HORIZON_DAYS = 180


class Windowing(ABC):
    """Base class for splitting lines into history and a label window at one or more cutoffs."""

    horizon_days: int

    @property
    @abstractmethod
    def key(self) -> list[str]:
        """The key columns of the feature and label tables."""

    @abstractmethod
    def attach(self, lines: DataFrame) -> DataFrame:
        """Add any columns that the cutoff expressions require to ``lines``."""

    @abstractmethod
    def start(self) -> Column:
        """Return the cutoff that applies to a row."""

    def is_history(self) -> Column:
        """Return whether a line falls strictly before its cutoff."""
        return F.col("invoice_ts") < self.start()

    def is_inside(self) -> Column:
        """Return whether a line falls in the label window. Both bounds are inclusive."""
        return F.col("invoice_ts").between(
            self.start(), add_days(self.start(), self.horizon_days)
        )

    def history(self, lines: DataFrame) -> DataFrame:
        """Return the lines before the cutoff, which are the only ones features may use."""
        return self.attach(lines).where(self.is_history())

    def future(self, lines: DataFrame) -> DataFrame:
        """Return the lines in the label window, which count as repurchases."""
        return self.attach(lines).where(self.is_inside())


@dataclass(frozen=True)
class LabelWindow(Windowing):
    """A single cutoff and the horizon after it in which a purchase counts as a repurchase."""

    cutoff: datetime
    horizon_days: int = HORIZON_DAYS

    @property
    def end(self) -> datetime:
        """The inclusive end timestamp of the window."""
        return self.cutoff + timedelta(days=self.horizon_days)

    @property
    def key(self) -> list[str]:
        return ["customer_id"]

    def attach(self, lines: DataFrame) -> DataFrame:
        return lines

    def start(self) -> Column:
        return timestamp_ntz_literal(self.cutoff)


@dataclass(frozen=True)
class RollingWindows(Windowing):
    """Multiple cutoffs with one horizon. Lines are exploded per ``cutoff`` to share each scan."""

    cutoffs: tuple[datetime, ...]
    horizon_days: int = HORIZON_DAYS

    @property
    def key(self) -> list[str]:
        return ["cutoff", "customer_id"]

    def attach(self, lines: DataFrame) -> DataFrame:
        cutoffs = F.array(*map(timestamp_ntz_literal, sorted(set(self.cutoffs))))
        return lines.withColumn("cutoff", F.explode(cutoffs))

    def start(self) -> Column:
        return F.col("cutoff")


DEFAULT_WINDOW = LabelWindow(datetime(2011, 6, 9))

QUARTERLY_WINDOWS = RollingWindows(
    (
        datetime(2010, 6, 9),
        datetime(2010, 9, 9),
        datetime(2010, 12, 9),
        datetime(2011, 3, 9),
        datetime(2011, 6, 9),
    )
)


def labelled_recency(lines: DataFrame, window: Windowing = DEFAULT_WINDOW) -> DataFrame:
    """Return the label and days since the last purchase for every customer with history.

    A single aggregation covers both sides of the cutoff, so no join is needed.
    """
    last_purchase_ts = F.max(F.when(window.is_history(), F.col("invoice_ts")))
    return (
        window.attach(lines)
        .where(window.is_history() | window.is_inside())
        .groupBy(*window.key)
        .agg(
            full_days_between(last_purchase_ts, window.start()).alias("recency"),
            F.max(window.is_inside().cast("int")).alias(LABEL),
        )
        .where(F.col("recency").isNotNull())
    )


def repurchase_labels(
    lines: DataFrame, window: Windowing = DEFAULT_WINDOW
) -> DataFrame:
    """Label customers 1 if they buy in the window, else 0. Those without history are excluded."""
    return labelled_recency(lines, window).drop("recency")


def label_balance(labelled: DataFrame) -> DataFrame:
    """Return the count and share of customers for each label present."""

    def summarize_class(label: int) -> Column:
        n = F.count_if(F.col(LABEL) == label)
        share = F.try_divide(n, F.count("*"))
        return F.struct(F.lit(label).alias(LABEL), n.alias("n"), share.alias("share"))

    class_stats = labelled.agg(
        F.array(summarize_class(0), summarize_class(1)).alias("classes")
    )
    return class_stats.select(F.inline("classes")).where(F.col("n") > 0)


def slice_sizes(lines: DataFrame, window: LabelWindow = DEFAULT_WINDOW) -> DataFrame:
    """Summarize the ``history``, label ``window`` and ``after`` slices, including empty ones."""
    slice_name = F.when(window.is_history(), "history").when(
        window.is_inside(), "window"
    )
    # Two distinct counts make Spark replicate every input row, so pre-aggregate by invoice.
    invoices = lines.groupBy(
        slice_name.otherwise("after").alias("slice"), "invoice", "customer_id"
    ).agg(
        F.count("*").alias("n_lines"),
        F.sum("revenue").alias("revenue"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
    )
    sizes = invoices.groupBy("slice").agg(
        F.sum("n_lines").alias("n_lines"),
        F.count_distinct("invoice").alias("n_invoices"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.sum("revenue").alias("revenue"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    slice_names = [("history",), ("window",), ("after",)]
    slices = create_local_df(lines.sparkSession, slice_names, "slice string")
    return slices.join(sizes, "slice", "left").fillna(0)
