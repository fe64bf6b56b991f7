"""Score-based customer segmentation, segment value profiles and campaign targeting."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.lines import sum_money
from tillwise.operators.evaluation import threshold_counts


class SegmentBand(NamedTuple):
    """The segment and marketing action for deciles ``lowest`` to ``highest``, inclusive."""

    segment: str
    action: str
    lowest: int
    highest: int


SEGMENT_BANDS = (
    SegmentBand("vip", "loyalty", 8, 9),
    SegmentBand("stable", "cross_sell", 5, 7),
    SegmentBand("at_risk", "win_back", 0, 4),
)

# Costs per contact, relative to a value of 100 for reaching a customer who repurchases.
CONTACT_COSTS = (10, 30, 50, 70, 90)
REPURCHASE_VALUE = 100


def with_segment(
    deciles: DataFrame, bands: Sequence[SegmentBand] = SEGMENT_BANDS
) -> DataFrame:
    """Add ``segment`` and ``action`` based on the decile. Both are null if the decile is null."""

    def lookup(field: str) -> Column:
        decile = F.col("decile")
        return F.coalesce(
            *(
                F.when(decile.between(b.lowest, b.highest), getattr(b, field))
                for b in bands
            )
        )

    return deciles.withColumns(
        {"segment": lookup("segment"), "action": lookup("action")}
    )


def segment_value_profile(segments: DataFrame, totals: DataFrame) -> DataFrame:
    """Aggregate customer count, repurchase rate and purchase history per model and segment.

    ``totals`` comes from ``features.purchase_totals``. Customers without history are included.
    """
    history = totals.select("customer_id", "recency", "frequency", "revenue")
    return (
        segments.join(history, "customer_id", "left")
        .groupBy("model", "segment")
        .agg(
            F.count("*").alias("n_customers"),
            F.avg("p").alias("mean_p"),
            F.avg("y").alias("rate"),
            F.count("recency").alias("n_with_history"),
            F.avg("recency").alias("mean_recency"),
            F.avg("frequency").alias("mean_frequency"),
            sum_money(F.col("revenue")).alias("revenue"),
        )
        .where(F.col("segment").isNotNull())
    )


def campaign_thresholds(
    scores: DataFrame,
    costs: Sequence[int] = CONTACT_COSTS,
    repurchase_value: int = REPURCHASE_VALUE,
) -> DataFrame:
    """Find the most profitable score threshold per model and contact cost, the highest on ties.

    If no threshold is profitable, return a null threshold and zeros, meaning nobody is contacted.
    """
    contacted = F.col("tp") + F.col("fp")

    def maximise_profit(cost: int) -> Column:
        profit = repurchase_value * F.col("tp") - cost * contacted
        campaign = F.struct(
            profit.alias("profit"),
            "p",
            contacted.alias("contacted"),
            F.col("tp").alias("reached"),
        )
        profitable_campaign = F.when(profit > 0, campaign)
        return F.struct(
            F.lit(cost).alias("cost"), F.max(profitable_campaign).alias("best")
        )

    best = F.col("best")
    return (
        threshold_counts(scores)
        .groupBy("model")
        .agg(F.array(*map(maximise_profit, costs)).alias("choices"))
        .select("model", F.inline("choices"))
        .select(
            "model",
            "cost",
            best["p"].alias("threshold"),
            *(
                F.coalesce(best[c], F.lit(0)).alias(c)
                for c in ("contacted", "reached", "profit")
            ),
        )
    )
