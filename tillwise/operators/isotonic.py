"""Distributed isotonic recalibration of all models at once.

The pool adjacent violators algorithm (PAVA) merges adjacent scores until their positive rates are
increasing. Merge order does not affect the result, so chunks of a model's scores are pooled in
parallel and only the resulting blocks pass to the next round, which uses larger chunks. Those
blocks have distinct fractions as their rates, which bounds their number by about ``n ** (2/3)``;
real scores leave about ``n ** (1/3)``.
"""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.evaluation import BY_MODEL, class_counts
from tillwise.operators.ordering import with_row_index
from tillwise.storage import checkpoint_df

SCORES_PER_STRETCH = 100_000
WIDENING = 64

_BLOCK_SCHEMA = "model string, first bigint, last bigint, n bigint, pos bigint"


def isotonic_recalibration(scores: DataFrame) -> DataFrame:
    """Return the least-squares non-decreasing positive rate for each model and distinct score."""
    counts = class_counts(scores).withColumn("n", F.col("pos") + F.col("neg"))
    indexed_scores = checkpoint_df(with_row_index(counts, BY_MODEL, ["p"], "place"))
    max_index = indexed_scores.agg(F.max("place")).first()[0] or 0

    blocks = indexed_scores.selectExpr(
        "model", "place AS first", "place AS last", "n", "pos"
    )
    chunk_sizes = [SCORES_PER_STRETCH]
    while chunk_sizes[-1] <= max_index:
        chunk_sizes.append(chunk_sizes[-1] * WIDENING)
    for chunk_size in chunk_sizes:
        chunks = blocks.withColumn("stretch", F.expr(f"first DIV {chunk_size}"))
        blocks = chunks.groupBy("model", "stretch").applyInPandas(
            _make_pava_udf(), _BLOCK_SCHEMA
        )

    return indexed_scores.join(_expand_block_rates(blocks), ["model", "place"]).select(
        "model", "p", "n", "calibrated_p"
    )


def _make_pava_udf() -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Return a nested PAVA function, pickled by value so executors do not need this package."""

    def pool_adjacent_violators(chunk: pd.DataFrame) -> pd.DataFrame:
        columns = ["first", "last", "n", "pos"]
        pooled: list[tuple[int, int, int, int]] = []
        for first, last, n, pos in (
            chunk.sort_values("first")[columns].to_numpy().tolist()
        ):
            while pooled and pooled[-1][3] * n >= pos * pooled[-1][2]:
                first, _, previous_n, previous_pos = pooled.pop()
                n, pos = n + previous_n, pos + previous_pos
            pooled.append((first, last, n, pos))
        return pd.DataFrame(pooled, columns=columns).assign(model=chunk["model"].iat[0])

    return pool_adjacent_violators


def _expand_block_rates(blocks: DataFrame) -> DataFrame:
    """Explode each block into one row per score index, with the block's positive rate.

    One block may cover a whole model, so blocks are chunked and repartitioned first.
    """
    chunk_starts = F.sequence("first", "last", F.lit(SCORES_PER_STRETCH))
    indices = F.sequence(
        "start", F.least(F.col("start") + SCORES_PER_STRETCH - 1, F.col("last"))
    )
    n_partitions = blocks.sparkSession.sparkContext.defaultParallelism
    return (
        blocks.withColumn("start", F.explode(chunk_starts))
        .repartition(n_partitions, "model", "start")
        .select(
            "model",
            F.explode(indices).alias("place"),
            (F.col("pos") / F.col("n")).alias("calibrated_p"),
        )
        # Spark estimates the exploded size from its small input and would otherwise broadcast it.
        .hint("merge")
    )
