"""Deterministic stratified train/test splits and cross-validation folds.

Customers are ordered by a seeded hash of their id, so the result depends only on the customers,
their labels and the seed, and not on row order, cluster size, feature set or task retries.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.labels import LABEL
from tillwise.operators.ordering import ROWS_PER_RANGE, with_row_index
from tillwise.storage import checkpoint_df

SEED = 42
TEST_SHARE = Fraction(1, 4)
FOLDS = 5


def stratified_split(
    labelled: DataFrame, test_share: Fraction = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``is_test``, true for exactly ``test_share`` of the customers, rounded up.

    Also adds ``draw``, the customer's index in the hash order of their class, which
    ``fold_column`` uses to assign folds. The result is checkpointed.
    """
    digest = F.md5(F.concat_ws(":", F.lit(seed), F.col("customer_id")))
    hashed = labelled.withColumn(
        "_lot", F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
    )
    indexed = with_row_index(hashed, [LABEL], ["_lot", "customer_id"], "draw")
    indexed = checkpoint_df(indexed.select(*labelled.columns, "draw"))
    class_sizes = indexed.agg(
        *(F.count_if(F.col(LABEL) == label) for label in (0, 1))
    ).first()

    # A table with few ranges has few partitions, so scoring it with a forest would leave cores idle.
    parallelism = labelled.sparkSession.sparkContext.defaultParallelism
    if sum(class_sizes) < parallelism * ROWS_PER_RANGE:
        indexed = checkpoint_df(indexed.repartition(parallelism, "customer_id"))

    test_counts = allocate_test_counts(dict(enumerate(class_sizes)), test_share)
    test_count = F.when(F.col(LABEL) == 1, test_counts[1]).otherwise(test_counts[0])
    return indexed.withColumn("is_test", F.col("draw") < test_count)


def fold_column(n_folds: int = FOLDS) -> Column:
    """Return the fold index for training rows of ``stratified_split``, or null for test rows."""
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {n_folds}.")
    return F.when(~F.col("is_test"), F.col("draw") % n_folds).cast("int")


def allocate_test_counts(
    class_sizes: Mapping[int, int], test_share: Fraction
) -> dict[int, int]:
    """Allocate test rows across classes using the largest remainder method."""
    n_customers = sum(class_sizes.values())
    n_test = math.ceil(n_customers * test_share)
    quotas = {
        label: Fraction(n_test * size, n_customers or 1)
        for label, size in class_sizes.items()
    }
    test_counts = {label: math.floor(quota) for label, quota in quotas.items()}
    by_remainder = sorted(
        quotas, key=lambda label: (test_counts[label] - quotas[label], label)
    )
    for label in by_remainder[: n_test - sum(test_counts.values())]:
        test_counts[label] += 1
    return test_counts
