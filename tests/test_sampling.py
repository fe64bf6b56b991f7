import math
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tillwise.operators.sampling import (
    allocate_test_counts,
    fold_column,
    stratified_split,
)


@pytest.fixture
def labelled(spark):
    return spark.range(403).selectExpr(
        "id AS customer_id", "int(id % 10 < 3) AS repurchase"
    )


def held_out(labelled, **options) -> set[int]:
    split_df = stratified_split(labelled, **options)
    return {row.customer_id for row in split_df.where("is_test").collect()}


@given(st.integers(0, 10**12), st.integers(0, 10**12))
def test_allocated_counts_sum_to_test_size_and_preserve_class_proportions(
    negatives, positives
):
    test_counts = allocate_test_counts({0: negatives, 1: positives}, Fraction(1, 4))
    test_size = math.ceil(Fraction(negatives + positives, 4))
    assert test_counts[0] + test_counts[1] == test_size
    assert abs(
        test_counts[1] - Fraction(test_size * positives, negatives + positives or 1)
    ) <= Fraction(1, 2)


def test_split_depends_on_seed_but_not_on_partitioning(labelled, request):
    holdout_ids = held_out(labelled)
    assert len(holdout_ids) == 101
    assert 30 < len(holdout_ids & set(range(200))) < 70
    assert len(holdout_ids & held_out(labelled, seed=7)) < 50
    request.getfixturevalue("as_if_large")
    assert (
        held_out(labelled.repartition(5).selectExpr("*", "rand() AS feature"))
        == holdout_ids
    )


@pytest.mark.parametrize("folds", [3, 5])
def test_folds_cover_the_training_customers_evenly_within_each_class(labelled, folds):
    folds_pdf = (
        stratified_split(labelled).withColumn("fold", fold_column(folds)).toPandas()
    )
    assert (folds_pdf["fold"].isna() == folds_pdf["is_test"]).all()
    for _, class_pdf in folds_pdf.groupby("repurchase"):
        fold_sizes = class_pdf["fold"].value_counts()
        assert (
            sorted(fold_sizes.index) == list(range(folds))
            and fold_sizes.max() - fold_sizes.min() <= 1
        )


def test_fold_column_rejects_single_fold():
    with pytest.raises(ValueError, match="at least two folds"):
        fold_column(1)
