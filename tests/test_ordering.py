import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal, get_physical_plan
from tillwise.operators import ordering
from tillwise.operators.lookup import join_lookup
from tillwise.sources.tables import create_local_df


def test_running_totals_and_maxima_match_brute_force(spark, either_size):
    rng = random.Random(1)
    rows = [
        (
            rng.choice("aab"),
            rng.randrange(-9, 9),
            tiebreaker,
            rng.randrange(5),
            rng.choice([None, peak]),
        )
        for tiebreaker, peak in enumerate(rng.choices(range(17), k=120))
    ]
    expected = []
    for row in rows:
        group = [other for other in rows if other[0] == row[0]]
        preceding = [other for other in group if other[1:3] < row[1:3]]
        running_max = max(
            (other[4] for other in preceding if other[4] is not None), default=None
        )
        expected.append(
            (
                row[2],
                sum(r[3] for r in preceding),
                sum(r[3] for r in group),
                running_max,
            )
        )
    df = create_local_df(spark, rows, "key string, value int, tie int, n int, peak int")
    result_df = ordering.with_running_aggregates(
        df, ["key"], ["value", "tie"], ["n"], ["peak"]
    )
    assert_rows_equal(
        result_df.select("tie", "n_before", "n_total", "peak_before"), expected
    )


def test_skewed_key_with_near_equal_values_is_spread_across_partitions(
    spark, monkeypatch, set_conf
):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 200)
    set_conf("spark.sql.shuffle.partitions", "20")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(20_000).selectExpr(
        "id", "int(id % 10 = 0) AS key", "0.5 + id * 1e-13 AS p"
    )
    indexed_df = ordering.with_row_index(df, ["key"], ["p"], "place")
    partition_stats = (
        indexed_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("place"))
        .collect()
    )
    assert max(stats[2] for stats in partition_stats) == 17_999
    assert max(stats[1] for stats in partition_stats) < 3000


@pytest.mark.parametrize("size", [1, 2, 101])
def test_quantile_interpolation_matches_numpy(spark, either_size, size):
    values = [float(random.Random(seed).randrange(40)) ** 2 for seed in range(size)]
    df = create_local_df(spark, [(value,) for value in [*values, None]], "x double")
    probabilities = [Fraction(p) for p in ("0", "0.07", "0.5", "0.995", "1")]
    quantiles_df = ordering.ranked_values(df, [], "x").agg(
        *(ordering.quantile("x", p) for p in probabilities)
    )
    assert list(quantiles_df.first()) == pytest.approx(
        np.quantile(values, [float(p) for p in probabilities])
    )


def test_lookup_is_broadcast_only_when_small(spark, request, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(30).selectExpr("id", "id % 3 AS key")
    lookup_df = create_local_df(spark, [(0, "a"), (1, "b")], "key long, name string")
    expected = [(i % 3, i, ("a", "b", None)[i % 3]) for i in range(30)]

    broadcast_df = join_lookup(df, lookup_df, ["key"], spread_by="id", how="left")
    request.getfixturevalue("as_if_large")
    salted_df = join_lookup(df, lookup_df, ["key"], spread_by="id", how="left")

    assert "Broadcast" in get_physical_plan(
        broadcast_df
    ) and "Broadcast" not in get_physical_plan(salted_df)
    assert_rows_equal(broadcast_df, expected)
    assert_rows_equal(salted_df, expected)
