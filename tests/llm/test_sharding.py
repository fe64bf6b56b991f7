import bisect
import math
from collections import Counter, defaultdict

import pytest

from tests.llm.samples import (
    assert_preserves_other_columns,
    make_edge_case_rows,
    documents,
    with_conflicting_columns,
)
from tillwise.llm import sharding
from tillwise.llm.sharding import (
    assign_shards,
    build_hash_ring,
    ring_position,
    write_shards,
)


@pytest.fixture(scope="module")
def many(spark):
    return documents(
        spark, [(i, "same" if i % 3 else f"text {i}") for i in range(5_003)]
    )


def check_slots_and_get_shard_sizes(sharded_df) -> list[int]:
    slots_by_shard = defaultdict(list)
    for row in sharded_df.select("shard", "slot").collect():
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [len(slots) for slots in slots_by_shard.values()]


def collect_shard_assignments(sharded_df) -> dict[int, int]:
    return dict(sharded_df.select("doc_id", "shard").collect())


@pytest.mark.parametrize("virtual_nodes", [1, 256])
def test_shard_sizes_differ_by_at_most_one_regardless_of_ring_skew(many, virtual_nodes):
    shard_sizes = check_slots_and_get_shard_sizes(
        assign_shards(many, 24, virtual_nodes=virtual_nodes)
    )
    assert (
        len(shard_sizes) == 24
        and sum(shard_sizes) == 5_003
        and max(shard_sizes) - min(shard_sizes) == 1
    )


def test_assignment_skips_only_shards_at_capacity(many):
    sharded_df = assign_shards(many, 8, slack=0.05, virtual_nodes=4)
    rows = sharded_df.select("shard", ring_position().alias("position")).collect()
    shard_sizes = Counter(row.shard for row in rows)
    capacity = math.ceil(1.05 * 5_003 / 8)
    assert max(shard_sizes.values()) == capacity
    nodes, owners = build_hash_ring(8, 4)
    for row in rows:
        probe_order = (owners * 2)[bisect.bisect_right(nodes, row.position) :]
        assert all(
            shard_sizes[shard] == capacity
            for shard in probe_order[: probe_order.index(row.shard)]
        )


@pytest.mark.parametrize(("slack", "most_moved"), [(0.0, 0.2), (0.5, 0.12)])
def test_adding_shard_reassigns_few_documents(many, slack, most_moved):
    before, after = (
        collect_shard_assignments(assign_shards(many, n_shards, slack=slack))
        for n_shards in (10, 11)
    )
    target_shards = [
        after[doc_id] for doc_id in before if before[doc_id] != after[doc_id]
    ]
    assert len(target_shards) < most_moved * len(before)
    assert not slack or set(target_shards) == {10}


def test_assignment_is_independent_of_cell_size_and_partitioning(many, monkeypatch):
    expected = sorted(assign_shards(many, 5, virtual_nodes=2).collect())
    monkeypatch.setattr(sharding, "ROWS_PER_CELL", 40)
    assert (
        sorted(assign_shards(many.repartition(7), 5, virtual_nodes=2).collect())
        == expected
    )


def test_assigns_slot_to_every_edge_case_row(spark):
    sharded_df = assign_shards(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), 4
    )
    assert sorted(check_slots_and_get_shard_sizes(sharded_df)) == [3, 3, 3, 4]
    assert_preserves_other_columns(sharded_df, replaced=["shard", "slot"])


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 3).collect() == []


def test_write_partitions_by_shard_and_limits_rows_per_file(spark, many, tmp_path):
    sharded_df = assign_shards(many, 3)
    write_shards(sharded_df, str(tmp_path / "out"), rows_per_file=1_000)
    assert len(list((tmp_path / "out" / "shard=2").glob("*.parquet"))) == 2
    assert collect_shard_assignments(
        spark.read.parquet(str(tmp_path / "out"))
    ) == collect_shard_assignments(sharded_df)
