from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.samples import (
    assert_preserves_other_columns,
    make_edge_case_rows,
    documents,
    with_conflicting_columns,
)
from tillwise.llm import mixing
from tillwise.llm.mix_plan import (
    allocate_capped_targets,
    sample_slot_counts,
    permute_indexes,
)
from tillwise.llm.mixing import mix_sources

# The sources have 3,000, 600, 100 and 300 words. Each word encodes its document ID and position.
SOURCES = ["big"] * 120 + ["mid"] * 24 + ["tiny"] * 4 + [None] * 12
ROWS = [
    (i, "\n".join(f"{i}:{position}" for position in range(10 + 10 * (i % 4))), source)
    for i, source in enumerate(SOURCES)
]
TARGET_WORD_COUNTS = {"big": 1_000, "mid": 1_800, "tiny": 300, None: 900}


def drawn(spark, num_partitions: int = 3) -> mixing.SourceMix:
    docs = documents(spark, ROWS, "source string").repartition(num_partitions)
    return mix_sources(docs, (1, 2, 3), block_words=32, shards=4)


def test_sources_meet_targets_with_at_most_three_epochs_per_document(
    spark, either_route
):
    ledger = drawn(spark).ledger().collect()
    sampled_words = Counter()
    for row in ledger:
        sampled_words[SOURCES[row.doc_id]] += row.taken
        assert (
            row.target == TARGET_WORD_COUNTS[SOURCES[row.doc_id]]
            and row.taken <= 3 * row.size
        )
    assert len(ledger) == len(ROWS) and sampled_words == TARGET_WORD_COUNTS


def test_word_counts_match_across_ledger_blocks_and_documents(spark):
    mix = drawn(spark)
    blocks = mix.blocks().collect()
    block_word_counts = Counter(word for block in blocks for word in block.words)
    texts = [row.text for row in mix.documents().collect()]
    assert block_word_counts == Counter(
        word for text in texts for word in brute_force.words(text)
    )
    words_per_doc = Counter(
        int(word.split(":")[0]) for word in block_word_counts.elements()
    )
    assert words_per_doc == Counter(
        dict(mix.ledger().select("doc_id", "taken").collect())
    )
    assert texts.count(ROWS[-1][1]) == 3

    assert sum(len(block.words) != 32 for block in blocks) == 10
    for shard in range(4):
        shard_blocks = sorted(
            (block.slot, block.source) for block in blocks if block.shard == shard
        )
        assert [slot for slot, _ in shard_blocks] == list(range(len(shard_blocks)))
        assert (
            abs(len(shard_blocks) - len(blocks) / 4) < 1
            and len({source for _, source in shard_blocks[:12]}) > 1
        )


def test_mix_is_deterministic_across_partition_counts(spark):
    first_run, second_run = (
        sorted(drawn(spark, num_partitions).ledger().collect())
        for num_partitions in (1, 5)
    )
    assert first_run == second_run


def test_packs_every_edge_case_row(spark):
    rows = [(*row, "only") for row in make_edge_case_rows()]
    rows += [(50, "unwanted", "other"), (51, "", "void")]
    docs = with_conflicting_columns(documents(spark, rows, "source string"))
    mix = mix_sources(docs, {"only": 1, "void": 1}, share=5, max_epochs=2)
    sizes = [(i, len(brute_force.words(text)), source) for i, text, source in rows]
    expected = Counter(
        (i, size, 2 * size * (source == "only")) for i, size, source in sizes
    )
    assert (
        Counter(map(tuple, mix.ledger().select("doc_id", "size", "taken").collect()))
        == expected
    )
    row_counts = Counter(
        tuple(row) for row in mix.documents().select("doc_id", "text").collect()
    )
    assert row_counts == Counter(
        2 * [row for row in make_edge_case_rows() if brute_force.words(row[1])]
    )
    assert_preserves_other_columns(mix.documents(), replaced=[])


def test_empty_input_returns_empty_mix(spark):
    mix = mix_sources(documents(spark, [], "source string"), (1,))
    assert (
        mix.ledger().collect()
        == mix.blocks().collect()
        == mix.documents().collect()
        == []
    )


def test_raises_when_plan_exceeds_size_limit(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_PLAN_CELLS", 12)
    with pytest.raises(ValueError, match="over 3 sources"):
        drawn(spark)


@given(
    st.lists(
        st.tuples(st.integers(0, 1_000), st.integers(1, 5)), min_size=1, max_size=8
    )
)
def test_targets_sum_to_budget_and_are_proportional_below_caps(sources):
    sizes, weights = zip(*sources, strict=True)
    targets = allocate_capped_targets(sizes, weights, 1, 3)
    ratios = [target / weight for target, weight in zip(targets, weights, strict=True)]
    assert sum(targets) == sum(sizes)
    for size, target, ratio in zip(sizes, targets, ratios, strict=True):
        assert target == 3 * size or (target < 3 * size and ratio == max(ratios))


def test_slot_counts_meet_quotas_with_multinomial_variance():
    counts = sample_slot_counts(np.array([30_000, 0, 70_000]), shards=100, seed=1)
    assert counts.sum(axis=0).tolist() == [30_000, 0, 70_000] and set(
        counts.sum(axis=1)
    ) == {1_000}
    assert 0.5 < counts[:, 0].var() / (1_000 * 0.3 * 0.7) < 1.6


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1_000])
def test_index_permutations_are_bijective_and_differ_by_key(size):
    permutations = [
        permute_indexes(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (12_345, 67_890)
    ]
    assert sorted(permutations[0]) == sorted(permutations[1]) == list(range(size))
    assert size < 10 or permutations[0] != permutations[1]
