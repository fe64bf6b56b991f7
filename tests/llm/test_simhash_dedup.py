import random
from itertools import combinations, pairwise

import pytest

from tests.comparison import assert_rows_equal
from tests.llm import brute_force
from tests.llm.samples import (
    assert_preserves_other_columns,
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillwise.llm import components
from tillwise.llm.components import connected_components
from tillwise.llm.simhash_dedup import (
    drop_near_duplicates,
    near_duplicate_groups,
    build_near_duplicate_edges,
)
from tillwise.sources.tables import create_local_df


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def find_near_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def make_near_duplicate_chain() -> list[tuple]:
    """Return documents that each differ from the previous one by one word, plus edge cases."""
    words, rows = generate_text(20, 400).split(), []
    for step in range(40):
        words[step * 10] = "changed"
        rows.append((1_000 - step, " ".join(words)))
    return [
        *rows,
        (20, "Two WORDS"),
        (21, "two\twords\n"),
        (22, "É"),
        (23, "é"),
        *make_edge_case_rows(),
    ]


def expected_groups(rows) -> list[tuple]:
    fingerprints = [to_signed_int64(brute_force.simhash(text)) for _, text in rows]
    roots = brute_force.components(fingerprints, find_near_pairs(set(fingerprints), 3))
    doc_fingerprints = [
        (doc_id, value) for (doc_id, _), value in zip(rows, fingerprints, strict=True)
    ]
    return [
        (
            doc_id,
            value,
            min(
                i
                for i, other in doc_fingerprints
                if i is not None and roots[other] == roots[value]
            ),
        )
        for doc_id, value in doc_fingerprints
    ]


def test_groups_match_brute_force_pairwise_comparison(spark, either_route):
    rows = make_near_duplicate_chain()
    groups_df = near_duplicate_groups(with_conflicting_columns(documents(spark, rows)))
    assert_rows_equal(groups_df, expected_groups(rows))


def test_keeps_one_row_per_group(spark):
    rows = make_near_duplicate_chain()
    deduped_df = drop_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    # doc_id 6 is expected twice because two different texts share it.
    expected = [6, *{min_doc_id for _, _, min_doc_id in expected_groups(rows)}]
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(expected)
    assert_preserves_other_columns(deduped_df, replaced=[])


@pytest.mark.parametrize("distance", [1, 3, 5])
def test_edges_form_same_components_as_brute_force(spark, either_route, distance):
    rng = random.Random(distance)

    def flip_random_bits(value: int, n_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centres = [rng.getrandbits(64) for _ in range(300)]
    neighbours = [
        flip_random_bits(centre, distance + i % 2) for i, centre in enumerate(centres)
    ]
    cluster = [flip_random_bits(centres[0], rng.randint(1, 4)) for _ in range(60)]
    fingerprints = set(map(to_signed_int64, centres + neighbours + cluster))
    edges = build_near_duplicate_edges(
        create_local_df(spark, zip(fingerprints), "fingerprint long"), distance
    ).collect()
    expected = brute_force.components(
        fingerprints, find_near_pairs(fingerprints, distance)
    )
    assert brute_force.components(fingerprints, edges) == expected


def test_edge_count_is_linear_in_dense_cluster_size(spark):
    cluster = [to_signed_int64(1 << a | 1 << b) for a, b in combinations(range(64), 2)]
    edges_df = build_near_duplicate_edges(
        create_local_df(spark, zip(cluster), "fingerprint long"), 3
    )
    assert len(find_near_pairs(cluster, 3)) > 60 * len(
        cluster
    ) and edges_df.count() < 5 * len(cluster)


@pytest.mark.parametrize("links_per_task", [2, 1_000])
def test_connected_components_of_chain_star_and_self_loop(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = [*pairwise(chain), *((500, leaf) for leaf in range(100, 200)), (700, 700)]
    components_df = connected_components(
        create_local_df(spark, edges, "node long, parent long")
    )
    expected_roots = brute_force.components(
        {node for edge in edges for node in edge}, edges
    )
    assert_rows_equal(
        components_df,
        [(node, root) for node, root in expected_roots.items() if node != root],
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
