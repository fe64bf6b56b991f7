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
from tillwise.llm.decontamination import (
    MatchConfig,
    find_benchmark_matches,
    flag_contamination,
)
from tillwise.sources.tables import create_local_df

LONG = generate_text(50, 80)
SHORT = generate_text(51, 15)
REFRAIN = "tick tock goes the clock " * 6
BENCHMARK_ITEMS = [
    *enumerate([LONG, SHORT, REFRAIN, "Quid pro quo", None, "", "?!", SHORT]),
    (1, SHORT),
    (None, generate_text(52, 20)),
]


def replace_words(text: str, *positions: int) -> str:
    return " ".join(
        "other" if i in positions else word for i, word in enumerate(text.split())
    )


def make_contaminated_rows() -> list[tuple]:
    passages = [
        LONG,
        LONG.upper().replace(" ", ",\n"),
        replace_words(LONG, 40),
        replace_words(LONG, 20, 40, 60),
        " ".join(LONG.split()[:40]),
        f"{SHORT} and {LONG}",
        replace_words(SHORT, 7),
        REFRAIN,
        "tick tock goes the clock " * 2,
        "(quid pro quo)",
        "quid pro",
        generate_text(52, 20),
    ]
    padded_texts = (
        f"{generate_text(60 + i, 30)} {passage} {generate_text(80 + i, 30)}"
        for i, passage in enumerate(passages)
    )
    return [
        *enumerate(padded_texts, start=100),
        (200, " ".join(LONG.split()[:70])),
        (201, f"{generate_text(99, 20_000)} {SHORT}"),
        (202, SHORT),
        (202, SHORT),
        (202, "another text under the same id"),
        (None, LONG),
        *make_edge_case_rows(),
    ]


@pytest.fixture(scope="module")
def benchmark(spark):
    return create_local_df(spark, BENCHMARK_ITEMS, "item_id long, text string")


@pytest.fixture(scope="module")
def true_matches() -> dict[tuple, list[tuple]]:
    def find_matches(text):
        similarities = {
            i: brute_force.best_window_similarity(text, item)
            for i, item in BENCHMARK_ITEMS
        }
        return [
            (item_id, score) for item_id, score in similarities.items() if score >= 0.8
        ]

    return {row: find_matches(row[1]) for row in make_contaminated_rows()}


def test_matches_agree_with_brute_force(spark, benchmark, true_matches, either_route):
    result = find_benchmark_matches(
        documents(spark, make_contaminated_rows()), benchmark
    )
    expected = [
        (row[0], *match) for row, matches in true_matches.items() for match in matches
    ]
    assert {doc_id for doc_id, *_ in expected} >= {
        100,
        101,
        102,
        105,
        107,
        109,
        200,
        201,
    }
    assert_rows_equal(result.drop("first_word"), expected)
    assert result.where("doc_id = 201").first().first_word == 20_000


def test_every_row_is_flagged_with_its_best_match(spark, benchmark, true_matches):
    flagged = flag_contamination(
        with_conflicting_columns(documents(spark, make_contaminated_rows())), benchmark
    )
    expected = [
        (
            row[0],
            bool(matches),
            *max(matches, key=lambda match: match[1], default=(None, None)),
        )
        for row in make_contaminated_rows()
        for matches in [true_matches[row]]
    ]
    assert_rows_equal(
        flagged.select("doc_id", "contaminated", "item_id", "similarity"), expected
    )
    assert_preserves_other_columns(flagged, replaced=["similarity"])


def test_only_fingerprints_within_the_radius_are_verified(spark, benchmark):
    docs = documents(spark, [(1, LONG), (2, replace_words(LONG, 40))])
    assert_rows_equal(
        find_benchmark_matches(docs, benchmark, MatchConfig(radius=0)).select("doc_id"),
        [(1,)],
    )


def test_similarity_counts_repeated_ngrams_in_long_items(spark):
    item = f"{generate_text(1, 300)} {REFRAIN * 2} {generate_text(2, 300)}"
    text = f"{generate_text(3, 50)} {generate_text(1, 300)} {REFRAIN} {generate_text(2, 300)} {generate_text(4, 50)}"
    items = create_local_df(spark, [(7, item)], "item_id long, text string")
    result = find_benchmark_matches(documents(spark, [(1, text)]), items).drop(
        "first_word"
    )
    assert_rows_equal(result, [(1, 7, brute_force.best_window_similarity(text, item))])


def test_empty_tables_flag_nothing(spark, benchmark):
    assert flag_contamination(documents(spark, []), benchmark).collect() == []
    flagged = flag_contamination(documents(spark, [(1, LONG)]), benchmark.limit(0))
    assert [row.contaminated for row in flagged.collect()] == [False]
