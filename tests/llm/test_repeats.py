from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal, get_physical_plan
from tests.llm import brute_force
from tests.llm.samples import (
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillwise.llm import parcels
from tillwise.llm.count_min import MAX_COUNT, CountMin
from tillwise.llm.difference_cover import build_suffix_array
from tillwise.llm.substring_dedup import remove_repeated_windows
from tillwise.llm.suffix_dedup import remove_duplicate_substrings

BLOCK_CONFIGS = {
    "one block": {},
    "many blocks": {"block_bytes": 20_000},
    "crowded anchors": {"block_bytes": 20_000, "crowded_anchor": 3},
}


def make_repeated_passage_rows() -> list[tuple]:
    passage = generate_text(10, 55)
    line = generate_text(11, 12)
    original = generate_text(12, 300).split()
    edited = [word if index % 70 else "edit" for index, word in enumerate(original)]
    return [
        *(
            (
                100 + i,
                f"{generate_text(100 + i, i)} {passage} {generate_text(200 + i, 20)}",
            )
            for i in range(20)
        ),
        *(
            (
                200 + i,
                f"{generate_text(300 + i, 40)}\n{line}\n{generate_text(400 + i, 40)}",
            )
            for i in range(20)
        ),
        *((300 + i, " ".join(original)) for i in range(10)),
        (400, " ".join(edited)),
        (401, passage.replace(" ", "\t \n")),
        (402, f"{generate_text(13, 40)} between {generate_text(13, 40)}"),
        (403, "a b " * 18 + "a"),
        (404, "c d " * 18),
        (405, generate_text(14, 34)),
        (406, generate_text(14, 34)),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize("layout", BLOCK_CONFIGS)
def test_removes_all_occurrences_of_repeated_word_windows(spark, layout):
    rows = make_repeated_passage_rows()
    deduped_df = remove_repeated_windows(
        with_conflicting_columns(documents(spark, rows)), **BLOCK_CONFIGS[layout]
    )
    assert_rows_equal(
        deduped_df.drop("removed"), brute_force.remove_repeated_words(rows, 35)
    )


@pytest.mark.parametrize("length", [1, 2, 6])
def test_undersized_sketch_does_not_change_results(spark, length):
    rows = make_repeated_passage_rows()
    docs_df = documents(spark, rows)
    deduped_df = remove_repeated_windows(
        docs_df, length, sketch_depth=1, counters_per_key=1
    )
    assert_rows_equal(
        deduped_df.drop("removed"), brute_force.remove_repeated_words(rows, length)
    )


@pytest.mark.parametrize(
    ("layout", "length"),
    [*((layout, 50) for layout in BLOCK_CONFIGS), ("one block", 1), ("one block", 9)],
)
def test_duplicate_substrings_are_kept_only_in_first_document(spark, layout, length):
    rows = make_repeated_passage_rows()
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduped_df = remove_duplicate_substrings(docs_df, length, **BLOCK_CONFIGS[layout])
    expected = brute_force.remove_previously_seen_bytes(rows, length)
    assert_rows_equal(deduped_df.withColumn("removed", F.size("removed")), expected)


def test_reading_shards_in_chunks_does_not_change_results(spark, monkeypatch, set_conf):
    monkeypatch.setattr(parcels, "INSTALMENT_BYTES", 0)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    rows = make_repeated_passage_rows()
    window_deduped_df = remove_repeated_windows(
        documents(spark, rows), block_bytes=20_000
    )
    assert_rows_equal(
        window_deduped_df.drop("removed"), brute_force.remove_repeated_words(rows, 35)
    )
    substring_deduped_df = remove_duplicate_substrings(
        documents(spark, rows), block_bytes=20_000
    )
    range_counts_df = substring_deduped_df.withColumn("removed", F.size("removed"))
    assert_rows_equal(
        range_counts_df, brute_force.remove_previously_seen_bytes(rows, 50)
    )


def test_removed_ranges_are_input_byte_offsets_and_never_span_documents(spark):
    rows = [(1, "abc"), (2, "def"), (3, "é bcde"), (4, "é bcde é bcd")]
    deduped_rows = (
        remove_duplicate_substrings(documents(spark, rows), 4)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.removed for row in deduped_rows] == [[], [], [], [(0, 7), (8, 14)]]


@pytest.mark.parametrize(
    "operator", [remove_repeated_windows, remove_duplicate_substrings]
)
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_removes_nothing_from_corpus_without_text(spark, operator, rows):
    deduped_df = operator(documents(spark, rows))
    assert_rows_equal(
        deduped_df.select("doc_id", "n_removed"), [(doc_id, 0) for doc_id, _ in rows]
    )


def test_window_dedup_plan_has_one_scan_and_no_broadcast(spark, small_dir):
    deduped_df = remove_repeated_windows(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )
    deduped_df.collect()
    final_plan = get_physical_plan(deduped_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1 and "Broadcast" not in final_plan


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([0, 1, 255]), max_size=200), st.integers(1, 250))
def test_suffix_array_is_sorted_to_given_depth(values, depth):
    data = bytes(values)
    suffix_array = build_suffix_array(np.frombuffer(data, np.uint8), depth).tolist()
    assert sorted(suffix_array) == list(range(len(data)))
    prefixes = [data[start : start + depth] for start in suffix_array]
    assert prefixes == sorted(prefixes)


def test_merged_sketches_never_underestimate():
    rng = np.random.default_rng(0)
    blocks = [rng.integers(0, 900, 300).astype(np.uint64) for _ in range(4)]
    sketch = CountMin(depth=3, width=2_000, slice_width=700)
    partials = pa.concat_tables(
        sketch.of_block(i, keys, np.ones(300)) for i, keys in enumerate(blocks)
    )
    slices = (
        partials.filter(pc.field("receiver") == i)
        for i in partials["receiver"].unique()
    )
    merged = pa.Table.from_batches(
        batch for table in slices for batch in sketch.merge(table.to_batches())
    )
    true_counts = np.bincount(np.concatenate(blocks).astype(np.int64))
    for block_id, keys in enumerate(blocks):
        estimates = sketch.estimates(
            keys, merged.filter(pc.field("receiver") == block_id)
        )
        assert (estimates >= true_counts[keys]).all() and (
            estimates == true_counts[keys]
        ).mean() > 0.9


def test_merge_streams_results_once_counter_saturates(monkeypatch):
    monkeypatch.setattr(parcels, "INSTALMENT_BYTES", 0)
    sketch = CountMin(depth=1, width=10, slice_width=10)
    key = np.array([5], np.uint64)
    unbounded_batches = (
        sketch.of_block(i, key, np.array([30_000])).to_batches()[0] for i in count()
    )
    merged = pa.Table.from_batches(
        islice(filter(len, sketch.merge(unbounded_batches)), 4)
    )
    assert merged["receiver"].to_pylist() == list(range(6))
    assert all(sketch.estimates(key, merged[i : i + 1]) == MAX_COUNT for i in range(6))
