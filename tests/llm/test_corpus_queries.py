import hashlib
import zlib
from collections import Counter
from itertools import combinations

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparison import assert_rows_equal
from tests.llm import brute_force
from tests.llm.samples import (
    assert_preserves_other_columns,
    make_edge_case_rows,
    documents,
    with_conflicting_columns,
)
from tillwise.llm import queries
from tillwise.llm.frames import materialise
from tillwise.llm.tables import SCHEMAS, read_table
from tillwise.sources.tables import create_local_df, table_path
from tillwise.storage import list_child_names, shared_folder


@pytest.fixture(scope="module")
def corpus(spark, small_dir) -> list:
    return read_table(spark, small_dir, "documents").collect()


@pytest.fixture(scope="module")
def stage_outputs(spark, medium_dir) -> dict:
    outputs = {"input": read_table(spark, medium_dir, "documents")}
    docs = outputs["input"]
    for name, stage in corpus_pipeline.STAGES:
        docs = outputs[name] = materialise(stage(spark, docs, medium_dir), name)
    return outputs


def collect_doc_ids(docs) -> set[int]:
    return {row.doc_id for row in docs.select("doc_id").collect()}


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.substring_dedup, queries.SUBSTRING_DEDUP_SQL, id="substrings"
        ),
        pytest.param(
            queries.streaming_exact_dedup, queries.EXACT_DEDUP_SQL, id="equal texts"
        ),
    ],
)
def test_queries_match_reference_sql(spark, small_dir, query, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(small_dir, "documents")).create_view(
            "documents"
        )
        expected = connection.sql(sql)
        result = query(spark, small_dir)
        assert result.columns == expected.columns
        assert_rows_equal(result, expected.fetchall())


def test_suffix_array_dedup_matches_brute_force(spark, small_dir, corpus):
    deduped = brute_force.remove_previously_seen_bytes(
        [(row.doc_id, row.text) for row in corpus], 50
    )
    expected = [
        (i, *counts, hashlib.sha256(data).hexdigest()) for i, data, *counts in deduped
    ]
    assert_rows_equal(queries.suffix_array_dedup(spark, small_dir), expected)


def test_simhash_fingerprints_and_components_match_brute_force(
    spark, small_dir, corpus
):
    fingerprints = {row.doc_id: brute_force.simhash(row.text) for row in corpus}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    component_ids = brute_force.components(fingerprints, edges)
    expected = [(i, f"{fingerprints[i]:016x}", component_ids[i]) for i in fingerprints]
    assert_rows_equal(queries.simhash_near_dedup(spark, small_dir), expected)


def test_flags_only_documents_containing_benchmark_passages(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents").collect()
    items = read_table(spark, medium_dir, "benchmark").collect()
    contaminated_ids = {
        row.doc_id
        for row in docs
        for item in items
        if item.text.lower() in row.text.lower()
    }
    flagged = queries.benchmark_decontamination(spark, medium_dir).where("contaminated")
    assert contaminated_ids and collect_doc_ids(flagged) == contaminated_ids


def test_shard_manifest_covers_every_document(spark, small_dir, corpus):
    manifest = queries.ring_sharding(spark, small_dir)
    texts = {row.doc_id: row.text.encode() for row in corpus}
    expected = [
        (i, len(data) + 8, zlib.crc32(data), "rows", None) for i, data in texts.items()
    ]
    assert_rows_equal(manifest.drop("shard", "slot"), expected)
    assert {row.shard for row in manifest.collect()} == set(range(24))


def test_source_mixing_assigns_weights_round_robin(spark, small_dir, corpus):
    source_by_id = {row.doc_id: row.source for row in corpus}
    sampled_words, targets = Counter(), {}
    for row in queries.source_mixing(spark, small_dir).collect():
        sampled_words[source_by_id[row.doc_id]] += row.taken
        targets[source_by_id[row.doc_id]] = row.target
    assert sampled_words == {
        source: round(target) for source, target in targets.items()
    }
    assert sum(targets.values()) == pytest.approx(
        sum(len(row.text.split()) for row in corpus)
    )
    assert targets["src1"] == pytest.approx(2 * targets["src0"]) == 2 * targets["src11"]


def test_held_out_language_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    predictions = queries.language_id(spark, small_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    is_held_out = F.col("doc_id").isin(
        [row.doc_id for row in predictions if row.held_out]
    )
    docs = read_table(spark, small_dir, "documents")
    relabelled = docs.withColumn(
        "lang", F.when(is_held_out, "xx").otherwise(F.col("lang"))
    )
    relabelled.write.parquet(table_path(str(tmp_path), "documents"))
    assert_rows_equal(
        queries.language_id(spark, str(tmp_path)), predictions, tolerance=1e-6
    )


@pytest.mark.parametrize("query", [queries.quality_classifier, queries.toxicity_chain])
def test_classifiers_score_every_document(spark, small_dir, corpus, query):
    scored = query(spark, small_dir).dropna()
    assert sorted(row.doc_id for row in scored.collect()) == sorted(
        row.doc_id for row in corpus
    )


def test_every_pipeline_stage_transforms_its_input(spark, medium_dir, stage_outputs):
    raw, non_toxic, deduped, decontaminated, mixed, sharded = stage_outputs.values()
    assert (
        non_toxic.dtypes
        == deduped.dtypes
        == decontaminated.dtypes
        == mixed.dtypes
        == raw.dtypes
    )
    assert (
        collect_doc_ids(raw)
        > collect_doc_ids(non_toxic)
        > collect_doc_ids(deduped)
        > collect_doc_ids(decontaminated)
        > collect_doc_ids(mixed)
        == collect_doc_ids(sharded)
    )

    labels = read_table(spark, medium_dir, "labels")
    toxic_ids = collect_doc_ids(labels.where("toxic = 1"))
    benign_ids = collect_doc_ids(labels.where("toxic = 0"))
    assert (
        len(toxic_ids & collect_doc_ids(non_toxic)) < 0.2 * len(toxic_ids)
        and len(benign_ids - collect_doc_ids(non_toxic)) <= 1
    )
    assert deduped.select("text").distinct().count() == deduped.count()
    words_before, words_after = (
        sum(len(row.text.split()) for row in df.collect())
        for df in (decontaminated, mixed)
    )
    assert words_after == pytest.approx(words_before, abs=10) and mixed.count() > len(
        collect_doc_ids(mixed)
    )
    shard_sizes = [row["count"] for row in sharded.groupBy("shard").count().collect()]
    assert (
        sum(shard_sizes) == mixed.count()
        and len(shard_sizes) == 24
        and max(shard_sizes) - min(shard_sizes) <= 1
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_every_stage_handles_edge_case_rows_and_preserves_columns(
    spark, small_dir, name, stage
):
    rows = [(*row, None, None, None) for row in make_edge_case_rows()]
    docs = with_conflicting_columns(
        documents(spark, rows, "lang string, source string, n_chars long")
    )
    result = stage(spark, docs, small_dir)
    assert sorted(result.columns) == sorted(docs.columns)
    assert_preserves_other_columns(
        result, replaced=["shard", "slot"] if name == "sharding" else []
    )


def test_pipeline_returns_empty_output_for_empty_tables(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        create_local_df(spark, [], schema).write.parquet(
            table_path(str(tmp_path), name)
        )
    existing_dirs = set(list_child_names(spark, shared_folder(spark)))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    (remaining_dir,) = (
        set(list_child_names(spark, shared_folder(spark))) - existing_dirs
    )
    assert remaining_dir.startswith("sharding")


def test_cli_writes_one_directory_per_shard_and_never_overwrites(
    spark, small_dir, tmp_path
):
    output = str(tmp_path / "shards")
    existing_dirs = set(list_child_names(spark, shared_folder(spark)))
    corpus_pipeline.main([small_dir, output])
    assert set(list_child_names(spark, shared_folder(spark))) <= existing_dirs
    with pytest.raises(SystemExit):
        corpus_pipeline.main([small_dir, output])
    shards = (
        spark.read.parquet(output)
        .groupBy("shard")
        .agg(F.collect_list("slot"))
        .collect()
    )
    assert len(shards) == 24 and all(
        sorted(slots) == list(range(len(slots))) for _, slots in shards
    )
