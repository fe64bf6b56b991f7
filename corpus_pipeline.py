"""Pipeline that turns raw documents into a sharded training mix.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the
last return the ``documents`` schema. See the operators' docstrings for how nulls, empty and long
texts, ties and duplicate rows are handled. Extra columns pass through, and empty input produces
empty output.

Run ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT`` to write the shards as files.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.decontamination import flag_contamination
from tillwise.llm.frames import unwrap_rows, wrap_rows
from tillwise.llm.mixing import mix_sources
from tillwise.llm.queries import NUM_SHARDS, SOURCE_WEIGHTS, score_toxicity
from tillwise.llm.sharding import assign_shards, write_shards
from tillwise.llm.simhash_dedup import drop_near_duplicates
from tillwise.llm.tables import read_table
from tillwise.session import build_session
from tillwise.storage import (
    OwnedFolders,
    exists,
    scratch_path,
    scratch_scope,
    materialize_parquet,
)


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a toxicity classifier chain on the labelled subset of ``docs`` and drop rejected rows."""
    scored = score_toxicity(
        _nest_original_row(docs), read_table(spark, sf_dir, "labels")
    )
    return unwrap_rows(scored.where(~F.col("rejected")))


def deduplicate_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def filter_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    flagged = flag_contamination(
        _nest_original_row(docs), read_table(spark, sf_dir, "benchmark")
    )
    return unwrap_rows(flagged.where(~F.col("contaminated")))


def resample_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its weight, with one row per document per epoch."""
    mixed = mix_sources(docs, SOURCE_WEIGHTS, share=1.0, max_epochs=3).documents()
    return mixed.withColumn("n_chars", F.length("text").cast("long"))


def shard_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a shard and a slot to every row of the mix."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("simhash_near_dedup", deduplicate_near_duplicates),
    ("benchmark_decontamination", filter_contaminated_documents),
    ("source_mixing", resample_sources),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    Each output is deleted once the next is complete, so at most two copies of the corpus exist.
    """
    docs = read_table(spark, sf_dir, "documents")
    stage_dirs = OwnedFolders(spark)
    previous_path = None
    for name, stage in STAGES:
        path = stage_dirs.claim(scratch_path(spark, name))
        with scratch_scope(spark):
            docs = materialize_parquet(stage(spark, docs, sf_dir), path)
        if previous_path:
            stage_dirs.release(previous_path)
        previous_path = path
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write one directory per shard."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and shard a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args(argv)
    spark = build_session("tillwise-corpus")
    if exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    with scratch_scope(spark):
        write_shards(run(spark, args.data_dir), args.output)


def _nest_original_row(docs: DataFrame) -> DataFrame:
    """Select ID and text, and nest the full row so operators cannot overwrite its columns."""
    return wrap_rows(docs, doc_id=F.col("doc_id"), text=F.col("text"))


if __name__ == "__main__":
    main()
