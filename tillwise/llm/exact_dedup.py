"""Streaming exact deduplication of documents.

Keyed state is stored in RocksDB and never expires. For each digest it holds the id of the first
document seen and a locator (file and row index) for its text, but not the text itself. When a
digest matches, both texts are read through their locators and compared in full, so a hash
collision cannot merge two different documents.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.llm.frames import broadcast_if_small, materialise, skew_safe_join
from tillwise.session import session_defaults
from tillwise.storage import list_child_names, is_write_complete, scratch_scope
from tillwise.streaming.live_table import (
    ROCKSDB_STATE_CONF,
    configure_stream_writer,
    with_batch_time,
)

DOCUMENT_SCHEMA = "doc_id long, text string"
DECISION_SCHEMA = (
    "doc_id long, digest binary, first_id long, is_copy boolean, other_text string"
)

# Maximum number of paths in a lookup's file filter. Above this, the lookup scans the whole source.
MAX_NAMED_FILES = 10_000

STATE_SETTINGS = {
    **ROCKSDB_STATE_CONF,
    # Each of the many state partitions would otherwise preallocate megabytes of disk.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the text's UTF-8 bytes."""
    return F.unhex(F.sha2(text, 256))


@dataclass(frozen=True)
class ExactDedup:
    """Deduplicates Parquet files from ``source``, storing state and decisions at ``location``.

    Source files must be immutable because locators point into them. On restart, the unfinished
    micro-batch is replayed and every row gets exactly one decision.

    Texts are compared byte for byte regardless of length, with null treated as empty. Repeated rows
    are ordinary duplicates. Ids may be null or non-unique. Other columns are not read, and an empty
    source produces no decisions.
    """

    spark: SparkSession
    source: str
    location: str
    digest: Callable[[Column], Column] = sha256

    def start(
        self, every: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start or resume the stream. Without a trigger interval, it stops once caught up."""
        # By default Spark skips files more than a week older than the newest one it has seen.
        reader = self.spark.readStream.schema(DOCUMENT_SCHEMA).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        incoming_docs = reader.parquet(self.source).select(
            "doc_id",
            self.digest(_text_or_empty()).alias("digest"),
            _row_locator().alias("locator"),
        )
        # Partial aggregation combines duplicates in each task, so hot digests cause no skew.
        by_digest = with_batch_time(incoming_docs).groupBy("digest")
        state_updates = by_digest.agg(
            F.min(F.struct("batch_time", "doc_id", "locator")).alias("first")
        )
        changes = incoming_docs.unionByName(state_updates, allowMissingColumns=True)
        writer = changes.writeStream.outputMode("update").foreachBatch(self._decide)
        with session_defaults(self.spark, STATE_SETTINGS):
            return configure_stream_writer(
                writer, f"{self.location}/checkpoint", every
            ).start()

    def run(self, files_per_batch: int | None = None) -> DataFrame:
        """Process all available source files and return ``groups()``."""
        self.start(files_per_batch=files_per_batch).awaitTermination()
        return self.groups()

    def decisions(self) -> DataFrame:
        """Return one immutable decision row per document processed so far.

        ``is_copy`` is true if the text equals that of ``first_id``, the first document with the
        same ``digest``. On a hash collision, ``other_text`` holds the differing text.
        """
        decisions_dir = f"{self.location}/decisions"
        paths_by_batch = {
            name.partition("-")[0]: f"{decisions_dir}/{name}"
            for name in list_child_names(self.spark, decisions_dir)
            if is_write_complete(self.spark, f"{decisions_dir}/{name}")
        }
        return self.spark.read.schema(DECISION_SCHEMA).parquet(*paths_by_batch.values())

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` per document.

        Covers all documents processed so far. Each duplicate group keeps its largest id, and all
        rows tied for that id are marked as kept.
        """
        docs = self.decisions().select(
            "doc_id", F.struct("digest", "other_text").alias("content")
        )
        group_stats = docs.groupBy("content").agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
        return skew_safe_join(docs, group_stats, ["content"], "doc_id").select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "content.digest",
        )

    def _decide(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            decisions = self._decided(materialise(batch_df, "changes"))
            decisions.write.parquet(
                f"{self.location}/decisions/{batch_id}-{uuid.uuid4().hex}"
            )

    def _decided(self, batch_df: DataFrame) -> DataFrame:
        incoming_docs = batch_df.where(F.col("first").isNull()).drop("first")
        state = batch_df.where(F.col("first").isNotNull()).select(
            "digest",
            F.col("first.doc_id").alias("first_id"),
            F.col("first.locator").alias("origin"),
        )
        joined = materialise(
            skew_safe_join(incoming_docs, state, ["digest"], "locator"), "arrivals"
        )
        is_candidate = F.col("locator") != F.col("origin")
        first_seen = joined.where(~is_candidate).select(
            "doc_id", "digest", "first_id", is_candidate.alias("is_copy")
        )
        return self._compared(joined.where(is_candidate)).unionByName(
            first_seen, allowMissingColumns=True
        )

    def _compared(self, candidates: DataFrame) -> DataFrame:
        locators = candidates.select(
            F.explode(F.array("locator", "origin")).alias("locator")
        ).distinct()
        texts = materialise(self._texts_at(materialise(locators, "locators")), "texts")
        first_texts = texts.toDF("origin", "first_text")
        pairs = skew_safe_join(
            candidates.join(texts, "locator"), first_texts, ["origin"], "locator"
        )
        is_duplicate = F.col("text") == F.col("first_text")
        return pairs.select(
            "doc_id",
            "digest",
            "first_id",
            is_duplicate.alias("is_copy"),
            F.when(~is_duplicate, F.col("text")).alias("other_text"),
        )

    def _texts_at(self, locators: DataFrame) -> DataFrame:
        source_docs = locators.sparkSession.read.schema(DOCUMENT_SCHEMA).parquet(
            self.source
        )
        files = (
            locators.select("locator.file")
            .distinct()
            .limit(MAX_NAMED_FILES + 1)
            .collect()
        )
        if len(files) <= MAX_NAMED_FILES:
            source_docs = source_docs.where(
                F.col("_metadata.file_path").isin([row.file for row in files])
            )
        texts = source_docs.select(
            _row_locator().alias("locator"), _text_or_empty().alias("text")
        )
        return texts.join(broadcast_if_small(locators), "locator", "semi")


def _text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def _row_locator() -> Column:
    file_path = F.col("_metadata.file_path")
    row_index = F.col("_metadata.row_index")
    return F.struct(file_path.alias("file"), row_index.alias("row"))
