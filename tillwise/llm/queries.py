"""Queries that run each corpus operator, with production settings, on a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.decontamination import flag_contamination
from tillwise.llm.exact_dedup import ExactDedup
from tillwise.llm.language_id import fit_language_identifier
from tillwise.llm.mixing import mix_sources
from tillwise.llm.quality import fit_quality_classifier
from tillwise.llm.sharding import assign_shards
from tillwise.llm.simhash_dedup import near_duplicate_groups
from tillwise.llm.substring_dedup import remove_repeated_windows
from tillwise.llm.suffix_dedup import remove_duplicate_substrings
from tillwise.llm.tables import read_table
from tillwise.llm.toxicity import fit_toxicity_chain
from tillwise.sources.tables import table_path
from tillwise.storage import scratch_path

NUM_SHARDS = 24
SOURCE_WEIGHTS = (1, 2, 3)

# Storage overhead per record, excluding its text.
RECORD_HEADER_BYTES = 8


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word passages that occur more than once and summarise the result per document."""
    df = remove_repeated_windows(
        read_table(spark, data_dir, "documents"), window_words=35
    )
    return df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS words
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), counted AS (
    SELECT *, words IS NOT NULL AND count(*) OVER (PARTITION BY words) > 1 AS repeats FROM windows
), judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM counted
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the closest match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged = flag_contamination(docs, benchmark)
    return flagged.select("doc_id", "contaminated", "item_id", "similarity")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a classifier trained only on heuristic labels."""
    docs = read_table(spark, data_dir, "documents")
    return fit_quality_classifier(docs).score(docs).select("doc_id", "kept", "quality")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and summarise the result per document."""
    df = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=50
    )
    return df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity rejection flag and per-category probabilities."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_toxicity(docs, labels).select(
        "doc_id", "rejected", "p_toxic", "p_spam"
    )


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit and apply a classifier chain for spam and toxicity, rejecting only on toxicity."""
    categories = labels.withColumn("spam", 1 - F.col("quality"))
    return fit_toxicity_chain(docs, categories, ["spam", "toxic"]).score(
        docs, reject=["toxic"]
    )


def streaming_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as kept."""
    # The file stream source rejects a single file path but accepts a glob that matches it.
    source = table_path(data_dir, "{documents}")
    groups = ExactDedup(spark, source, scratch_path(spark, "exact-dedup")).run()
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


EXACT_DEDUP_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its connected component.

    Documents are connected when their fingerprints are within Hamming distance 3.
    """
    docs = read_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def ring_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of 24 shards whose row counts differ by at most one."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    size = F.octet_length(text).cast("long") + RECORD_HEADER_BYTES
    docs = read_table(spark, data_dir, "documents")
    with_metadata = docs.withColumns({"size": size, "text_crc32": F.crc32(text)})
    return assign_shards(with_metadata, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the corpus from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    identifier = fit_language_identifier(docs.where(~F.col("held_out")))
    return identifier.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a corpus-sized mix of at most three epochs."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, SOURCE_WEIGHTS, share=1.0, max_epochs=3).ledger()
