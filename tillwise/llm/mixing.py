"""Mix corpus sources according to target weights, using fixed-size blocks of words."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwise.llm.frames import materialise, row_key, unwrap_rows, wrap_rows
from tillwise.llm.mix_plan import SLOT_SCHEMA, MixPlan, allocate_capped_targets
from tillwise.llm.texts import WORD_PATTERN
from tillwise.sources.tables import create_local_df

# Upper bound on sources * shards, which limits the size of the plan sent to every task.
MAX_PLAN_CELLS = 2_000_000

# Each source is packed in hash buckets: minimum bucket count and approximate row limit per bucket.
MIN_STRETCHES = 256
ROWS_PER_BUCKET = 100_000

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class SourceMix:
    """A sampled mix. ``layout`` has per-source document offsets; ``slots`` the sampled blocks."""

    docs: DataFrame
    layout: DataFrame
    slots: DataFrame
    block_words: int

    def ledger(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` per input row."""
        doc_cols = ["key.doc_id", "size", "source_size", "target"]
        by_document = self._pieces("left").groupBy("source_no", "start", *doc_cols)
        word_counts = by_document.agg(F.sum("length").alias("taken")).drop(
            "source_no", "start"
        )
        empty_docs = self.layout.where("size = 0").select(
            *doc_cols, F.lit(0).alias("taken")
        )
        return word_counts.unionByName(empty_docs)

    def blocks(self) -> DataFrame:
        """Return training sequences: ``shard``, ``slot``, ``source``, ``epoch`` and ``words``."""
        span = F.struct(
            "shard", "slot", "source", "epoch", "start", "skipped", "length"
        )
        by_doc = self._pieces().groupBy("key").agg(F.collect_list(span).alias("pieces"))
        words = F.regexp_extract_all("row.text", F.lit(WORD_PATTERN), 0).alias("words")
        spans = (
            self._with_rows(by_doc)
            .select(words, "pieces")
            .select("words", F.inline("pieces"))
        )
        chunk = F.struct(
            "start", F.slice("words", F.col("skipped") + 1, "length").alias("words")
        )
        return spans.groupBy("shard", "slot", "source", "epoch").agg(
            F.flatten(F.sort_array(F.collect_list(chunk))["words"]).alias("words")
        )

    def documents(self) -> DataFrame:
        """Return the mix in the input schema, with one row per sampled document and epoch.

        Fully sampled documents are unchanged. Otherwise, ``text`` contains only the sampled words.
        """
        span = F.struct("skipped", "length")
        sample = (
            self._pieces()
            .groupBy("key", "start", "size", "epoch")
            .agg(
                (F.sum("length") == F.col("size")).alias("is_whole"),
                F.sort_array(F.collect_list(span)).alias("stretches"),
            )
        )
        spaced_words = F.regexp_extract_all("row.text", F.lit(rf"{WORD_PATTERN}\s*"), 0)
        rows = self._with_rows(sample).withColumn(
            "words", F.when(~F.col("is_whole"), spaced_words)
        )
        chunks = F.transform(
            "stretches", lambda s: F.slice("words", s.skipped + 1, s.length)
        )
        partial_text = F.when(
            F.col("words").isNotNull(), F.array_join(F.flatten(chunks), "")
        )
        text = F.coalesce(partial_text, "row.text")
        return unwrap_rows(
            rows.select(F.col("row").withField("text", text).alias("row"))
        )

    def _pieces(self, how: str = "inner") -> DataFrame:
        """Join documents to overlapping slots, adding word offset ``skipped`` and ``length``."""
        start = F.col("start")
        end = F.col("start") + F.col("size")
        bounds = (
            F.call_function("div", pos, F.lit(self.block_words))
            for pos in (start, end - 1)
        )
        packed = self.layout.where("size > 0").withColumn(
            "block", F.explode(F.sequence(*bounds))
        )
        block_start = F.col("block") * self.block_words
        span_start = F.greatest(start, block_start)
        span_end = F.least(end, block_start + F.coalesce("words", F.lit(0)))
        spans = packed.join(
            self.slots.hint("merge"), ["source_no", "block"], how
        ).withColumns(
            {
                "skipped": span_start - start,
                "length": F.greatest(span_end - span_start, F.lit(0)),
            }
        )
        return spans.where("length > 0") if how == "inner" else spans

    def _with_rows(self, df: DataFrame) -> DataFrame:
        return df.join(
            wrap_rows(self.docs, key=row_key("source")).dropDuplicates(["key"]), "key"
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    shards: int = 64,
    seed: int = 42,
) -> SourceMix:
    """Sample ``share`` times the corpus word count, split across ``source`` by ``weights``.

    ``weights`` is either a mapping from source to weight (missing sources get 0) or a sequence
    cycled over the sources in code point order. Each source is capped at ``max_epochs`` passes, and
    any shortfall is redistributed to the others. Every source meets its target to the nearest word.

    Each source's words are packed into blocks. Each of the output ``shards`` samples a slot count
    per source, the slots are filled from a permutation of that source's blocks, and a join on the
    block index fetches the words. Only a source's last block and last draw can be partial.

    A null source is treated as a separate source and sorts last. Null and empty texts are never
    sampled; long texts span multiple blocks. Duplicate rows and rows sharing an id are packed
    separately. Other columns are preserved, empty input gives an empty mix, and the result is
    deterministic.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    key = row_key("source").alias("key")
    doc_sizes = materialise(docs.select(key, "source", size.alias("size")), "sizes")
    totals = _collect_source_sizes(doc_sizes, most=MAX_PLAN_CELLS // shards)
    sizes = list(totals.values())
    targets = allocate_capped_targets(
        sizes, _resolve_weights(list(totals), weights), share, max_epochs
    )
    plan = MixPlan.drawn(
        sizes, [round(target) for target in targets], block_words, shards, seed
    )

    sources = create_local_df(
        spark,
        zip(range(len(sizes)), totals, sizes, map(float, targets), strict=True),
        "source_no long, name string, source_size long, target double",
    )
    joined = doc_sizes.join(
        F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))
    )
    layout = _with_word_offsets(joined.drop("name"), doc_sizes.count(), seed)

    def fill_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch(plan.fill(batch["id"].to_numpy())) for batch in batches)

    slots = spark.range(int(plan.counts.sum())).mapInArrow(fill_slots, SLOT_SCHEMA)
    return SourceMix(docs, layout, slots, block_words)


def _with_word_offsets(doc_sizes: DataFrame, num_docs: int, seed: int) -> DataFrame:
    """Add ``start``, each document's word offset within its source in pseudorandom order.

    Rows are ordered by a hash whose leading bits split even the largest source into even buckets.
    """
    bucket_bits = max(num_docs // ROWS_PER_BUCKET, MIN_STRETCHES - 1).bit_length()
    sort_key = F.xxhash64("key", F.lit(seed))
    rows = doc_sizes.withColumn("stretch", F.shiftright(sort_key, 64 - bucket_bits))
    keys = ["source_no", "stretch"]

    def word_offset(window: WindowSpec) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    source_window = Window.partitionBy("source_no").orderBy("stretch")
    bucket_sizes = rows.groupBy(keys).agg(F.sum("size").alias("size"))
    offsets = bucket_sizes.select(*keys, word_offset(source_window).alias("offset"))
    return (
        rows.withColumn(
            "start", word_offset(Window.partitionBy(keys).orderBy(sort_key, "key"))
        )
        .join(offsets.hint("shuffle_hash"), keys)
        .withColumn("start", F.col("offset") + F.col("start"))
        .drop("stretch", "offset")
    )


def _collect_source_sizes(doc_sizes: DataFrame, most: int) -> dict[str | None, int]:
    totals = doc_sizes.groupBy("source").sum("size").orderBy(F.asc_nulls_last("source"))
    sizes = dict(totals.limit(most + 1).collect())
    if len(sizes) > most:
        raise ValueError(
            f"There are over {most} sources. Merge some, or ask for fewer shards."
        )
    return sizes


def _resolve_weights(sources: Sequence[str | None], weights: Weights) -> list[float]:
    if isinstance(weights, Mapping):
        values = [weights.get(source, 0) for source in sources]
    else:
        values = list(islice(cycle(weights), len(sources)))
    if not weights or any(value < 0 for value in values):
        raise ValueError("Give at least one weight, and no negative one.")
    return values
