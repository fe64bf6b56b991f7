"""Detect documents that contain an exact or near-duplicate copy of a benchmark item.

Each item-length window gets a SimHash fingerprint, which is split into blocks and looked up by
multi-index hashing (Norouzi, Punjani and Fleet, 2012): if two fingerprints differ in at most
``radius`` bits, some block differs in at most ``radius // blocks``, so joining on blocks finds all
pairs within the Hamming radius. Candidates are then verified using the exact Jaccard similarity of
their shingles, weighted by count.

A window can reach the similarity threshold only if at least that fraction of its shingles occurs in
the benchmark. One lookup per word prunes all other windows before fingerprinting. The module uses
only DataFrame expressions; no Python runs on the executors.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.frames import (
    broadcast_if_small,
    materialise,
    row_key,
    skew_safe_join,
    unwrap_rows,
    wrap_rows,
)

# Matching ignores case and punctuation, which copying and formatting tend to change.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# Benchmark lookup tables above this size use salted shuffle joins instead of broadcast joins.
MAX_BROADCAST_BYTES = 128 << 20
LOOKUP_ROW_BYTES = 96


@dataclass(frozen=True)
class MatchConfig:
    """Parameters for matching a document window to a benchmark item.

    A pair with similarity 0.8 has a mean Hamming distance of 10, and at most 17 in 99% of cases.
    An exact copy has distance 0 and is always found.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 17
    blocks: int = 6

    def __post_init__(self) -> None:
        if not (
            0 < self.min_similarity <= 1
            and 2 <= self.blocks <= 64
            and self.shingle_words > 0
        ):
            raise ValueError(
                "Need a similarity in (0, 1], 2 to 64 blocks and a shingle length."
            )

    def block_values(self, fingerprint: Column) -> Column:
        """Split a fingerprint into an array of bit blocks."""
        parts = (
            F.shiftright(fingerprint, i).bitwiseAND(2 ** (j - i) - 1)
            for i, j in self._bounds
        )
        return F.array(*parts)

    def block_flips(self) -> list[list[int]]:
        """Return, for each block, every XOR mask with at most ``radius // blocks`` bits set."""
        counts = range(self.radius // self.blocks + 1)
        block_bits = ([1 << bit for bit in range(j - i)] for i, j in self._bounds)
        return [
            [sum(combo) for n in counts for combo in combinations(bits, n)]
            for bits in block_bits
        ]

    @property
    def _bounds(self) -> list[tuple[int, int]]:
        return list(
            pairwise(64 * block // self.blocks for block in range(self.blocks + 1))
        )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``contaminated`` and, where it is true, the best match's ``item_id`` and ``similarity``.

    ``benchmark`` has ``item_id`` and ``text`` columns. Documents and items with no tokens,
    including null and empty texts, never match. Long texts are not truncated. An item shorter than
    a shingle is treated as one shingle, and a document shorter than an item as one window. Ties are
    broken by the smallest ``item_id``. Duplicate rows get the same result, and ids may be null.
    The three output columns are overwritten if present; other columns are preserved. An empty
    benchmark flags nothing.
    """
    best = F.min_by(
        F.struct("item_id", "similarity"), F.struct(-F.col("similarity"), "item_id")
    )
    matches = _BenchmarkMatcher(benchmark, config).matches(docs)
    flagged = materialise(
        matches.groupBy("key").agg(best.alias("best")), "contaminated"
    )
    return unwrap_rows(
        wrap_rows(docs, key=row_key()).join(broadcast_if_small(flagged), "key", "left"),
        contaminated=F.col("best").isNotNull(),
        item_id=F.col("best.item_id"),
        similarity=F.col("best.similarity"),
    )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each matching ``doc_id`` and ``item_id`` pair with its best window's ``similarity``.

    ``first_word`` is that window's zero-based word offset. Ties are broken by the earliest window.
    """
    matches = _BenchmarkMatcher(benchmark, config).matches(docs)
    return matches.groupBy("key.doc_id", "item_id").agg(
        F.max("similarity").alias("similarity"),
        F.min_by("start", F.struct(-F.col("similarity"), "start")).alias("first_word"),
    )


def simhash(shingles: Column) -> Column:
    """Compute a 64-bit SimHash by bitwise majority vote of shingle hashes, counting duplicates."""

    def add_votes(votes: Column, shingle_hash: Column) -> Column:
        return F.transform(
            votes, lambda total, bit: total + 2 * F.getbit(shingle_hash, bit) - 1
        )

    def pack_bits(votes: Column) -> Column:
        bits = F.transform(F.reverse(votes), lambda total: (total > 0).cast("long"))
        return F.aggregate(
            bits, F.lit(0).cast("long"), lambda acc, bit: F.shiftleft(acc, 1) + bit
        )

    hashes = F.transform(shingles, lambda shingle: F.xxhash64(shingle))
    return F.aggregate(hashes, F.array_repeat(F.lit(0), 64), add_votes, pack_bits)


class _BenchmarkMatcher:
    """Match documents against tokenized and fingerprinted benchmark items."""

    def __init__(self, benchmark: DataFrame, config: MatchConfig) -> None:
        self.matching = config
        tokenized = benchmark.select("item_id", _tokenize().alias("words")).distinct()
        non_empty = tokenized.withColumn("length", F.size("words")).where("length > 0")
        keyed = non_empty.withColumn(
            "item", F.struct("item_id", F.xxhash64("words").alias("text"))
        )
        self.items = materialise(self._described(keyed), "items")

        index_rows = sum(map(len, config.block_flips()))
        lookup_bytes = (F.col("length").cast("long") + index_rows) * LOOKUP_ROW_BYTES
        estimated_bytes, self.shingle_lengths = self.items.agg(
            F.sum(lookup_bytes + F.octet_length(F.array_join("shingles", ""))),
            F.collect_set(self._shingle_length),
        ).first()
        self.is_small = (estimated_bytes or 0) <= MAX_BROADCAST_BYTES

    def matches(self, docs: DataFrame) -> DataFrame:
        """Return ``key``, ``start``, ``item_id`` and ``similarity`` for each matching window."""
        candidates = self._within_radius(self._described(self._windows(docs)))
        items = self.items.select("item", "item_id", F.col("shingles").alias("wanted"))
        pairs = self._joined(candidates, items, ["item"]).withColumn(
            "shared", F.size(F.array_intersect("shingles", "wanted"))
        )
        similarity = F.col("shared") / (
            F.size("shingles") + F.size("wanted") - F.col("shared")
        )
        scored = pairs.select("key", "start", "item_id", similarity.alias("similarity"))
        return scored.where(F.col("similarity") >= self.matching.min_similarity)

    @property
    def _shingle_length(self) -> Column:
        return F.least("length", F.lit(self.matching.shingle_words))

    def _joined(
        self, df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        return skew_safe_join(df, lookup_df, join_keys, "key", small=self.is_small)

    def _described(self, df: DataFrame) -> DataFrame:
        """Add ``fingerprint`` and ``shingles`` columns computed from ``words``."""
        starts = _range(F.lit(1), F.size("words") - self._shingle_length + 1)
        shingles = F.transform(
            starts,
            lambda start: F.array_join(
                F.slice("words", start, self._shingle_length), " "
            ),
        )

        def build_features(sorted_shingles: Column) -> Column:
            numbered = _number_duplicate_shingles(sorted_shingles)
            return F.struct(
                simhash(sorted_shingles).alias("fingerprint"),
                numbered.alias("shingles"),
            )

        return df.select(
            "*", F.inline(_evaluate_once(build_features, F.sort_array(shingles)))
        )

    def _hits(self, docs: DataFrame) -> DataFrame:
        """Return each offset (``place``) whose shingle is in an item, with the item ``length``."""
        item_tokens = self.items.select(
            "length", "words", self._shingle_length.alias("shingle_length")
        )
        item_shingles = (
            self._shingle_hashes(item_tokens).select("shingle", "length").distinct()
        )
        lengths = F.explode(F.lit(self.shingle_lengths).cast("array<int>")).alias(
            "shingle_length"
        )
        doc_tokens = docs.select(
            row_key().alias("key"), _tokenize().alias("words")
        ).select("*", lengths)
        doc_shingles = self._shingle_hashes(doc_tokens).select(
            "key", "place", "shingle", F.size("words").alias("doc_length")
        )
        return self._joined(doc_shingles, item_shingles, ["shingle"])

    def _shingle_hashes(self, df: DataFrame) -> DataFrame:
        length = F.col("shingle_length")
        exploded = df.withColumn(
            "place", F.explode(_range(F.lit(0), F.size("words") - length))
        )
        offsets = range(self.matching.shingle_words)
        words = (
            F.when(length > i, F.get("words", F.col("place") + i)) for i in offsets
        )
        return exploded.withColumn("shingle", F.xxhash64(*words))

    def _stretches(self, docs: DataFrame) -> DataFrame:
        """Return start offset ranges (``earliest`` to ``latest``) of windows with enough hits."""
        grouped = self._hits(docs).groupBy("key", "doc_length", "length")
        hits = grouped.agg(F.sort_array(F.collect_set("place")).alias("places")).select(
            "*", F.posexplode("places").alias("number", "place")
        )
        num_shingles = F.col("length") - self._shingle_length + 1
        min_hits = F.greatest(
            F.floor(num_shingles * self.matching.min_similarity), F.lit(1)
        ).cast("int")
        # Each window is assigned to its first hit and must extend to the last required hit.
        prev_hit, last_hit = (
            F.get("places", F.col("number") + i) for i in (-1, min_hits - 1)
        )
        last_start = F.greatest(F.col("doc_length") - F.col("length"), F.lit(0))
        start_ranges = hits.where(last_hit.isNotNull()).select(
            "key",
            "length",
            F.greatest(prev_hit + 1, last_hit - num_shingles + 1, F.lit(0)).alias(
                "earliest"
            ),
            F.least("place", last_start).alias("latest"),
        )
        return start_ranges.where("earliest <= latest")

    def _windows(self, docs: DataFrame) -> DataFrame:
        ranges = F.collect_list(F.struct("length", "earliest", "latest")).alias(
            "stretches"
        )
        candidates = materialise(
            self._stretches(docs).groupBy("key").agg(ranges), "suspects"
        )
        texts = docs.select(row_key().alias("key"), "text")
        texts = texts.join(broadcast_if_small(candidates.select("key")), "key", "semi")
        return (
            texts.join(candidates.hint("merge"), "key")
            .select("key", "stretches", _tokenize().alias("words"))
            .select("key", "words", F.inline("stretches"))
            .withColumn("start", F.explode(F.sequence("earliest", "latest")))
            .withColumn("words", F.slice("words", F.col("start") + 1, "length"))
        )

    def _within_radius(self, windows: DataFrame) -> DataFrame:
        """Return one row per window and same-length item within the Hamming radius."""
        config = self.matching
        blocks = F.posexplode(config.block_values(F.col("fingerprint"))).alias(
            "block", "value"
        )
        flips = F.array(
            *(F.lit(masks).cast("array<long>") for masks in config.block_flips())
        )
        index = (
            self.items.select(
                "item", "length", F.col("fingerprint").alias("target"), blocks
            )
            .withColumn("flip", F.explode(flips[F.col("block")]))
            .withColumn("value", F.col("value").bitwiseXOR(F.col("flip")))
        )
        probes = windows.select(
            "key", "start", "length", "shingles", "fingerprint", blocks
        )
        diff_bits = F.col("fingerprint").bitwiseXOR(F.col("target"))
        block_matches = F.transform(
            config.block_values(diff_bits),
            lambda bits: F.bit_count(bits) <= config.radius // config.blocks,
        )
        return (
            self._joined(probes, index, ["length", "block", "value"])
            .where(F.bit_count(diff_bits) <= config.radius)
            .where(F.array_position(block_matches, True) == F.col("block") + 1)
        )


def _tokenize() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(TOKEN_PATTERN), 0)


def _number_duplicate_shingles(sorted_shingles: Column) -> Column:
    """Number duplicate shingles so that weighted Jaccard similarity reduces to set Jaccard.

    Only duplicates scan the array for their first occurrence, so typical text takes linear time.
    """

    def add_suffix(shingle: Column, index: Column) -> Column:
        suffixed = F.concat_ws(
            "#", shingle, index - F.array_position(sorted_shingles, shingle)
        )
        return F.when(shingle == F.get(sorted_shingles, index - 1), suffixed).otherwise(
            shingle
        )

    return F.transform(sorted_shingles, add_suffix)


def _range(first: Column, last: Column) -> Column:
    """Return the integers from ``first`` to ``last`` inclusive, or null if ``first > last``."""
    return F.when(first <= last, F.sequence(first, last))


def _evaluate_once(func: Callable[[Column], Column], value: Column) -> Column:
    """Return ``[func(value)]``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)
