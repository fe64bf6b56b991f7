"""Near-duplicate detection with SimHash, using a covering code to generate candidate pairs.

This follows the anchor points algorithm of Afrati et al., "Fuzzy Joins Using MapReduce" (2012). The
anchors are the codewords of a Hamming code, whose covering radius is 1. Each bit string is
replicated to every anchor within that radius plus the distance threshold, so it reaches the nearest
anchor of every string it matches.

With 64 bits and a threshold of 3, that would take 10,000 anchors per fingerprint. However, one of
the two halves of a matching pair must differ in at most 1 bit. Applying the code to each half with
a threshold of 1 therefore takes only 32 anchors in total and still finds every pair.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.components import EDGE_SCHEMA, connected_components, build_star_edges
from tillwise.llm.frames import (
    broadcast_if_small,
    is_small,
    materialise,
    row_key,
    skew_safe_join,
    unwrap_rows,
    wrap_rows,
)
from tillwise.llm.texts import (
    CHUNK_SIZE,
    chunk_bounds,
    lengths_to_offsets,
    concat_ranges,
)

SEED = 42
MAX_DISTANCE = 7

# Comparisons for a hot anchor are split into tiles of about this many fingerprints per side.
TILE_SIDE = 2_000
ROWS_PER_GROUP = 20_000


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Two documents are connected if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest id in a document's connected component, including its own.

    A text shorter than a shingle is treated as a single shingle. Null and empty texts get
    fingerprint 0 and are matched as usual; long texts are not truncated. A tied bit vote gives 0.
    Duplicate rows are preserved. Null ids sort last, so ``component_id`` is null only if every id
    in the group is null. Other columns are ignored, and empty input returns no rows.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance)
    return grouped.select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate to one row per group of ``near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept. If that row has duplicates, only one copy is kept.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance)
    drop_keys = materialise(
        grouped.where(F.col("key") != F.col("first")).select("key"), "later"
    )
    retained = wrap_rows(docs, key=row_key()).join(
        broadcast_if_small(drop_keys), "key", "anti"
    )
    return unwrap_rows(retained.dropDuplicates(["key"]))


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash: the bitwise majority of the ASCII-lowercased shingles' XXH64 hashes."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        values = (_simhash(scalar.as_py() or b"", shingle_words) for scalar in texts)
        return pa.array(np.fromiter(values, np.int64, len(texts)))

    return simhash(text.cast("binary"))


def build_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges over distinct fingerprints with the same components as all matching pairs."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"The distance must be from 0 to {MAX_DISTANCE} bits, not {max_distance}."
        )
    probes = _generate_anchor_probes(fingerprints, parts=max_distance // 2 + 1)
    counts = probes.groupBy("anchor").agg(
        F.count_if("is_nearest").alias("residents"), F.count("*").alias("visitors")
    )
    anchors = materialise(counts.where("residents > 0 AND visitors > 1"), "anchors")
    candidates = skew_safe_join(
        probes, anchors, ["anchor"], "fingerprint", small=is_small(anchors)
    )

    height, width = (
        F.ceil(F.col(side) / TILE_SIDE) for side in ("residents", "visitors")
    )
    n_rows = anchors.agg(
        F.sum(F.col("residents") * width + F.col("visitors") * height)
    ).first()[0]
    tiles = candidates.select(
        "anchor", "fingerprint", F.inline(_assign_tiles(height, width))
    )
    group = F.pmod(
        F.xxhash64("anchor", "tile"), F.lit((n_rows or 0) // ROWS_PER_GROUP + 1)
    )
    return (
        tiles.withColumn("group", group)
        .groupBy("group")
        .applyInArrow(
            lambda table: _build_spanning_edges(table, max_distance), EDGE_SCHEMA
        )
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and its group's canonical key (``first``)."""
    simhash_col = fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    hashed = materialise(
        docs.select(row_key().alias("key"), simhash_col), "fingerprints"
    )
    rank = F.struct(F.col("key.doc_id").isNull(), "key")
    distinct = materialise(
        hashed.groupBy("fingerprint").agg(F.min(rank).alias("rank")), "values"
    )

    components = connected_components(
        build_near_duplicate_edges(distinct, max_distance)
    )
    roots = distinct.join(
        components, F.col("fingerprint") == F.col("node"), "left"
    ).select("fingerprint", "rank", F.coalesce("parent", "fingerprint").alias("root"))
    canonical = roots.groupBy("root").agg(F.min("rank")["key"].alias("first"))
    labels = skew_safe_join(
        roots.drop("rank"), canonical, ["root"], "fingerprint"
    ).drop("root")
    return skew_safe_join(hashed, labels, ["fingerprint"], "key")


def _simhash(text: bytes, shingle_words: int) -> np.int64:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest,
        map(b" ".join, zip(*shifted, strict=False)),
        repeat(SEED),
    )
    bit_votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, CHUNK_SIZE), np.uint64)):
        bits = np.unpackbits(batch.view(np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(batch)
    return np.packbits(bit_votes > 0).view(np.int64)[0]


def _generate_anchor_probes(fingerprints: DataFrame, parts: int) -> DataFrame:
    """Emit the codewords within Hamming distance 2 of each part of each fingerprint."""
    parity_bits = (64 // parts + 1).bit_length() - 1
    code_length = 2**parity_bits - 1

    def shift_left(value: Column, bits: Column) -> Column:
        return F.call_function("shiftleft", value.cast("long"), bits)

    def bit_mask(position: Column) -> Column:
        """Return the mask for a 1-based bit position, or 0 for position 0."""
        return F.shiftrightunsigned(shift_left(F.lit(1), position), 1)

    def parity(check: int) -> Column:
        mask = sum(
            1 << pos - 1 for pos in range(1, code_length + 1) if pos >> check & 1
        )
        return F.shiftleft(F.bit_count(F.col("word").bitwiseAND(mask)) % 2, check)

    shifted = F.call_function(
        "shiftright", F.col("fingerprint"), F.col("part") * code_length
    )
    words = (
        fingerprints.select(
            "fingerprint", F.explode(F.lit(list(range(parts)))).alias("part")
        )
        .withColumn("word", shifted.bitwiseAND(2**code_length - 1))
        .withColumn(
            "syndrome", reduce(Column.bitwiseOR, map(parity, range(parity_bits)))
        )
    )
    # Flipping two bits yields a codeword if and only if their positions XOR to the syndrome.
    flips = (
        words.withColumn("one", F.explode(F.lit(list(range(code_length + 1)))))
        .withColumn("other", F.col("one").bitwiseXOR(F.col("syndrome")))
        .where("one = 0 OR one < other")
    )
    codeword = (
        F.col("word")
        .bitwiseXOR(bit_mask(F.col("one")))
        .bitwiseXOR(bit_mask(F.col("other")))
    )
    return flips.select(
        "fingerprint",
        (codeword * parts + F.col("part")).alias("anchor"),
        (F.col("one") == 0).alias("is_nearest"),
    )


def _assign_tiles(height: Column, width: Column) -> Column:
    """Assign a fingerprint to tiles in its anchor's comparison grid.

    Every fingerprint is replicated down one column as the probe side. At its nearest anchor, it is
    also replicated across one row as the build side (``resident``).
    """
    row, column = (
        F.pmod(F.xxhash64("fingerprint"), count) for count in (height, width)
    )

    def make_tile(i: Column, j: Column, is_build: bool) -> Column:
        return F.struct(
            (i * width + j).alias("tile"), F.lit(is_build).alias("resident")
        )

    probe = F.transform(
        F.sequence(F.lit(0), height - 1), lambda i: make_tile(i, column, False)
    )
    build = F.transform(
        F.sequence(F.lit(0), width - 1), lambda j: make_tile(row, j, True)
    )
    return F.when(F.col("is_nearest"), F.concat(probe, build)).otherwise(probe)


def _build_spanning_edges(tiles: pa.Table, max_distance: int) -> pa.Table:
    """Reduce the tiles' matching pairs to at most one edge per fingerprint, keeping components."""
    tiles = tiles.sort_by([("anchor", "ascending"), ("tile", "ascending")])
    return build_star_edges(
        tiles["fingerprint"].to_numpy(), _iter_near_pairs(tiles, max_distance)
    )


def _iter_near_pairs(
    tiles: pa.Table, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    anchor, tile, is_build = (
        tiles[name].to_numpy() for name in ("anchor", "tile", "resident")
    )
    bits = tiles["fingerprint"].to_numpy().view(np.uint64)
    tile_ids = np.cumsum(
        (np.diff(anchor, prepend=-1) != 0) | (np.diff(tile, prepend=-1) != 0)
    )
    build_rows = np.flatnonzero(is_build)
    probe_rows = np.flatnonzero(~is_build)
    starts = np.searchsorted(tile_ids[probe_rows], tile_ids[build_rows], "left")
    ends = np.searchsorted(tile_ids[probe_rows], tile_ids[build_rows], "right")
    for i, j in chunk_bounds(lengths_to_offsets(ends - starts)):
        left = np.repeat(build_rows[i:j], ends[i:j] - starts[i:j])
        right = probe_rows[concat_ranges(starts[i:j], ends[i:j])]
        is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        yield left[is_match], right[is_match]
