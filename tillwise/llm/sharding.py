"""Assign documents to shards using consistent hashing with bounded loads.

Each shard owns many virtual nodes on a ring, and a document maps to the next node clockwise from
the hash of its id. If that node's shard is full, the document overflows clockwise. All documents in
an arc probe the same nodes in the same order, so assignments are computed from per-arc row counts,
and a document's rank within its arc determines its shard and slot.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.frames import row_key
from tillwise.sources.tables import create_local_df

# Small enough that every ring position is exactly representable as a double.
RING_SIZE = 1 << 52

# Arcs are split into cells (window partitions) of at most about this many rows for ranking.
ROWS_PER_CELL = 1_000_000

# Caps virtual nodes and extra splits separately, bounding the collected counts and broadcast plan.
MAX_CELLS = 500_000


class Placement(NamedTuple):
    """A shard assignment for an arc's remaining documents with rank below ``stop``."""

    stop: int
    shard: int
    slot_minus_rank: int


def assign_shards(
    docs: DataFrame, shards: int, *, slack: float = 0.0, virtual_nodes: int = 256
) -> DataFrame:
    """Add each document's ``shard`` and ``slot``, its zero-based index within the shard.

    No shard holds more than ``ceil((1 + slack) * rows / shards)`` rows. With zero slack, row counts
    differ by at most one. With more slack, fewer documents overflow their primary shard, so fewer
    move when a shard is added.

    Assignment depends only on ``doc_id`` and row counts; texts may be null, empty, long or equal.
    Rows sharing an id, including duplicate rows, each get a slot, ordered by text hash. Rows with a
    null id are hashed by text. Existing ``shard`` and ``slot`` columns are replaced, other columns
    are preserved, and empty input gives empty output.
    """
    if (
        min(shards, virtual_nodes) < 1
        or shards * virtual_nodes > MAX_CELLS
        or slack < 0
    ):
        raise ValueError(
            f"Need 1 to {MAX_CELLS} virtual nodes in all, and a slack of 0 or more."
        )
    nodes, owners = build_hash_ring(shards, virtual_nodes)
    total_rows = docs.count()
    uniform_splits = np.linspace(
        0, RING_SIZE, min(total_rows // ROWS_PER_CELL + 2, MAX_CELLS)
    )
    splits = np.union1d(nodes, uniform_splits)
    # Alias columns instead of nesting them in a struct so Spark can prune them before the shuffle.
    aliases = {f"own_{i}": name for i, name in enumerate(docs.columns)}
    keyed = docs.select(ring_position().cast("double"), row_key(), "*")
    bucketizer = Bucketizer(
        splits=splits.tolist(), inputCol="position", outputCol="cell"
    )
    bucketed = bucketizer.transform(keyed.toDF("position", "key", *aliases))
    bucketed = bucketed.withColumn("cell", F.col("cell").cast("int"))

    cell_to_arc = (np.searchsorted(nodes, splits, "right") % len(nodes)).tolist()
    arc_counts, cell_offsets = Counter(), []
    for cell, count in sorted(bucketed.groupBy("cell").count().collect()):
        cell_offsets.append((cell, arc_counts[cell_to_arc[cell]]))
        arc_counts[cell_to_arc[cell]] += count
    placements = defaultdict(list)
    for arc, placement in assign_arcs_to_shards(
        arc_counts, owners, compute_shard_capacities(total_rows, shards, slack)
    ):
        placements[arc].append(placement._asdict())
    plan = create_local_df(
        docs.sparkSession,
        [
            (cell, offset, placements[cell_to_arc[cell]])
            for cell, offset in cell_offsets
        ],
        "cell int, before long, placements array<struct<stop:long,shard:int,slot_minus_rank:long>>",
    )

    cell_window = Window.partitionBy("cell").orderBy("position", "key")
    ranked = (
        bucketed.withColumn("rank", F.row_number().over(cell_window) - 1)
        .join(F.broadcast(plan), "cell")
        .withColumn("rank", F.col("before") + F.col("rank"))
    )
    placement = F.filter("placements", lambda p: p["stop"] > F.col("rank"))[0]
    slot = F.col("rank") + placement["slot_minus_rank"]
    cols = {
        alias: name
        for alias, name in aliases.items()
        if name.lower() not in ("shard", "slot")
    }
    return ranked.select(*cols, placement["shard"], slot).toDF(
        *cols.values(), "shard", "slot"
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the output of ``assign_shards`` to a new Parquet directory, partitioned by shard.

    Each shard is written by multiple tasks, in ranges of ``rows_per_file`` consecutive slots.
    """
    repartitioned = sharded.repartition("shard", F.floor(F.col("slot") / rows_per_file))
    writer = repartitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    )
    writer.option("maxRecordsPerFile", rows_per_file).parquet(path)


def build_hash_ring(shards: int, virtual_nodes: int) -> tuple[list[int], list[int]]:
    """Return the virtual node positions in clockwise order and the shard that owns each."""
    nodes = sorted(
        (xxhash.xxh64_intdigest(f"{shard}/{node}") % RING_SIZE, shard)
        for shard in range(shards)
        for node in range(virtual_nodes)
    )
    return [position for position, _ in nodes], [shard for _, shard in nodes]


def ring_position() -> Column:
    """Return a document's position on the hash ring."""
    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    return F.pmod(F.xxhash64(key), F.lit(RING_SIZE))


def compute_shard_capacities(total_rows: int, shards: int, slack: float) -> list[int]:
    """Return the maximum row count of each shard."""
    if slack:
        return [math.ceil((1 + slack) * total_rows / shards)] * shards
    return [
        total_rows // shards + (shard < total_rows % shards) for shard in range(shards)
    ]


def assign_arcs_to_shards(
    arc_counts: Mapping[int, int], owners: Sequence[int], capacities: Sequence[int]
) -> Iterator[tuple[int, Placement]]:
    """Yield shard placements for the rows of each arc, where arc ``i`` ends at node ``i``.

    Every arc probes its own node before any probes the next, so overflow rows never displace rows
    from their primary shard.
    """
    loads = [0] * len(capacities)
    pending = dict(sorted(arc_counts.items()))
    for step in range(len(owners)):
        for arc, remaining in pending.items():
            shard = owners[(arc + step) % len(owners)]
            num_assigned = min(remaining, capacities[shard] - loads[shard])
            if num_assigned:
                start_rank = arc_counts[arc] - remaining
                yield arc, Placement(
                    start_rank + num_assigned, shard, loads[shard] - start_rank
                )
                loads[shard] += num_assigned
                pending[arc] -= num_assigned
        pending = {arc: remaining for arc, remaining in pending.items() if remaining}
