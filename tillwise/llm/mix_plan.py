"""Data mix planning: how much each source contributes and which block fills each output slot.

The plan's size is O(sources * shards), independent of corpus size. Any task can look up any slot
because block permutations are computed from an index and never stored.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tillwise.llm.hashing import splitmix64
from tillwise.llm.texts import lengths_to_offsets

FEISTEL_ROUNDS = 6
SLOT_SCHEMA = (
    "shard long, slot long, source_no long, epoch long, block long, words long"
)


def allocate_capped_targets(
    sizes: Sequence[int],
    weights: Sequence[float],
    budget_fraction: float,
    max_epochs: int,
) -> list[Fraction]:
    """Split ``budget_fraction`` of the total size by weight, reallocating excess over ``max_epochs``."""
    targets = [Fraction(0)] * len(sizes)
    budget = Fraction(budget_fraction) * sum(sizes)
    source_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight
    }
    remaining_weight = sum(source_weights.values())
    for source in sorted(
        source_weights, key=lambda source: sizes[source] / source_weights[source]
    ):
        targets[source] = min(
            budget * source_weights[source] / remaining_weight,
            max_epochs * sizes[source],
        )
        budget -= targets[source]
        remaining_weight -= source_weights[source]
    return targets


def sample_slot_counts(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Sample the number of slots per shard and source, with a multinomial draw for each shard.

    Probabilities are proportional to the remaining quotas, and any excess over a quota is redrawn.
    Each source therefore meets its quota exactly, which independent draws would miss due to noise.
    """
    rng = np.random.default_rng(seed)
    counts = np.zeros((shards, len(quotas)), np.int64)
    remaining = quotas.copy()
    for shard, shard_counts in enumerate(counts):
        num_slots = -(-remaining.sum() // (shards - shard))
        while unfilled := num_slots - shard_counts.sum():
            sampled = np.minimum(
                rng.multinomial(unfilled, remaining / remaining.sum()), remaining
            )
            shard_counts += sampled
            remaining -= sampled
    return counts


def permute_indexes(
    indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of ``range(size)``.

    Uses a Feistel network over the next power of four, cycle-walking until the result is in range.
    """
    result = indexes.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_widths = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(result))
    while len(pending):
        bits = half_widths[pending]
        mask = (np.uint64(1) << bits) - 1
        high = result[pending] >> bits
        low = result[pending] & mask
        for round_index in range(FEISTEL_ROUNDS):
            high, low = low, high ^ (
                splitmix64(low ^ keys[pending], round_index) & mask
            )
        result[pending] = high << bits | low
        pending = pending[result[pending] >= sizes[pending]]
    return result.astype(np.int64)


@dataclass(frozen=True)
class MixPlan:
    """Available (``sizes``) and target (``wanted``) words per source, and slot ``counts`` per shard."""

    sizes: np.ndarray
    wanted: np.ndarray
    counts: np.ndarray
    block_words: int
    seed: int

    @classmethod
    def drawn(
        cls,
        sizes: Sequence[int],
        targets: Sequence[int],
        block_words: int,
        shards: int,
        seed: int,
    ) -> "MixPlan":
        """Build a plan by sampling the per-source slot counts of every shard."""
        sizes = np.array(sizes, np.int64)
        targets = np.array(targets, np.int64)
        full_epochs, remainder = np.divmod(targets, np.maximum(sizes, 1))
        quotas = full_epochs * -(-sizes // block_words) - (-remainder // block_words)
        return cls(
            sizes, targets, sample_slot_counts(quotas, shards, seed), block_words, seed
        )

    def fill(self, global_slots: np.ndarray) -> dict[str, np.ndarray]:
        """Return the ``SLOT_SCHEMA`` columns for slots indexed globally across all shards."""
        shard_slots = self.counts.sum(axis=1)
        shard_starts = lengths_to_offsets(shard_slots)
        shard = np.searchsorted(shard_starts, global_slots, "right") - 1
        slot = global_slots - shard_starts[shard]

        # A shard's counts are laid out by source. Permuting its slots interleaves the sources.
        position = shard_starts[shard] + permute_indexes(
            slot, shard_slots[shard], splitmix64(shard, self.seed)
        )
        cell_starts = lengths_to_offsets(self.counts.ravel())
        cell = np.searchsorted(cell_starts, position, "right") - 1
        source = cell % len(self.sizes)
        draw_offsets = (self.counts.cumsum(axis=0) - self.counts).ravel()
        blocks = self._blocks(source, draw_offsets[cell] + position - cell_starts[cell])
        return {"shard": shard, "slot": slot, "source_no": source, **blocks}

    def _blocks(
        self, source: np.ndarray, draw_index: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Map draws to blocks. Full blocks are reshuffled each epoch; a partial block comes last."""
        size = self.sizes[source]
        epoch, index = np.divmod(draw_index, -(-size // self.block_words))
        full_blocks = size // self.block_words
        keys = splitmix64(splitmix64(source, self.seed) ^ splitmix64(epoch, -1))
        block, is_full = index.copy(), index < full_blocks
        block[is_full] = permute_indexes(
            index[is_full], full_blocks[is_full], keys[is_full]
        )
        remaining_words = (
            np.minimum(size, self.wanted[source] - epoch * size)
            - index * self.block_words
        )
        return {
            "epoch": epoch,
            "block": block,
            "words": np.minimum(remaining_words, self.block_words),
        }
