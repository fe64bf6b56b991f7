"""Sliding windows over texts, grouped into passages that can be partitioned by content.

A window's anchor is its minimizer: the n-gram inside it with the smallest hash. Equal windows have
equal anchors, so partitioning by anchor co-locates them. Adjacent windows usually share an anchor
too, so they are shuffled as one passage that is only slightly longer than a single window.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillwise.llm.hashing import rolling_hashes
from tillwise.llm.texts import (
    Spans,
    Texts,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)


class Passages(NamedTuple):
    """Byte ranges of consecutive windows that share an anchor.

    ``counts`` is an upper bound on how often any one window occurs within each passage.
    """

    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    counts: np.ndarray

    @classmethod
    def joined(cls, *parts: "Passages") -> "Passages":
        """Concatenate the passages of all ``parts``."""
        return cls(*map(np.concatenate, zip(*parts, strict=True)))

    def take(self, selection: np.ndarray) -> "Passages":
        """Select passages by boolean mask or index array."""
        return Passages(*(field[selection] for field in self))


@dataclass(frozen=True)
class Windows(ABC):
    """Windows of ``length`` units (words or bytes), with anchors of ``anchor_length`` units."""

    length: int
    anchor_length: int

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_length <= self.length:
            raise ValueError(f"A window needs a positive length, not {self.length}.")

    @abstractmethod
    def units(self, texts: Texts) -> Spans:
        """Return the byte span of each unit in the texts."""

    @abstractmethod
    def unit_values(self, texts: Texts, units: Spans) -> np.ndarray:
        """Map each unit to an unsigned integer. Equal units must get equal values."""

    @abstractmethod
    def classes(
        self, texts: Texts, units: Spans, window_starts: np.ndarray
    ) -> np.ndarray:
        """Return an equivalence class id for the window at each unit index in ``window_starts``.

        Two windows share an id if and only if they are equal.
        """

    @abstractmethod
    def repeats(self, class_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the occurrences to remove, given their equivalence classes.

        Must be monotonic: adding occurrences never unmarks one.
        """

    @property
    def per_passage(self) -> float:
        """The average number of windows per passage in typical text."""
        return (self.length - self.anchor_length + 2) / 2

    def classified(self, texts: Texts) -> tuple[Spans, np.ndarray]:
        """Return the span and equivalence class id of every window in the texts."""
        units = self.units(texts)
        text_starts = units.offsets[:-1]
        tail_starts = self._tails(units)
        starts = concat_ranges(text_starts, tail_starts)
        byte_ends = units.ends[starts + self.length - 1]
        spans = Spans(
            units.starts[starts],
            byte_ends,
            lengths_to_offsets(tail_starts - text_starts),
        )
        return spans, self.classes(texts, units, starts)

    def passages(self, texts: Texts) -> Passages:
        """Split the texts into passages that together contain each window exactly once."""
        return Passages.joined(*(self._passages(*chunk) for chunk in texts.chunks()))

    def _passages(self, chunk_offset: int, texts: Texts) -> Passages:
        units = self.units(texts)
        hashes = rolling_hashes(self.unit_values(texts, units), self.anchor_length) | 1
        min_hashes = _sliding_min(hashes, self.length - self.anchor_length + 1)
        anchors = np.zeros(len(units.starts), np.uint64)
        anchors[: len(min_hashes)] = min_hashes
        anchors[concat_ranges(self._tails(units), units.offsets[1:])] = 0
        first, stop, _ = find_runs(anchors, units.offsets)
        # A window can repeat within a passage only after its anchor re-enters the sliding window.
        entries = np.flatnonzero(
            hashes[self.length - self.anchor_length :] == min_hashes
        )
        counts = (
            1 + np.searchsorted(entries, stop) - np.searchsorted(entries, first + 1)
        )
        starts = units.starts[first]
        ends = units.ends[stop + self.length - 2]
        return Passages(
            chunk_offset + starts, chunk_offset + ends, anchors[first], counts
        )

    def _tails(self, units: Spans) -> np.ndarray:
        """Return the first unit index in each text at which a full window no longer fits."""
        return np.maximum(units.offsets[:-1], units.offsets[1:] - self.length + 1)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
