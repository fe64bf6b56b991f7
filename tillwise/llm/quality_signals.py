"""Heuristic labelling functions and feature extraction for the quality classifier."""

from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillwise.llm.features import Sparse, build_alphabet, to_code_points
from tillwise.llm.hashing import splitmix64, rolling_hashes, span_hashes
from tillwise.llm.texts import offsets_to_segment_ids, find_runs, segment_sums

JUNK, ABSTAIN, GOOD = -1, 0, 1

FEATURE_BITS = 18
_IDENTITY_BITS = 40

# Character class flags. A word's shape is the bitwise OR of its characters' flags.
_LOWER = 1
_UPPER = 2
_DIGIT = 4
_PUNCTUATION = 8
_SYMBOL = 16
_LETTER = _LOWER | _UPPER

# ASCII punctuation used in ordinary prose. Other ASCII punctuation is classified as symbols.
_PROSE_PUNCTUATION = ".,;:?'\"-()"


class WordStats:
    """Word statistics for a batch of texts. Per-text fractions are NaN for texts with no words."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        code_points = to_code_points(texts)
        char_classes = _classify_characters(build_alphabet(code_points))[
            code_points.data
        ]
        spans = find_runs(char_classes != 0, code_points.offsets)
        self.offsets = spans.offsets
        self.rows = offsets_to_segment_ids(spans.offsets)
        self.lengths = spans.ends - spans.starts
        self.shapes = np.bitwise_or.reduceat(char_classes, spans.starts)
        self.hashes = span_hashes(code_points.data, spans.starts, spans.ends)

    def count(self) -> np.ndarray:
        return np.diff(self.offsets)

    def with_symbols(self) -> np.ndarray:
        return self._share(self.shapes & _SYMBOL != 0)

    def without_letters(self) -> np.ndarray:
        return self._share(self.shapes & _LETTER == 0)

    def in_capitals(self) -> np.ndarray:
        return self._share((self.shapes & _LETTER == _UPPER) & (self.lengths > 1))

    def plain(self) -> np.ndarray:
        return self._share(self.shapes & (_LOWER | _DIGIT | _SYMBOL) == _LOWER)

    def punctuated(self) -> np.ndarray:
        return self._share(self.shapes & _PUNCTUATION != 0)

    def echoed(self) -> np.ndarray:
        return self._share(self.is_echo)

    def in_repeated_phrases(self) -> np.ndarray:
        return self._share(self.is_repeated_phrase)

    @cached_property
    def is_echo(self) -> np.ndarray:
        """Mask of words that equal the previous word in the same text."""
        mask = np.zeros(len(self.rows), bool)
        mask[1:] = (self.hashes[1:] == self.hashes[:-1]) & (
            self.rows[1:] == self.rows[:-1]
        )
        return mask

    @cached_property
    def is_repeated_phrase(self) -> np.ndarray:
        """Mask of words that end a trigram seen earlier in the same text."""
        ends = 2 + np.flatnonzero(self.rows[2:] == self.rows[:-2])
        trigram_hashes = rolling_hashes(self.hashes, 3)[ends - 2] >> 64 - _IDENTITY_BITS
        keys = self.rows[ends] << _IDENTITY_BITS | trigram_hashes.astype(np.int64)
        is_repeated = np.zeros(len(self.rows), bool)
        is_repeated[np.delete(ends, np.unique(keys, return_index=True)[1])] = True
        return is_repeated

    def _share(self, mask: np.ndarray) -> np.ndarray:
        return segment_sums(mask, self.offsets) / np.where(
            self.count(), self.count(), np.nan
        )


class Labeller(NamedTuple):
    """A labelling function with inclusive ``good`` and ``junk`` thresholds, in either order."""

    name: str
    signal: Callable[[WordStats], np.ndarray]
    good: float
    junk: float

    def votes(self, stats: WordStats) -> np.ndarray:
        """Vote ``GOOD`` or ``JUNK``, or ``ABSTAIN`` if the signal is NaN or between thresholds."""
        scaled = (self.signal(stats) - self.junk) / (self.good - self.junk)
        return np.select([scaled >= 1, scaled <= 0], [GOOD, JUNK], ABSTAIN).astype(
            np.int8
        )


LABELLERS = (
    Labeller("length", WordStats.count, good=50, junk=4),
    Labeller("symbols", WordStats.with_symbols, good=0.05, junk=0.2),
    Labeller("non_words", WordStats.without_letters, good=0.05, junk=0.2),
    Labeller("shouting", WordStats.in_capitals, good=0.05, junk=0.3),
    Labeller("plain_words", WordStats.plain, good=0.9, junk=0.75),
    Labeller("sentences", WordStats.punctuated, good=0.08, junk=0.02),
    Labeller("echoes", WordStats.echoed, good=0.05, junk=0.2),
    Labeller("repeated_phrases", WordStats.in_repeated_phrases, good=0.1, junk=0.4),
)


def votes(
    texts: pa.Array | pa.ChunkedArray, labellers: Sequence[Labeller]
) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labeller."""
    stats = WordStats(texts)
    return np.stack([labeller.votes(stats) for labeller in labellers], axis=1)


def hashed_features(texts: pa.Array | pa.ChunkedArray) -> Sparse:
    """Hash word, shape, repetition and length features, weighted by sqrt of relative frequency."""
    stats = WordStats(texts)
    lengths = np.minimum(stats.lengths, 20)
    repetition = stats.is_echo + 2 * stats.is_repeated_phrase
    count_bucket = np.frexp(stats.count())[1][stats.rows]
    features = (
        stats.hashes,
        stats.shapes,
        stats.shapes + 32 * lengths,
        repetition,
        count_bucket,
    )
    hashes = np.concatenate(
        [splitmix64(values, seed) for seed, values in enumerate(features)]
    )
    rows = np.tile(stats.rows, len(features))
    counts = Sparse.counted(len(texts), rows, hashes >> 64 - FEATURE_BITS, FEATURE_BITS)
    word_counts = np.repeat(stats.count().astype(np.float32), np.diff(counts.offsets))
    return counts._replace(values=np.sqrt(counts.values / word_counts))


def _classify_characters(chars: np.ndarray) -> np.ndarray:
    """Return each character's class, or 0 for whitespace. Uncased letters count as lowercase."""
    class_masks = {
        0: np.strings.isspace(chars),
        _UPPER: np.strings.isupper(chars),
        _LOWER: np.strings.isalpha(chars),
        _DIGIT: np.strings.isnumeric(chars),
        _PUNCTUATION: np.isin(chars, list(_PROSE_PUNCTUATION)) | (chars > "\x7f"),
    }
    return np.select(list(class_masks.values()), list(class_masks), _SYMBOL).astype(
        np.uint8
    )
