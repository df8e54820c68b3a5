"""Minimizer-based selection of a few suffixes that cover all fixed-length windows of a text.

A window's anchor is the start of its minimizer: the short byte sequence (seed) with the lowest
hash. This depends only on the window's bytes, so identical windows have their anchors at the same
offset, and adjacent windows usually share one. An anchor's windows are represented by the suffix
starting there, truncated at the end of the last window, and by the leading bytes before the anchor.

All windows of an anchor contain the first bytes of its suffix, which form its key, so only suffixes
with the same key need to be compared. To mitigate skew, a hot key's windows are split by offset
into narrow ranges, each re-anchored at its last window start, which gives a much longer key. If
that key is also hot, each window becomes its own key, and suffixes with equal keys are identical
and are deduplicated before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from zlib import crc32

import numpy as np

LEVELS = 3
_MAX_SEED_LENGTH = 16
_WINDOW_BATCH_SIZE = 1 << 15
# Odd multipliers for bit mixing: the XXH32 primes.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], np.uint32
)

# (suffix prefixed with a level byte, leading bytes before the anchor, anchor position)
AnchoredSuffix = tuple[bytes, bytes, int]


@dataclass(frozen=True)
class AnchorSelector:
    """Selects anchors for windows of ``length`` bytes.

    ``crowded`` holds a lookup table of hot key flags, indexed by key checksum, for each level but
    the last. False positives add work but do not affect the result.
    """

    length: int
    crowded: tuple[bytes, ...] = ()

    def suffixes(self, text: bytes) -> Iterator[AnchoredSuffix]:
        for start in range(0, len(text) - self.length + 1, _WINDOW_BATCH_SIZE):
            anchors = self._anchors(
                text[start : start + _WINDOW_BATCH_SIZE + self.length - 1]
            )
            run_ends = [
                *np.flatnonzero(anchors[1:] != anchors[:-1]).tolist(),
                len(anchors) - 1,
            ]
            first = start
            for anchor, last in zip(anchors[run_ends].tolist(), run_ends):
                yield from self._deal(text, 0, start + anchor, first, start + last)
                first = start + last + 1

    def key(self, suffix: bytes) -> bytes:
        return suffix[: 2 + self.length - self._widths[suffix[0]]]

    @cached_property
    def _seed_length(self) -> int:
        return min(_MAX_SEED_LENGTH, 1 << max(0, self.length.bit_length() - 2))

    @cached_property
    def _widths(self) -> tuple[int, int, int]:
        """The maximum number of windows per anchor at each level."""
        max_width = self.length - self._seed_length + 1
        return max_width, math.isqrt(max_width), 1

    def _deal(
        self, text: bytes, level: int, anchor: int, first: int, last: int
    ) -> Iterator:
        """Yield suffixes for windows starting from ``first`` to ``last``, splitting hot keys."""
        suffix = level.to_bytes() + text[anchor : last + self.length]
        hot_key_flags = self.crowded[level] if level < len(self.crowded) else None
        if not (
            hot_key_flags
            and hot_key_flags[crc32(self.key(suffix)) % len(hot_key_flags)]
        ):
            yield suffix, text[first:anchor], anchor
            return
        width = self._widths[level + 1]
        for new_anchor in range(
            anchor - (anchor - last) // width * width, first - 1, -width
        ):
            window_range = max(first, new_anchor - width + 1), min(last, new_anchor)
            yield from self._deal(text, level + 1, new_anchor, *window_range)

    def _anchors(self, chunk: bytes) -> np.ndarray:
        """Return the position of each window's leftmost minimizer, doubling the span each step."""
        hashes = np.frombuffer(chunk, np.uint8) * _HASH_MULTIPLIERS[-1]
        for step in range(self._seed_length.bit_length() - 1):
            hashes = (hashes ^ hashes >> 15)[: -(1 << step)] * _HASH_MULTIPLIERS[
                step
            ] + hashes[1 << step :]
        minimizers = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
        span = 1
        while step := min(span, self._widths[0] - span):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            span = span + step
        return minimizers & (1 << 31) - 1
