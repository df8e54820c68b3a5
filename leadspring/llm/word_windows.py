"""Split texts into sliding windows of dictionary-encoded words, and words into character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leadspring.llm.batches import leading_bytes

_SEPARATOR_PATTERN = r"[^\pL\pM\pN ]+"
_WINDOW_BATCH_SIZE = 256
_NGRAM_BYTES = np.array([6, 8], np.uint64)


class WordWindows:
    """Sliding windows over tokenized texts.

    ``codes`` indexes into ``distinct``, the lowercase vocabulary, whose last entry is the padding
    token. A window starts every ``stride`` words, and a text's last window is aligned to its end.
    """

    def __init__(self, texts: pa.Array, window: int, stride: int) -> None:
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts.fill_null("")), _SEPARATOR_PATTERN, " "
        )
        tokens = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(normalized))
        encoded = tokens.flatten().dictionary_encode()
        self.distinct = pa.concat_arrays(
            [encoded.dictionary, pa.array([""], texts.type)]
        )
        self.codes = encoded.indices.to_numpy()
        self.lengths = tokens.value_lengths().to_numpy()
        self._firsts = np.cumsum(self.lengths) - self.lengths
        self._steps = np.arange(window)[:, None]

        last_starts = np.maximum(self.lengths - window, 0)
        window_counts = 1 + (last_starts + stride - 1) // stride
        self._first_windows = np.cumsum(window_counts) - window_counts
        self._texts = np.repeat(np.arange(len(texts)), window_counts)
        window_indices = np.arange(len(self._texts)) - self._first_windows[self._texts]
        self._starts = np.minimum(window_indices * stride, last_starts[self._texts])

    def windows(self, texts: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the codes of the windows at ``starts`` in ``texts``, with shape (steps, windows)."""
        positions = starts + self._steps
        codes = self.codes.take(self._firsts[texts] + positions, mode="clip")
        return np.where(positions < self.lengths[texts], codes, len(self.distinct) - 1)

    def all_windows(self) -> Iterator[np.ndarray]:
        for start in range(0, len(self._texts), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            yield self.windows(self._texts[batch], self._starts[batch])

    def highest(self, scores: np.ndarray) -> np.ndarray:
        """Return the maximum window score for each text."""
        return np.maximum.reduceat(scores, self._first_windows)

    def starts_of_highest(self, scores: np.ndarray) -> np.ndarray:
        return self._starts[np.lexsort((-scores, self._texts))[self._first_windows]]

    def independent_uses(self) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (text index, code) pairs, skipping words whose trigram was already seen."""
        codes = self.codes.astype(np.int64)
        vocab_size = len(self.distinct)
        trigrams = (np.roll(codes, 1) * vocab_size + codes) * vocab_size + np.roll(
            codes, -1
        )
        first_indices = np.unique(trigrams, return_index=True)[1]
        text_ids = np.repeat(np.arange(len(self.lengths)), self.lengths)
        return np.divmod(
            pc.unique(
                text_ids[first_indices] * vocab_size + codes[first_indices]
            ).to_numpy(),
            vocab_size,
        )


class SubwordNgrams:
    """The 6-byte and 8-byte n-grams of each word, after padding the word with spaces."""

    def __init__(self, words: pa.Array) -> None:
        left_pad, right_pad, separator = (
            pa.scalar(" " * width, words.type) for width in (1, 8, 0)
        )
        padded = pc.binary_join_element_wise(left_pad, words, right_pad, separator)
        lengths = pc.binary_length(padded).to_numpy()
        # Skip n-grams that start in a word's last three bytes, as they would be mostly padding.
        num_starts = np.maximum(pc.binary_length(words).to_numpy() - 2, 1)
        skipped_bytes = np.cumsum(lengths - num_starts) - (lengths - num_starts)
        positions = np.arange(num_starts.sum()) + np.repeat(skipped_bytes, num_starts)
        packed_bytes = leading_bytes(padded.buffers()[2][: lengths.sum()].to_pybytes())[
            positions
        ]
        self.ngrams = (packed_bytes[:, None] >> 8 * (8 - _NGRAM_BYTES)).ravel()
        self.counts = num_starts * len(_NGRAM_BYTES)
        self.firsts = np.cumsum(self.counts) - self.counts
