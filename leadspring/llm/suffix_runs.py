"""Front coding for sorted runs of strings, and a k-way merge using a loser tree.

Front coding stores each string as the length of its longest common prefix (LCP) with the previous
string, plus the remaining tail. The merge uses the LCPs to resolve most comparisons without reading
any bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

_EXHAUSTED = -1


def compute_lcp_array(strings: Sequence[bytes]) -> np.ndarray:
    """Return each string's LCP length in bytes with the previous string, or 0 for the first."""
    lengths = np.fromiter(map(len, strings), np.int32)
    byte_matrix = (
        np.array(strings, f"S{lengths.max() + 1}")
        .view(np.uint8)
        .reshape(len(strings), -1)
    )
    mismatches = byte_matrix[1:] != byte_matrix[:-1]
    mismatches[:, -1] = True
    lcp = np.minimum(mismatches.argmax(1), np.minimum(lengths[1:], lengths[:-1]))
    return np.r_[0, lcp].astype(np.int32)


def front_coded(strings: Sequence[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """Front-code sorted ``strings``, returning their LCP lengths and tails."""
    lcp = compute_lcp_array(strings)
    return lcp, [string[length:] for string, length in zip(strings, lcp.tolist())]


def merge_runs(
    runs: Sequence[Iterable[tuple[int, bytes]]],
) -> Iterator[tuple[int, int]]:
    """Yield each string's run index and its LCP with the previous string, in merged order."""
    tree = _LoserTree(runs)
    for run in range(len(runs)):
        winner = tree.advance(run)
    while runs and tree.shared[winner] != _EXHAUSTED:
        yield winner, tree.shared[winner]
        winner = tree.advance(winner)


class _LoserTree:
    """An LCP-aware tournament tree over the run heads. Each node stores the loser of its comparison.

    For a loser, ``shared`` holds its LCP with the string that beat it. For the candidate moving up
    the tree, it holds the LCP with the last emitted string. That string beat every loser on the
    candidate's path, so at each node both LCPs are relative to it, and the longer one wins without a
    byte comparison. Bytes are compared only when the LCPs are equal, starting from that offset.
    """

    def __init__(self, runs: Sequence[Iterable[tuple[int, bytes]]]) -> None:
        self._runs = [iter(run) for run in runs]
        self._heads = [b""] * len(runs)
        self._losers: list[int | None] = [None] * len(runs)
        self.shared = [0] * len(runs)

    def advance(self, run: int) -> int | None:
        """Insert the run's next string and return the winning run, or None until the tree is full."""
        heads = self._heads
        losers = self._losers
        lcp = self.shared
        prefix_len, tail = next(self._runs[run], (_EXHAUSTED, b""))
        heads[run] = heads[run][:prefix_len] + tail
        node = (len(heads) + run) >> 1
        while node:
            other_run = losers[node]
            if other_run is None:
                losers[node], lcp[run] = run, prefix_len
                return None
            if lcp[other_run] > prefix_len:
                losers[node], lcp[run] = run, prefix_len
                run, prefix_len = other_run, lcp[other_run]
            elif lcp[other_run] == prefix_len != _EXHAUSTED:
                head, other_head = heads[run], heads[other_run]
                mismatch = first_difference(head, other_head, prefix_len)
                if other_head[mismatch : mismatch + 1] < head[mismatch : mismatch + 1]:
                    run, other_run = other_run, run
                losers[node], lcp[other_run] = other_run, mismatch
            node >>= 1
        lcp[run] = prefix_len
        return run


def first_difference(left: bytes, right: bytes, start: int) -> int:
    """Return the index of the first mismatch, or the shorter length if there is none.

    The strings must be equal before ``start``.
    """
    if left[start : start + 1] != right[start : start + 1]:
        return start
    end = min(len(left), len(right))
    diff_bits = int.from_bytes(left[start:end]) ^ int.from_bytes(right[start:end])
    return end - (diff_bits.bit_length() + 7) // 8
