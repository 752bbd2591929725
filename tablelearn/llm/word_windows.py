"""Word positions and window hashes of a text, computed on whole byte arrays."""

from __future__ import annotations

import numpy as np

_rng = np.random.default_rng(20260101)
BYTE_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
STEP = np.uint64(0x9E3779B97F4A7C15)
BLOCK = 1 << 16


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


INVERSE = np.uint64(pow(int(STEP), -1, 2**64))
UP, DOWN = _powers(STEP, BLOCK), _powers(INVERSE, BLOCK)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of every bit over the 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_spans(data: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the maximal runs of word bytes."""
    edges = np.flatnonzero(np.diff(is_word[data].view(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word; it depends on the word's bytes alone.

    Each hash is a difference of running sums, so the cost does not depend on the
    number of words.  Blocks keep the sums in the processor's cache; a word longer
    than a block is summed over by itself.
    """
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        first = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, first + BLOCK, "right")))
        size = int(ends[stop - 1] - first)
        if size > BLOCK:
            long = BYTE_VALUE[data[first : ends[at]]]
            out[at] = (long * _powers(STEP, len(long))).sum(dtype=np.uint64)
        else:
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(BYTE_VALUE[data[first : first + size]] * UP[:size], out=sums[1:])
            s, e = starts[at:stop] - first, ends[at:stop] - first
            out[at:stop] = (sums[e] - sums[s]) * DOWN[s]
        at = stop
    return mixed(out)


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of n consecutive word hashes."""
    count = max(0, len(words) - n + 1)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = out * STEP + words[i : i + count]
    return mixed(out)


def window_minima(values: np.ndarray, n: int) -> np.ndarray:
    """The least of every n consecutive values."""
    done = 1
    while done < n:
        step = min(done, n - done)
        values = np.minimum(values[: len(values) - step], values[step:])
        done += step
    return values
