"""Hashes of all words of a batch of texts at once, with numpy.

A text column's Arrow buffer is one run of bytes. Prefix sums of a polynomial over
that run give the hash of every word without a loop over words or characters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MULTIPLIER = 0x9E3779B97F4A7C15
_rng = np.random.default_rng(20240607)
BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PLACES = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Space, tab and the other ASCII line and page breaks.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_alnum = [ord(c) for c in "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]
#: Every ASCII character but letters and digits; other letters are two or more bytes.
PUNCTUATION = ~np.isin(np.arange(256), [*_alnum, *range(0x80, 0x100)])

_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32
_powers = np.ones(1, np.uint64)
_inverse = np.ones(1, np.uint64)


def _grow(n: int) -> None:
    global _powers, _inverse
    if len(_powers) < n:
        back = pow(MULTIPLIER, -1, 2**64)
        _powers, _inverse = np.full(n, MULTIPLIER, np.uint64), np.full(n, back, np.uint64)
        _powers[0] = _inverse[0] = 1
        np.cumprod(_powers, out=_powers)
        np.cumprod(_inverse, out=_inverse)


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def word_hashes(texts: pa.Array, breaks: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, ends): ASCII letters folded to lower case; text i has words ends[i-1]:ends[i].

    Null texts have no words.
    """
    texts = texts.cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if len(texts) == 0 or bounds[-1] == bounds[0]:
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]: bounds[-1]]
    bounds = bounds - bounds[0]
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(breaks[data], out=inside[:-1])
    starts_text = np.zeros(len(data) + 1, bool)
    starts_text[bounds] = True
    previous = np.concatenate([[False], inside[:-1]])
    starts = np.flatnonzero(inside & (~previous | starts_text))
    ends = np.flatnonzero(previous & (~inside | starts_text))
    hashes = np.empty(len(starts), np.uint64)
    block = 1 << 20  # words are hashed in runs, which keeps the tables of powers small
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + block)))
        low, high = starts[at], ends[to - 1]
        _grow(high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(BYTE_VALUES[_lower[data[low:high]]] * _powers[: high - low], out=sums[1:])
        s, e = starts[at:to] - low, ends[at:to] - low
        hashes[at:to] = (sums[e] - sums[s]) * _inverse[s]
        at = to
    return mix(hashes), np.searchsorted(starts, bounds[1:])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words; runs may cross texts, so cut by text first or drop those."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    return mix(sum(words[i: i + n] * PLACES[i] for i in range(size)))


def by_size(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 20):
    """Slices of ``batch`` with at most ``most_bytes`` of ``column``, or a single longer row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + most_bytes, "right")))
        yield batch.slice(at, to - at)
        at = to
