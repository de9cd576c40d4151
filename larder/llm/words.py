"""Word and shingle hashes of many texts at once.

Words are runs of letters and digits after lower-casing (any byte above ASCII counts as a
letter). A word's hash is a polynomial over its bytes, taken from running sums over the
whole batch, so no Python code runs for a single word.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
STEPS = np.random.default_rng(11).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
IS_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


@lru_cache(maxsize=2)
def _powers_of(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _powers(base: int, size: int) -> np.ndarray:
    return _powers_of(base, 1 << max(22, (size - 1).bit_length()))[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte runs that begin and end at these places."""
    sums = np.zeros(data.size + 1, np.uint64)
    np.cumsum(BYTE_VALUE[data] * _powers(BASE, data.size), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(INVERSE, data.size)[starts])


def hash_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and len(texts) + 1 bounds of each text's words."""
    raw = [t.lower().encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n".join([*raw, b""]), np.uint8)
    if not data.size:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    edges = np.flatnonzero(np.diff(IS_WORD[data].view(np.int8), prepend=np.int8(0)))
    starts, ends = edges[::2], edges[1::2]
    hashes = hash_runs(data, starts, ends)
    text_starts = np.concatenate([[0], np.cumsum([len(r) + 1 for r in raw])])
    return hashes, np.searchsorted(starts, text_starts)


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `size` words in order, with bounds by text.

    A text of fewer words (one at least) has a single shingle of all its words.
    """
    lengths = np.diff(bounds)
    counts = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
    out = np.concatenate([[0], np.cumsum(counts)])
    if not hashes.size:
        return np.zeros(0, np.uint64), out
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    values = sum(padded[k : k + hashes.size] * STEPS[k] for k in range(size))
    for short in range(1, size):
        first = bounds[:-1][lengths == short]
        values[first] = sum(padded[first + k] * STEPS[k] for k in range(short)) + np.uint64(short)
    within = np.arange(hashes.size) - np.repeat(bounds[:-1], lengths)
    return mix(values[within < np.repeat(counts, lengths)]), out
