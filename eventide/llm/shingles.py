"""Hashed words and word shingles of a text, computed on whole byte arrays."""

from __future__ import annotations

import numpy as np

_rng = np.random.default_rng(20240229)
BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
PRIME = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ h >> np.uint64(29)


_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 to base**(n - 1) modulo 2**64; the longest list so far is kept."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 16), base, np.uint64)
        known[0] = 1
        _powers[int(base)] = known = np.cumprod(known, dtype=np.uint64)
    return known[:n]


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word (a run without ASCII white space), A-Z lower-cased."""
    return words_and_endings(text)[0]


def words_and_endings(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and its last two bytes as a number."""
    raw = np.frombuffer((text or "").encode().lower(), np.uint8)  # bytes.lower changes A-Z only
    inside = np.concatenate(([False], ~SPACE[raw], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    # Karp-Rabin: the difference of two prefix sums, scaled back to the word's start.
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[raw] * powers(PRIME, len(raw)), dtype=np.uint64)))
    endings = raw[ends - 1].astype(np.int64) * 256 + np.where(ends - starts > 1, raw[ends - 2], 0)
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(raw))[starts]), endings


def shingle_hashes(words: np.ndarray, width: int = 5) -> np.ndarray:
    """The hash of every run of ``width`` words, in text order; of all words if there are fewer."""
    if not len(words):
        return words
    width = min(width, len(words))
    out = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        out = mixed(out + words[k:len(words) - width + 1 + k])
    return out


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """The distinct shingle hashes of a text, sorted; empty without words."""
    return np.unique(shingle_hashes(word_hashes(text), width))
