"""Hashed word shingles of whole texts, computed in bulk with NumPy.

Words are runs of characters other than ASCII white space, with A-Z in lower
case. A shingle is a run of ``width`` words; a text with fewer words has one
shingle of all of them, a text without words has none.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from uploadpulse.llm.common import slices

SLICE_BYTES = 1 << 17
BASE = 0x9E3779B97F4A7C15
FOLD = np.array([i + 32 if 65 <= i <= 90 else i for i in range(256)], np.uint64)
SPACE = np.array([i == 32 or 9 <= i <= 13 for i in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64."""
    both = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(n + 1, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps))
    return both[0], both[1]


def _hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of the texts, and how many words come before each text's end."""
    joined = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    space = SPACE[joined]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(max(SLICE_BYTES * 2, 1 << len(joined).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((FOLD[joined] + np.uint64(1)) * up[: len(joined)])])
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return mix((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, text_ends)


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    encoded = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    found: list[np.ndarray] = []
    for start, end in slices([len(text) for text in encoded], SLICE_BYTES):
        words, ends = _hashed_words(encoded[start:end])
        padded = np.concatenate([words, np.zeros(width, np.uint64)])
        runs = mix(sum(padded[i : i + len(words)] * factors[i] for i in range(width)))
        first = 0
        for last in ends:
            if last - first >= width or last == first:
                found.append(np.unique(runs[first : max(first, last - width + 1)]))
            else:
                found.append(mix((words[first:last] * factors[: last - first]).sum(dtype=np.uint64, keepdims=True)))
            first = last
    return found
