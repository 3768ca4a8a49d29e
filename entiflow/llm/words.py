"""Vectorised hashes of words and word windows, shared by the corpus operators.

Words are runs of anything but ASCII white space. All work is done with numpy on
slices of about a megabyte of text, so memory stays bounded for texts of any number.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

SLICE_BYTES = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95


def slices(texts: list[bytes], limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive slices of ``texts`` of about ``limit`` bytes; a longer text has a slice of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > limit:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


@cache
def _powers(base: int, log_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse modulo 2**64."""
    out = []
    for b in (base, pow(base, -1, 1 << 64)):
        p = np.full(1 << log_size, b, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _ranges(values: np.ndarray, starts, ends, base: int) -> np.ndarray:
    """Hash of values[start:end] for each range, from one running sum."""
    power, inverse = _powers(base, max(20, int(len(values)).bit_length()))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])


def word_spans(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts joined by blanks as bytes, the words' starts and ends there, and each text's first word."""
    data = np.frombuffer(b" ".join(texts), np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True, append=True))
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return data, edges[::2], edges[1::2], np.searchsorted(edges[::2], offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each run of bytes."""
    return _ranges(data.astype(np.uint64) + np.uint64(1), starts, ends, _BYTE_BASE)


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word of every text, and the index of each text's first word (one more at the end)."""
    data, starts, ends, first = word_spans(texts)
    return hash_spans(data, starts, ends), first


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """64-bit hash of every run of ``size`` consecutive word hashes."""
    n = max(0, len(words) - size + 1)
    at = np.arange(n)
    return _ranges(words, at, at + size, _WORD_BASE)


def utf8(texts) -> list[bytes]:
    """UTF-8 bytes of each text; a missing text counts as empty."""
    return [t.encode() if isinstance(t, str) else b"" for t in texts]
