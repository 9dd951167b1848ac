"""Vectorised text scanning inside Arrow batches.

A batch of texts is walked in slices of about a megabyte, so temporary arrays stay small and in
cache whatever the batch holds; a longer text is a slice of its own and is never cut. Words and
windows of words get 64-bit fingerprints from prefix sums of a polynomial over the bytes, so any
window's fingerprint costs a few array operations, with no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
WORD_BASE = 0x9E3779B97F4A7C15
WINDOW_BASE = 0xD6E8FEB86659FD93


class Slice(NamedTuple):
    """Rows ``first`` .. ``first + len(bounds) - 1`` of a batch: their bytes, and where each text starts and ends."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words of a slice in text order; ``first[d] : first[d + 1]`` are those of text ``d``."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    first: np.ndarray


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """The UTF-8 bytes of the texts, null as empty, in runs of whole texts of about ``limit`` bytes."""
    texts = texts.fill_null("").cast(pa.large_string())
    n = len(texts)
    if n == 0:
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(at, at[i] + limit, "right")) - 1)
        yield Slice(i, data[at[i]:at[j]], at[i:j + 1] - at[i])
        i = j


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=8)
def _powers(base: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    def run(b: int) -> np.ndarray:
        out = np.full(1 << bits, b, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return run(base), run(pow(base, -1, 1 << 64))


def span_codes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A fingerprint of ``values[start:end]`` for every span; equal content gives equal fingerprints."""
    power, inverse = _powers(base, max(20, int(len(values) + 1).bit_length()))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(WORD_BASE))


@lru_cache(maxsize=1)
def _space() -> np.ndarray:
    return np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def byte_spans(s: Slice, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of byte ranges of a slice."""
    return span_codes(_byte_values()[s.data], starts, ends, WORD_BASE)


def words(s: Slice) -> Words:
    """Runs of bytes other than ASCII white space, cut at the ends of texts."""
    token = ~_space()[s.data]
    edges = s.bounds[:-1][s.bounds[1:] > s.bounds[:-1]]
    begins = token.copy()
    begins[1:] &= ~token[:-1]
    begins[edges] = token[edges]
    closes = token.copy()
    closes[:-1] &= ~token[1:]
    last = s.bounds[1:][s.bounds[1:] > s.bounds[:-1]] - 1
    closes[last] = token[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    first = np.searchsorted(starts, s.bounds)
    text = np.repeat(np.arange(len(s.bounds) - 1), np.diff(first))
    return Words(byte_spans(s, starts, ends), starts, ends, text, first)


def windows(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (word indexes) where ``size`` words of one text begin, and their fingerprints."""
    at = np.arange(len(w.codes))
    at = at[at + size <= w.first[w.text + 1]]
    return at, span_codes(w.codes, at, at + size, WINDOW_BASE)


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in at least one span."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    return np.cumsum(change[:-1]) > 0


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over each text, where ``first`` holds the texts' bounds."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def shingles(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The text and the fingerprint of every window of ``size`` words; a shorter text with a word is one window."""
    at = np.arange(len(w.codes))
    stop = w.first[w.text + 1]
    at = at[(at + size <= stop) | (at == w.first[w.text])]
    text = w.text[at]
    return text, span_codes(w.codes, at, np.minimum(at + size, stop[at]), WINDOW_BASE)
