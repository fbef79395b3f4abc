"""Words of whole text columns as numpy arrays, for use inside Arrow tasks.

A batch of texts is handled as one run of bytes: where words begin and end, and a 64-bit
hash of each, come from a few array operations instead of a loop over words. Words are
runs of bytes that are not separators, so any set of ASCII separators works for UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Everything in ASCII but digits and lower-case letters.
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

#: Bytes that are worked on at once; the arrays made from them take some fifty times as much.
SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_rng = np.random.default_rng(20240607)
_BYTE_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``size``; kept between calls for usual sizes."""
    known = _powers.get(base)
    if known is None or len(known) < size:
        steps = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if size <= SLICE_BYTES + 1:
            _powers[base] = known
    return known


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def lower_bytes(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z turned to lower case."""
    return _LOWER[data]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    body = texts.buffers()[2]
    if body is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(body, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column into runs of rows of about ``size`` bytes; a longer text stands alone."""
    _, offsets = text_bytes(texts)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, texts.slice(row, stop - row)
        row = stop


@dataclass
class Words:
    """Words of consecutive texts: byte positions, hashes, and the first word of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte range, from running sums of a polynomial over all bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data))[: len(data)], out=sums[1:])
    back = _power_table(pow(_BASE, -1, 1 << 64), len(data) + 1)
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = True, apart: bytes = b"") -> Words:
    """Split every text at ``separators``, after turning A-Z to lower case if ``lower``.

    Runs of the characters ``apart`` are words of their own, even inside other words.
    """
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    kinds = np.ones(256, np.uint8)
    kinds[list(apart)] = 2
    kinds[list(separators)] = 0
    padded = np.zeros(len(data) + 2, np.uint8)
    padded[1:-1] = kinds[data]
    own = padded[1:-1]
    begins, closes = (own > 0) & (own != padded[:-2]), (own > 0) & (own != padded[2:])
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = own[heads] > 0
    closes[heads[1:] - 1] = own[heads[1:] - 1] > 0
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    return Words(data, starts, ends, span_hashes(data, starts, ends), np.searchsorted(starts, offsets))


def grams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the first run of each text."""
    counts = np.maximum(words.counts() - size + 1, 0)
    first = np.concatenate([[0], np.cumsum(counts)])
    total = len(words.hashes) - size + 1
    if total <= 0 or not first[-1]:
        return np.zeros(0, np.uint64), np.zeros(len(counts) + 1, np.int64)
    rolled = np.zeros(total, np.uint64)
    for i in range(size):
        rolled = rolled * np.uint64(_BASE) + words.hashes[i : i + total]
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], counts)
    return mix(rolled[at]), first
