"""Documents as numbers into a dictionary of their words, so that each distinct word travels once.

Some work needs a fact about every distinct word of the corpus: its token ids, how often it
occurs. Sending each occurrence through a shuffle would move the corpus several times over.
Here a block of documents (what a task holds at once) sends each of its distinct words once,
and keeps the documents as codes: places in the block's list of words, most frequent first.
What was learned about the words comes back to the block, and the codes put it in place.

Both halves are made from the documents by separate passes. The order of words in a block
depends only on which documents it holds, not on the order in which they arrive, and the
block's word count is compared when the halves meet, so a mismatch raises an error.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from tidemill.llm.words import Words, slices

BLOCK_BYTES = 12_000_000


def release_memory() -> None:
    """Give freed memory back to the system.

    Python workers wait for their next task with all that they ever held, beside others at work.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


@dataclass
class Block:
    """Some documents of one task: their words by code, and the codes of each document."""

    number: int
    rows: pa.RecordBatch
    hashes: np.ndarray
    counts: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray
    places: tuple[np.ndarray, np.ndarray, np.ndarray]
    parts: list[bytes]

    def words(self) -> list[bytes]:
        part, start, end = (p.tolist() for p in self.places)
        return [self.parts[k][a:b] for k, a, b in zip(part, start, end, strict=True)]


def blocks(batches: Iterator[pa.RecordBatch], text_at: int, split: Callable[[pa.Array], Words]) -> Iterator[Block]:
    """Cut a task's rows into blocks and number the distinct words of each."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for row, texts in slices(batch.column(text_at), BLOCK_BYTES):
            parts, found, lengths, hashes, firsts = [], [], [], [], []
            for k, (_, some) in enumerate(slices(texts)):
                words = split(some)
                own, at = np.unique(words.hashes, return_index=True)
                found.append(own)
                firsts.append(np.stack([np.full(len(at), k), words.starts[at], words.ends[at]]))
                hashes.append(words.hashes)
                lengths.append(words.counts())
                parts.append(words.data.tobytes())
            known, at = np.unique(np.concatenate(found), return_index=True)
            codes = np.searchsorted(known, np.concatenate(hashes))
            counts = np.bincount(codes, minlength=len(known))
            order = np.argsort(-counts, kind="stable")
            rank = np.empty(len(known), np.uint32)
            rank[order] = np.arange(len(known), dtype=np.uint32)
            places = np.concatenate(firsts, axis=1)[:, at[order]]
            yield Block(number, batch.slice(row, len(texts)), known[order], counts[order], rank[codes], np.concatenate(lengths), tuple(places), parts)
            number += 1
            del parts, found, lengths, hashes, firsts, known, at, codes, counts, order, rank, places
            release_memory()


def pack(codes: np.ndarray) -> bytes:
    """Compress codes; sorting their bytes by significance helps, since most codes are small."""
    return pa.Codec("zstd").compress(np.ascontiguousarray(codes.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes(), asbytes=True)


def unpack(packed: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.Codec("zstd").decompress(packed, 4 * size, asbytes=True), np.uint8) if size else np.zeros(0, np.uint8)
    return np.ascontiguousarray(planes.reshape(4, size).T).view("<u4").ravel()
