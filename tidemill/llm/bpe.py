"""Byte-level BPE encoding and decoding, with every distinct word of the corpus encoded once.

Texts are split into pre-tokens. Each distinct pre-token of a block of documents goes to the
task that holds all copies of it, is encoded there once, and its ids return to the block,
where the documents are put together by position (see ``dictionary``). Words of one block for
one task share a compressed row, since a row of its own would take more room than a word.
Decoding looks up the bytes of every id in the token table, whose size is that of the vocabulary.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from tidemill.llm.dictionary import blocks, pack, release_memory, unpack
from tidemill.llm.words import Words, span_hashes, text_bytes

#: The pre-tokens that ``pre_tokens`` finds are the matches of this pattern.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LETTER, _NUMBER, _SPACE = 1, 2, 3
#: Stands between words that travel together; no UTF-8 text holds this byte.
_BETWEEN = b"\xff"


@cache
def _kinds() -> np.ndarray:
    """Letter, number, white space or other (0) for every code point."""
    kinds = np.zeros(0x110000, np.uint8)
    for first in [*range(0, 0xD800, 0x800), *range(0xE000, 0x110000, 0x800)]:
        points = "".join(map(chr, range(first, first + 0x800)))
        for kind, name in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\p{White_Space}+")):
            for run in regex.finditer(name, points):
                kinds[first + run.start() : first + run.end()] = kind
    return kinds


def pre_tokens(texts: pa.Array) -> Words:
    """Split texts as ``PATTERN`` does, for all of them at once."""
    data, offsets = text_bytes(texts)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    n = len(points)
    widths = 1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)
    at = np.concatenate([[0], np.cumsum(widths)])
    kinds = _kinds()[points]
    heads = np.zeros(n + 4, bool)
    heads[np.searchsorted(at, offsets)] = True
    begins = heads[:n].copy()
    begins[1:] |= kinds[1:] != kinds[:-1]
    # The last white space before other characters stands apart; a blank joins what follows it.
    after = np.flatnonzero((kinds[1:] != _SPACE) & (kinds[:-1] == _SPACE) & ~heads[1:n]) + 1
    begins[after - 1] = True
    begins[after[points[after - 1] == 0x20]] = False
    # Contractions, where a pre-token begins with the apostrophe.
    quotes = np.flatnonzero(begins & (points == ord("'")))
    ahead = np.concatenate([points, np.zeros(3, np.uint32)])
    inside = ~heads[quotes + 1]
    one, two = ahead[quotes + 1], ahead[quotes + 2]
    short = inside & np.isin(one, [ord(c) for c in "stmd"])
    long = np.zeros(len(quotes), bool)
    for pair in ("re", "ve", "ll"):
        long |= (one == ord(pair[0])) & (two == ord(pair[1]))
    long &= inside & ~heads[quotes + 2]
    begins = np.concatenate([begins, np.ones(3, bool)])
    begins[quotes[short | long] + 1] = False
    begins[quotes[long] + 2] = False
    begins[quotes[short] + 2] = True
    begins[quotes[long] + 3] = True
    first = np.flatnonzero(begins[:n])
    starts, ends = at[first], at[np.append(first[1:], n)] if len(first) else at[:0]
    return Words(data, starts, ends, span_hashes(data, starts, ends), np.searchsorted(starts, offsets))


def read_ranks(path: str) -> dict[bytes, int]:
    """The token table of a rank file: one base64 token and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _buckets_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes % np.uint64(buckets)).astype(np.uint32)


def _distinct_words(buckets: int):
    """Each block's distinct words, one compressed row for each bucket of words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, 1, pre_tokens):
            words, bucket = block.words(), _buckets_of(block.hashes, buckets)
            order = np.argsort(bucket, kind="stable")
            used, first = np.unique(bucket[order], return_index=True)
            joined = [_BETWEEN.join([words[i] for i in own]) for own in np.split(order, first[1:])] if len(order) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array(used, pa.int32()), pa.array(np.full(len(used), block.number)), pa.array([len(j) for j in joined], pa.int64()), pa.array([pa.compress(j, "zstd", asbytes=True) for j in joined], pa.binary())],
                ["bucket", "block", "size", "words"],
            )

    return run


def _coded_documents(buckets: int):
    """Each block's documents as codes, and the bucket of the word behind each code."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, 1, pre_tokens):
            yield pa.RecordBatch.from_arrays(
                [pa.array([block.number]), pa.array([len(block.hashes)]), pa.array([pack(_buckets_of(block.hashes, buckets))], pa.binary()),
                 pa.array([block.rows.column(0).to_pylist()], pa.list_(pa.int64())), pa.array([block.lengths]), pa.array([pack(block.codes)], pa.binary())],
                ["block", "n_words", "buckets", "ids", "lengths", "codes"],
            )

    return run


def _encode_words(ranks: Broadcast):
    """Encode rows that come bucket by bucket; all copies of a word are in one bucket, so it is encoded once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each word is already one pre-token, so the pattern takes it whole.
        encode = tiktoken.Encoding("ranks", pat_str=r"[\s\S]+", mergeable_ranks=ranks.value, special_tokens={}).encode_ordinary
        bucket, known = None, {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["bucket"] != bucket:
                    bucket, known = row["bucket"], {}
                found = []
                for word in pa.decompress(row["words"], row["size"], "zstd", asbytes=True).split(_BETWEEN):
                    if (tokens := known.get(word)) is None:
                        tokens = known[word] = array("I", encode(word.decode())).tobytes()
                    found.append(tokens)
                lengths, flat = np.array([len(f) // 4 for f in found], np.uint32), np.frombuffer(b"".join(found), np.uint32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["block"]]), pa.array([bucket], pa.int32()), pa.array([len(lengths)]), pa.array([len(flat)]), pa.array([pack(lengths)], pa.binary()), pa.array([pack(flat)], pa.binary())],
                    ["block", "bucket", "n_words", "n_tokens", "lengths", "tokens"],
                )

    return run


def _assemble(documents: pa.Table, encoded: pa.Table) -> pa.Table:
    """Put each document of a block together from the tokens of its words."""
    parts = encoded.sort_by("bucket").to_pylist()
    sizes = np.concatenate([np.zeros(0, np.int64), *(unpack(p["lengths"], p["n_words"]) for p in parts)]).astype(np.int64)
    flat = np.concatenate([np.zeros(0, np.int32), *(unpack(p["tokens"], p["n_tokens"]).astype(np.int32) for p in parts)])
    starts = np.cumsum(sizes) - sizes
    tables = []
    for row in documents.to_pylist():
        if row["n_words"] != len(sizes):
            raise RuntimeError(f"block {row['block']} has {row['n_words']} words, but {len(sizes)} came back")
        place = np.empty(len(sizes), np.int64)  # of each code among the words, which come by bucket
        place[np.argsort(unpack(row["buckets"], len(sizes)), kind="stable")] = np.arange(len(sizes))
        ends = np.concatenate([[0], np.cumsum(row["lengths"])]).astype(np.int64)
        codes = unpack(row["codes"], int(ends[-1]))
        for first in range(0, len(row["ids"]), 500):
            some = ends[first : first + 501]
            words = place[codes[some[0] : some[-1]]]
            counts = sizes[words]
            until = np.concatenate([[0], np.cumsum(counts)])
            tokens = flat[np.arange(until[-1]) + np.repeat(starts[words] - until[:-1], counts)]
            lists = pa.ListArray.from_arrays(pa.array(until[some - some[0]].astype(np.int32)), pa.array(tokens))
            tables.append(pa.table({"id": pa.array(row["ids"][first : first + 500], pa.int64()), "tokens": lists}))
    return pa.concat_tables(tables) if tables else pa.table({"id": pa.array([], pa.int64()), "tokens": pa.array([], pa.list_(pa.int32()))})


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, as ``id_col`` and ``tokens`` (array of int).

    ``ranks`` maps the bytes of each token to its id (see ``read_ranks``); special tokens are
    ordinary text. One row comes back for each input row, so null or repeated ids are fine. A
    null or empty text has no tokens. Other columns are ignored, whatever their names.

    ``docs`` is read twice and must give the same rows in the same partitions both times, as
    stored tables do; a difference in a block's words raises an error.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(ranks)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    words = texts.mapInArrow(_distinct_words(buckets), "bucket int, block long, size long, words binary")
    encoded = words.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_encode_words(shared), "block long, bucket int, n_words long, n_tokens long, lengths binary, tokens binary")
    coded = texts.mapInArrow(_coded_documents(buckets), "block long, n_words long, buckets binary, ids array<long>, lengths array<long>, codes binary")
    together = coded.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(_assemble, "id long, tokens array<int>")
    return together.select(F.col("id").alias(id_col), "tokens")


def decode_tokens(encoded: DataFrame, ranks: dict[bytes, int], tokens_col: str = "tokens", out: str = "decoded") -> DataFrame:
    """Add ``out``, the bytes that the ids in ``tokens_col`` stand for.

    A null list gives null and an empty one no bytes. An id outside the table, or a null
    among the ids, raises an error.
    """
    size = max(ranks.values(), default=-1) + 1
    table: list[bytes | None] = [None] * size
    for token, rank in ranks.items():
        table[rank] = token
    shared = encoded.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf(BinaryType())
    def decode(tokens: pa.Array) -> pa.Array:
        known = pa.array(shared.value, pa.binary())
        texts: list[bytes | None] = []
        for own in tokens:
            if not own.is_valid:
                texts.append(None)
                continue
            found = known.take(own.values)
            if found.null_count:
                raise ValueError("a token id is not in the table")
            end = int(np.frombuffer(found.buffers()[1], np.int32)[len(found)]) if len(found) else 0
            texts.append(found.buffers()[2].slice(0, end).to_pybytes() if end else b"")
        release_memory()
        return pa.array(texts, pa.binary())

    return encoded.withColumn(out, decode(tokens_col))


@F.arrow_udf(StringType())
def tokens_sha256(tokens: pa.Array) -> pa.Array:
    """SHA-256 of token ids written as little-endian unsigned 32-bit integers."""
    flat = tokens.flatten().to_numpy().view("<u4")
    ends = np.concatenate([[0], np.cumsum(tokens.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).astype(int)
    return pa.array([hashlib.sha256(flat[a:b]).hexdigest() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.string())
