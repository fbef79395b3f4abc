"""Document fingerprints that can be subtracted: invertible Bloom lookup sketches of paragraphs.

Paragraphs, long ones cut at words that their own hash picks, are hashed into the cells of a
small sketch: each cell holds a count, a sum of digests and a sum of their checksums. The
difference of two sketches holds only what differs between the texts. Cells with a single
digest give it away; taking it out frees others, until the difference is known. If it is too
large for the sketch, both texts are sketched again with twice the cells.
"""

from __future__ import annotations

import base64
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tidemill.llm.words import mix, slices, span_hashes, split_words

#: Cells of the fingerprint that is returned; a multiple of the places that a digest has.
CELLS, PLACES = 24, 3
#: One word in so many ends a piece of a paragraph.
PIECE_WORDS = 8
#: Bytes of text that are put in order together.
BLOCK_BYTES = 32_000_000
_LINE = ord("\n")


class Pieces:
    """Distinct paragraph digests of consecutive texts."""

    def __init__(self, texts: pa.Array):
        owners, digests = [], []
        for row, some in slices(texts):
            words = split_words(some, lower=False)
            if not len(words.starts):
                continue
            owner = np.repeat(np.arange(len(some)), words.counts())
            lines = np.concatenate([[0], np.cumsum(words.data == _LINE)])
            ends = (words.hashes % np.uint64(PIECE_WORDS) == 0) | np.append(
                (owner[1:] != owner[:-1]) | (lines[words.starts[1:]] > lines[words.ends[:-1]]), True
            )
            last = np.flatnonzero(ends)
            first = np.concatenate([[0], last[:-1] + 1])
            digest = span_hashes(words.data, words.starts[first], words.ends[last])
            order = np.lexsort((digest, owner[last]))
            own, digest = owner[last][order], digest[order]
            new = np.concatenate([[True], (own[1:] != own[:-1]) | (digest[1:] != digest[:-1])])
            owners.append(own[new] + row)
            digests.append(digest[new])
        self.owner = np.concatenate(owners) if owners else np.zeros(0, np.int64)
        self.digest = np.concatenate(digests) if digests else np.zeros(0, np.uint64)
        self.size = np.bincount(self.owner, minlength=len(texts))

    def of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Digests of the given texts, each with its place in ``rows``."""
        first = np.searchsorted(self.owner, rows)
        counts = self.size[rows]
        at = np.arange(counts.sum()) + np.repeat(first - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
        return np.repeat(np.arange(len(rows)), counts), self.digest[at]


class Sketches:
    """Sketches of several texts with the same number of cells."""

    def __init__(self, texts: int, cells: int):
        self.cells = cells
        self.count = np.zeros(texts * cells, np.int64)
        self.digests = np.zeros(texts * cells, np.uint64)
        self.checks = np.zeros(texts * cells, np.uint64)

    def add(self, text: np.ndarray, digest: np.ndarray, sign: np.ndarray | int = 1) -> None:
        """Put digests in, or take them out where ``sign`` is -1."""
        part = self.cells // PLACES
        times = np.broadcast_to(np.asarray(sign, np.int64), digest.shape)
        signed, check = digest * times.astype(np.uint64), mix(~digest) * times.astype(np.uint64)
        for place in range(PLACES):
            cell = text * self.cells + place * part + (mix(digest + np.uint64(place + 1)) % np.uint64(part)).astype(np.int64)
            np.add.at(self.count, cell, times)
            np.add.at(self.digests, cell, signed)
            np.add.at(self.checks, cell, check)

    def strings(self) -> list[str]:
        shape = (-1, self.cells)
        rows = np.concatenate([self.count.astype("<u2").reshape(shape).view(np.uint8), self.digests.reshape(shape).view(np.uint8), self.checks.astype("<u4").reshape(shape).view(np.uint8)], axis=1)
        return [base64.b64encode(row.tobytes()).decode() for row in rows]

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Empty the cells. Returns text, digest and sign of what was in them, and which texts came out whole."""
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        look = np.flatnonzero(self.count)
        while len(look):
            sign = self.count[look]
            alone = np.abs(sign) == 1
            look, sign = look[alone], sign[alone]
            digest = self.digests[look] * sign.astype(np.uint64)
            true = mix(~digest) * sign.astype(np.uint64) == self.checks[look]
            text, digest, sign = look[true] // self.cells, digest[true], sign[true]
            if not len(text):
                break
            order = np.lexsort((digest, text))
            text, digest, sign = text[order], digest[order], sign[order]
            new = np.concatenate([[True], (text[1:] != text[:-1]) | (digest[1:] != digest[:-1])])
            found.append((text[new], digest[new], sign[new]))
            self.add(text[new], digest[new], -sign[new])
            busy = np.unique(text)
            cells = (busy[:, None] * self.cells + np.arange(self.cells)).ravel()
            look = cells[self.count[cells] != 0]
        left = ((self.count != 0) | (self.digests != 0)).reshape(-1, self.cells).any(axis=1)
        if not found:
            return np.zeros(0, int), np.zeros(0, np.uint64), np.zeros(0, int), ~left
        return *(np.concatenate(c) for c in zip(*found, strict=True)), ~left


def likeness(a: Pieces, rows_a: np.ndarray, b: Pieces, rows_b: np.ndarray, cells: int = CELLS) -> np.ndarray:
    """Share of the paragraph pieces of each pair of texts that both have; 1 if neither has any."""
    out, open_pairs = np.ones(len(rows_a)), np.arange(len(rows_a))
    while len(open_pairs):
        difference = Sketches(len(open_pairs), cells)
        difference.add(*a.of(rows_a[open_pairs]))
        difference.add(*b.of(rows_b[open_pairs]), -1)
        text, _, sign, whole = difference.peel()
        only_a, only_b = (np.bincount(text[sign == s], minlength=len(open_pairs)) for s in (1, -1))
        both = a.size[rows_a[open_pairs]] - only_a
        union = both + only_a + only_b
        done = open_pairs[whole]
        out[done] = np.where(union[whole] > 0, both[whole] / np.maximum(union[whole], 1), 1.0)
        open_pairs, cells = open_pairs[~whole], 2 * cells
    return out


def _edited(text: str, following: str) -> str:
    """The text with its last third replaced by the beginning of another."""
    n = len(text) // 3
    return text[: len(text) - n] + following[:n]


def _fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come in order; each is compared with the next one, and the last of a block only serves as such."""
    carried: pa.Table | None = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if carried is None else pa.concat_tables([carried, rows])
        carried = rows.slice(len(rows) - 1)
        for row, some in slices(rows["text"].slice(0, len(rows) - 1).combine_chunks(), 1 << 23):
            part = rows.slice(row, len(some) + 1)
            texts = part["text"].to_pylist()
            edits = [_edited(text, following) for text, following in zip(texts, texts[1:], strict=False)]
            kept = np.flatnonzero(part["tail"].to_numpy()[:-1] == 0)
            if not len(kept):
                continue
            whole, edited = Pieces(part["text"].combine_chunks()), Pieces(pa.array(edits, pa.string()))
            prints = []
            for pieces in (whole, edited):
                sketches = Sketches(len(kept), CELLS)
                sketches.add(*pieces.of(kept))
                prints.append(pa.array(sketches.strings()))
            yield pa.RecordBatch.from_arrays(
                [part["id"].combine_chunks().take(pa.array(kept)), pa.array([len(texts[i]) for i in kept]), pa.array([hashlib.sha256(edits[i].encode()).hexdigest() for i in kept]), *prints,
                 pa.array(likeness(whole, kept, edited, kept)), pa.array(likeness(whole, kept, whole, kept + 1))],
                ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every whole text and an edited version of it, and compare them.

    The edit replaces the last third of a text by the beginning of the next document, in
    descending order of id; after the last comes the first. Returns one row per input row:
    the id, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and from 0 to 1
    ``near_edited`` and ``near_next``, the likeness of its paragraphs to those of the edited text
    and of the next document. Equal texts have equal fingerprints. A null text is empty. Rows
    that share an id stand next to each other, ordered by a hash of the text, and rows without
    an id come last. Other columns are ignored, whatever their names.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text")), F.count("id")).first()
    n_blocks = max(1, math.ceil((size[0] or 0) / BLOCK_BYTES))
    cuts = rows.agg(F.percentile_approx("id", [i / n_blocks for i in range(1, n_blocks)] or [0.5], 100 * n_blocks)).first()[0] if size[1] else []
    bounds = np.unique(np.array(cuts[: n_blocks - 1], np.int64))

    @F.arrow_udf(IntegerType())
    def block_of(ids: pa.Array) -> pa.Array:
        """Blocks count down the ids; rows without an id go with the smallest."""
        ranges = len(bounds) - np.searchsorted(bounds, ids.fill_null(-(1 << 63)).to_numpy(zero_copy_only=False))
        return pa.array(ranges.astype(np.int32))

    placed = rows.withColumn("block", block_of("id"))
    # The first document of each block also ends the block before it. There are as many as blocks.
    heads = docs.select(F.col(id_col).cast("long").alias("id")).withColumn("block", block_of("id")).groupBy("block").agg(F.max("id").alias("id")).orderBy("block").collect()
    ends = spark.createDataFrame([(heads[i].id, heads[i].block, heads[i - 1].block) for i in range(len(heads))], "head long, own int, before int")
    sent = placed.join(F.broadcast(ends), F.col("id").eqNullSafe(F.col("head")) & (F.col("block") == F.col("own")), "left").withColumn(
        "to", F.explode(F.when(F.col("own").isNull(), F.array(F.struct(F.col("block"), F.lit(0).alias("tail")))).otherwise(
            F.array(F.struct(F.col("block"), F.lit(0).alias("tail")), F.struct(F.col("before").alias("block"), F.lit(1).alias("tail"))))))
    ordered = (
        sent.select("to.block", "to.tail", "id", "text")
        .repartition("block")
        .sortWithinPartitions("block", "tail", F.desc_nulls_last("id"), F.xxhash64("text"))
    )
    schema = "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return ordered.mapInArrow(_fingerprint, schema).withColumnRenamed("id", id_col)
