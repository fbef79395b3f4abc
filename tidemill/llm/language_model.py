"""Language-model scores: context-tree weighting over binary-decomposed bytes.

A byte is eight binary choices. For each choice and each context of up to four bytes before it,
the corpus gives counts of zeros and ones, which make a Krichevsky-Trofimov estimate.
Context-tree weighting mixes the estimates of all depths by how well each depth explains the
corpus. A context that was never learned adds nothing; the next shorter one stands for it.

A run is a byte with its context. Each block of texts sends its distinct runs once, their counts
are added up over the corpus, and what each run costs comes back to the blocks. Contexts that
end in the same two bytes are weighed in one task; shorter ones fit into two small tables.

Beside it stands a plain word model with add-one counts, for comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.dictionary import BLOCK_BYTES, blocks, pack, release_memory, unpack
from tidemill.llm.words import lower_bytes, slices, split_words, text_bytes
from tidemill.sources.storage import stored

#: Bytes of context. Ends every text; no UTF-8 text holds it. Before a text stand zero bytes.
DEPTH, END = 4, 0xFF
HALF = math.log(0.5)


def _runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with those before it as one number, ends of texts included, and the lengths."""
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    padded = np.zeros(len(data) + (DEPTH + 1) * len(sizes), np.int64)
    heads = np.concatenate([[0], np.cumsum(sizes + DEPTH + 1)])
    padded[np.arange(len(data)) + np.repeat(DEPTH + (DEPTH + 1) * np.arange(len(sizes)), sizes)] = lower_bytes(data)
    padded[heads[1:] - 1] = END
    real = np.ones(len(padded), bool)
    real[(heads[:-1][:, None] + np.arange(DEPTH)).ravel()] = False
    runs = np.zeros(max(len(padded) - DEPTH, 0), np.int64)
    for back in range(DEPTH + 1):
        runs = (runs << 8) | padded[back : back + len(runs)]
    return runs[real[DEPTH:]], sizes + 1


def _add_counts(runs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    known, at = np.unique(np.concatenate(runs), return_inverse=True)
    return known, np.bincount(at, np.concatenate(counts), len(known)).astype(np.int64)


def _block_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct runs of each block, and how often texts to learn from hold them."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for row, texts in slices(batch.column(1), BLOCK_BYTES):
            learned = batch.column(2).slice(row, len(texts)).to_numpy(zero_copy_only=False).astype(np.int64)
            found = []
            for start, some in slices(texts):
                runs, lengths = _runs(some)
                found.append(_add_counts([runs], [np.repeat(learned[start : start + len(some)], lengths)]))
            runs, counts = _add_counts(*zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(runs), pa.array(np.full(len(runs), number)), pa.array(counts)], ["run", "block", "n"])
            number += 1
            release_memory()


def _choices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Zeros and ones at the 255 inner nodes of the byte's binary tree, from counts of bytes."""
    zeros, ones = np.zeros(counts.shape), np.zeros(counts.shape)
    for depth in range(8):
        halves = counts.reshape(len(counts), 2 << depth, 128 >> depth).sum(axis=2)
        zeros[:, 1 << depth : 2 << depth], ones[:, 1 << depth : 2 << depth] = halves[:, ::2], halves[:, 1::2]
    return zeros, ones


def _log_gamma_half(n: np.ndarray) -> np.ndarray:
    """Logarithm of gamma(n + 1/2) for whole numbers n."""
    known, at = np.unique(n, return_inverse=True)
    return np.array([math.lgamma(x + 0.5) for x in known])[at].reshape(n.shape)


def _evidence(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of all choices made at each node."""
    known, at = np.unique(zeros + ones, return_inverse=True)
    whole = np.array([math.lgamma(x + 1.0) for x in known])[at].reshape(zeros.shape)
    return _log_gamma_half(zeros) + _log_gamma_half(ones) - whole - math.log(math.pi)


def _next_is_one(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return (ones + 0.5) / (zeros + ones + 1)


def _deep_choices(runs: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Weigh the contexts of two bytes and more, for each of a byte's eight choices.

    Gives for each run its place, last byte, node of the byte's tree, choice and chance of a one
    (NaN if no such context was learned); then the first run and the log weight of each context
    of two bytes. All runs whose contexts end in the same two bytes must be there.
    """
    byte, context = runs & 255, np.zeros(len(runs), np.int64)
    for back in range(1, DEPTH + 1):
        context = (context << 8) | ((runs >> (8 * back)) & 255)
    for level in range(8):
        node = (1 << level) + (byte >> (8 - level))
        order = np.lexsort((context, node))
        sorted_node, near_first, n = node[order], context[order], counts[order]
        one = (byte[order] >> (7 - level)) & 1
        chance, below, below_at = np.full(len(runs), np.nan), None, None
        for depth in range(DEPTH, 1, -1):
            key = (sorted_node << 32) | (near_first >> (8 * (DEPTH - depth)))
            at = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            ones = np.add.reduceat(n * one, at)
            zeros = np.add.reduceat(n, at) - ones
            weight, stop = _evidence(zeros, ones), np.ones(len(at))
            if below is not None:
                own = weight + HALF
                weight = np.logaddexp(own, np.add.reduceat(below, np.searchsorted(below_at, at)) + HALF)
                stop = np.exp(own - weight)
            below, below_at = weight, at
            estimate, stop, known = (np.repeat(v, np.diff(np.append(at, len(runs)))) for v in (_next_is_one(zeros, ones), stop, zeros + ones > 0))
            mixed = np.where(np.isnan(chance), estimate, stop * estimate + (1 - stop) * chance)
            chance = np.where(known, mixed, np.nan)
        yield order, near_first >> (8 * (DEPTH - 1)), sorted_node, one, chance, below_at, below


def _task_runs(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if len(b)]
    runs, counts = zip(*parts, strict=True) if parts else ([np.zeros(0, np.int64)], [np.zeros(0, np.int64)])
    return np.concatenate(runs), np.concatenate(counts)


def _weigh_deep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Log weight of all contexts of two bytes and more, added up by their last byte and node."""
    runs, counts = _task_runs(batches)
    total = np.zeros((256, 256))
    for _, last, node, _, _, at, weight in _deep_choices(runs, counts) if len(runs) else ():
        np.add.at(total, (last[at], node[at]), weight)
    last, node = np.nonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(last), pa.array(node), pa.array(total[last, node])], ["last", "node", "weight"])


@dataclass
class ShortContexts:
    """Chance of a one by last byte and node: ``alone``, or ``fixed + rest * chance`` from longer contexts."""

    alone: np.ndarray
    fixed: np.ndarray
    rest: np.ndarray


def weigh_short(near: np.ndarray, below: np.ndarray) -> ShortContexts:
    """Mix the contexts of no byte and one byte, from counts of byte pairs and the weight of longer contexts."""
    one, zero = _choices(near), _choices(near.sum(axis=0, keepdims=True))
    weighted_one = np.logaddexp(_evidence(*one), below) + HALF
    weighted_zero = np.logaddexp(_evidence(*zero), weighted_one.sum(axis=0, keepdims=True)) + HALF
    stop_one, stop_zero = np.exp(_evidence(*one) + HALF - weighted_one), np.exp(_evidence(*zero) + HALF - weighted_zero)
    of_none = np.broadcast_to(_next_is_one(*zero), near.shape)
    of_one = np.where(one[0] + one[1] > 0, _next_is_one(*one), of_none)
    shallow = stop_zero * of_none
    return ShortContexts(shallow + (1 - stop_zero) * of_one, shallow + (1 - stop_zero) * stop_one * of_one, (1 - stop_zero) * (1 - stop_one))


def run_bits(runs: np.ndarray, counts: np.ndarray, short: ShortContexts) -> np.ndarray:
    """Bits that the last byte of each run costs after the others."""
    bits = np.zeros(len(runs))
    for order, last, node, one, deep, _, _ in _deep_choices(runs, counts) if len(runs) else ():
        chance = np.where(np.isnan(deep), short.alone[last, node], short.fixed[last, node] + short.rest[last, node] * deep)
        bits[order] -= np.log2(np.where(one == 1, chance, 1 - chance))
    return bits


def _price_runs(short: ShortContexts):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, counts = _task_runs(batches)
        yield pa.RecordBatch.from_arrays([pa.array(runs), pa.array(run_bits(runs, counts, short))], ["run", "bits"])

    return run


def learn_runs(totals: DataFrame) -> DataFrame:
    """What each run costs, from the counts ``n`` of each ``run`` of the corpus; without any, eight bits."""
    near, below = np.zeros((256, 256)), np.zeros((256, 256))
    together = totals.select("run", "n").repartition(F.expr("shiftright(run, 8) & 65535"))
    # Both tables have 65,536 rows at most, whatever the corpus.
    for pair, n in totals.groupBy(F.expr("run & 65535").alias("pair")).agg(F.sum("n")).collect():
        near[pair >> 8, pair & 255] = n
    for last, node, weight in together.mapInArrow(_weigh_deep, "last long, node long, weight double").groupBy("last", "node").agg(F.sum("weight")).collect():
        below[last, node] = weight
    return together.mapInArrow(_price_runs(weigh_short(near, below)), "run long, bits double")


def _text_bits(packed: bytes, sizes: np.ndarray, runs: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Code length of each text in bits, from the sorted runs of its block and their costs."""
    offsets = np.concatenate([[0], np.cumsum(sizes - 1)])
    data = pa.Codec("zstd").decompress(packed, int(offsets[-1])) if offsets[-1] else pa.py_buffer(b"")
    texts = pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), data)
    bits = []
    for _, some in slices(texts):
        found, lengths = _runs(some)
        known, at = np.unique(found, return_inverse=True)
        place = np.minimum(np.searchsorted(runs, known), len(runs) - 1)
        if not np.array_equal(runs[place], known):
            raise RuntimeError("a block has other texts than when its runs were counted")
        bits.append(np.add.reduceat(costs[place][at], np.concatenate([[0], np.cumsum(lengths)[:-1]])))
    return np.concatenate(bits)


def _block_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each block, and how often texts to learn from hold them."""
    for block in blocks(batches, 1, split_words):
        learned = np.repeat(block.rows.column(2).to_numpy(zero_copy_only=False).astype(np.int64), block.lengths)
        counts = np.bincount(block.codes, learned, len(block.hashes)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(block.hashes.view(np.int64)), pa.array(np.full(len(counts), block.number)), pa.array(np.arange(len(counts), dtype=np.int32)), pa.array(counts)], ["word", "block", "code", "n"])


def _coded_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, 1, split_words):
        data, offsets = text_bytes(block.rows.column(1))
        text = pa.Codec("zstd").compress(lower_bytes(data).tobytes(), asbytes=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array([block.number]), pa.array([len(block.hashes)]), pa.array([block.rows.column(0).to_pylist()], pa.list_(pa.int64())), pa.array([block.rows.column(2).to_pylist()], pa.list_(pa.bool_())),
             pa.array([block.lengths]), pa.array([np.diff(offsets) + 1]), pa.array([pack(block.codes)], pa.binary()), pa.array([text], pa.binary())],
            ["block", "n_words", "ids", "learned", "lengths", "sizes", "codes", "text"],
        )


def _add_up(documents: pa.Table, facts: pa.Table) -> pa.Table:
    """Sum what each text's words and runs are worth, once the facts about them have come back."""
    key, value, is_run = (facts[c].to_numpy() for c in ("key", "value", "is_run"))
    counts = np.zeros(len(key) - np.count_nonzero(is_run), np.int64)
    counts[key[~is_run]] = value[~is_run]
    order = np.argsort(key[is_run])
    runs, costs = key[is_run][order], value[is_run][order]
    out: list[list] = [[] for _ in range(7)]
    for row in documents.to_pylist():
        if row["n_words"] != len(counts):
            raise RuntimeError(f"block {row['block']} has {row['n_words']} words, but {len(counts)} came back")
        lengths = np.array(row["lengths"], np.int64)
        own = counts[unpack(row["codes"], int(lengths.sum()))]
        text = np.repeat(np.arange(len(lengths)), lengths)
        known, logs = np.bincount(text, own > 0, len(lengths)), np.bincount(text, np.log10(own + 1.0), len(lengths))
        bits = _text_bits(row["text"], np.array(row["sizes"], np.int64), runs, costs)
        for column, values in zip(out, (row["ids"], row["learned"], lengths, known.astype(np.int64), logs, bits, row["sizes"]), strict=True):
            column.extend(values)
    kinds = (pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64())
    return pa.table([pa.array(c, k) for c, k in zip(out, kinds, strict=True)], ["id", "learned", "words", "known", "logs", "bits", "sizes"])


def score_texts(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text by models learned from the rows where ``learn_from`` holds.

    Returns one row per input row: the id, ``learned``, ``score`` (log10 probability of the
    text by context-tree weighting), ``bits_per_byte``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens that occur in the learned texts), ``train_tokens`` and ``base_score``
    (log10 probability by the word model with add-one counts). A-Z count as lower case. A null
    text is empty; it still has its end. If nothing is learned, no token is known and each
    byte costs eight bits. Other columns are ignored, whatever their names.

    ``docs`` is read more than once and must give the same rows in the same partitions each
    time, as stored tables do; a difference in a block's words raises an error.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.coalesce(learn_from, F.lit(False)).alias("learned"))
    runs = stored(rows.mapInArrow(_block_runs, "run long, block long, n long"))
    costs = learn_runs(stored(runs.groupBy("run").agg(F.sum("n").alias("n"))))
    words = stored(rows.mapInArrow(_block_words, "word long, block long, code int, n long"))
    totals = stored(words.groupBy("word").agg(F.sum("n").alias("n")))
    corpus = totals.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    ends = rows.filter("learned").count()
    n_tokens, n_distinct = corpus[0] + ends, corpus[1] + (ends > 0)

    word_facts = words.drop("n").join(totals, "word").select("block", F.col("code").cast("long").alias("key"), F.col("n").cast("double").alias("value"), F.lit(False).alias("is_run"))
    run_facts = runs.drop("n").join(costs, "run").select("block", "run", "bits", F.lit(True))
    back = word_facts.union(run_facts)
    coded = rows.mapInArrow(_coded_documents, "block long, n_words long, ids array<long>, learned array<boolean>, lengths array<long>, sizes array<long>, codes binary, text binary")
    added = coded.groupBy("block").cogroup(back.groupBy("block")).applyInArrow(_add_up, "id long, learned boolean, words long, known long, logs double, bits double, sizes long")
    return added.select(
        F.col("id").alias(id_col),
        "learned",
        (-F.col("bits") * math.log10(2)).alias("score"),
        (F.col("bits") / F.col("sizes")).alias("bits_per_byte"),
        (F.col("words") + 1).alias("n_tokens"),
        (F.col("known") + int(ends > 0)).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + math.log10(ends + 1) - (F.col("words") + 1) * math.log10(n_tokens + n_distinct + 1)).alias("base_score"),
    )
