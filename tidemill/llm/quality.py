"""Text quality: logistic regression on hashed word n-grams, learned by follow-the-regularised-leader.

A text is the share of each hashed bucket among its words and word pairs. Marks such as ``!!``
are words of their own, case counts, and a word followed by itself is one special pair, so
shouting, mark-up debris and repetition show. The score is a sparse dot product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tidemill.llm.words import Words, mix, slices, split_words

BITS = 18
#: Learning stops being faster with more rows long before this; the rows are a hashed sample.
MAX_TRAINING_ROWS = 10_000
SHARD_ROWS = 2_500
PASSES = 8
ALPHA, L1, L2 = 1.0, 0.05, 0.01
SCALE = 10.0
_MARKS = bytes(c for c in range(0x21, 0x7F) if not chr(c).isalnum())
_SAME = np.uint64(0x5A3E)


@dataclass
class QualityModel:
    """A weight for each hashed bucket, and the score of a text without words."""

    weights: np.ndarray
    bias: float


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words, of all pairs (-1 where a text ends), and the text of each word."""
    words: Words = split_words(texts, lower=False, apart=_MARKS)
    ahead = np.append(words.hashes[1:], np.uint64(0))
    pairs = (np.where(words.hashes == ahead, mix(_SAME.reshape(1)), mix(words.hashes * np.uint64(3) + ahead)) >> np.uint64(64 - BITS)).astype(np.int64)
    pairs[words.first[1:][words.counts() > 0] - 1] = -1
    return (words.hashes >> np.uint64(64 - BITS)).astype(np.int64), pairs, np.repeat(np.arange(len(texts)), words.counts())


def _examples(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    for row, texts in slices(batch.column(0)):
        singles, pairs, owner = _buckets(texts)
        ends = np.searchsorted(owner, np.arange(len(texts) + 1))
        labels = batch.column(1).slice(row, len(texts)).to_numpy()
        for i, label in enumerate(labels):
            own = pairs[ends[i] : ends[i + 1]]
            at, count = np.unique(np.concatenate([singles[ends[i] : ends[i + 1]], own[own >= 0]]), return_counts=True)
            yield at, SCALE * count / max(count.sum(), 1), float(label)


def _leader(z: np.ndarray, n: np.ndarray, l1: float) -> np.ndarray:
    return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((1 + np.sqrt(n)) / ALPHA + L2))


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit one shard's rows; the last place holds the bias, on which there is no L1 penalty."""
    examples = [e for batch in batches for e in _examples(batch)]
    if not examples:
        return
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    for _ in range(PASSES):
        for at, x, label in examples:
            at, x = np.append(at, 1 << BITS), np.append(x, 1.0)
            penalty = np.where(at < 1 << BITS, L1, 0.0)
            weights = _leader(z[at], n[at], penalty)
            slope = (1 / (1 + np.exp(-np.clip(weights @ x, -35, 35))) - label) * x
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / ALPHA * weights
            n[at] += slope**2
    weights = _leader(z, n, np.append(np.full(1 << BITS, L1), 0.0))
    used = np.flatnonzero(n)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], ["bucket", "weight"])


def train_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", max_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Learn from the texts of ``docs`` that ``labels`` (id and 0 or 1) marks.

    At most about ``max_rows`` labelled rows are used, chosen by a hash of their id; rows with
    a null label or id are skipped. Shards of the rows are fitted in parallel and their
    weights averaged. With no labelled text every score is 0.5.
    """
    marked = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_label")).dropna()
    n_marked = marked.count()
    share = min(1.0, max_rows / max(n_marked, 1))
    chosen = marked.filter(F.pmod(F.xxhash64("_id", F.lit(3)), F.lit(1_000_000)) < int(share * 1_000_000))
    # The sample is bounded by max_rows, so it is sent to the documents and no text is shuffled before the join.
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(chosen), "_id")
    shards = rows.repartition(math.ceil(min(n_marked, max_rows) / SHARD_ROWS) or 1, "_id").sortWithinPartitions(F.xxhash64("_id"), "_text").select("_text", "_label")
    fitted = shards.mapInArrow(_learn, "bucket long, weight double").groupBy("bucket").agg(F.sum("weight").alias("weight"), F.count("*").alias("n")).toPandas()
    weights = np.zeros((1 << BITS) + 1)
    if len(fitted):
        weights[fitted["bucket"]] = fitted["weight"] / fitted["n"].max()
    return QualityModel(weights[:-1], float(weights[-1]))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", out: str = "score") -> DataFrame:
    """Add ``out``: the probability that a text is good, from 0 to 1.

    Null counts as an empty text, whose score is that of the bias alone. All other columns stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        weights = np.append(shared.value.weights, 0.0)  # a pair that would cross into the next text (-1) weighs nothing
        found = []
        for _, some in slices(texts):
            singles, pairs, owner = _buckets(some)
            total = np.bincount(owner, weights[singles] + weights[pairs], len(some))
            size = np.bincount(owner, 1.0 + (pairs >= 0), len(some))
            found.append(SCALE * total / np.maximum(size, 1) + shared.value.bias)
        logit = np.concatenate(found) if found else np.zeros(0)
        return pa.array(1 / (1 + np.exp(-np.clip(logit, -35, 35))))

    return docs.withColumn(out, score(F.col(text_col)))
