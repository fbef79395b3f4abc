"""Near-duplicate documents: a multi-index Hamming join of MinHash signatures, then exact checks.

1. Every text becomes its set of distinct word shingles and a signature of 48 MinHash values
   of 16 bits. Texts with equal sets are one text from here on.
2. Signatures are cut into 12 chunks of 4 values. Two signatures that differ in at most 23
   values have a chunk with at most one difference (pigeonhole), so each chunk is filed
   under its four 3-value keys, one for each value that may be wrong. Texts that share a key
   are tied to one of them, which needs one row per key instead of all pairs.
3. Tied texts form families. A family is compared in one task if it is small, else in pairs
   of blocks. Within the distance, links are confirmed on the full shingle sets; only as many
   links as hold the linked texts together leave the task.
4. Linked texts form the classes.

A pair at the similarity of 0.75 differs in 12 values on average; more than 23 happen about
once in 5,000 such pairs, and ever more rarely above.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.components import connected_components
from tidemill.llm.words import grams, mix, slices, split_words
from tidemill.sources.storage import stored

CHUNKS, CHUNK = 12, 4
VALUES = CHUNKS * CHUNK
MAX_DIFFERENT = 2 * CHUNKS - 1
_rng = np.random.default_rng(75)
_FACTORS = _rng.integers(1, 1 << 63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Shingles that one block of a family holds; a short text counts as LEAST_WEIGHT.
BLOCK_WEIGHT, LEAST_WEIGHT = 1_000_000, 256


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; fewer than ``size`` words are one shingle."""
    words = split_words(texts)
    rolled, first = grams(words, size)
    counts = words.counts()
    sets = []
    for row in range(len(texts)):
        if counts[row] >= size:
            sets.append(np.unique(rolled[first[row] : first[row + 1]]))
        elif counts[row]:
            own = words.hashes[words.first[row] : words.first[row + 1]]
            sets.append(mix(np.array([sum(int(h) * 3**i for i, h in enumerate(own)) % (1 << 64)], np.uint64) + np.uint64(len(own))))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values of non-empty sets, one row each."""
    flat = np.concatenate(sets)
    heads = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    least = np.stack([np.minimum.reduceat(flat * f, heads) for f in _FACTORS], axis=1)
    return (mix(least) >> np.uint64(48)).astype(np.uint16)


def _describe(size: int):
    schema = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()), ("signature", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column(1)):
                sets = shingle_sets(texts, size)
                lengths = np.array([len(s) for s in sets], np.int64)
                full = np.flatnonzero(lengths)
                digest = np.zeros((2, len(sets)), np.uint64)
                signed: list[bytes | None] = [None] * len(sets)
                if len(full):
                    some = [sets[i] for i in full]
                    heads = np.concatenate([[0], np.cumsum(lengths[full])[:-1]])
                    flat = np.concatenate(some)
                    digest[0, full] = np.add.reduceat(mix(flat), heads)
                    digest[1, full] = np.add.reduceat(mix(~flat), heads)
                    for i, values in zip(full, signatures(some), strict=True):
                        signed[i] = values.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)), pa.array(lengths), *(pa.array(d.view(np.int64)) for d in digest), pa.array(signed, pa.binary())],
                    schema=schema,
                )

    return run


def _chunk_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """File each signature under every chunk with one of its values left out."""
    for batch in batches:
        if not len(batch):
            continue
        values = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(len(batch), VALUES).astype(np.uint64)
        keys = []
        for chunk in range(CHUNKS):
            for left_out in range(CHUNK):
                key = np.full(len(batch), chunk * CHUNK + left_out, np.uint64)
                for i in range(CHUNK):
                    if i != left_out:
                        key = mix(key * np.uint64(0x10001) + values[:, chunk * CHUNK + i])
                keys.append(key)
        ids = np.tile(batch.column(0).to_numpy(), len(keys))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(ids)], ["key", "id"])


def _tie_equal_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key: tie each id to the first id with the same key."""
    last_key, last_lead = None, None
    for batch in batches:
        if not len(batch):
            continue
        keys, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        leads = ids[starts].copy()
        if last_key is not None and keys[0] == last_key:
            leads[0] = last_lead
        lead = np.repeat(leads, np.diff(np.append(starts, len(keys))))
        last_key, last_lead = keys[-1], lead[-1]
        tied = lead != ids
        pairs = np.unique(np.stack([ids[tied], lead[tied]], axis=1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _sets_of_rows(size: int):
    schema = pa.schema([("family", pa.int64()), ("blocks", pa.int64()), ("id", pa.int64()), ("shingles", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column(3)):
                sets = [s.tobytes() for s in shingle_sets(texts, size)]
                rest = [batch.column(i).slice(row, len(texts)) for i in range(3)]
                yield pa.RecordBatch.from_arrays([*rest, pa.array(sets, pa.binary())], schema=schema)

    return run


def _link_block(percent: int):
    def run(table: pa.Table) -> pa.Table:
        order = np.argsort(table["id"].to_numpy())
        ids = table["id"].to_numpy()[order]
        packed = table["shingles"].to_pylist()
        sets = [np.frombuffer(packed[i], np.uint64) for i in order]
        signed, lengths = signatures(sets), np.array([len(s) for s in sets])
        root = np.arange(len(ids))
        for i in range(len(ids) - 1):
            near = (signed[i + 1 :] != signed[i]).sum(axis=1) <= MAX_DIFFERENT
            near &= 100 * np.minimum(lengths[i + 1 :], lengths[i]) >= percent * np.maximum(lengths[i + 1 :], lengths[i])
            for j in np.flatnonzero(near) + i + 1:
                if root[i] == root[j]:
                    continue
                both = lengths[i] + lengths[j]
                union = len(np.union1d(sets[i], sets[j]))
                if 100 * (both - union) >= percent * union:
                    low, high = sorted((root[i], root[j]))
                    root[root == high] = low
        linked = root != np.arange(len(ids))
        return pa.table({"a": ids[linked], "b": ids[root[linked]]})

    return run


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, min_percent: int = 75
) -> DataFrame:
    """Class of near-duplicates of every row of ``docs``.

    Texts are linked if their sets of word shingles overlap by at least ``min_percent`` of
    their union; a class is everything that links reach. Returns one row per input row:
    the id, ``n_shingles`` (size of its set), ``component_id`` (smallest id of its class) and
    ``kept`` (whether it is that row). Ids are integers. Texts that are null or have no word
    are linked with nothing. A row whose id is null follows the rows with the same set; it
    is kept only if none of them has an id. Rows that repeat an id share its class if their
    texts do. Other columns are ignored, whatever their names.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = stored(texts.mapInArrow(_describe(shingle_words), "id long, n_shingles long, set_a long, set_b long, signature binary"))
    leads = stored(described.filter("n_shingles > 0 and id is not null").groupBy("set_a", "set_b").agg(F.min("id").alias("lead"), F.max("n_shingles").alias("n")))

    signed = described.select("id", "signature").join(leads.select(F.col("lead").alias("id")), "id", "leftsemi")
    ties = (
        signed.mapInArrow(_chunk_keys, "key long, id long")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(_tie_equal_keys, "a long, b long")
    )
    families = connected_components(ties).withColumnRenamed("node", "lead")
    weights = families.join(leads, "lead").select("lead", "component", F.greatest("n", F.lit(LEAST_WEIGHT)).alias("weight"))
    blocks = weights.groupBy("component").agg(F.ceil(F.sum("weight") / BLOCK_WEIGHT).alias("blocks"))
    members = weights.join(blocks, "component").select(F.col("component").alias("family"), "blocks", F.col("lead").alias("id"))

    own, other = F.pmod(F.xxhash64("id"), "blocks"), F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("blocks") - 2, F.lit(0))))
    tiles = (
        members.join(texts, "id")
        .select("family", "blocks", "id", "text")
        .mapInArrow(_sets_of_rows(shingle_words), "family long, blocks long, id long, shingles binary")
        .withColumn("own", own)
        .withColumn("other", other)
        .withColumn("other", F.when(F.col("blocks") == 1, 0).otherwise(F.col("other") + (F.col("other") >= F.col("own")).cast("long")))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
    )
    links = tiles.select("family", "low", "high", "id", "shingles").groupBy("family", "low", "high").applyInArrow(_link_block(min_percent), "a long, b long")
    classes = leads.join(connected_components(links).withColumnRenamed("node", "lead"), "lead", "left")
    classes = classes.select("set_a", "set_b", F.coalesce("component", "lead").alias("class"))
    found = described.drop("signature").join(classes, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("class"))
    return found.select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, component.isNull()).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that stand for their class of near-duplicates, with all columns as they were.

    Rows are told apart by themselves, not by an id, so null and repeated ids make no difference.
    Rows whose text is null or has no word all stay.
    """
    numbered = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")))
    kept = near_duplicates(numbered.select("row", f"doc.`{text_col}`"), "row", text_col, **options).filter("kept").select("row")
    return numbered.join(kept, "row", "leftsemi").select("doc.*")
