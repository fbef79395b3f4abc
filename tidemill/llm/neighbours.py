"""Approximate nearest neighbours by a forest of random-projection trees.

The trees are grown on a bounded sample, each split halving the space between two groups of
sampled vectors. Every row of the table is then filed under its leaf in each tree. A query
walks all trees through one shared priority queue, nearest side first, and collects leaves until
they hold the wanted share of the rows. Its cosines with the rows of those leaves are exact.

Equal vectors are indexed once, with the smallest ids among them, so a vector that a third of
the rows repeat makes no leaf larger.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemill.sources.storage import stored


#: Vectors that the trees are grown on, at most; every row is indexed.
SAMPLE_ROWS = 20_000
TREES = 4
LEAVES = 128
#: Rows that a query looks at, as a share of the table and counted once for each tree that leads to
#: them. Embeddings with little structure need a large one: in many even dimensions, neighbours
#: lie on both sides of any split.
SEARCH_SHARE = 1.0
#: Rows of one leaf that one task takes at a time.
CHUNK_ROWS = 8_192


@dataclass
class Tree:
    """Inner nodes as hyperplanes with two children each; a negative child is leaf ``-1 - child``."""

    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray


def grow_tree(sample: np.ndarray, seed: int, leaves: int = LEAVES) -> Tree:
    """Split the largest part of the sample in two until there are ``leaves`` parts."""
    random = np.random.default_rng(seed)
    normals, offsets, children = [], [], []
    parts: list[tuple[int, int, int, int, np.ndarray]] = [(-len(sample), 0, -1, 0, np.arange(len(sample)))]
    made = 1
    while len(parts) < leaves and -parts[0][0] > 1:
        _, _, parent, side, rows = heapq.heappop(parts)
        projected, normal = np.zeros(len(rows)), np.zeros(sample.shape[1])
        ends = sample[random.choice(rows, 2, replace=False)]
        for _ in range(4):  # a few steps of two-means from two random vectors
            nearer = ((sample[rows] @ (ends[0] - ends[1])) > (ends[0] @ ends[0] - ends[1] @ ends[1]) / 2)
            if nearer.all() or not nearer.any():
                break
            ends = np.stack([sample[rows[nearer]].mean(axis=0), sample[rows[~nearer]].mean(axis=0)])
        normal = ends[0] - ends[1]
        normal = normal / max(np.linalg.norm(normal), 1e-12)
        projected = sample[rows] @ normal
        offset = float(np.median(projected))
        node = len(normals)
        if parent >= 0:
            children[parent][side] = node
        normals.append(normal)
        offsets.append(offset)
        children.append([0, 0])
        right = projected > offset
        for s, part in enumerate((rows[~right], rows[right])):
            heapq.heappush(parts, (-len(part), made, node, s, part))
            made += 1
    for leaf, (_, _, parent, side, _) in enumerate(parts):
        if parent >= 0:
            children[parent][side] = -1 - leaf
    return Tree(np.array(normals).reshape(-1, sample.shape[1]), np.array(offsets), np.array(children, int).reshape(-1, 2))


def leaves_of(tree: Tree, vectors: np.ndarray) -> np.ndarray:
    """The leaf of every vector."""
    if not len(tree.offsets):
        return np.zeros(len(vectors), int)
    right = vectors @ tree.normals.T > tree.offsets
    at = np.zeros(len(vectors), int)
    while (inner := np.flatnonzero(at >= 0)).size:
        at[inner] = tree.children[at[inner], right[inner, at[inner]].astype(int)]
    return -1 - at


def search_leaves(forest: list[Tree], sizes: np.ndarray, query: np.ndarray, wanted: float) -> list[tuple[int, int]]:
    """Leaves to look into, nearest first over all trees, until they hold ``wanted`` rows."""
    margins = [tree.normals @ query - tree.offsets for tree in forest]
    queue = [(-np.inf, k, 0 if len(tree.offsets) else -1) for k, tree in enumerate(forest)]
    heapq.heapify(queue)
    found, held = [], 0
    while queue and held < wanted:
        far, k, node = heapq.heappop(queue)
        if node < 0:
            found.append((k, -1 - node))
            held += sizes[k, -1 - node]
            continue
        margin = margins[k][node]
        left, right = forest[k].children[node]
        heapq.heappush(queue, (max(far, margin), k, int(left)))
        heapq.heappush(queue, (max(far, -margin), k, int(right)))
    return found


def _file(forest: list[Tree]):
    """Leaves of every vector; the ids that share the vector come along."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _unit(_matrix(batch.column(1)))
            leaves = np.stack([leaves_of(tree, vectors) for tree in forest], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(leaves.astype(np.int32)), pa.list_(pa.int32()))], ["ids", "vector", "leaves"])

    return run


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _route(forest: list[Tree], sizes: np.ndarray, share: float, k: int):
    # A row may be found through every tree, so this many hold k others and the query itself.
    wanted = max(share * sizes[0].sum(), len(forest) * (k + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            found = [search_leaves(forest, sizes, query, wanted) for query in _unit(_matrix(batch.column(1)))]
            rows = np.repeat(np.arange(len(batch)), [len(f) for f in found])
            at = np.array([pair for f in found for pair in f], np.int32)
            picked = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([*picked.columns, pa.array(at[:, 0]), pa.array(at[:, 1])], ["query_id", "vector", "tree", "leaf"])

    return run


def _nearest_in_leaf(k: int):
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(queries) or not len(rows):
            return schema.empty_table()
        asked, held = _unit(_matrix(queries["vector"])), _unit(_matrix(rows["vector"]))
        ids, own, out = rows["ids"].to_pylist(), queries["query_id"].to_pylist(), []
        for first in range(0, len(asked), 256):
            close = asked[first : first + 256] @ held.T
            # One more than k, as the query itself may be among them; equal cosines all stay.
            least = np.partition(close, -min(k + 1, len(held)), axis=1)[:, -min(k + 1, len(held))] - 1e-12
            for i, row in zip(*np.nonzero(close >= least[:, None]), strict=True):
                query = first + int(i)
                score = float(np.einsum("i,i->", asked[query], held[row]))
                out += [(own[query], other, score) for other in ids[row] if other != own[query]]
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), schema, strict=True)], schema=schema) if out else schema.empty_table()

    return run


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
    share: float = SEARCH_SHARE, trees: int = TREES, leaves: int = LEAVES, sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """The ``k`` rows of ``vectors`` found nearest to each row of ``queries`` by cosine.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, nearest first and ties to
    the smaller id. A query looks into leaves that together hold ``share`` times the rows of
    the table; rows found through several trees count each time. It finds ``k`` neighbours
    whenever there are as many other rows. A row is never its own neighbour. Rows whose id or vector is null, or whose vector is all zero or has a null or
    non-finite component, take no part. All vectors must have one length. Other columns are
    ignored, whatever their names.
    """

    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        return rows.filter(F.col("id").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)))

    copies = Window.partitionBy("vector").orderBy("id")
    few = usable(vectors).withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1)
    distinct = stored(few.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).select("ids", "vector"))
    size = distinct.count()
    picked = distinct.filter(F.pmod(F.xxhash64("vector"), F.lit(1_000_000)) < F.lit(int(min(1.0, sample_rows / max(size, 1)) * 1_000_000)))
    sample = np.array([row.vector for row in picked.select("vector").orderBy(F.element_at("ids", 1)).toLocalIterator()])
    forest = [grow_tree(_unit(sample), seed, leaves) for seed in range(trees)] if len(sample) else [Tree(np.zeros((0, 0)), np.zeros(0), np.zeros((0, 2), int))] * trees

    filed = stored(distinct.mapInArrow(_file(forest), "ids array<long>, vector array<double>, leaves array<int>"))
    filed = filed.select("ids", "vector", F.posexplode("leaves").alias("tree", "leaf"))
    sizes = np.zeros((trees, max(leaves, 1)), np.int64)
    for tree, leaf, n in filed.groupBy("tree", "leaf").count().collect():
        sizes[tree, leaf] = n
    chunks = F.element_at(F.array(*(F.lit(int(-(-n // CHUNK_ROWS)) or 1) for n in sizes.ravel())), F.col("tree") * sizes.shape[1] + F.col("leaf") + 1)
    routed = usable(queries).withColumnRenamed("id", "query_id").mapInArrow(_route(forest, sizes, share, k), "query_id long, vector array<double>, tree int, leaf int")
    asked = routed.withColumn("chunk", F.explode(F.sequence(F.lit(0), chunks - 1)))
    held = filed.withColumn("chunk", F.pmod(F.xxhash64("vector"), chunks).cast("int"))
    key = ["tree", "leaf", "chunk"]
    found = asked.groupBy(*key).cogroup(held.groupBy(*key)).applyInArrow(_nearest_in_leaf(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
