"""Near-duplicate embeddings: an exact range join of all vectors within an angle of each other.

Unit vectors with cosine c lie sqrt(2 - 2c) apart, so links are pairs within a fixed distance. Every
vector belongs to the cell of its nearest pivot. By the triangle inequality, of two linked vectors
in different cells at least one lies within half that distance of the border between them, and it
visits the other's cell. Each cell then compares its residents with each other and with visitors.

Vectors within half the distance of their pivot are all linked with each other. Such a ball is
counted as a whole: it never compares its members, however many copies it holds, and a vector from
outside is compared with them only if the bounds of the ball leave it open whether they are linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.components import connected_components
from tidemill.sources.storage import stored

#: Rows that pivots are chosen from, at most; every row is compared.
SAMPLE_ROWS = 20_000
#: There is a pivot for so many rows, up to the largest number of pivots.
CELL_ROWS = 4_096
MAX_PIVOTS = 1_024
#: Rows that one task compares at once; larger cells are split into pairs of chunks.
CHUNK_ROWS = 16_384
#: Bounds on distances are widened by this, so that rounding loses no link.
SLACK = 1e-7


@dataclass
class Balls:
    """For each pivot: how many vectors its ball holds, how far they reach, and the node they share."""

    sizes: np.ndarray
    radii: np.ndarray
    nodes: np.ndarray


def choose_pivots(sample: np.ndarray, count: int, reach: float) -> np.ndarray:
    """Up to ``count`` pivots that are not linked with each other, each moved amid the sample's vectors linked with it."""
    pivots, open_ = [], np.ones(len(sample), bool)
    while open_.any() and len(pivots) < count:
        close = sample @ sample[open_.argmax()] >= 1 - reach**2 / 2
        close[open_.argmax()] = True
        pivots.append(sample[close].mean(axis=0))
        open_ &= ~close
    return np.array(pivots)


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows whose vectors have one length, a few thousand at a time, with these vectors scaled to length 1."""
    for batch in batches:
        sizes = pc.list_value_length(batch.column("vector")).to_numpy(zero_copy_only=False)
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            for start in range(0, len(at), 4096):
                rows = batch.take(pa.array(at[start : start + 4096]))
                yield rows, unit_matrix(rows.column("vector"))


def unit_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    vectors = vectors / abs(vectors).max(axis=1, keepdims=True, initial=0)  # squares of huge or tiny values stay finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _squares(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Squared distance of every unit vector from every pivot."""
    return np.maximum(1 + (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T, 0)


def _pivots_of(pivots: dict[int, np.ndarray], size: int) -> np.ndarray:
    """Pivots for vectors of ``size`` components; a size that was not sampled has one cell."""
    return pivots.get(size, np.zeros((1, size)))


def _settle(pivots: dict[int, np.ndarray]):
    """Add the size of each vector, its nearest pivot and the distance to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, vectors in _units(batches):
            squares = _squares(vectors, _pivots_of(pivots, vectors.shape[1]))
            home = squares.argmin(axis=1)
            near = np.sqrt(squares[np.arange(len(home)), home])
            size = np.full(len(home), vectors.shape[1], np.int32)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(size), pa.array(home.astype(np.int32)), pa.array(near)], [*rows.schema.names, "size", "home", "near"])

    return run


def _lists(chosen: np.ndarray) -> pa.Array:
    """For each row of a boolean matrix, the numbers of its true columns."""
    offsets = np.concatenate([[0], np.cumsum(chosen.sum(axis=1))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.nonzero(chosen)[1], pa.int32()))


def _plan(pivots: dict[int, np.ndarray], balls: dict[int, Balls], reach: float):
    """Add where each vector is compared: ``cells`` it visits and ``balls`` it may be linked with.

    ``whole`` are the balls it is linked with throughout, ``sure`` the number of vectors in them and
    in its own ball, and ``node`` stands for it in the graph of links. Of two balls, the members of
    the first look for links with the second.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, vectors in _units(batches):
            own = _pivots_of(pivots, vectors.shape[1])
            ball = balls.get(vectors.shape[1], Balls(np.zeros(len(own), int), np.zeros(len(own)), np.zeros(len(own), int)))
            squares = _squares(vectors, own)
            home, near = (rows.column(c).to_numpy() for c in ("home", "near"))
            at, inside = np.arange(len(home)), near <= reach / 2 - SLACK

            lengths = (own**2).sum(axis=1)
            gaps = np.sqrt(np.maximum(lengths[:, None] + lengths - 2 * own @ own.T, 0))[home]
            # The border between pivots that nearly coincide could be anywhere.
            border = np.where(gaps > 1e-3, (squares - squares[at, home][:, None]) / np.maximum(2 * gaps, 1e-3), 0)
            cells = (border <= reach / 2 + SLACK) & ~inside[:, None]
            cells[at, home] = False

            distance = np.sqrt(squares)
            later = ~inside[:, None] | (np.arange(len(own)) > home[:, None])
            asked = later & (ball.sizes > 0) & (distance - ball.radii <= reach + SLACK)
            whole = asked & (distance + ball.radii <= reach - SLACK)
            sure = whole @ ball.sizes + np.where(inside, ball.sizes[home] - 1, 0)
            node = np.where(inside, ball.nodes[home], rows.column("row").to_numpy())
            columns = [*rows.columns, pa.array(inside), pa.array(node), pa.array(sure), _lists(cells), _lists(asked & ~whole), _lists(whole)]
            yield pa.RecordBatch.from_arrays(columns, [*rows.schema.names, "inside", "node", "sure", "cells", "balls", "whole"])

    return run


def _unite(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of each pair of rows; the label of a row is the first row of its group."""
    while True:
        one, other = labels[a], labels[b]
        if (one == other).all():
            return labels
        np.minimum.at(labels, np.maximum(one, other), np.minimum(one, other))
        while (labels != labels[labels]).any():
            labels = labels[labels]


class Comparison:
    """Links found among the rows of one task: their number for each row, and groups of linked rows."""

    def __init__(self, vectors: np.ndarray, nodes: np.ndarray, least: float):
        self.vectors, self.least = vectors, least
        self.links = np.zeros(len(vectors), np.int64)
        self.labels = np.unique(nodes, return_index=True, return_inverse=True)
        self.labels = self.labels[1][self.labels[2]]

    def between(self, a: np.ndarray, b: np.ndarray, apart=None) -> None:
        """Compare rows ``a`` with rows ``b``, but for pairs that ``apart`` rules out."""
        for start in range(0, len(b), 1024):
            some = b[start : start + 1024]
            linked = self.vectors[a] @ self.vectors[some].T >= self.least
            if apart:
                linked &= ~apart(a, some)
            self.links[a] += linked.sum(axis=1)
            self.links[some] += linked.sum(axis=0)
            # One open link for each row and column at a time: a large group has far more links than rows.
            while (linked := linked & (self.labels[a][:, None] != self.labels[some])).any():
                row, column = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
                self.labels = _unite(self.labels, np.append(a[row], a[linked.argmax(axis=0)[column]]), np.append(some[linked.argmax(axis=1)[row]], some[column]))


def _compare(least: float):
    """Links within one task: residents with each other (not in a ball) and residents with visitors."""

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        unit, first, second = (k.as_py() for k in key[1:])
        nodes, home, chunk, resident = (rows[c].to_numpy() for c in ("node", "home", "chunk", "resident"))
        found = Comparison(unit_matrix(rows["vector"]), nodes, least)
        visits = np.zeros((len(rows), int(home.max()) + 1), bool)
        lists = rows["cells"].combine_chunks()
        visited, by = lists.flatten().to_numpy(), np.repeat(np.arange(len(rows)), pc.list_value_length(lists).fill_null(0))
        visits[by[visited < visits.shape[1]], visited[visited < visits.shape[1]]] = True

        def met(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            """Pairs that also meet in the other one's cell, when that cell comes first and counts them."""
            return visits[a][:, home[b]] & (home[b] < home[a][:, None])

        def are(part: int, lives: bool) -> np.ndarray:
            return np.flatnonzero((chunk == part) & (resident == lives))

        cell = unit % 2 == 0
        found.between(are(first, True), are(second, False), met if cell else None)
        if first != second:
            found.between(are(second, True), are(first, False), met if cell else None)
        if cell:
            _among(found, are(first, True), None if first == second else are(second, True))
        moved = np.flatnonzero((found.links > 0) | (nodes[found.labels] != nodes))
        return pa.table({"row": rows["row"].take(pa.array(moved)), "links": found.links[moved], "a": nodes[moved], "b": nodes[found.labels[moved]]})

    return run


def _among(found: Comparison, some: np.ndarray, others: np.ndarray | None) -> None:
    """Compare residents with residents: of two chunks, or each pair of one."""
    if others is not None:
        return found.between(some, others)
    for start in range(0, len(some), 1024):
        block = some[start : start + 1024]
        found.between(block, some[start + 1024 :])
        found.between(block, block, lambda a, b: a[:, None] >= b)


def _chosen_pivots(rows: DataFrame, reach: float) -> dict[int, np.ndarray]:
    """Pivots for each size of vectors, from a bounded sample."""
    total = rows.count()
    share = int(min(1.0, SAMPLE_ROWS / max(total, 1)) * 1_000_000)
    mixed = F.xxhash64("row", F.lit(11))
    picked = rows.filter(F.pmod(mixed, F.lit(1_000_000)) < share).select("vector", mixed.alias("mixed")).limit(SAMPLE_ROWS).collect()
    by_size: dict[int, list] = {}
    for row in sorted(picked, key=lambda r: r.mixed):
        by_size.setdefault(len(row.vector), []).append(row.vector)
    wanted = {size: -(-len(some) * total // len(picked) // CELL_ROWS) for size, some in by_size.items()}
    return {size: choose_pivots(unit_matrix(pa.array(some)), min(max(wanted[size], 1), MAX_PIVOTS), reach) for size, some in by_size.items()}


def _balls(settled: DataFrame, pivots: dict[int, np.ndarray], reach: float) -> dict[int, Balls]:
    found = settled.filter(F.col("near") <= reach / 2 - SLACK).groupBy("size", "home").agg(F.count("*").alias("n"), F.max("near").alias("radius"), F.min("row").alias("node"))
    balls = {size: Balls(np.zeros(len(own), np.int64), np.zeros(len(own)), np.zeros(len(own), np.int64)) for size, own in pivots.items()}
    for r in found.collect():
        own = balls[r["size"]]
        own.sizes[r.home], own.radii[r.home], own.nodes[r.home] = r.n, r.radius, r.node
    return balls


def _compared(planned: DataFrame, least: float) -> DataFrame:
    """Links found in all cells and balls: their number by row, and pairs of nodes that are joined."""
    def units(column: str, odd: int) -> Column:
        return F.transform(column, lambda i: F.struct((2 * i + odd).alias("unit"), F.lit(False).alias("resident")))

    own = F.struct((2 * F.col("home") + F.col("inside").cast("int")).alias("unit"), F.lit(True).alias("resident"))
    places = planned.select("row", "size", F.explode(F.concat(F.array(own), units("cells", 0), units("balls", 1))).alias("at")).select("row", "size", "at.*")
    # Members of a ball that nobody visits stay at home. At most two units for each pivot remain.
    counts = places.groupBy("size", "unit").agg(F.count("*").alias("n"), F.count_if(~F.col("resident")).alias("visitors"))
    counts = counts.filter("visitors > 0 or unit % 2 = 0").select("size", "unit", F.ceil(F.col("n") / CHUNK_ROWS).cast("int").alias("chunks"))

    placed = planned.select(
        "row", "node", "vector", "size", "home", F.explode(F.concat(F.array(own), units("cells", 0), units("balls", 1))).alias("at"), "cells"
    ).select("row", "node", "vector", "size", "home", "at.*", F.when(F.col("at.resident"), F.col("cells")).alias("cells"))
    placed = placed.join(F.broadcast(counts), ["size", "unit"]).withColumn("chunk", F.pmod(F.xxhash64("row"), F.col("chunks")).cast("int"))
    paired = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    paired = paired.withColumns({"first": F.least("chunk", "other"), "second": F.greatest("chunk", "other")}).drop("other", "chunks")
    return stored(paired.groupBy("size", "unit", "first", "second").applyInArrow(_compare(least), "row long, links long, a long, b long"))


def link_vectors(vectors: DataFrame, min_cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link all vectors whose cosine is at least ``min_cosine``, and group those that links connect.

    Returns for each row ``id_col``, ``n_links`` (other rows linked with it), ``component_id`` (the
    smallest id that links lead to, its own included) and ``kept``, whether that is its own. Vectors
    that are null, empty, all zero, or with a null or non-finite component link with nothing, and
    vectors of different sizes never link. Repeated rows are linked copies. A row without an id can
    have links; alone, it is kept with a null component. Other columns are ignored, whatever
    their names. ``min_cosine`` must be above 0.5.
    """
    reach = float(np.sqrt(2 - 2 * min_cosine))
    kind = "float" if vectors.schema[vector_col].dataType.simpleString() == "array<float>" else "double"
    vector = F.col(vector_col).cast(f"array<{kind}>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = stored(vectors.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"), F.when(usable, vector).alias("vector")
    ))
    valid = rows.filter("vector is not null")
    pivots = _chosen_pivots(valid, reach)
    base = f"row long, id long, vector array<{kind}>, size int, home int, near double"
    settled = stored(valid.mapInArrow(_settle(pivots), base))
    places = "inside boolean, node long, sure long, cells array<int>, balls array<int>, whole array<int>"
    planned = stored(settled.mapInArrow(_plan(pivots, _balls(settled, pivots, reach), reach), f"{base}, {places}"))
    found = _compared(planned, min_cosine)

    # Members of a ball are also linked with the outsiders that are linked with the whole ball.
    outside = planned.select("size", "node", F.explode("whole").alias("home"))
    inside = planned.filter("inside").groupBy("size", "home").agg(F.min("node").alias("ball"))
    joined = outside.join(inside, ["size", "home"]).select(F.col("node").alias("a"), F.col("ball").alias("b"))
    edges = found.select("a", "b").union(joined).filter("a <> b")
    more = outside.groupBy("size", "home").agg(F.count("*").alias("more")).withColumn("inside", F.lit(True))
    links = found.groupBy("row").agg(F.sum("links").alias("links"))
    groups = connected_components(edges)

    counted = planned.select("row", "id", "node", "size", "home", "inside", "sure").join(F.broadcast(more), ["size", "home", "inside"], "left")
    counted = counted.join(links, "row", "left").join(groups, "node", "left").select(
        "id", F.coalesce("component", "node").alias("component"),
        (F.col("sure") + F.coalesce("more", F.lit(0)) + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    least = counted.groupBy("component").agg(F.min("id").alias("component_id"))
    alone = rows.filter("vector is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    done = counted.join(least, "component").select("id", "n_links", "component_id").union(alone)
    return done.select(F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
