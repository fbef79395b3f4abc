"""Merkle manifest of a dataset: one digest for all rows, and a short proof for each of them.

Rows are leaves in order of their id, one tree for each group. The order comes from an index of
bitmaps, not from sorting the rows: the ids of a group are bits of 64-bit words, only words with a
bit are kept, and a directory tells how many ids lie before each. The rank of an id is that number
plus the set bits below its own. A node's rank says which slot of which run it fills, so every run
finds its members by key, and a task reduces a few levels of the tree at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.operators.rank import global_row_number
from tidemill.sources.storage import stored

#: Nodes that share a parent.
FANOUT = 8
#: Levels that one task reduces at once, so it holds ``FANOUT ** LEVELS`` nodes.
LEVELS = 3
GROUP = FANOUT**LEVELS
#: Bits of a word's number that one level of the directory covers; three levels cover all 58.
DIRECTORY_BITS = 20

_NODE = "part string, pos long, n long, digest string"
_STEP = pa.struct([("left", pa.string()), ("right", pa.string())])
_PATH = "array<struct<left:string,right:string>>"
_PROOF = f"subroot string, root string, path {_PATH}"


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values in hex; each is written with its length in bytes, null as ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold_proof(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its way up lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def _parents(nodes: list[str]) -> list[str]:
    return [hashlib.sha256("".join(nodes[i : i + FANOUT]).encode()).hexdigest() for i in range(0, len(nodes), FANOUT)]


def _levels(table: pa.Table) -> list[list[str]]:
    """The nodes of a group and of the levels above them, as many as a tree of ``n`` nodes has."""
    levels, n = [table["digest"].to_pylist()], table["n"][0].as_py()
    while n > 1 and len(levels) <= LEVELS:
        levels.append(_parents(levels[-1]))
        n = -(-n // FANOUT)
    return levels


def _climb(table: pa.Table) -> pa.Table:
    """The one node that a group of up to ``GROUP`` neighbours becomes."""
    table = table.sort_by("pos")
    pos, n = table["pos"][0].as_py(), table["n"][0].as_py()
    return pa.table({"part": table["part"][:1], "pos": [pos // GROUP], "n": [-(-n // GROUP)], "digest": _levels(table)[-1]})


def _descend(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """Siblings on the way up from every node of a group; ``above`` holds the way on from there."""
    nodes = nodes.sort_by("pos")
    levels, further = _levels(nodes)[:-1], above["path"][0].as_py()
    left, right = [], []
    for at in range(len(nodes)):
        for level in levels:
            first = at - at % FANOUT
            left.append("".join(level[first:at]))
            right.append("".join(level[at + 1 : first + FANOUT]))
            at //= FANOUT
        left += [step["left"] for step in further]
        right += [step["right"] for step in further]
    steps = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], fields=list(_STEP))
    size = len(levels) + len(further)
    path = pa.ListArray.from_arrays(pa.array(range(0, size * len(nodes) + 1, size) if size else [0] * (len(nodes) + 1), pa.int32()), steps)
    same = {c: pa.repeat(above[c][0], len(nodes)) for c in ("subroot", "root")}
    kept = [c for c in nodes.column_names if c not in ("n", "group")]
    return pa.table({**{c: nodes[c] for c in kept}, **same, "path": path})


def _reduce(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the stored layers above them, up to one node for each part."""
    layers = [nodes]
    while len(layers) == 1 or (layers[-1].agg(F.max("n")).first()[0] or 0) > 1:
        grouped = layers[-1].select("part", "pos", "n", "digest").groupBy("part", F.floor(F.col("pos") / GROUP).alias("group"))
        layers.append(stored(grouped.applyInArrow(_climb, _NODE)))
    return layers


def _prove(layers: list[DataFrame], proofs: DataFrame) -> DataFrame:
    """Carry the proofs of the top layer's nodes down to those of the lowest layer."""
    for layer in reversed(layers[:-1]):
        extra = "".join(f", {f.name} {f.dataType.simpleString()}" for f in layer.schema if f.name not in ("part", "pos", "n"))
        below = layer.withColumn("group", F.floor(F.col("pos") / GROUP)).groupBy("part", "group")
        proofs = below.cogroup(proofs.groupBy("part", "pos")).applyInArrow(_descend, f"part string, pos long{extra}, {_PROOF}")
    return proofs


def _directory(counts: DataFrame, levels: int = 3) -> DataFrame:
    """Add ``before``: how many rows of the part lie before each ``key``.

    Running totals are taken among the keys that share their upper bits, and those of the upper
    bits are added, so no task sees more than ``2 ** DIRECTORY_BITS`` keys.
    """
    upper = F.shiftright("key", DIRECTORY_BITS) if levels > 1 else F.lit(0).cast("long")
    keyed = counts.withColumn("upper", upper)
    among = Window.partitionBy("part", "upper").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    keyed = keyed.withColumn("before", F.coalesce(F.sum("n").over(among), F.lit(0)))
    if levels == 1:
        return keyed.drop("upper")
    totals = counts.groupBy("part", upper.alias("key")).agg(F.sum("n").alias("n"))
    above = _directory(totals, levels - 1).select("part", F.col("key").alias("upper"), F.col("before").alias("more"))
    return keyed.join(above, ["part", "upper"]).withColumn("before", F.col("before") + F.col("more")).drop("upper", "more")


def _place(rows: DataFrame) -> DataFrame:
    """Add ``pos``, the rank of each row in its part by ``id``, from 0, and ``n``, the part's rows."""
    bit = F.col("id").bitwiseAND(63).cast("int")
    rows = rows.withColumn("key", F.shiftright("id", 6))
    words = stored(_directory(
        rows.groupBy("part", "key").agg(F.count("*").alias("n"), F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    ))
    totals = words.groupBy("part").agg(F.sum("n").alias("n"))
    repeats = F.col("n") > F.bit_count("bits")
    below = F.bit_count(F.call_function("shiftleft", F.col("bits"), 63 - bit)) - 1
    placed = rows.join(words.filter(~repeats).drop("n"), ["part", "key"]).withColumn("pos", F.col("before") + below)
    placed = placed.select(*rows.columns, "pos")
    crowded = words.filter(repeats).select("part", "key", "before")
    if not crowded.isEmpty():
        # A bit cannot tell rows with one id apart. Those of its word are numbered by id and digest.
        order = [F.col(c) for c in ("part", "id", "digest", "row")]
        numbered = stored(global_row_number(rows.join(crowded, ["part", "key"]), order, "number"))
        first = numbered.groupBy("part", "key").agg(F.min("number").alias("first"))
        placed = placed.union(numbered.join(first, ["part", "key"]).withColumn("pos", F.col("before") + F.col("number") - F.col("first")).select(placed.columns))
    return placed.join(totals, "part").drop("key", "row")


def build_manifest(
    docs: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    id_col: str = "doc_id", group_col: str = "lang", carry: Sequence[str] = (),
) -> DataFrame:
    """Digest, roots and proof of every row of ``docs``.

    Returns ``id_col``, the columns ``carry`` and, in a struct ``manifest``, ``leaf`` (the digest of
    ``columns``), ``subroot`` (root of the row's group), ``root`` (of the whole table) and ``path``:
    for each level up to the root, the digests to the ``left`` and ``right`` in the same run.
    ``fold_proof`` leads from a leaf and its path to the root.

    In a group leaves ascend by id; groups ascend by name, null first. Every row is a leaf, repeated
    rows too: those that share an id ascend by digest, and null ids come first. A tree with
    one leaf has that leaf as its root. An empty table gives an empty result.
    """
    rows = stored(docs.select(
        # A null group sorts before all others, the empty name included.
        F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("part"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("id"),
        leaf_digest(*(F.col(c) for c in columns)).alias("digest"),
        F.struct(F.col(id_col), *carry).alias("kept"),
        F.monotonically_increasing_id().alias("row"),
    ))
    layers = _reduce(stored(_place(rows).drop("id")))

    # The groups' roots are the leaves of one more tree, whose proofs go on from theirs.
    numbered = stored(global_row_number(layers[-1].select("part", "digest"), [F.col("part")], "number"))
    size = F.lit(numbered.count()).cast("long")
    upper = _reduce(numbered.select(F.lit("").alias("part"), (F.col("number") - 1).alias("pos"), size.alias("n"), "digest", F.col("part").alias("name")))
    nothing = F.array().cast(_PATH)
    tops = upper[-1].select("part", "pos", F.lit("").alias("subroot"), F.col("digest").alias("root"), nothing.alias("path"))
    tops = _prove(upper, tops).select(F.col("name").alias("part"), F.lit(0).cast("long").alias("pos"), F.col("digest").alias("subroot"), "root", "path")
    return _prove(layers, tops).select("kept.*", F.struct(F.col("digest").alias("leaf"), "subroot", "root", "path").alias("manifest"))
