"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.sources.storage import stored


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Tie the neighbours ``b`` of every ``a`` to the smallest of them and ``a`` itself.

    The smallest neighbour is an aggregate that is joined back, so the edges of a node with
    very many neighbours are never gathered in one task.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return edges.join(least, "a")


def connected_components(edges: DataFrame, max_steps: int = 60) -> DataFrame:
    """Component of every node that ``edges`` (columns ``a`` and ``b``) mention.

    Returns ``node`` and ``component``, the smallest node it can reach. Edges with a null
    end and from a node to itself say nothing and are skipped; an empty table gives an
    empty result. Each step ties nodes closer to the smallest node of their component;
    the number of steps grows with the logarithm of the graph's size.
    """
    down = stored(
        edges.filter("a is not null and b is not null and a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    before = None
    for _ in range(max_steps):
        both = down.union(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = _to_smallest(large.distinct())
        down = stored(
            small.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(small.select("a", F.col("least").alias("b")))
            .filter("a <> b")
            .distinct()
        )
        state = down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    else:
        raise RuntimeError(f"components are still changing after {max_steps} steps")
    return down.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        down.select("b", "b").distinct()
    )
