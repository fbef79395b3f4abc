"""Global row numbers without gathering the rows in one task.

A window with no PARTITION BY sorts everything in a single task. Here the rows are
range-partitioned on the order keys, numbered inside each range, and shifted by the
row counts of the ranges before them (a side table with one row per range).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.sources.storage import stored


def store_ranges(df: DataFrame, order_by: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """``df`` cut into ranges of the order ``order_by`` and stored; ``_range`` numbers them in that order.

    Spark samples the ranges anew each time it plans them, so they are stored before use.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored(df.repartitionByRange(n, *order_by).withColumn("_range", F.spark_partition_id()))


def global_row_number(
    df: DataFrame, order_by: Sequence[Column], out: str = "row_number", partitions: int | None = None
) -> DataFrame:
    """Add ``out``: 1-based position of each row in the total order ``order_by``.

    ``order_by`` must break every tie, or rows with equal keys are numbered in an
    arbitrary order.
    """
    ranged = store_ranges(df, order_by, partitions)
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_range",
        (F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    local = Window.partitionBy("_range").orderBy(*order_by)
    numbered = ranged.withColumn("_local", F.row_number().over(local))
    return (
        numbered.join(F.broadcast(offsets), "_range")
        .withColumn(out, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_range", "_offset", "_local")
    )


def split_exactly(df: DataFrame, keys: Sequence[str], test_size: str = "0.2", seed: int = 42, out: str = "split") -> DataFrame:
    """Add ``out``: 'test' for exactly ``test_size`` of the rows, rounded up, and 'train' for the others.

    The test rows are those whose hash of ``seed`` and ``keys`` is smallest; the keys must tell all rows
    apart. The largest hash among them is found by counting, first by the upper and then by the lower half of
    its bits, so no task sorts the rows and the driver sees 65,536 counts at most.
    """
    number = F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), *(F.col(k).cast("string") for k in keys))), 1, 8), 16, 10).cast("long")
    hashed = df.select(*keys, number.alias("hash"))
    wanted, start = math.ceil(Fraction(test_size) * df.count()), 0
    for width in (1 << 16, 1):
        near = hashed.where(F.col("hash").between(start, start + width * (1 << 16) - 1))
        counts = near.groupBy(F.floor((F.col("hash") - start) / width).alias("at")).count().orderBy("at").collect()
        for at, n in counts:
            if n >= wanted:
                start += at * width
                break
            wanted -= n
    # Rows with that very hash are told apart by their keys.
    last = hashed.where(F.col("hash") == start).orderBy(*keys).limit(wanted).select(*keys, F.lit(True).alias("_last"))
    marked = df.join(F.broadcast(last), list(keys), "left")
    test = (number < start) | F.coalesce("_last", F.lit(False))
    return marked.withColumn(out, F.when(test, "test").otherwise("train")).select(*df.columns, out)
