"""Time-series operators over many series: de-duplicated days, lags, gaps, latest days.

Windows are partitioned by the series key. A daily series holds at most one row per
day, so a window partition is bounded by the length of the calendar it covers,
whatever the total size of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemill.operators.rank import global_row_number, store_ranges
from tidemill.sources.storage import stored


def lag_feature(df: DataFrame, col: str, order_by: str, by: Sequence[str] = (), n: int = 1, out: str | None = None) -> DataFrame:
    """Value of ``col`` ``n`` rows earlier in the series (null before the first rows).

    Without ``by`` the table is one long series. Its rows are numbered by ranges and meet the row
    ``n`` earlier in a join, so no task holds the whole series.
    """
    out = out or f"{col}_lag{n}"
    if by:
        return df.withColumn(out, F.lag(col, n).over(Window.partitionBy(*by).orderBy(order_by)))
    numbered = stored(global_row_number(df, [F.col(order_by)], "_row"))
    earlier = numbered.select((F.col("_row") + n).alias("_row"), F.col(col).alias("_earlier"))
    return numbered.join(earlier, "_row", "left").withColumn(out, F.col("_earlier")).select(*dict.fromkeys([*df.columns, out]))


def backfill(df: DataFrame, col: str, order_by: str, by: Sequence[str] = ()) -> DataFrame:
    """Fill a null with the next present value in the series.

    Without ``by`` the table is one long series. It is cut into ranges; each fills its own gaps, and
    those at its end take the first value of the next range that has one.
    """
    if by:
        w = Window.partitionBy(*by).orderBy(F.col(order_by).desc()).rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumn(col, F.last(col, ignorenulls=True).over(w))
    ranged = store_ranges(df, [F.col(order_by)])
    later = Window.partitionBy("_range").orderBy(F.col(order_by).desc()).rowsBetween(Window.unboundedPreceding, 0)
    filled = ranged.withColumn("_next", F.last(col, ignorenulls=True).over(later))
    # One row for each range.
    edges = ranged.groupBy("_range").agg(F.min_by(col, F.when(F.col(col).isNotNull(), F.col(order_by))).alias("_first"))
    after = Window.orderBy("_range").rowsBetween(1, Window.unboundedFollowing)
    edges = edges.select("_range", F.first("_first", ignorenulls=True).over(after).alias("_edge"))
    return filled.join(F.broadcast(edges), "_range").withColumn(col, F.coalesce("_next", "_edge")).select(*df.columns)


def previous_value(df: DataFrame, col: str, order_by: str, by: Sequence[str], out: str) -> DataFrame:
    """Value of ``col`` at the nearest earlier row of the series; the first row takes its own."""
    w = Window.partitionBy(*by).orderBy(order_by)
    first = F.lag(order_by, 1).over(w).isNull()
    return df.withColumn(out, F.when(first, F.col(col)).otherwise(F.lag(col, 1).over(w)))


def missing_days(days: DataFrame, date: str, by: Sequence[str]) -> DataFrame:
    """Calendar days between each series' first and last date that have no row.

    Returns (by..., date, gap_days) where gap_days is the length of the run of missing
    days the day belongs to. Only the gaps are expanded, never the full calendar.
    """
    distinct = days.select(*by, date).distinct()
    w = Window.partitionBy(*by).orderBy(date)
    with_prev = distinct.withColumn("_prev", F.lag(date, 1).over(w))
    gaps = with_prev.where(F.datediff(F.col(date), F.col("_prev")) > 1).select(
        *by,
        F.explode(F.sequence(F.date_add("_prev", 1), F.date_sub(date, 1))).alias(date),
        (F.datediff(F.col(date), F.col("_prev")) - 1).cast("int").alias("gap_days"),
    )
    return gaps


def latest_rows(df: DataFrame, order_by: str, by: Sequence[str], n: int, out: str = "recency") -> DataFrame:
    """The ``n`` rows with the latest ``order_by`` per series, numbered 1 for the latest.

    Spark plans a per-partition group limit before the shuffle, so at most n rows per
    series and partition move.
    """
    w = Window.partitionBy(*by).orderBy(F.col(order_by).desc())
    return df.withColumn(out, F.row_number().over(w).cast("int")).where(F.col(out) <= n)
