"""Whole-table and grouped statistics: counts, moments, exact quantiles, ANOVA F.

All statistics of one step are computed in one aggregate, which Spark splits into a
map-side partial and a final merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.operators.clean import null_if_nan, require_columns
from tidemill.sources.storage import stored


def to_long(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), value: str = "value") -> DataFrame:
    """Unpivot ``cols`` into (by..., column_name, value) rows, value as double."""
    require_columns(df, [*cols, *by])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias(value)) for c in cols])
    return df.select(*by, F.inline(pairs))


def column_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: all rows, present values, mean, sample std, min and max of present values.

    NaN counts as missing. One aggregate over the table, then one row per column.
    """
    require_columns(df, cols)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(cols):
        v = null_if_nan(F.col(c).cast("double"))
        aggs += [
            F.count(v).alias(f"_p{i}"),
            F.avg(v).alias(f"_m{i}"),
            F.stddev_samp(v).alias(f"_s{i}"),
            F.min(v).alias(f"_lo{i}"),
            F.max(v).alias(f"_hi{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("_n").alias("n_rows"),
                F.col(f"_p{i}").alias("n_present"),
                F.col(f"_m{i}").alias("mean"),
                F.col(f"_s{i}").alias("std"),
                F.col(f"_lo{i}").alias("min"),
                F.col(f"_hi{i}").alias("max"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return wide.select(F.inline(rows))


def _rank_targets(counts: DataFrame, keys: list[str], probs: Sequence[float]) -> DataFrame:
    """For each group and probability: the 0-based ranks around p*(n-1) and the fraction."""
    per_p = F.array(*[F.lit(float(p)) for p in probs])
    t = counts.select(*keys, "n", F.explode(per_p).alias("p"))
    h = F.col("p") * (F.col("n") - 1).cast("double")
    return t.select(
        *keys,
        "n",
        "p",
        F.floor(h).cast("long").alias("lo"),
        F.ceil(h).cast("long").alias("hi"),
        (h - F.floor(h)).alias("frac"),
    )


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles by linear interpolation: position p*(n-1) of the sorted values.

    Returns (by..., column_name, n_present, p, value); value is null for an empty group.
    """
    by = list(by)
    keys = by + ["column_name"]
    long = to_long(df, cols, by)
    out = quantiles_of_long(long, keys, probs)
    if by:
        return out
    # Without grouping keys every asked column gets rows, even one with no value at all.
    present = out.select(*keys).distinct()
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    empty = names.join(present, keys, "left_anti").select(
        *keys,
        F.lit(0).cast("long").alias("n_present"),
        F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"),
        F.lit(None).cast("double").alias("value"),
    )
    return out.unionByName(empty)


def quantiles_of_long(long: DataFrame, keys: Sequence[str], probs: Sequence[float], ranges: int = 128) -> DataFrame:
    """Exact quantiles of ``value`` per group ``keys`` of a long frame (see exact_quantiles).

    Equal values are counted first, so ties cost nothing. The distinct values of a group are
    then cut into ``ranges`` ranges. Their counts tell which range holds a wanted rank, and
    only the values of those ranges are sorted. The cuts are approximate and decide where
    the work happens, not the result.
    """
    keys = list(keys)
    present = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    # Read several times below, so the table behind it is not.
    tally = stored(present.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("c")))
    cuts = F.percentile_approx("value", [i / ranges for i in range(1, ranges)], 10 * ranges)
    groups = tally.groupBy(*keys).agg(F.sum("c").alias("n"), cuts.alias("cuts"))
    targets = _rank_targets(groups.drop("cuts"), keys, probs)
    ranged = tally.join(groups.drop("n"), keys).select(
        *keys, "value", "c", F.size(F.filter("cuts", lambda cut: cut < F.col("value"))).alias("range")
    )

    before = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    held = ranged.groupBy(*keys, "range").agg(F.sum("c").alias("held"))
    held = held.withColumn("below", F.coalesce(F.sum("held").over(before), F.lit(0)))
    ranks = targets.select(*keys, F.explode(F.array("lo", "hi")).alias("rank")).distinct()
    wanted = held.join(ranks, keys).where((F.col("rank") >= F.col("below")) & (F.col("rank") < F.col("below") + F.col("held")))

    within = Window.partitionBy(*keys, "range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    inside = ranged.join(wanted.select(*keys, "range", "below").distinct(), [*keys, "range"])
    inside = inside.withColumn("first", F.col("below") + F.coalesce(F.sum("c").over(within), F.lit(0)))
    ranked = inside.drop("below").join(wanted.select(*keys, "range", "rank"), [*keys, "range"])
    ranked = ranked.where((F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("first") + F.col("c")))

    lo = ranked.select(*keys, F.col("rank").alias("lo"), F.col("value").alias("v_lo"))
    hi = ranked.select(*keys, F.col("rank").alias("hi"), F.col("value").alias("v_hi"))
    picked = targets.join(lo, [*keys, "lo"], "left").join(hi, [*keys, "hi"], "left")
    value = F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * F.col("frac")
    value = F.when(F.col("frac") == 0, F.col("v_lo")).otherwise(value)
    return picked.select(*keys, F.col("n").alias("n_present"), "p", value.alias("value"))


def quartiles(df: DataFrame, cols: Sequence[str], **kw) -> DataFrame:
    """Exact Q1, median and Q3 of each column: (column_name, n_present, q1, median, q3)."""
    q = exact_quantiles(df, cols, [0.25, 0.5, 0.75], **kw)
    return q.groupBy("column_name", "n_present").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("q3"),
    )


def quartiles_of(df: DataFrame, col: str) -> tuple[float, float, float] | None:
    """Exact (Q1, median, Q3) of one column as numbers, or None when it has no values."""
    row = quartiles(df, [col]).first()
    if row is None or row["q1"] is None:
        return None
    return row["q1"], row["median"], row["q3"]


def anova_f(df: DataFrame, label: str, cols: Sequence[str]) -> DataFrame:
    """One-way ANOVA F of each feature against the class label.

    Per feature, over the rows where feature and label are present, with c classes:
    F = (SSB / (c - 1)) / (SSW / (n - c)); null when c < 2, n <= c or SSW = 0.
    The per-class count, mean and population variance come from one grouped aggregate,
    so the table is read once whatever the number of features.
    """
    require_columns(df, [label, *cols])
    long = to_long(df.where(F.col(label).isNotNull()), cols, [label]).where(F.col("value").isNotNull())
    per_class = long.groupBy("column_name", label).agg(
        F.count(F.lit(1)).alias("n_c"), F.avg("value").alias("m_c"), F.var_pop("value").alias("v_c")
    )
    w = Window.partitionBy("column_name")
    n = F.sum("n_c").over(w)
    grand = F.sum(F.col("n_c") * F.col("m_c")).over(w) / n
    with_tot = per_class.select(
        "column_name",
        "n_c",
        "m_c",
        "v_c",
        n.alias("n"),
        grand.alias("grand"),
        F.count(F.lit(1)).over(w).alias("c"),
    )
    per_feature = with_tot.groupBy("column_name").agg(
        F.first("n").alias("n"),
        F.first("c").alias("c"),
        F.sum(F.col("n_c") * (F.col("m_c") - F.col("grand")) ** 2).alias("ssb"),
        F.sum(F.col("n_c") * F.col("v_c")).alias("ssw"),
    )
    f = F.when(
        (F.col("c") >= 2) & (F.col("n") > F.col("c")) & (F.col("ssw") > 0),
        (F.col("ssb") / (F.col("c") - 1)) / (F.col("ssw") / (F.col("n") - F.col("c"))),
    )
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, position int")
    return names.join(per_feature.select("column_name", "n", f.alias("f_score")), "column_name", "left").select(
        F.col("column_name").alias("feature"),
        "position",
        "f_score",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_rows"),
    )


def select_k_best(df: DataFrame, label: str, cols: Sequence[str], k: int = 10) -> DataFrame:
    """Rank features by ANOVA F (null last, equal F: later feature first) and mark the top k."""
    scores = anova_f(df, label, cols)
    order = Window.orderBy(F.col("f_score").desc_nulls_last(), F.col("position").desc())
    return scores.select(
        "feature", "f_score", "n_rows", "position", F.row_number().over(order).cast("int").alias("rank")
    ).select("feature", "f_score", "n_rows", "rank", (F.col("rank") <= k).alias("selected"), "position")


def selected_features(scores: DataFrame) -> list[str]:
    """Names of the selected features in their original order (a list of at most k names)."""
    rows = scores.where("selected").orderBy("position").select("feature").collect()
    return [r["feature"] for r in rows]
