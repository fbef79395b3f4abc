"""Model quality from predictions: classification counts, metrics and regression errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.operators.rank import store_ranges


def _ratio(num: Column, den: Column) -> Column:
    """num / den, and 0 when den is 0."""
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def classification_metrics(
    df: DataFrame, label: str, pred: str, by: Sequence[str] = (), prefix: str = "", f1_name: str = "f1"
) -> DataFrame:
    """Accuracy, and precision, recall and F1 of class 1, from counts in one aggregate.

    Each ratio is 0 when its denominator is 0.
    """
    y, p = F.col(label), F.col(pred)
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(y == p).alias("_ok"),
        F.count_if((y == 1) & (p == 1)).alias("_tp"),
        F.count_if((y != 1) & (p == 1)).alias("_fp"),
        F.count_if((y == 1) & (p != 1)).alias("_fn"),
    )
    precision = _ratio(F.col("_tp"), F.col("_tp") + F.col("_fp"))
    recall = _ratio(F.col("_tp"), F.col("_tp") + F.col("_fn"))
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(F.lit(0.0))
    return agg.select(
        *by,
        "n_records",
        _ratio(F.col("_ok"), F.col("n_records")).alias(f"{prefix}accuracy"),
        precision.alias(f"{prefix}precision"),
        recall.alias(f"{prefix}recall"),
        f1.alias(f"{prefix}{f1_name}"),
    )


def confusion_matrix(df: DataFrame, label: str, pred: str, by: Sequence[str] = (), classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Counts of each (actual, predicted) pair, every pair of ``classes`` present (0 if none)."""
    counts = df.groupBy(*by, F.col(label).alias("actual"), F.col(pred).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n_records")
    )
    pairs = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(b).alias("predicted")) for a in classes for b in classes])
    grid = df.select(*by).distinct().select(*by, F.inline(pairs)) if by else df.sparkSession.range(1).select(F.inline(pairs))
    return grid.join(counts, [*by, "actual", "predicted"], "left").select(
        *by, F.col("actual").cast("int"), F.col("predicted").cast("int"),
        F.coalesce(F.col("n_records"), F.lit(0)).cast("long").alias("n_records"),
    )


def regression_metrics(df: DataFrame, label: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """MAE, MSE, RMSE and R² = 1 - SSE / SST (null when SST is 0), in one aggregate."""
    err = F.col(label) - F.col(pred)
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("_sst"),
    )
    return agg.select(
        *by, "n_rows", "mae", "mse", F.sqrt("mse").alias("rmse"),
        F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("r2"),
    )


def cutoff_metrics(df: DataFrame, label: str, score: str, by: str) -> DataFrame:
    """Per group ``by``: records, AUC, F1 of class 1 for a score above 0, and the cutoff with the best F1.

    AUC is the share of pairs of a 1 and a 0 in which the 1 scores higher, ties counting half; null
    without such pairs. With 1 predicted from ``cutoff`` on, F1 is ``best_f1``; ties go to the highest
    cutoff. Equal scores are counted first, and running totals are taken by ranges of scores, so a
    group may be of any size.
    """
    ones, zeros = F.sum(F.col(label).cast("long")), F.sum(1 - F.col(label).cast("long"))
    tally = df.groupBy(by, F.col(score).alias("cutoff")).agg(ones.alias("ones"), zeros.alias("zeros"))
    ranged = store_ranges(tally, [F.col(by), F.col("cutoff").desc()])
    down = Window.partitionBy(by, "_range").orderBy(F.desc("cutoff")).rowsBetween(Window.unboundedPreceding, 0)
    higher = Window.partitionBy(by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy(by, "_range").agg(F.sum("ones").alias("a"), F.sum("zeros").alias("b"))
    sums = sums.select(by, "_range", *(F.coalesce(F.sum(c).over(higher), F.lit(0)).alias(c) for c in ("a", "b")))
    above = F.col("cutoff") > 0
    totals = ranged.groupBy(by).agg(
        F.sum("ones").alias("p"), F.sum("zeros").alias("n"), F.sum(F.when(above, F.col("ones")).otherwise(0)).alias("tp"),
        F.sum(F.when(above, F.col("ones") + F.col("zeros")).otherwise(0)).alias("called"),
    )
    # a and b: the ones and zeros that score at least as high.
    at = ranged.withColumns({"_a": F.sum("ones").over(down), "_b": F.sum("zeros").over(down)}).join(sums, [by, "_range"]).join(totals, by)
    at = at.withColumns({"a": F.col("a") + F.col("_a"), "b": F.col("b") + F.col("_b")})
    f1 = 2 * F.col("a") / (F.col("a") + F.col("b") + F.col("p"))
    pairs = F.col("ones").cast("double") * (F.col("n") - F.col("b") + F.col("zeros") / 2)
    found = at.groupBy(by, "p", "n", "tp", "called").agg(F.max(F.struct(f1.alias("f1"), "cutoff")).alias("best"), F.sum(pairs).alias("pairs"))
    return found.select(
        by, (F.col("p") + F.col("n")).alias("n_records"),
        F.when((F.col("p") > 0) & (F.col("n") > 0), F.col("pairs") / F.col("p") / F.col("n")).alias("auc"),
        F.when(F.col("called") + F.col("p") > 0, 2 * F.col("tp") / (F.col("called") + F.col("p"))).otherwise(0.0).alias("current_f1"),
        "best.cutoff", F.col("best.f1").alias("best_f1"),
    )
