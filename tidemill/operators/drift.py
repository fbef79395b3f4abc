"""Drift of scoring traffic against a baseline period, by population stability index.

Baseline: each model's records of its first seven calendar days. Per feature the cuts
are the baseline's exact deciles (equal cuts merged); a value equal to a cut goes to
the upper bin. With baseline shares p and current shares q per bin, each floored at
1e-6, PSI = sum (q - p) ln(q / p). Everything is grouped by model and period; only
the cut table (models x features x 9 values) is small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.operators.stats import quantiles_of_long, to_long

DECILES = [i / 10 for i in range(1, 10)]
SHARE_FLOOR = 1e-6
BASELINE_DAYS = 7


def first_days(records: DataFrame, ts: str = "sent_at", model: str = "model_name") -> DataFrame:
    """Each model's first day of traffic, at which its baseline begins."""
    return records.groupBy(model).agg(F.min(F.to_date(ts)).alias("_first_day"))


def with_baseline_flag(
    df: DataFrame, first: DataFrame, ts: str = "sent_at", model: str = "model_name", days: int = BASELINE_DAYS
) -> DataFrame:
    """Add ``day`` and ``in_baseline``: the first ``days`` calendar days from the model's first day."""
    return df.withColumn("day", F.to_date(ts)).join(first, model).withColumn(
        "in_baseline", F.col("day") < F.date_add("_first_day", days)
    ).drop("_first_day")


def baseline_cuts(records: DataFrame, features: Sequence[str], model: str = "model_name") -> DataFrame:
    """(model, column_name, position, cuts): merged exact deciles of the baseline values."""
    base = records.where("in_baseline")
    long = to_long(base, features, [model])
    q = quantiles_of_long(long, [model, "column_name"], DECILES)
    pos = F.create_map(*[x for i, f in enumerate(features) for x in (F.lit(f), F.lit(i))])
    return q.groupBy(model, "column_name").agg(
        F.array_distinct(F.array_sort(F.collect_list("value"))).alias("cuts")
    ).withColumn("position", F.element_at(pos, F.col("column_name")))


def bin_index(value: Column, cuts: Column) -> Column:
    """Number of cuts at or below the value: 0 .. len(cuts)."""
    return F.size(F.filter(cuts, lambda c: value >= c))


def _psi(shares: DataFrame, keys: list[str]) -> DataFrame:
    p = F.greatest(F.coalesce(F.col("p"), F.lit(0.0)), F.lit(SHARE_FLOOR))
    q = F.greatest(F.coalesce(F.col("q"), F.lit(0.0)), F.lit(SHARE_FLOOR))
    return shares.groupBy(*keys).agg(F.sum((q - p) * F.log(q / p)).alias("psi"))


def bin_counts(records: DataFrame, cuts: DataFrame, features: Sequence[str], period: str, model: str = "model_name") -> DataFrame:
    """Values per model, period, feature and bin. All drift figures follow from these counts."""
    long = to_long(records, features, [model, period, "in_baseline"]).where(F.col("value").isNotNull())
    binned = long.join(cuts, [model, "column_name"]).withColumn("bin", bin_index(F.col("value"), F.col("cuts")))
    return binned.groupBy(model, period, "in_baseline", "column_name", "bin").agg(F.count(F.lit(1)).alias("_n"))


def _shares(counts: DataFrame, keys: list[str], level: str, out: str) -> DataFrame:
    """Each level's share of the counts of its group."""
    n = counts.groupBy(*keys, level).agg(F.sum("_n").alias("_n"))
    total = n.groupBy(*keys).agg(F.sum("_n").alias("_t"))
    return n.join(total, keys).select(*keys, level, (F.col("_n") / F.col("_t")).alias(out))


def baseline_shares(counts: DataFrame, model: str = "model_name") -> DataFrame:
    """(model, column_name, bin, p): share of each bin in the baseline."""
    return _shares(counts.where("in_baseline"), [model, "column_name"], "bin", "p")


def feature_psi(counts: DataFrame, shares: DataFrame, cuts: DataFrame, period: str, model: str = "model_name") -> DataFrame:
    """PSI of each feature per model and period (periods outside the baseline only)."""
    now = counts.where(~F.col("in_baseline"))
    q = _shares(now, [model, period, "column_name"], "bin", "q")
    grid = cuts.select(model, "column_name", "position", F.explode(F.sequence(F.lit(0), F.size("cuts"))).alias("bin"))
    full = now.select(model, period, "column_name").distinct().join(grid, [model, "column_name"])
    both = full.join(shares, [model, "column_name", "bin"], "left").join(q, [model, period, "column_name", "bin"], "left")
    return _psi(both, [model, period, "column_name", "position"])


def data_drift(feature_scores: DataFrame, period: str, model: str = "model_name") -> DataFrame:
    """Largest feature PSI per model and period, and that feature (ties: first feature)."""
    worst = feature_scores.groupBy(model, period).agg(
        F.max(F.struct("psi", (-F.col("position")).alias("_neg"), "column_name")).alias("w")
    )
    return worst.select(model, period, F.col("w.psi").alias("data_drift_score"), F.col("w.column_name").alias("worst_feature"))


def prediction_drift(
    predictions: DataFrame, period: str, model: str = "model_name", levels: Sequence[int] = (0, 1), count: Column | None = None
) -> DataFrame:
    """PSI of the prediction levels per model and period against the baseline.

    Each row is one prediction; for rows that stand for several, ``count`` adds them up.
    """
    count = F.count(F.lit(1)) if count is None else count
    preds = predictions.where(F.col("prediction").isin(*levels))
    base = preds.where("in_baseline").groupBy(model, "prediction").agg(count.alias("_n"))
    base_tot = base.groupBy(model).agg(F.sum("_n").alias("_t"))
    p = base.join(base_tot, model).select(model, "prediction", (F.col("_n") / F.col("_t")).alias("p"))
    cur = preds.where(~F.col("in_baseline")).groupBy(model, period, "prediction").agg(count.alias("_n"))
    cur_tot = cur.groupBy(model, period).agg(F.sum("_n").alias("_t"))
    q = cur.join(cur_tot, [model, period]).select(model, period, "prediction", (F.col("_n") / F.col("_t")).alias("q"))
    grid = cur_tot.select(model, period, F.explode(F.array(*[F.lit(v) for v in levels])).alias("prediction"))
    shares = grid.join(base_tot.select(model), model).join(p, [model, "prediction"], "left").join(
        q, [model, period, "prediction"], "left"
    )
    return _psi(shares, [model, period]).withColumnRenamed("psi", "prediction_drift_score")


def alerts_array(data_score: Column, prediction_score: Column, data_limit: float = 0.1, prediction_limit: float = 0.2) -> Column:
    """Alert names raised by the two scores (strict limits; a null score raises nothing)."""
    return F.array_compact(
        F.array(
            F.when(data_score > F.lit(data_limit), F.lit("DATA_DRIFT_ALERT")),
            F.when(prediction_score > F.lit(prediction_limit), F.lit("PREDICTION_DRIFT_ALERT")),
        )
    )


def alert_rows(scores: DataFrame, keys: Sequence[str], data_limit: float = 0.1, prediction_limit: float = 0.2) -> DataFrame:
    """One row per raised alert: keys, alert name and the score that passed its limit."""
    pairs = F.array(
        F.struct(F.lit("DATA_DRIFT_ALERT").alias("alert"), F.col("data_drift_score").alias("score"), F.lit(data_limit).alias("limit")),
        F.struct(F.lit("PREDICTION_DRIFT_ALERT").alias("alert"), F.col("prediction_drift_score").alias("score"), F.lit(prediction_limit).alias("limit")),
    )
    return scores.select(*keys, F.inline(pairs)).where(F.col("score") > F.col("limit")).drop("limit")
