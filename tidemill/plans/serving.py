"""Scoring-log jobs: parsed request records, served predictions, outcomes, quality, drift.

The request log is read once per job; copies of a request_id are identical, so they are
removed by a keyed aggregate before parsing. Quality and drift are grouped aggregates
per model and period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators import drift as D
from tidemill.operators.clean import keep_latest
from tidemill.operators.metrics import classification_metrics, confusion_matrix
from tidemill.operators.stats import to_long
from tidemill.sources import requests as R
from tidemill.sources.storage import path_exists, stable_dir, stored
from tidemill.sources.tables import read_table, replace_named, write_table

REQUESTS = "score_requests"
OUTCOMES = "request_outcomes"
RECORD_KEY = ["request_id", "row_pos"]


def unique_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (its copies are identical)."""
    return requests.dropDuplicates(["request_id"])


def parsed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.parse_requests(unique_requests(read_table(spark, data_dir, REQUESTS)))


def request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record of every valid payload (batch read of the log)."""
    return R.explode_records(parsed_requests(spark, data_dir))


def served(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.served_predictions(parsed_requests(spark, data_dir))


def latest_outcome_rows(outcomes: DataFrame) -> DataFrame:
    """Latest observed outcome per record; ties to the greater actual."""
    return keep_latest(outcomes, RECORD_KEY, ["observed_at", "actual"]).select(*RECORD_KEY, "actual", "observed_at")


def matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served predictions that have an observed outcome."""
    outcomes = latest_outcome_rows(read_table(spark, data_dir, OUTCOMES))
    return served(spark, data_dir).join(outcomes, RECORD_KEY)


# ---------------------------------------------------------------- jobs


def served_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged prediction tied to its request record."""
    return served(spark, data_dir)


def latest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest observed outcome of each scored record."""
    return latest_outcome_rows(read_table(spark, data_dir, OUTCOMES))


def drop_duplicate_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome rows with exact repeats removed; corrections stay."""
    return read_table(spark, data_dir, OUTCOMES).distinct()


def classification_metrics_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of logged predictions against outcomes, per model."""
    return classification_metrics(matched(spark, data_dir), "actual", "prediction", by=["model_name"])


def confusion_matrix_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual/predicted pair counts of logged predictions, per model, all four pairs."""
    return confusion_matrix(matched(spark, data_dir), "actual", "prediction", by=["model_name"])


def approx_feature_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of every request feature per model (rank error <= n / accuracy)."""
    long = to_long(request_records(spark, data_dir), R.FEATURE_NAMES, ["model_name"])
    q = long.groupBy("model_name", F.col("column_name").alias("feature")).agg(
        F.count("value").alias("n_values"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return q.select(
        "model_name", "feature", "n_values",
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
    )


def request_features_from_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn model features of request records, built with the state fitted on subscribers."""
    from tidemill.plans import churn

    state = churn.fit_churn_state(read_table(spark, data_dir, churn.SUBSCRIBERS))
    return churn.features(request_records(spark, data_dir), state, key=RECORD_KEY, label=None)


def drift_scores(counts: DataFrame, shares: DataFrame, cuts: DataFrame, preds: DataFrame, period: str, count: Column | None = None) -> DataFrame:
    """Data and prediction drift per model and period outside the baseline."""
    data = D.data_drift(D.feature_psi(counts, shares, cuts, period), period)
    return data.join(D.prediction_drift(preds, period, count=count), ["model_name", period], "left")


def drift_scores_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data and prediction drift of each later day against the model's first week.

    The log is parsed once. The baseline's cuts and shares are kept as the tables
    ``drift_cuts`` and ``drift_shares``.
    """
    parsed = stored(parsed_requests(spark, data_dir))
    first = D.first_days(R.explode_records(parsed))
    recs = stored(D.with_baseline_flag(R.explode_records(parsed), first))
    cuts = replace_named(spark, data_dir, "drift_cuts", D.baseline_cuts(recs, R.FEATURE_NAMES))
    counts = stored(D.bin_counts(recs, cuts, R.FEATURE_NAMES, "day"))
    shares = replace_named(spark, data_dir, "drift_shares", D.baseline_shares(counts))
    preds = stored(D.with_baseline_flag(R.served_predictions(parsed), first))
    scores = drift_scores(counts, shares, cuts, preds, "day")
    return stored(scores.select("model_name", "day", "data_drift_score", "worst_feature", "prediction_drift_score"))


def send_new_alerts(spark: SparkSession, alerts: DataFrame, outbox: str, keys: list[str]) -> None:
    """Deliver alerts by appending them to the table at ``outbox``; those already in it are not sent again."""
    if path_exists(spark, outbox):
        alerts = alerts.join(spark.read.parquet(outbox).select(*keys, "alert"), [*keys, "alert"], "left_anti")
    write_table(alerts, outbox, mode="append")


def drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data drift alerts above 0.1 and prediction drift alerts above 0.2, one row each; each is sent once."""
    alerts = stored(D.alert_rows(drift_scores_daily(spark, data_dir), ["model_name", "day"]))
    send_new_alerts(spark, alerts, stable_dir(spark, data_dir, "alerts", "daily_drift"), ["model_name", "day"])
    return alerts
