"""Streaming jobs over the scoring request log and the outcome log.

Each job processes whatever arrived since its last run and stops, so a scheduler can start it every
hour. One stream reads the request log for all jobs: it finds out which requests are new, parses each
payload once and adds the results to a few tables. The other jobs go on from those tables and keep
note of how far they have read. What they keep are sums that later rows only add to, so files may
arrive in any order and however late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.scalars import whole_hour
from tidemill.operators import drift as D
from tidemill.operators.scorecards import predict, staged_scorecards
from tidemill.plans.serving import RECORD_KEY, drift_scores, latest_outcome_rows, send_new_alerts
from tidemill.sources import requests as R
from tidemill.sources.storage import stable_dir, stored
from tidemill.sources.tables import read_table
from tidemill.streaming.sinks import BatchTables, run_batches, table_stream

REQUEST_SCHEMA = (
    "request_id bigint, sent_at timestamp_ntz, received_at timestamp_ntz, model_name string, "
    "customer_id bigint, payload string, response string"
)
OUTCOME_SCHEMA = "request_id bigint, row_pos int, actual int, observed_at timestamp_ntz"
RECORD_SCHEMA = "request_id bigint, row_pos int, sent_at timestamp_ntz, model_name string, customer_id bigint, " + ", ".join(
    f"{name} {kind}" for name, kind in R.FEATURES
)
_WINDOW = "model_name string, window_start timestamp_ntz"
WINDOW_KEY = ["model_name", "window_start"]


def _area(spark: SparkSession, data_dir: str, job: str) -> str:
    return stable_dir(spark, data_dir, "streams", job)


def _sums(*keys: str, of: tuple[str, ...]):
    """Combine rows with equal ``keys`` by adding up the columns ``of``."""
    return lambda df: df.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in of))


# ---------------------------------------------------------------- the request log

_COUNTS = ("requests", "invalid", "records", "late")


def request_tables(spark: SparkSession, data_dir: str) -> BatchTables:
    """What the request log gave so far, each request once.

    ``ids`` are the requests seen, by day of sending; ``records`` those of valid payloads,
    ``quarantine`` the invalid payloads, ``served`` the logged predictions, ``windows`` counts by hour.
    """
    schemas = {
        "ids": "request_id bigint, day date",
        "records": RECORD_SCHEMA,
        "quarantine": "request_id bigint, received_at timestamp_ntz, reason string",
        "served": f"request_id bigint, row_pos int, {_WINDOW}, prediction int",
        "windows": f"{_WINDOW}, " + ", ".join(f"{c} bigint" for c in _COUNTS),
    }
    merge = {"ids": lambda df: df.sort("day"), "windows": _sums(*WINDOW_KEY, of=_COUNTS)}
    return BatchTables(spark, _area(spark, data_dir, "requests"), schemas, merge)


def read_requests(spark: SparkSession, data_dir: str) -> BatchTables:
    """Read what arrived in the request log since the last run.

    Copies of a request are identical, so a copy was sent on the same day: only the ids of the
    days in a batch are looked up, whenever the copy arrives.
    """
    tables = request_tables(spark, data_dir)

    def work(batch: DataFrame) -> dict[str, DataFrame]:
        day = F.to_date("sent_at").alias("day")
        days = [r.day for r in batch.select(day).distinct().collect()]
        seen = tables.read("ids").where(F.col("day").isin(days)).select("request_id")
        new = batch.dropDuplicates(["request_id"]).join(seen, "request_id", "left_anti")
        parsed = stored(R.parse_requests(new).drop("payload"))
        hourly = parsed.select(
            "model_name", whole_hour("sent_at").alias("window_start"), F.lit(1).alias("requests"),
            F.col("reason").isNotNull().cast("int").alias("invalid"),
            F.when(F.col("reason").isNull(), F.size("records")).otherwise(0).alias("records"),
            (F.col("received_at") > F.col("sent_at") + F.expr("INTERVAL 1 HOUR")).cast("int").alias("late"),
        )
        return {
            "ids": parsed.select("request_id", day),
            "records": R.explode_records(parsed),
            "quarantine": R.invalid_requests(parsed),
            "served": R.served_predictions(parsed).withColumn("window_start", whole_hour("sent_at")),
            "windows": tables.merge["windows"](hourly),
        }

    run_batches(table_stream(spark, data_dir, "score_requests", REQUEST_SCHEMA), tables, work)
    return tables


def parse_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of all valid payloads in the log; invalid ones are in ``request_quarantine``."""
    return read_requests(spark, data_dir).read("records")


def request_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose payload could not be used, and why."""
    return request_tables(spark, data_dir).read("quarantine")


def hourly_request_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, invalid payloads, records and late arrivals per model and sending hour, however late they arrive."""
    return _sums(*WINDOW_KEY, of=_COUNTS)(read_requests(spark, data_dir).read("windows"))


# ---------------------------------------------------------------- accuracy

_LABELLED = ("n_predictions", "n_labelled", "n_correct")


def hourly_accuracy_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly accuracy of served predictions against outcomes, however late they come.

    A run looks only at new predictions and at those that new outcomes refer to. It adds to the sums
    of each hour what these predictions count for now, and takes off what they counted for before.
    """
    requests = read_requests(spark, data_dir)
    outcomes = BatchTables(spark, _area(spark, data_dir, "outcomes"), {"outcomes": OUTCOME_SCHEMA})
    run_batches(table_stream(spark, data_dir, "request_outcomes", OUTCOME_SCHEMA), outcomes, lambda batch: {"outcomes": batch})
    hours = BatchTables(
        spark, _area(spark, data_dir, "accuracy"), {"hours": f"{_WINDOW}, " + ", ".join(f"{c} bigint" for c in _LABELLED)},
        {"hours": _sums(*WINDOW_KEY, of=_LABELLED)},
    )
    done, now = hours.progress() or [-1, -1], [requests.last(), outcomes.last()]
    if done != now:
        changes = accuracy_changes(
            requests.read("served", until=done[0]), requests.read("served", after=done[0]),
            outcomes.read("outcomes", until=done[1]), outcomes.read("outcomes", after=done[1]),
        )
        hours.add(hours.last() + 1, {"hours": changes}, tuple(now))
    total = hours.merge["hours"](hours.read("hours"))
    return total.withColumn("accuracy", F.when(F.col("n_labelled") > 0, F.col("n_correct") / F.col("n_labelled")))


def accuracy_changes(served: DataFrame, new_served: DataFrame, outcomes: DataFrame, new_outcomes: DataFrame) -> DataFrame:
    """By how much new predictions and outcomes change the counts of each hour.

    Earlier rows are looked up within the range of the new request ids. Ids grow with time, so that
    leaves out most of the files; if they did not, the result would be the same.
    """
    low, high = new_served.select("request_id").union(new_outcomes.select("request_id")).agg(F.min("request_id"), F.max("request_id")).first()
    near = F.lit(False) if low is None else F.col("request_id").between(low, high)
    outcomes = outcomes.where(near)
    again = served.where(near).join(new_outcomes.select(RECORD_KEY), RECORD_KEY, "left_semi")
    before = again.join(latest_outcome_rows(outcomes), RECORD_KEY, "left").withColumn("sign", F.lit(-1))
    after = again.union(new_served).join(latest_outcome_rows(outcomes.union(new_outcomes)), RECORD_KEY, "left").withColumn("sign", F.lit(1))
    correct = F.coalesce(F.col("actual") == F.col("prediction"), F.lit(False)).cast("int")
    return before.union(after).groupBy(WINDOW_KEY).agg(
        F.sum("sign").alias("n_predictions"),
        F.sum(F.col("sign") * F.col("actual").isNotNull().cast("int")).alias("n_labelled"),
        F.sum(F.col("sign") * correct).alias("n_correct"),
    )


# ---------------------------------------------------------------- scoring

def production_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest Production version of each model name, with its saved scorecard."""
    cards = staged_scorecards(read_table(spark, data_dir, "model_versions"), read_table(spark, data_dir, "saved_models"))
    newest = F.max_by(F.struct("version", "weights", "intercept"), "version")
    return cards.where(F.col("stage") == "Production").groupBy("model_name").agg(newest.alias("_m")).select("model_name", "_m.*")


def scored_tables(spark: SparkSession, data_dir: str) -> BatchTables:
    """The records that the scoring stream has dealt with."""
    schema = "request_id bigint, row_pos int, model_name string, version int, prediction int, reason string"
    return BatchTables(spark, _area(spark, data_dir, "scored"), {"records": schema})


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score parsed request records as they arrive with the Production version of their model.

    Each version scores with the model saved for it. Records without a Production version,
    or whose version cannot score them, go to quarantine with the reason.
    """
    def score(records: DataFrame) -> DataFrame:
        return records.join(production_scorecards(spark, data_dir), "model_name", "left").select(
            "request_id", "row_pos", "model_name", "version", predict(R.FEATURE_NAMES).alias("prediction"),
            F.when(F.col("version").isNull(), "no Production version").when(F.col("weights").isNull(), "no saved model")
            .otherwise("an input of the model is missing").alias("reason"),
        )

    return score_new_records(spark, data_dir, scored_tables(spark, data_dir), score).where(F.col("prediction").isNotNull()).drop("reason")


def score_new_records(spark: SparkSession, data_dir: str, scored: BatchTables, score: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Score the records that ``scored`` lacks and add them to its table ``records``; return all of it."""
    requests = read_requests(spark, data_dir)
    done, now = (scored.progress() or [-1])[0], requests.last()
    if done < now:
        scored.add(scored.last() + 1, {"records": score(requests.read("records", after=done))}, (now,))
    return scored.read("records")


def score_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that the scoring stream could not score, and why."""
    done = scored_tables(spark, data_dir).read("records")
    return done.where(F.col("prediction").isNull()).drop("prediction")


# ---------------------------------------------------------------- monitoring

def monitoring_tables(spark: SparkSession, data_dir: str) -> BatchTables:
    """What monitoring keeps: each model's baseline and, by hour, counts of feature bins and of predictions.

    A model's baseline has a number. Bins counted with the cuts of an earlier baseline no longer apply.
    """
    schemas = {
        "baselines": "model_name string, first_day date, baseline bigint",
        "cuts": "model_name string, column_name string, cuts array<double>, position int, baseline bigint",
        "bins": f"{_WINDOW}, column_name string, bin int, baseline bigint, n bigint",
        "predictions": f"{_WINDOW}, prediction int, n bigint",
    }
    merge = {"bins": _sums(*WINDOW_KEY, "column_name", "bin", "baseline", of=("n",)), "predictions": _sums(*WINDOW_KEY, "prediction", of=("n",))}
    return BatchTables(spark, _area(spark, data_dir, "monitoring"), schemas, merge)


def current_baselines(kept: BatchTables) -> DataFrame:
    """The newest baseline of each model."""
    newest = kept.read("baselines").groupBy("model_name").agg(F.max(F.struct("baseline", "first_day")).alias("b"))
    return newest.select("model_name", "b.first_day", "b.baseline")


def count_new_records(requests: BatchTables, kept: BatchTables) -> None:
    """Add the records that arrived since the last run to the counts that drift is measured by.

    A record of a model's first week, or from before it, changes the baseline. The records of such a
    model are then counted again; of all others, only the new ones are read.
    """
    done, now, number = (kept.progress() or [-1])[0], requests.last(), kept.last() + 1
    if done == now:
        return
    new, known = requests.read("records", after=done), current_baselines(kept)
    settled = F.to_date("sent_at") >= F.date_add("first_day", D.BASELINE_DAYS)
    changed = new.join(known, "model_name", "left").where(~F.coalesce(settled, F.lit(False))).select("model_name").distinct()
    names = [r.model_name for r in changed.collect()]
    again = F.col("model_name").isin(names)

    baselines = known.where(~again)
    cuts = kept.read("cuts").join(baselines, ["model_name", "baseline"], "left_semi")
    records, fresh = new.where(~again), kept.read("baselines").limit(0)
    if names:
        history = requests.read("records", until=now).where(again)
        fresh = stored(D.first_days(history).select("model_name", F.col("_first_day").alias("first_day"), F.lit(number).cast("long").alias("baseline")))
        week = D.with_baseline_flag(history, fresh.withColumnRenamed("first_day", "_first_day").drop("baseline"))
        own = stored(D.baseline_cuts(week, R.FEATURE_NAMES).withColumn("baseline", F.lit(number).cast("long")))
        baselines, records = baselines.union(fresh), records.union(history)
        cuts, new_cuts = cuts.unionByName(own), own
    else:
        new_cuts = cuts.limit(0)
    hourly = records.withColumns({"window_start": whole_hour("sent_at"), "in_baseline": F.lit(False)})
    bins = D.bin_counts(hourly, cuts, R.FEATURE_NAMES, "window_start").join(baselines.select("model_name", "baseline"), "model_name")
    served = requests.read("served", after=done).groupBy(*WINDOW_KEY, "prediction").agg(F.count(F.lit(1)).alias("n"))
    kept.add(number, {"baselines": fresh, "cuts": new_cuts, "bins": bins.withColumnRenamed("_n", "n"), "predictions": served}, (now,))


def monitoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly monitoring of every model after its baseline week: accuracy, drift, alerts.

    A run reads what arrived since the last one and adds it to stored counts. Scores follow from the
    counts alone, for each hour of sending that holds a record. Each alert is sent once.
    """
    accuracy = hourly_accuracy_stream(spark, data_dir)
    kept = monitoring_tables(spark, data_dir)
    count_new_records(request_tables(spark, data_dir), kept)

    baselines = stored(current_baselines(kept))
    first = baselines.select("model_name", F.col("first_day").alias("_first_day"))
    cuts = kept.read("cuts").join(baselines, ["model_name", "baseline"], "left_semi")
    bins = kept.read("bins").join(baselines, ["model_name", "baseline"], "left_semi").withColumnRenamed("n", "_n")
    counts = stored(D.with_baseline_flag(bins, first, ts="window_start"))
    served = D.with_baseline_flag(kept.read("predictions"), first, ts="window_start")
    report = stored(
        drift_scores(counts, D.baseline_shares(counts), cuts, served, "window_start", F.sum("n"))
        .join(accuracy.select(*WINDOW_KEY, "accuracy"), WINDOW_KEY, "left")
        .select(
            *WINDOW_KEY, "accuracy", "data_drift_score", "prediction_drift_score",
            D.alerts_array(F.col("data_drift_score"), F.col("prediction_drift_score")).alias("alerts"),
        )
    )
    alerts = report.select(*WINDOW_KEY, F.explode("alerts").alias("alert"))
    send_new_alerts(spark, alerts, _area(spark, data_dir, "monitoring") + "/alerts", WINDOW_KEY)
    return report
