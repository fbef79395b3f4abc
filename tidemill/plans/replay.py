"""Jobs that judge churn models on logged requests whose outcomes have become known.

One job replays the log through every version that is in use or about to be, the other
trains a new model on older requests and compares it with what was served in the newest week.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidemill.operators import models as M
from tidemill.operators.metrics import classification_metrics, cutoff_metrics
from tidemill.operators.scorecards import card_score, predict, staged_scorecards
from tidemill.plans.churn_models import FOREST
from tidemill.plans.serving import OUTCOMES, RECORD_KEY, latest_outcome_rows, parsed_requests, request_records
from tidemill.plans.tracking import record_run, save_run_model, train_each
from tidemill.sources import requests as R
from tidemill.sources.storage import new_run_dir, stored
from tidemill.sources.tables import read_table, write_table
from tidemill.streaming.requests import production_scorecards

RETRAINING = "churn-retraining"
#: Calendar days of the newest traffic that a retrained model is tested on.
TEST_DAYS = 7


def staged_version_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every Production and Staging version on all labelled records of its model name.

    Each version predicts every record, whichever version served it, so the versions of a name
    can be compared. A version without a model that can score the records has no row.
    """
    outcomes = latest_outcome_rows(read_table(spark, data_dir, OUTCOMES)).select(*RECORD_KEY, "actual")
    labelled = request_records(spark, data_dir).join(outcomes, RECORD_KEY)
    cards = staged_scorecards(read_table(spark, data_dir, "model_versions"), read_table(spark, data_dir, "saved_models"))
    staged = cards.where(F.col("stage").isin("Production", "Staging") & F.col("weights").isNotNull())
    replayed = labelled.join(staged.dropDuplicates(["model_name", "version"]), "model_name").select(
        "model_name", "version", "stage", "actual", predict(R.FEATURE_NAMES).alias("prediction")
    )
    return classification_metrics(replayed.where(F.col("prediction").isNotNull()), "actual", "prediction", ["model_name", "version", "stage"])


def tune_decision_threshold(spark: SparkSession, data_dir: str, gate: float = 0.75) -> DataFrame:
    """The score cutoff at which each Production model has its best F1 on labelled records.

    Tells also how the model does now, with a cutoff of 0, and whether the best F1 passes the ``gate``
    for promotion.
    """
    outcomes = latest_outcome_rows(read_table(spark, data_dir, OUTCOMES)).select(*RECORD_KEY, "actual")
    cards = production_scorecards(spark, data_dir)
    score = F.round(card_score(R.FEATURE_NAMES), 9)
    scored = request_records(spark, data_dir).join(outcomes, RECORD_KEY).join(cards, "model_name").select("model_name", "actual", score.alias("score"))
    found = cutoff_metrics(scored.where(F.col("score").isNotNull()), "actual", "score", "model_name").join(cards.select("model_name", "version"), "model_name")
    columns = ["model_name", "version", "n_records", "auc", "current_f1", "cutoff", "best_f1"]
    return found.select(*columns, (F.col("best_f1") >= gate).alias("passes"))


def outcome_split(records: DataFrame, outcomes: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Labelled records with their model's ``cutoff``, their ``split`` and their ``label``.

    The last ``test_days`` calendar days that end with a labelled record are for testing, with
    the latest outcome as label. Earlier records are for training if an outcome was observed
    before the cutoff, with the latest such outcome as label. Others are left out.
    """
    seen = stored(records.join(outcomes.select(*RECORD_KEY, "observed_at", "actual"), RECORD_KEY))
    last_day = F.max(F.to_date("sent_at"))
    cutoffs = seen.groupBy("model_name").agg(F.date_sub(last_day, test_days - 1).cast("timestamp_ntz").alias("cutoff"))
    outcome = F.struct("observed_at", "actual")
    rows = seen.join(cutoffs, "model_name").groupBy(*records.columns, "cutoff").agg(
        F.max(outcome)["actual"].alias("_latest"),
        F.max(F.when(F.col("observed_at") < F.col("cutoff"), outcome))["actual"].alias("_known"),
    )
    test = F.col("sent_at") >= F.col("cutoff")
    return rows.select(
        *records.columns, "cutoff",
        F.when(test, "test").otherwise("train").alias("split"),
        F.when(test, F.col("_latest")).otherwise(F.col("_known")).alias("label"),
    ).where(F.col("label").isNotNull())


def retrain_on_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new forest per served model on known outcomes; compare it with the served predictions.

    Both are judged on the newest week. Each new model is saved with its input schema, and its
    settings and metrics are recorded as a run. ``new_accuracy`` is null when no outcome was
    known before that week, ``served_accuracy`` when none of its records has a logged prediction.
    """
    parsed = stored(parsed_requests(spark, data_dir))
    split = outcome_split(R.explode_records(parsed), read_table(spark, data_dir, OUTCOMES))
    served = R.served_predictions(parsed).select(*RECORD_KEY, F.struct("prediction").alias("served"))
    labelled = split.join(served, RECORD_KEY, "left")
    area = new_run_dir(spark, data_dir, "retrain_on_outcomes")
    write_table(labelled, area, partition_by=["model_name"])
    rows = spark.read.schema(labelled.schema).parquet(area)

    test = F.col("split") == "test"
    right = F.coalesce(F.col("served.prediction") == F.col("label"), F.lit(False)).cast("int")
    summary = rows.groupBy("model_name").agg(
        F.first("cutoff").alias("cutoff"), F.count_if(~test).alias("n_train"), F.count_if(test).alias("n_test"),
        F.avg(F.when(test & F.col("served").isNotNull(), right)).alias("served_accuracy"),
    )
    def retrain(model: Row) -> tuple[PipelineModel, float] | None:
        return _retrain(rows.where(F.col("model_name") == model.model_name)) if model.n_train else None

    models = summary.collect()  # one row per served model name
    report = []
    for model, trained in zip(models, train_each(retrain, models), strict=True):
        report.append((*model, trained and trained[1]))
        if trained:
            params = {**FOREST, "model": "RandomForest", "model_name": model.model_name, "cutoff": str(model.cutoff)}
            run_id = record_run(spark, data_dir, RETRAINING, params, {"accuracy": trained[1]})
            save_run_model(spark, data_dir, RETRAINING, run_id, trained[0], M.schema_of(rows, R.FEATURE_NAMES), {"features": R.FEATURE_NAMES, "params": FOREST})
    return spark.createDataFrame(
        report, "model_name string, cutoff timestamp_ntz, n_train bigint, n_test bigint, served_accuracy double, new_accuracy double"
    )


def _retrain(rows: DataFrame) -> tuple[PipelineModel, float]:
    """Fit a new model on the train rows of one name; return it with its accuracy on the test rows."""
    inputs = M.assembler(R.FEATURE_NAMES)
    train = M.laid_out(rows.where(F.col("split") == "train").select("label", *R.FEATURE_NAMES), "label", R.FEATURE_NAMES)
    train = inputs.transform(train).select("label", M.VECTOR)
    model = PipelineModel(stages=[inputs, M.forest_classifier("label", **FOREST).fit(train)])
    scored = model.transform(rows.where(F.col("split") == "test"))
    return model, float(scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("int"))).first()[0])
