"""Churn model jobs: train the forest with its preprocessing, evaluate, register, promote,
score, and check that a saved model predicts exactly as the one in memory.

The saved model takes raw subscriber columns: its first stages are the fitted repair,
scaling, derived columns and indicators written as SQL, so scoring never refits on
the scored rows.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemill.operators import models as M
from tidemill.operators.clean import keep_latest
from tidemill.operators.history import with_versions
from tidemill.operators.metrics import classification_metrics
from tidemill.plans import churn
from tidemill.plans.tracking import new_run_id, newest_model, open_model, record_run, save_run_model
from tidemill.sources.storage import new_run_dir
from tidemill.sources.tables import read_table, replace_named

MODEL_NAME = "subscriber-churn-w00"
EXPERIMENT = "churn-lifecycle"
PROMOTION_F1 = 0.75
FOREST = {"trees": 100, "depth": 10, "leaf": 1, "seed": 42}
PREFIX = "f_"
RAW_INPUTS = ["age", "tenure", "monthly_charges", "total_charges", "contract_type", "payment_method", "tech_support", "online_backup"]


def preprocessing_stages(state: churn.ChurnState) -> list[SQLTransformer]:
    """Fitted feature building as two SQL stages: features, then a completeness flag."""
    exprs = state.feature_exprs()
    build = "SELECT *, " + ", ".join(f"{e} AS {PREFIX}{n}" for n, e in exprs.items()) + " FROM __THIS__"
    flag = " AND ".join(f"{PREFIX}{n} IS NOT NULL" for n in exprs)
    check = f"SELECT *, ({flag}) AS _complete FROM __THIS__"
    return [SQLTransformer(statement=build), SQLTransformer(statement=check)]


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw subscriber rows with the seeded split of the churn split store."""
    return churn.with_split(churn.churn_table(spark, data_dir))


def train_forest(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, StructType, dict]:
    """Fit preprocessing on all subscribers and the forest on complete train rows."""
    subs = churn.churn_table(spark, data_dir)
    state = churn.fit_churn_state(subs)
    prep = preprocessing_stages(state)
    names = [PREFIX + n for n in state.feature_names()]
    train = split_rows(spark, data_dir).where(F.col("split") == "train")
    ready = complete_rows(prep, train)
    asm = M.assembler(names)
    forest = M.forest_classifier("churn", **FOREST).fit(asm.transform(ready))
    meta = {"state": state.to_json(), "features": state.feature_names(), "params": FOREST}
    return PipelineModel(stages=[*prep, asm, forest]), M.schema_of(subs, RAW_INPUTS), meta


def complete_rows(prep: list[SQLTransformer], rows: DataFrame) -> DataFrame:
    """Rows with every feature and the label."""
    return prep[1].transform(prep[0].transform(rows)).where("_complete AND churn IS NOT NULL")


def churn_model(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, StructType, dict]:
    """The churn forest saved last; the first use trains and saves one."""
    uri = newest_model(spark, data_dir, EXPERIMENT)
    if uri is None:
        uri = save_run_model(spark, data_dir, EXPERIMENT, new_run_id(), *train_forest(spark, data_dir))
    return open_model(spark, data_dir, uri)


def predict(model: PipelineModel, schema, rows: DataFrame) -> DataFrame:
    """Probability of churn and prediction (probability > 0.5); null for incomplete rows."""
    scored = M.score(model, schema, rows)
    prob = F.when(F.col("_complete"), M.positive_probability())
    return scored.withColumn("p_churn", prob).withColumn(
        "churn_prediction", F.when(prob.isNotNull(), (prob > 0.5).cast("int"))
    )


def evaluate(spark: SparkSession, data_dir: str, model: PipelineModel, schema: StructType) -> tuple[dict, int, int]:
    """Hold-out metrics and the numbers of complete train and test rows. Only test rows are scored."""
    rows = split_rows(spark, data_dir)
    n_train = complete_rows(model.stages[:2], rows.where(F.col("split") == "train")).count()
    test = rows.where((F.col("split") == "test") & F.col("churn").isNotNull())
    scored = predict(model, schema, test).where(F.col("p_churn").isNotNull())
    m = classification_metrics(scored, "churn", "churn_prediction").first()
    if m is None:
        return dict.fromkeys(("accuracy", "precision", "recall", "f1"), 0.0), n_train, 0
    return {k: float(m[k]) for k in ("accuracy", "precision", "recall", "f1")}, n_train, int(m["n_records"])


def churn_lifecycle(spark: SparkSession, data_dir: str, name: str = MODEL_NAME, on_promoted=None) -> DataFrame:
    """Preprocess, split, fit the forest, evaluate, save, register, promote when F1 >= 0.75.

    Every run trains on the current subscribers. The new version is max(existing versions of
    the name, 0) + 1; the registry with it replaces the lasting table ``model_versions``.
    ``on_promoted(spark, data_dir, uri)`` starts scoring and monitoring, and runs only when
    the model is promoted.
    """
    model, schema, meta = train_forest(spark, data_dir)
    metrics, n_train, n_test = evaluate(spark, data_dir, model, schema)
    versions = read_table(spark, data_dir, "model_versions")
    top = versions.where(F.col("name") == F.lit(name)).agg(F.max("version")).first()[0] or 0
    version = int(top) + 1
    promoted = metrics["f1"] >= PROMOTION_F1
    imp = {f"importance.{r['feature']}": r["importance"] for r in M.importances(spark, model.stages[-1], meta["features"]).collect()}
    run_id = record_run(spark, data_dir, EXPERIMENT, {**FOREST, "model": "RandomForest"}, {**metrics, **imp})
    model_uri = save_run_model(spark, data_dir, EXPERIMENT, run_id, model, schema, meta)
    new_row = spark.createDataFrame(
        [(name, version, run_id, "Production" if promoted else "None", model_uri)],
        "name string, version int, run_id string, stage string, model_uri string",
    )
    replace_named(spark, data_dir, "model_versions", with_versions(versions, new_row))
    uri = f"models:/{name}/Production" if promoted else None
    if promoted and on_promoted is not None:
        on_promoted(spark, data_dir, uri)
    return spark.createDataFrame(
        [(n_train, n_test, metrics["accuracy"], metrics["precision"], metrics["recall"], metrics["f1"], promoted, version, uri)],
        "n_train bigint, n_test bigint, accuracy double, precision double, recall double, f1 double, "
        "promoted boolean, version int, uri string",
    )


def feature_importance_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importances of the churn forest by feature name, rank 1 for the largest."""
    model, _, meta = churn_model(spark, data_dir)
    return M.importances(spark, model.stages[-1], meta["features"])


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the forest just fitted and of its copy saved and loaded, for every test row.

    A row that lacks a feature has no prediction, before or after.
    """
    model, schema, meta = train_forest(spark, data_dir)
    again, schema2, _ = open_model(spark, data_dir, save_run_model(spark, data_dir, EXPERIMENT, new_run_id(), model, schema, meta))
    test = split_rows(spark, data_dir).where(F.col("split") == "test")
    before = predict(model, schema, test).select(*test.columns, F.col("churn_prediction").alias("prediction_before"))
    return predict(again, schema2, before).select(
        "subscriber_id", "prediction_before", F.col("churn_prediction").alias("prediction_after")
    )


def score_batch_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability and prediction for every current subscriber (latest row each)."""
    model, schema, _ = churn_model(spark, data_dir)
    current = keep_latest(churn.churn_table(spark, data_dir), ["subscriber_id"], ["updated_at"])
    scored = predict(model, schema, current)
    return scored.select("subscriber_id", F.col("p_churn").alias("probability"), F.col("churn_prediction").alias("prediction"))


def fit_svm_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """RBF-kernel SVM (landmark features) of churn on the churn features; hold-out quality."""
    out = new_run_dir(spark, data_dir, "fit_svm_churn")
    stored, state = churn.split_store(spark, data_dir, out)
    feats = state.feature_names()
    rows = stored.where(churn.no_null_features(feats))
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    model = M.svm_rbf(train, "churn", feats)
    scored = model.transform(test).withColumn("pred", F.col("prediction").cast("int"))
    m = classification_metrics(scored, "churn", "pred").first()
    n_train = train.count()
    return spark.createDataFrame(
        [(n_train, int(m["n_records"] or 0), float(m["accuracy"]), float(m["precision"]), float(m["recall"]), float(m["f1"]))],
        "n_train bigint, n_test bigint, accuracy double, precision double, recall double, f1 double",
    )
