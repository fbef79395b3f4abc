"""Bank churn model jobs: select features, split, train a chosen model type, evaluate,
record the run, validate a saved model on its hold-out rows, register and score."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.scalars import split_label
from tidemill.operators import models as M
from tidemill.operators.history import with_versions
from tidemill.operators.metrics import classification_metrics
from tidemill.operators.rank import global_row_number
from tidemill.operators.stats import select_k_best, selected_features
from tidemill.plans import bank
from tidemill.plans.tracking import history_path, newest_model, open_model, record_run, save_run_model, train_each
from tidemill.sources.storage import stored
from tidemill.sources.tables import read_table, replace_named, stage_csv

MODEL_NAME = "bank-churn-w00"
EXPERIMENT = "bank-churn"
SELECTION = "bank-model-selection"
METRICS = ["accuracy", "precision", "recall", "f1"]
K_BEST = 10
FOLDS = 5
FOREST = {"trees": 100, "depth": 10, "leaf": 1, "seed": 42}


def training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank training rows with the seeded 80/20 split by CustomerId."""
    rows = bank.training_rows(bank.feature_table(read_table(spark, data_dir, bank.BANK_TABLE)))
    return rows.withColumn("split", split_label(42, 0.2, "CustomerId"))


def fit_type(train: DataFrame, features: list[str], model_type: str) -> PipelineModel:
    """Fit one of the three model types with its settings for bank customers."""
    train = M.laid_out(train, "label", features)
    if model_type == "SVM":
        return M.svm_rbf(train, "label", features)
    forest = FOREST if model_type == "RandomForest" else {}
    return M.classifier_pipeline(train, "label", features, model_type, **forest).fit(train)


def train_bank_model(spark: SparkSession, data_dir: str, model_type: str) -> dict:
    """Select, split, fit, evaluate, record and save one bank model. Returns its figures and URI."""
    if model_type not in M.MODEL_TYPES:
        raise ValueError(f"unknown model_type {model_type!r}; choose one of {M.MODEL_TYPES}")
    rows = stored(training_split(spark, data_dir))
    feats = selected_features(select_k_best(rows, "label", bank.TRAINING_FEATURES, K_BEST))
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    forest = FOREST if model_type == "RandomForest" else {}
    model = fit_type(train, feats, model_type)
    scored = model.transform(test).withColumn("pred", F.col("prediction").cast("int"))
    m = classification_metrics(scored, "label", "pred").first()
    metrics = {k: float(m[k]) for k in ("accuracy", "precision", "recall", "f1")}
    params = {"model_type": model_type, "k": K_BEST, "features": ",".join(feats), **forest}
    run_id = record_run(spark, data_dir, EXPERIMENT, params, metrics)
    uri = save_run_model(
        spark, data_dir, EXPERIMENT, run_id, model, M.schema_of(rows, feats), {"features": feats, "model_type": model_type}
    )
    return {"model_type": model_type, "n_train": train.count(), "n_test": int(m["n_records"]), **metrics, "run_id": run_id, "uri": uri}


def bank_train_evaluate(spark: SparkSession, data_dir: str, model_type: str = "RandomForest") -> DataFrame:
    """Train a bank churn classifier and report hold-out accuracy, precision, recall, F1."""
    r = train_bank_model(spark, data_dir, model_type)
    return spark.createDataFrame(
        [(r["model_type"], r["n_train"], r["n_test"], r["accuracy"], r["precision"], r["recall"], r["f1"])],
        "model_type string, n_train bigint, n_test bigint, accuracy double, precision double, recall double, f1 double",
    )


def customer_folds(rows: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Add ``fold``: customers in the order of a seeded hash are dealt to the folds in turn, with all their rows."""
    order = [F.md5(F.concat(F.lit("42:"), F.col("CustomerId").cast("string"))), F.col("CustomerId")]
    dealt = global_row_number(rows.select("CustomerId").distinct(), order, out="_place")
    return rows.join(dealt, "CustomerId").withColumn("fold", ((F.col("_place") - 1) % folds).cast("int")).drop("_place")


def bank_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the three bank classifiers, and train the best on all rows for release.

    The best has the highest mean F1, then the highest mean accuracy. Features are selected anew for
    each fold, from the other folds. Every fit is recorded as a run, and the final model is saved
    with its input schema. A fold without train rows has no model and scores 0.
    """
    rows = stored(customer_folds(bank.training_rows(bank.feature_table(read_table(spark, data_dir, bank.BANK_TABLE)))))
    sizes = {r.fold: r["count"] for r in rows.groupBy("fold").count().collect()}
    total = sum(sizes.values())

    def features_without(fold: int | None) -> list[str]:
        return selected_features(select_k_best(rows if fold is None else rows.where(F.col("fold") != fold), "label", bank.TRAINING_FEATURES, K_BEST))

    def judge(task: tuple[str, int]) -> tuple:
        model_type, fold = task
        if sizes[fold] == total:
            return 0.0, 0.0, 0.0, 0.0
        model = fit_type(rows.where(F.col("fold") != fold), features[fold], model_type)
        scored = model.transform(rows.where(F.col("fold") == fold)).withColumn("pred", F.col("prediction").cast("int"))
        return tuple(classification_metrics(scored, "label", "pred").select(*METRICS).first())

    trained = [fold for fold in sorted(sizes) if sizes[fold] < total]
    features = dict(zip(trained, train_each(features_without, trained), strict=True))
    # Types alternate: a forest keeps the cores busy while the many short passes of the others wait for their sums.
    tasks = [(model_type, fold) for fold in sorted(sizes) for model_type in sorted(M.MODEL_TYPES)]
    results = dict(zip(tasks, train_each(judge, tasks), strict=True))
    for (model_type, fold), found in results.items():
        record_run(spark, data_dir, SELECTION, {"model_type": model_type, "fold": fold}, dict(zip(METRICS, found, strict=True)))

    def mean(model_type: str, metric: str) -> float:
        return sum(results[model_type, fold][METRICS.index(metric)] for fold in sizes) / len(sizes)

    best = None
    if sizes:
        best = max(sorted(M.MODEL_TYPES), key=lambda t: (mean(t, "f1"), mean(t, "accuracy")))
        chosen = features_without(None)
        run_id = record_run(spark, data_dir, SELECTION, {"model_type": best, "features": ",".join(chosen)}, {f"mean_{m}": mean(best, m) for m in METRICS})
        save_run_model(spark, data_dir, SELECTION, run_id, fit_type(rows, chosen, best), M.schema_of(rows, chosen), {"features": chosen, "model_type": best})
    return spark.createDataFrame(
        [(t, fold, total - sizes[fold], sizes[fold], *found, t == best) for (t, fold), found in results.items()],
        "model_type string, fold int, n_train bigint, n_test bigint, accuracy double, precision double, recall double, f1 double, chosen boolean",
    )


def bank_validate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the hold-out rows with the bank model saved last; one-row report, also as CSV.

    The split depends on CustomerId alone, so these are the rows the model was not fitted on.
    The metrics are added to the model's run. A model is trained first when none is saved.
    """
    uri = newest_model(spark, data_dir, EXPERIMENT) or train_bank_model(spark, data_dir, "RandomForest")["uri"]
    model, schema, meta = open_model(spark, data_dir, uri)
    test = training_split(spark, data_dir).where(F.col("split") == "test").withColumnRenamed("label", "target")
    scored = M.score(model, schema, test).withColumn("pred", F.col("prediction").cast("int"))
    report = stored(classification_metrics(scored, "target", "pred", f1_name="f1_score").drop("n_records"))
    row = report.first()
    metrics = {"test_accuracy": row["accuracy"], "test_precision": row["precision"], "test_recall": row["recall"], "test_f1": row["f1_score"]}
    record_run(spark, data_dir, EXPERIMENT, {}, metrics, run_id=meta["run_id"])
    stage_csv(spark, data_dir, "bank_validation_report", report)
    return report


def best_saved_run(spark: SparkSession, data_dir: str) -> str:
    """URI of the recorded bank run with the highest accuracy; ties go to the latest."""
    runs = spark.read.parquet(history_path(spark, data_dir)).where((F.col("experiment_id") == EXPERIMENT) & (F.col("key") == "accuracy"))
    best = runs.orderBy(F.desc("metric_value"), F.desc("start_time"), F.desc("run_id")).first()
    return f"runs:/{best['run_id']}/model"


def bank_release_and_score(spark: SparkSession, data_dir: str, name: str = MODEL_NAME) -> DataFrame:
    """Train and evaluate, register as the next version, load back and score a request batch.

    The request batch is the current bank training rows. Each row is scored by the newly
    registered version (``prediction``) and by the best recorded bank run (``best_run_prediction``).
    """
    result = train_bank_model(spark, data_dir, "RandomForest")
    versions = read_table(spark, data_dir, "model_versions")
    version = int(versions.where(F.col("name") == F.lit(name)).agg(F.max("version")).first()[0] or 0) + 1
    new = spark.createDataFrame([(name, version, result["run_id"], "None", result["uri"])],
                                "name string, version int, run_id string, stage string, model_uri string")
    registry = replace_named(spark, data_dir, "model_versions", with_versions(versions, new))
    uri, best_uri = f"models:/{name}/{version}", best_saved_run(spark, data_dir)
    batch = training_split(spark, data_dir)
    model, schema, _ = open_model(spark, data_dir, uri, registry)
    scored = M.score(model, schema, batch).select(*batch.columns, F.col("prediction").cast("int").alias("_released"))
    best, best_schema, _ = open_model(spark, data_dir, best_uri)
    return M.score(best, best_schema, scored).select(
        "CustomerId", F.lit(name).alias("model_name"), F.lit(version).alias("version"), F.lit(uri).alias("model_uri"),
        F.col("_released").alias("prediction"), F.lit(best_uri).alias("best_run_uri"),
        F.col("prediction").cast("int").alias("best_run_prediction"),
    )


def fit_logistic_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 (C = 1) logistic regression of the bank label on the ten features, all rows."""
    rows = bank.training_rows(bank.feature_table(read_table(spark, data_dir, bank.BANK_TABLE)))
    feats = bank.TRAINING_FEATURES
    n = rows.count()
    model = M.logistic("label", n).fit(M.assembler(feats).transform(rows))
    coefs = model.coefficients.toArray().tolist()
    data = [(f, float(c)) for f, c in zip(feats, coefs)] + [("intercept", float(model.intercept))]
    return spark.createDataFrame(data, "term string, coefficient double")
