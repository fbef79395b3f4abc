"""Three-class specimen jobs: multinomial logistic regression, saved and reloaded, and the
table of actual and predicted classes."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.scalars import split_label
from tidemill.functions.text import normalise_label
from tidemill.operators import models as M
from tidemill.operators.clean import no_nulls
from tidemill.plans.tracking import newest_model, open_model, record_run, save_run_model
from tidemill.sources.tables import read_table

MEASUREMENTS = ["sepal_length", "sepal_width", "petal_length", "petal_width"]


def specimen_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specimens with all four measurements, label normalised, split by a seeded hash."""
    s = read_table(spark, data_dir, "specimens").where(no_nulls(MEASUREMENTS))
    return s.withColumn("actual_class", normalise_label("species")).withColumn(
        "split", split_label(42, 0.2, "specimen_id")
    )


def fit_species(rows: DataFrame, n_rows: int) -> PipelineModel:
    """Multinomial logistic regression (C = 1, at most 1000 iterations) with class names."""
    indexer = StringIndexer(inputCol="actual_class", outputCol="_label", stringOrderType="alphabetAsc").fit(rows)
    asm = M.assembler(MEASUREMENTS)
    lr = M.logistic("_label", n_rows, family="multinomial", max_iter=1000).fit(asm.transform(indexer.transform(rows)))
    names = IndexToString(inputCol="prediction", outputCol="predicted_class", labels=list(indexer.labels))
    return PipelineModel(stages=[asm, lr, names])


def _table(scored: DataFrame) -> DataFrame:
    return scored.select("specimen_id", *MEASUREMENTS, "actual_class", "predicted_class")


def species_multiclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save, reload; actual and predicted class of every hold-out specimen.

    The reloaded model must predict as the fitted one; a mismatch is an error.
    """
    rows = specimen_rows(spark, data_dir)
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    fitted = fit_species(train, train.count())
    run_id = record_run(spark, data_dir, "species", {"family": "multinomial", "C": 1.0, "max_iter": 1000}, {})
    uri = save_run_model(
        spark, data_dir, "species", run_id, fitted, M.schema_of(rows, MEASUREMENTS), {"classes": M.label_names(fitted)}
    )
    loaded, schema, _ = open_model(spark, data_dir, uri)
    after = _table(M.score(loaded, schema, test))
    before = fitted.transform(test).select("specimen_id", F.col("predicted_class").alias("_before"))
    differs = after.join(before, "specimen_id").where(F.col("_before") != F.col("predicted_class")).limit(1).count()
    if differs:
        raise RuntimeError("the reloaded species model predicts differently from the fitted one")
    acc = after.agg(F.avg((F.col("actual_class") == F.col("predicted_class")).cast("double"))).first()[0]
    record_run(spark, data_dir, "species", {}, {"accuracy": acc or 0.0}, run_id=run_id)
    return after


def species_prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete specimen with its actual class and the class that the model saved last predicts."""
    if newest_model(spark, data_dir, "species") is None:
        species_multiclass(spark, data_dir)
    model, schema, _ = open_model(spark, data_dir, newest_model(spark, data_dir, "species"))
    return _table(M.score(model, schema, specimen_rows(spark, data_dir)))


def fit_multinomial_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the L2 (C = 1) multinomial logistic regression on all complete rows.

    Intercepts are shifted to sum to zero over classes.
    """
    rows = specimen_rows(spark, data_dir)
    indexer = StringIndexer(inputCol="actual_class", outputCol="_label", stringOrderType="alphabetAsc").fit(rows)
    n = rows.count()
    lr = M.logistic("_label", n, family="multinomial", max_iter=10000, tol=1e-12).fit(
        M.assembler(MEASUREMENTS).transform(indexer.transform(rows))
    )
    w = lr.coefficientMatrix.toArray()
    b = lr.interceptVector.toArray()
    b = b - b.mean()
    data = []
    for k, cls in enumerate(indexer.labels):
        data += [(cls, m, float(w[k, j])) for j, m in enumerate(MEASUREMENTS)]
        data.append((cls, "intercept", float(b[k])))
    return spark.createDataFrame(data, "class string, term string, coefficient double")
