"""Training, saving and scoring MLlib models as pipelines with their preprocessing.

A saved model is a folder holding the fitted ``PipelineModel`` (preprocessing SQL,
vector assembly and estimator) and the input schema it expects. Scoring checks a
table's columns against that schema first, then runs ``transform``, which Spark
distributes like any other projection.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LinearSVC, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import IndexToString, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tidemill.operators.clean import no_nulls, require_columns

VECTOR = "features_vec"
#: Train rows that keep one task busy for long enough.
ROWS_A_TASK = 20_000
MODEL_TYPES = ("RandomForest", "LogisticRegression", "SVM")


def assembler(features: Sequence[str], out: str = VECTOR) -> VectorAssembler:
    """Feature columns into one vector; rows are expected to be complete."""
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="keep")


def laid_out(train: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """The rows of ``train`` in equal parts, one for each core if there are enough, with alike rows side by side.

    A fit passes over the rows many times, so every core should hold a share. Neighbours that are alike
    take the same way through a tree, which shortens the passes of a forest.
    """
    sums = [F.struct(F.avg(f).alias("mean"), F.stddev_pop(f).alias("std"), F.regr_r2(F.col(label), F.col(f)).alias("r2")).alias(f) for f in features]
    found = train.agg(F.count(F.lit(1)).alias("_n"), *sums).first()
    parts = min(train.sparkSession.sparkContext.defaultParallelism, -(-found["_n"] // ROWS_A_TASK))
    telling = sorted((f for f in features if found[f].std), key=lambda f: -(found[f].r2 or 0))
    # One whole number orders the rows: for each feature, the most telling first, a cell of half a deviation.
    place = F.lit(0).cast("long")
    for f in telling[:20]:
        cell = F.round(2 * (F.col(f) - found[f].mean) / found[f].std)
        place = place * 8 + F.coalesce(F.greatest(F.lit(-4), F.least(F.lit(3), cell)).cast("long"), F.lit(0)) + 4
    return train.repartition(max(parts, 1)).sortWithinPartitions(place)


def forest_classifier(label: str, trees: int = 100, depth: int = 10, leaf: int = 1, seed: int = 42) -> RandomForestClassifier:
    """Random forest classifier; every parameter set explicitly (Spark's defaults differ).

    Each row's place in every tree is kept from level to level, not looked up from the root again.
    """
    return RandomForestClassifier(
        featuresCol=VECTOR, labelCol=label, numTrees=trees, maxDepth=depth, minInstancesPerNode=leaf,
        featureSubsetStrategy="sqrt", bootstrap=True, maxBins=32, seed=seed, cacheNodeIds=True, checkpointInterval=-1,
    )


def forest_regressor(label: str, trees: int = 100, depth: int = 6, leaf: int = 4, seed: int = 888) -> RandomForestRegressor:
    """Random forest regressor considering every feature at each split."""
    return RandomForestRegressor(
        featuresCol=VECTOR, labelCol=label, numTrees=trees, maxDepth=depth, minInstancesPerNode=leaf,
        featureSubsetStrategy="all", bootstrap=True, maxBins=32, seed=seed,
    )


def logistic(label: str, n_rows: int, c: float = 1.0, family: str = "auto", max_iter: int = 1000, tol: float = 1e-10) -> LogisticRegression:
    """Logistic regression minimising sum of log-losses + ||w||^2 / (2C), intercept free.

    MLlib minimises the mean loss + regParam/2 ||w||^2, so regParam = 1 / (C n) gives
    the same optimum; features are not standardised.
    """
    return LogisticRegression(
        featuresCol=VECTOR, labelCol=label, regParam=1.0 / (c * max(n_rows, 1)), elasticNetParam=0.0,
        standardization=False, fitIntercept=True, family=family, maxIter=max_iter, tol=tol,
    )


class KernelFeatures(Transformer, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Features whose dot products approximate the kernel exp(-gamma ||x - y||^2).

    Each row is compared with a fixed set of landmark rows, and the results are multiplied by
    the inverse root of the landmarks' own kernel matrix (Williams and Seeger, 2001). A missing
    input gives NaN features.
    """

    landmarks = Param(Params._dummy(), "landmarks", "landmark rows, one after the other", TypeConverters.toListFloat)
    whitening = Param(Params._dummy(), "whitening", "matrix for the kernel values, row by row", TypeConverters.toListFloat)
    gamma = Param(Params._dummy(), "gamma", "width of the kernel", TypeConverters.toFloat)

    @classmethod
    def at(cls, points: np.ndarray, features: Sequence[str], gamma: float, out: str = VECTOR) -> KernelFeatures:
        """Features for the landmarks ``points``, one row each; near-repetitions add no feature."""
        size, directions = np.linalg.eigh(np.exp(-gamma * _square_distances(points, points)))
        real = size > 1e-9 * size.max()
        stage = cls()
        return stage._set(
            inputCols=list(features), outputCol=out, gamma=gamma, landmarks=points.ravel().tolist(),
            whitening=(directions[:, real] / np.sqrt(size[real])).ravel().tolist(),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        names, gamma = self.getInputCols(), self.getOrDefault("gamma")
        points = np.array(self.getOrDefault("landmarks")).reshape(-1, len(names))
        whitening = np.array(self.getOrDefault("whitening")).reshape(len(points), -1)

        @F.arrow_udf("array<double>")
        def compare(*columns: pa.Array) -> pa.Array:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False) for c in columns])
            made = np.exp(-gamma * _square_distances(rows, points)) @ whitening
            return pa.ListArray.from_arrays(np.arange(len(made) + 1, dtype=np.int32) * made.shape[1], made.ravel())

        return dataset.withColumn(self.getOutputCol(), array_to_vector(compare(*(F.col(n).cast("double") for n in names))))


def _square_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(axis=1)[:, None] - 2 * x @ y.T + (y * y).sum(axis=1), 0)


def svm_rbf(train: DataFrame, label: str, features: Sequence[str], c: float = 1.0, landmarks: int = 64, seed: int = 42) -> PipelineModel:
    """Fit an RBF-kernel SVM through landmark features and a linear SVM.

    gamma = 1 / (number of features x variance of all feature values), as for the
    usual 'scale' setting; the variance comes from one aggregate over the train rows.
    The landmarks are ``landmarks`` different train rows, picked by a seeded hash.
    """
    values = [F.col(f).cast("double").alias(f) for f in features]
    flat = train.select(F.explode(F.array(*values)).alias("v"))
    stats = flat.agg(F.var_pop("v").alias("var"), F.count(F.lit(1)).alias("n")).first()
    gamma = 1.0 / (len(features) * stats["var"]) if stats["var"] else 1.0
    picked = train.select(*values).distinct().orderBy(F.xxhash64(F.lit(seed), *features), *features).limit(landmarks).collect()
    kernel = KernelFeatures.at(np.array(picked, float), features, gamma)
    ready = kernel.transform(train).select(label, VECTOR).persist()
    n = int(stats["n"]) // max(len(features), 1)
    svc = LinearSVC(featuresCol=VECTOR, labelCol=label, regParam=1.0 / (c * max(n, 1)), standardization=False, maxIter=100)
    fitted = svc.fit(ready)
    ready.unpersist()
    return PipelineModel(stages=[kernel, fitted])


def classifier_pipeline(train: DataFrame, label: str, features: Sequence[str], model_type: str = "RandomForest", **params) -> Pipeline:
    """The pipeline for a named model type; any other name is an error."""
    if model_type not in MODEL_TYPES:
        raise ValueError(f"unknown model_type {model_type!r}; choose one of {MODEL_TYPES}")
    if model_type == "RandomForest":
        return Pipeline(stages=[assembler(features), forest_classifier(label, **params)])
    if model_type == "LogisticRegression":
        return Pipeline(stages=[assembler(features), logistic(label, train.count())])
    raise ValueError("fit SVM models with svm_rbf, which fits as it builds")


def linear_regression(label: str) -> LinearRegression:
    """Ordinary least squares with intercept, solved from the normal equations."""
    return LinearRegression(featuresCol=VECTOR, labelCol=label, solver="normal", regParam=0.0, fitIntercept=True)


def with_prediction(scored: DataFrame, out: str = "prediction") -> DataFrame:
    """Integer prediction column."""
    return scored.withColumn(out, F.col("prediction").cast("int"))


def positive_probability(col: str = "probability") -> F.Column:
    """Probability of class 1 from a probability vector."""
    return vector_to_array(F.col(col))[1]


# ---------------------------------------------------------------- save, load, check


def schema_of(df: DataFrame, cols: Sequence[str]) -> StructType:
    """The part of ``df``'s schema a model needs as input."""
    return StructType([StructField(f.name, f.dataType, True) for f in df.schema.fields if f.name in cols])


def save_model(spark: SparkSession, model: PipelineModel, path: str, input_schema: StructType, meta: dict | None = None) -> None:
    """Store the fitted pipeline and its input schema (and optional metadata) under ``path``."""
    model.write().save(f"{path}/pipeline")
    info = {"input_schema": input_schema.jsonValue(), "meta": meta or {}}
    spark.createDataFrame([(json.dumps(info),)], "info string").coalesce(1).write.text(f"{path}/info")


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, StructType, dict]:
    """The pipeline, input schema and metadata stored under ``path``."""
    info = json.loads(spark.read.text(f"{path}/info").first()[0])
    return PipelineModel.load(f"{path}/pipeline"), StructType.fromJson(info["input_schema"]), info["meta"]


def check_input(df: DataFrame, schema: StructType) -> None:
    """Raise, naming the column, when an input column is missing or has another type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    for f in schema.fields:
        if f.name not in have:
            raise ValueError(f"input column {f.name!r} is missing; the model needs {f.dataType.simpleString()}")
        if have[f.name] != f.dataType:
            raise ValueError(
                f"input column {f.name!r} is {have[f.name].simpleString()}; the model needs {f.dataType.simpleString()}"
            )


def score(model: PipelineModel, schema: StructType, df: DataFrame) -> DataFrame:
    """Check the columns against the saved schema, then transform."""
    check_input(df, schema)
    return model.transform(df)


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with every column of ``cols`` present."""
    require_columns(df, cols)
    return df.where(no_nulls(cols))


def importances(spark: SparkSession, model, features: Sequence[str]) -> DataFrame:
    """Feature importances of a fitted forest: feature, importance, rank (ties: column order)."""
    values = model.featureImportances.toArray().tolist()
    order = sorted(range(len(features)), key=lambda i: (-values[i], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [(f, float(values[i]), rank[i]) for i, f in enumerate(features)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def label_names(model: PipelineModel) -> list[str]:
    """Class names of a pipeline that ends in IndexToString."""
    for st in model.stages:
        if isinstance(st, IndexToString):
            return list(st.getLabels())
    return []
