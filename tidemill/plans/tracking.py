"""Run history and the models that runs saved, kept below the shared checkpoint folder."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemill.operators import models as M
from tidemill.operators.history import new_history_rows, source_runs
from tidemill.sources.storage import current, path_exists, publish, stable_dir
from tidemill.sources.tables import named_table, write_table

#: Models that are trained at the same time; each is trained by the whole cluster.
TRAINED_AT_ONCE = 4
Item, Result = TypeVar("Item"), TypeVar("Result")
HISTORY_SCHEMA = (
    "run_id string, experiment_id string, kind string, key string, string_value string, "
    "metric_value double, start_time timestamp_ntz"
)


def history_path(spark: SparkSession, data_dir: str) -> str:
    """Folder of the run-history table."""
    return stable_dir(spark, data_dir, "history", "run_records")


def new_run_id() -> str:
    return uuid.uuid4().hex


def train_each(train: Callable[[Item], Result], items: Iterable[Item]) -> list[Result]:
    """``train`` of every item, several at a time, so that small models need not wait for each other."""
    with ThreadPoolExecutor(TRAINED_AT_ONCE) as jobs:
        return list(jobs.map(train, items))


def record_run(
    spark: SparkSession,
    data_dir: str,
    experiment: str,
    params: dict,
    metrics: dict,
    tags: dict | None = None,
    run_id: str | None = None,
) -> str:
    """Append a run's params, metrics and tags as long rows; rows already there are skipped."""
    run_id = run_id or new_run_id()
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(run_id, experiment, "param", k, str(v), None, now) for k, v in params.items()]
    rows += [(run_id, experiment, "metric", k, None, float(v), now) for k, v in metrics.items()]
    rows += [(run_id, experiment, "tag", k, str(v), None, now) for k, v in (tags or {}).items()]
    records = spark.createDataFrame(rows, HISTORY_SCHEMA)
    path = history_path(spark, data_dir)
    existing = spark.read.parquet(path) if path_exists(spark, path) else None
    write_table(new_history_rows(records, existing), path, mode="append")
    return run_id


def save_run_model(
    spark: SparkSession, data_dir: str, experiment: str, run_id: str, model: PipelineModel, schema: StructType, meta: dict
) -> str:
    """Save the model of a run; it becomes the experiment's newest. Returns its URI."""
    M.save_model(spark, model, stable_dir(spark, data_dir, "models", run_id), schema, {**meta, "run_id": run_id})
    publish(spark, stable_dir(spark, data_dir, "experiments", experiment), run_id)
    return f"runs:/{run_id}/model"


def newest_model(spark: SparkSession, data_dir: str, experiment: str) -> str | None:
    """URI of the model saved last in an experiment; None when there is none."""
    run_id = current(spark, stable_dir(spark, data_dir, "experiments", experiment))
    return run_id and f"runs:/{run_id}/model"


def open_model(spark: SparkSession, data_dir: str, uri: str, versions: DataFrame | None = None) -> tuple[PipelineModel, StructType, dict]:
    """Load a saved model by a ``runs:/`` or ``models:/`` URI.

    Registry URIs are looked up in ``versions``, by default the registry as the last job left it.
    """
    if versions is None and uri.startswith("models:/"):
        versions = named_table(spark, data_dir, "model_versions")
    elif versions is None:
        versions = spark.createDataFrame([], "name string, version int, run_id string, stage string")
    run_id = source_runs(spark.createDataFrame([(uri,)], "model_uri string"), versions).first()["source_run_id"]
    path = run_id and stable_dir(spark, data_dir, "models", run_id)
    if not path or not path_exists(spark, f"{path}/info"):
        raise FileNotFoundError(f"no saved model for {uri}")
    return M.load_model(spark, path)
