"""Releasing a churn model: once it is promoted, it scores the request log and is monitored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.plans import churn_models
from tidemill.plans.tracking import open_model
from tidemill.sources.storage import path_exists, stable_dir
from tidemill.streaming.requests import monitoring_job, score_new_records
from tidemill.streaming.sinks import BatchTables


def score_with_model(spark: SparkSession, data_dir: str, uri: str) -> DataFrame:
    """Score the logged requests for the model name in a ``models:/name/stage`` URI with that saved model.

    Each saved model keeps note of what it has scored, so it scores every record once, however often this runs.
    """
    model, schema, info = open_model(spark, data_dir, uri)

    def score(records: DataFrame) -> DataFrame:
        own = records.where(F.col("model_name") == uri.split("/")[1])
        typed = own.withColumns({f.name: F.col(f.name).cast(f.dataType) for f in schema.fields})
        return churn_models.predict(model, schema, typed).select(
            "request_id", "row_pos", "model_name", F.col("p_churn").alias("probability"), F.col("churn_prediction").cast("int").alias("prediction")
        )

    area = stable_dir(spark, data_dir, "streams", "released_models", info["run_id"])
    scored = BatchTables(spark, area, {"records": "request_id bigint, row_pos int, model_name string, probability double, prediction int"})
    return score_new_records(spark, data_dir, scored, score)


def start_serving(spark: SparkSession, data_dir: str, uri: str) -> None:
    """Start scoring and monitoring for a promoted model. Without a request log there is nothing to start."""
    if path_exists(spark, f"{data_dir.rstrip('/')}/score_requests.parquet"):
        score_with_model(spark, data_dir, uri)
        monitoring_job(spark, data_dir)


def churn_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and register the churn forest; if it is promoted, start scoring and monitoring."""
    return churn_models.churn_lifecycle(spark, data_dir, on_promoted=start_serving)
