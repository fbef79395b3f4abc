"""Run-history and model-registry jobs over the experiments, runs and model_versions tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators import history as H
from tidemill.operators.rank import global_row_number
from tidemill.sources.storage import path_exists, stable_dir, stored
from tidemill.sources.tables import change_named, named_table, read_table, replace_named, write_table

DEFAULT_MODEL = "subscriber-churn-w00"


def run_history_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every metric, param and tag of every run as a long row; appended to the history table.

    Rows already in the history table (same run, kind and key) are not appended again,
    so running the job twice leaves one copy of each row.
    """
    records = H.run_records(read_table(spark, data_dir, "runs"))
    hist_path = stable_dir(spark, data_dir, "history", "run_records")
    existing = spark.read.parquet(hist_path) if path_exists(spark, hist_path) else None
    fresh = H.new_history_rows(records, existing)
    write_table(fresh, hist_path, mode="append")
    return records


def search_experiments(spark: SparkSession, data_dir: str, tag: str | None = "team", value: str | None = "stores-ml") -> DataFrame:
    """Active experiments whose tag has exactly the given value."""
    return H.search_experiments(read_table(spark, data_dir, "experiments"), tag, value)


def experiment_by_name(spark: SparkSession, data_dir: str, name: str = "Default") -> DataFrame:
    """Id and lifecycle stage of the experiment with exactly this name."""
    return H.experiment_by_name(read_table(spark, data_dir, "experiments"), name)


def best_run(spark: SparkSession, data_dir: str, metric: str = "accuracy") -> DataFrame:
    """The run with the highest metric, and its model URI."""
    return H.best_run(read_table(spark, data_dir, "runs"), metric)


def best_run_per_experiment(spark: SparkSession, data_dir: str, metric: str = "accuracy") -> DataFrame:
    """The best run of each experiment by a metric, and its model URI."""
    return H.best_run_per_experiment(
        read_table(spark, data_dir, "runs"), read_table(spark, data_dir, "experiments"), metric
    )


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest registered version of every model name."""
    return H.latest_version(read_table(spark, data_dir, "model_versions"))


def register_model_versions(
    spark: SparkSession, data_dir: str, name: str = DEFAULT_MODEL, versions: DataFrame | None = None
) -> DataFrame:
    """New versions for qualifying finished runs, appended to the registry.

    Starts from ``versions``, by default the stored ``model_versions``, so that a rerun gives
    the same rows; the result replaces the lasting table ``model_versions``. To go on from what
    an earlier job registered, pass ``named_table(spark, data_dir, "model_versions")``.
    """
    versions = read_table(spark, data_dir, "model_versions") if versions is None else versions
    added = stored(H.register_versions(read_table(spark, data_dir, "runs"), versions, name))
    replace_named(spark, data_dir, "model_versions", H.with_versions(versions, added))
    return added


def promote_model(spark: SparkSession, data_dir: str, versions: DataFrame | None = None) -> DataFrame:
    """Promote each model's newest version to Production when its run's F1 reaches 0.75.

    The registry with the new stages replaces the lasting table ``model_versions``; ``versions``
    is as for ``register_model_versions``.
    """
    versions = read_table(spark, data_dir, "model_versions") if versions is None else versions
    decisions = stored(H.promote(versions, read_table(spark, data_dir, "runs")))
    replace_named(spark, data_dir, "model_versions", H.apply_promotions(versions, decisions))
    return decisions


def release_runs(spark: SparkSession, data_dir: str, name: str, numbered: DataFrame) -> None:
    """Register runs, numbered from 1 in ``_n``, under ``name`` and promote the last of them.

    Other jobs may change the registry at the same time; numbers follow on from what they left.
    """

    def change(versions: DataFrame) -> DataFrame:
        added = H.new_versions(numbered, name, H.highest_version(versions, name))
        last = F.col("version") == added.agg(F.max("version")).first()[0]
        return H.with_versions(versions, added.withColumn("stage", F.when(last, H.PRODUCTION).otherwise("None"))).coalesce(1)

    change_named(spark, data_dir, "model_versions", change)


def concurrent_releases(spark: SparkSession, data_dir: str, name: str = DEFAULT_MODEL) -> DataFrame:
    """Release the qualifying runs of every experiment under one name, all experiments at the same time.

    The lasting table ``model_versions`` starts from the stored registry, so a rerun gives as many
    versions again. Returns the run, experiment, version and stage of each released run.
    """
    versions = read_table(spark, data_dir, "model_versions")
    runs = H.version_candidates(read_table(spark, data_dir, "runs"), versions)
    order = [F.col("experiment_id"), F.col("end_time").asc_nulls_first(), F.col("run_id")]
    ranked = stored(global_row_number(runs, order, out="_all"))
    before = ranked.groupBy("experiment_id").agg((F.min("_all") - 1).alias("_before"))
    numbered = stored(ranked.join(before, "experiment_id").withColumn("_n", F.col("_all") - F.col("_before")))
    replace_named(spark, data_dir, "model_versions", versions)

    # One job for each experiment; there are few experiments, however many runs they have.
    experiments = [r.experiment_id for r in before.select("experiment_id").collect()]
    with ThreadPoolExecutor(max(len(experiments), 1)) as jobs:
        list(jobs.map(lambda e: release_runs(spark, data_dir, name, numbered.where(F.col("experiment_id") == e)), experiments))
    released = named_table(spark, data_dir, "model_versions").where(F.col("name") == name)
    return numbered.select("run_id", "experiment_id").join(released, "run_id").select("run_id", "experiment_id", "name", "version", "stage")


def model_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run, experiment and F1 behind every registered version, and whether its model was saved."""
    tables = [read_table(spark, data_dir, t) for t in ("model_versions", "runs", "experiments", "saved_models")]
    return H.model_lineage(*tables)


def sweep_report(spark: SparkSession, data_dir: str, metric: str = "accuracy") -> DataFrame:
    """Mean and best metric of every hyperparameter setting tried in each experiment."""
    return H.sweep_report(read_table(spark, data_dir, "runs"), metric)


def resolve_model(spark: SparkSession, data_dir: str, stage: str = "Production") -> DataFrame:
    """For every model name, its newest version in the given stage."""
    return H.resolve_model(read_table(spark, data_dir, "model_versions"), stage=stage)


def run_tag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mlflow.user tag and model_type param of every run."""
    return H.run_tag_values(read_table(spark, data_dir, "runs"))


# ---------------------------------------------------------------- expected results as SQL (DuckDB)

RUN_HISTORY_RECORDS_SQL = """
SELECT run_id, experiment_id, 'metric' AS kind, e.key AS key, CAST(NULL AS VARCHAR) AS string_value,
       e.value AS metric_value, start_time
FROM (SELECT *, unnest(map_entries(metrics)) AS e FROM runs)
UNION ALL
SELECT run_id, experiment_id, 'param', e.key, e.value, CAST(NULL AS DOUBLE), start_time
FROM (SELECT *, unnest(map_entries(params)) AS e FROM runs)
UNION ALL
SELECT run_id, experiment_id, 'tag', e.key, e.value, CAST(NULL AS DOUBLE), start_time
FROM (SELECT *, unnest(map_entries(tags)) AS e FROM runs)
"""

SEARCH_EXPERIMENTS_SQL = """
SELECT experiment_id, name, tags['team'] AS tag_value, creation_time
FROM experiments WHERE lifecycle_stage = 'active' AND tags['team'] = 'stores-ml'
"""

EXPERIMENT_BY_NAME_SQL = "SELECT experiment_id, name, lifecycle_stage FROM experiments WHERE name = 'Default'"

_METRIC = "CASE WHEN NOT isnan(metrics['{k}']) THEN metrics['{k}'] END"

BEST_RUN_SQL = f"""
SELECT run_id, experiment_id, metric_value, start_time, 'runs:/' || run_id || '/model' AS model_uri
FROM (SELECT *, {_METRIC.format(k='accuracy')} AS metric_value FROM runs)
WHERE metric_value IS NOT NULL
ORDER BY metric_value DESC, start_time DESC, run_id DESC LIMIT 1
"""

BEST_RUN_PER_EXPERIMENT_SQL = f"""
WITH c AS (SELECT *, {_METRIC.format(k='accuracy')} AS metric_value FROM runs),
r AS (SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY metric_value DESC, start_time DESC,
                                   run_id DESC) AS rn
      FROM c WHERE metric_value IS NOT NULL)
SELECT r.experiment_id, e.name, r.run_id, r.metric_value, 'runs:/' || r.run_id || '/model' AS model_uri
FROM r LEFT JOIN experiments e ON r.experiment_id = e.experiment_id WHERE rn = 1
"""

LATEST_VERSION_SQL = """
SELECT name, version, run_id, stage, model_uri FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY version DESC) AS rn FROM model_versions) WHERE rn = 1
"""

_F1 = "coalesce(" + ", ".join(_METRIC.format(k=k) for k in H.F1_KEYS) + ")"

REGISTER_MODEL_VERSIONS_SQL = f"""
WITH c AS (
  SELECT run_id, end_time FROM runs
  WHERE status = 'FINISHED' AND {_F1} >= 0.75 AND run_id NOT IN (SELECT run_id FROM model_versions)
), m AS (SELECT coalesce(max(version), 0) AS m FROM model_versions WHERE name = 'subscriber-churn-w00')
SELECT 'subscriber-churn-w00' AS name,
       CAST(m + row_number() OVER (ORDER BY end_time ASC NULLS LAST, run_id) AS INTEGER) AS version,
       run_id, 'None' AS stage, 'runs:/' || run_id || '/model' AS model_uri
FROM c, m
"""

PROMOTE_MODEL_SQL = f"""
WITH top AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY version DESC) AS rn FROM model_versions)
  WHERE rn = 1
), j AS (
  SELECT t.name, t.version, t.run_id, {_F1.replace("metrics[", "r.metrics[")} AS f1, t.stage
  FROM top t LEFT JOIN runs r ON t.run_id = r.run_id
)
SELECT name, version, run_id, f1, coalesce(f1 >= 0.75, false) AS promoted,
       CASE WHEN f1 >= 0.75 THEN 'Production' ELSE stage END AS stage,
       CASE WHEN f1 >= 0.75 THEN 'models:/' || name || '/Production' END AS uri
FROM j
"""

RESOLVE_MODEL_SQL = """
SELECT name, version, run_id, model_uri FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY version DESC) AS rn
  FROM model_versions WHERE stage = 'Production') WHERE rn = 1
"""

RUN_TAG_VALUES_SQL = "SELECT run_id, status, tags['mlflow.user'] AS user, params['model_type'] AS model_type FROM runs"
