"""Run-history and model-registry queries over ordinary tables.

Experiments, runs and model versions are tables with map columns for tags, params and
metrics. Every operator is a DataFrame query; "best" and "latest" picks are max-over-
struct aggregates or ordered limits, so a hot experiment or model name is combined
map-side instead of gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.operators.rank import global_row_number

# Metric keys that hold a run's F1, in order of preference.
F1_KEYS = ("f1", "f1_score", "test_f1")
PRODUCTION = "Production"


def metric_value(key: str, metrics: str = "metrics") -> Column:
    """The metric ``key`` of a run; null when absent or NaN."""
    v = F.try_element_at(F.col(metrics), F.lit(key))
    return F.when(~F.isnan(v), v)


def first_metric(keys: Sequence[str], metrics: str = "metrics") -> Column:
    """The first of ``keys`` that a run holds with a value other than NaN."""
    return F.coalesce(*[metric_value(k, metrics) for k in keys])


def run_uri(run_id: Column | str, path: str = "model") -> Column:
    """runs:/<run_id>/<path>."""
    r = F.col(run_id) if isinstance(run_id, str) else run_id
    return F.concat(F.lit("runs:/"), r, F.lit(f"/{path}"))


def registry_uri(name: Column | str, stage: str = PRODUCTION) -> Column:
    """models:/<name>/<stage>."""
    n = F.col(name) if isinstance(name, str) else name
    return F.concat(F.lit("models:/"), n, F.lit(f"/{stage}"))


def run_records(runs: DataFrame) -> DataFrame:
    """Long history rows: one per metric, param and tag entry of each run."""
    base = ["run_id", "experiment_id", "start_time"]

    def entries(col: str, kind: str) -> DataFrame:
        ex = runs.select(*base, F.explode(col).alias("key", "value"))
        if kind == "metric":
            sv, mv = F.lit(None).cast("string"), F.col("value").cast("double")
        else:
            sv, mv = F.col("value").cast("string"), F.lit(None).cast("double")
        return ex.select(
            "run_id", "experiment_id", F.lit(kind).alias("kind"), "key",
            sv.alias("string_value"), mv.alias("metric_value"), "start_time",
        )

    return entries("metrics", "metric").unionByName(entries("params", "param")).unionByName(entries("tags", "tag"))


def new_history_rows(records: DataFrame, history: DataFrame | None) -> DataFrame:
    """Records not yet in ``history`` (by run_id, kind and key)."""
    if history is None:
        return records
    return records.join(history.select("run_id", "kind", "key"), ["run_id", "kind", "key"], "left_anti")


def search_experiments(experiments: DataFrame, tag: str | None = None, value: str | None = None) -> DataFrame:
    """Active experiments, optionally only those whose tag equals ``value`` exactly."""
    active = experiments.where(F.col("lifecycle_stage") == "active")
    tag_value = F.try_element_at("tags", F.lit(tag)) if tag else F.lit(None).cast("string")
    if tag:
        active = active.where(tag_value == F.lit(value))
    return active.select("experiment_id", "name", tag_value.alias("tag_value"), "creation_time")


def experiment_by_name(experiments: DataFrame, name: str = "Default") -> DataFrame:
    """The experiment with exactly this name (deleted ones included)."""
    return experiments.where(F.col("name") == F.lit(name)).select("experiment_id", "name", "lifecycle_stage")


def _candidates(runs: DataFrame, metric: str) -> DataFrame:
    return runs.select("*", metric_value(metric).alias("metric_value")).where(F.col("metric_value").isNotNull())


def best_run(runs: DataFrame, metric: str = "accuracy") -> DataFrame:
    """The run with the highest ``metric``; ties to the latest start, then greatest run_id."""
    c = _candidates(runs, metric)
    top = c.orderBy(F.col("metric_value").desc(), F.col("start_time").desc(), F.col("run_id").desc()).limit(1)
    return top.select("run_id", "experiment_id", "metric_value", "start_time", run_uri("run_id").alias("model_uri"))


def best_run_per_experiment(runs: DataFrame, experiments: DataFrame, metric: str = "accuracy") -> DataFrame:
    """The best run of each experiment by ``metric``, with the experiment's name."""
    c = _candidates(runs, metric)
    best = c.groupBy("experiment_id").agg(F.max(F.struct("metric_value", "start_time", "run_id")).alias("b"))
    names = experiments.select("experiment_id", "name")
    return best.join(names, "experiment_id", "left").select(
        "experiment_id", "name", F.col("b.run_id").alias("run_id"), F.col("b.metric_value").alias("metric_value"),
        run_uri("b.run_id").alias("model_uri"),
    )


def latest_version(versions: DataFrame) -> DataFrame:
    """The highest version of every model name, with that version's run, stage and URI."""
    top = versions.groupBy("name").agg(F.max(F.struct("version", "run_id", "stage", "model_uri")).alias("v"))
    return top.select("name", "v.version", "v.run_id", "v.stage", "v.model_uri")


def version_candidates(runs: DataFrame, versions: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Finished runs with F1 at or above ``threshold`` that are registered under no name yet."""
    good = runs.where((F.col("status") == "FINISHED") & (first_metric(F1_KEYS) >= F.lit(threshold)))
    return good.select("run_id", "experiment_id", "end_time").join(versions.select("run_id").distinct(), "run_id", "left_anti")


def highest_version(versions: DataFrame, name: str) -> int:
    """The highest version registered under ``name``; 0 when there is none."""
    return int(versions.where(F.col("name") == F.lit(name)).agg(F.max("version").alias("m")).first()["m"] or 0)


def new_versions(numbered: DataFrame, name: str, top: int) -> DataFrame:
    """Versions of ``name`` after ``top`` for runs numbered from 1 in the column ``_n``."""
    return numbered.select(
        F.lit(name).alias("name"),
        (F.lit(top) + F.col("_n")).cast("int").alias("version"),
        "run_id",
        F.lit("None").alias("stage"),
        run_uri("run_id").alias("model_uri"),
    )


def register_versions(runs: DataFrame, versions: DataFrame, name: str, threshold: float = 0.75) -> DataFrame:
    """New versions for the candidates among ``runs``, numbered after the name's highest version
    in order of end_time then run_id.
    """
    order = [F.col("end_time").asc_nulls_last(), F.col("run_id").asc()]
    numbered = global_row_number(version_candidates(runs, versions, threshold), order, out="_n")
    return new_versions(numbered, name, highest_version(versions, name))


def with_versions(versions: DataFrame, added: DataFrame) -> DataFrame:
    """The registry with ``added`` versions, created now and without tags."""
    return versions.unionByName(added.select(
        "*", F.create_map().cast("map<string,string>").alias("tags"), F.localtimestamp().alias("creation_time")
    ).select(*versions.columns))


def promote(versions: DataFrame, runs: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Evaluate the newest version of each name; promote it when its run's F1 >= threshold."""
    newest = latest_version(versions)
    f1 = runs.select("run_id", first_metric(F1_KEYS).alias("f1"))
    joined = newest.join(f1, "run_id", "left")
    promoted = F.coalesce(F.col("f1") >= F.lit(threshold), F.lit(False))
    return joined.select(
        "name",
        "version",
        "run_id",
        "f1",
        promoted.alias("promoted"),
        F.when(promoted, F.lit(PRODUCTION)).otherwise(F.col("stage")).alias("stage"),
        F.when(promoted, registry_uri("name")).alias("uri"),
    )


def apply_promotions(versions: DataFrame, decisions: DataFrame) -> DataFrame:
    """The registry with the stage of every promoted version set to Production."""
    up = decisions.where("promoted").select("name", "version", F.lit(True).alias("_up"))
    return versions.join(up, ["name", "version"], "left").withColumn(
        "stage", F.when(F.col("_up"), F.lit(PRODUCTION)).otherwise(F.col("stage"))
    ).drop("_up").select(*versions.columns)


def resolve_model(
    versions: DataFrame, name: str | None = None, version: int | None = None, stage: str | None = None
) -> DataFrame:
    """A model by version number, or the newest version in a stage; all names when None."""
    v = versions if name is None else versions.where(F.col("name") == F.lit(name))
    if version is not None:
        return v.where(F.col("version") == F.lit(version)).select("name", "version", "run_id", "model_uri")
    if stage is None:
        raise ValueError("give a version or a stage")
    staged = v.where(F.col("stage") == F.lit(stage))
    top = staged.groupBy("name").agg(F.max(F.struct("version", "run_id", "model_uri")).alias("v"))
    return top.select("name", "v.version", "v.run_id", "v.model_uri")


def run_tag_values(runs: DataFrame, tag: str = "mlflow.user", param: str = "model_type") -> DataFrame:
    """One tag and one param of every run; a missing key or map gives null."""
    return runs.select(
        "run_id",
        "status",
        F.try_element_at("tags", F.lit(tag)).alias("user"),
        F.try_element_at("params", F.lit(param)).alias("model_type"),
    )


def source_runs(uris: DataFrame, versions: DataFrame) -> DataFrame:
    """Add ``source_run_id``: the run whose model the row's ``model_uri`` loads, else null.

    ``runs:/R/path`` names the run; ``models:/N/V`` the version V of N in ``versions``, or the newest
    one in stage V when V is no whole number; ``file:`` URIs the folder before ``/artifacts/``.
    """
    uri = F.col("model_uri")
    name, ref = F.regexp_extract(uri, "^models:/(.+)/([^/]+)$", 1), F.regexp_extract(uri, "^models:/(.+)/([^/]+)$", 2)
    number = F.when(ref.rlike("^[0-9]+$"), ref.try_cast("int"))
    refs = uris.withColumns({"_name": name, "_version": number, "_stage": F.when(~ref.rlike("^[0-9]+$"), ref)})
    numbered = versions.groupBy(F.col("name").alias("_name"), F.col("version").alias("_version")).agg(F.max("run_id").alias("_by_version"))
    staged = versions.groupBy(F.col("name").alias("_name"), F.col("stage").alias("_stage")).agg(
        F.max(F.struct("version", "run_id")).alias("_newest")
    )
    found = refs.join(numbered, ["_name", "_version"], "left").join(staged, ["_name", "_stage"], "left")
    run = (
        F.when(uri.startswith("runs:/"), F.regexp_extract(uri, "^runs:/([^/]+)/.", 1))
        .when(uri.startswith("models:/"), F.coalesce("_by_version", "_newest.run_id"))
        .when(uri.startswith("file:"), F.regexp_extract(uri, "([^/]+)/artifacts/", 1))
    )
    return found.select(*uris.columns, F.nullif(run, F.lit("")).alias("source_run_id"))


def model_lineage(versions: DataFrame, runs: DataFrame, experiments: DataFrame, saved: DataFrame) -> DataFrame:
    """Every registered version with the run, experiment and F1 its URI leads to, and whether a model is saved."""
    traced = source_runs(versions.select("name", "version", "stage", "model_uri"), versions)
    run = runs.select(
        F.col("run_id").alias("source_run_id"), "experiment_id", F.col("status").alias("run_status"), first_metric(F1_KEYS).alias("f1")
    )
    names = experiments.select("experiment_id", F.col("name").alias("experiment_name"))
    models = saved.select(F.col("run_id").alias("source_run_id"), F.lit(True).alias("_saved")).distinct()
    return traced.join(run, "source_run_id", "left").join(names, "experiment_id", "left").join(models, "source_run_id", "left").select(
        "name", "version", "stage", "model_uri", "source_run_id", "experiment_name", "run_status", "f1",
        F.coalesce("_saved", F.lit(False)).alias("has_model"),
    )


def sweep_report(runs: DataFrame, metric: str = "accuracy") -> DataFrame:
    """Per experiment and setting of finished runs: how many, their mean and best ``metric``, the best run.

    Ties for the best go to the latest start, then the greatest run_id. A setting that is no whole
    number is an error.
    """
    def param(key: str) -> Column:
        return F.try_element_at("params", F.lit(key))

    settings = ["experiment_id", "model_type", "n_estimators", "max_depth"]
    tried = runs.where(F.col("status") == "FINISHED").select(
        "experiment_id", param("model_type").alias("model_type"),
        *[F.when(param(k).rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(param(k)).cast("long"))
          .when(param(k).isNotNull(), F.raise_error(F.concat(F.lit(f"{k} is no whole number: "), param(k))).cast("long")).alias(k)
          for k in settings[2:]],
        metric_value(metric).alias("_value"), "start_time", "run_id",
    )
    scored = F.when(F.col("_value").isNotNull(), F.struct("_value", "start_time", "run_id"))
    return tried.groupBy(*settings).agg(
        F.count(F.lit(1)).alias("n_runs"), F.count("_value").alias("n_scored"), F.avg("_value").alias("mean_value"), F.max(scored).alias("_best")
    ).select(*settings, "n_runs", "n_scored", "mean_value", F.col("_best._value").alias("best_value"), F.col("_best.run_id").alias("best_run_id"))
