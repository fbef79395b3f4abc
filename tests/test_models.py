"""Model invariants: better than the majority class, exact save/load, input checks."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemill.operators import models as M
from tidemill.plans import bank, bank_models, churn_models, forecast, species
from tidemill.plans.tracking import newest_model, open_model


def test_churn_lifecycle_and_importances(spark, sf):
    row = churn_models.churn_lifecycle(spark, sf).first()
    test = churn_models.split_rows(spark, sf).where(F.col("split") == "test").where(F.col("churn").isNotNull())
    share = test.agg(F.avg("churn")).first()[0]
    assert row.accuracy >= max(share, 1 - share)
    assert row.promoted == (row.f1 >= 0.75)
    imp = churn_models.feature_importance_churn(spark, sf).collect()
    assert sum(r.importance for r in imp) == pytest.approx(1.0, abs=1e-9)
    assert sorted(r.rank for r in imp) == list(range(1, len(imp) + 1))


def test_round_trip_predicts_the_same_and_checks_schema(spark, sf):
    rows = churn_models.model_round_trip(spark, sf).collect()
    assert len(rows) == churn_models.split_rows(spark, sf).where("split = 'test'").count()
    assert all(r.prediction_before == r.prediction_after for r in rows)
    model, schema, _ = churn_models.churn_model(spark, sf)
    subs = spark.read.parquet(f"{sf}/subscribers.parquet")
    with pytest.raises(ValueError, match="age"):
        M.score(model, schema, subs.drop("age"))
    with pytest.raises(ValueError, match="tenure"):
        M.score(model, schema, subs.withColumn("tenure", F.col("tenure").cast("string")))


def test_species_accuracy_and_prediction_table(spark, sf):
    out = species.species_multiclass(spark, sf).toPandas()
    assert (out.actual_class == out.predicted_class).mean() >= 0.85
    table = species.species_prediction_table(spark, sf)
    assert set(r.predicted_class for r in table.collect()) <= {"vellora", "quintessa", "marrowin"}


def test_logistic_bank_is_the_l2_optimum(spark, sf):
    got = {r.term: r.coefficient for r in bank_models_fit(spark, sf).collect()}
    rows = bank.training_rows(bank.feature_table(spark.read.parquet(f"{sf}/bank_customers.parquet"))).toPandas()
    x = rows[bank.TRAINING_FEATURES].to_numpy(float)
    y = rows["label"].to_numpy(float)
    xa = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(xa.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-xa @ w))
        g = xa.T @ (p - y)
        g[:-1] += w[:-1]
        h = (xa * (p * (1 - p))[:, None]).T @ xa
        h[np.arange(len(w) - 1), np.arange(len(w) - 1)] += 1
        step = np.linalg.solve(h, g)
        w -= step
        if np.abs(step).max() < 1e-14:
            break
    want = dict(zip([*bank.TRAINING_FEATURES, "intercept"], w))
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-4, abs=1e-6)


def bank_models_fit(spark, sf):
    return bank_models.fit_logistic_bank(spark, sf)


def test_landmark_features_give_the_kernel_and_survive_saving(spark, tmp_path):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(20, 3))
    df = spark.createDataFrame(points.tolist(), "a double, b double, c double")
    kernel = M.KernelFeatures.at(points, ["a", "b", "c"], 0.4)
    kernel.save(str(tmp_path / "kernel"))
    for stage in (kernel, M.KernelFeatures.load(str(tmp_path / "kernel"))):
        made = np.array([r[0].toArray() for r in stage.transform(df).select(M.VECTOR).collect()])
        want = np.exp(-0.4 * ((points[:, None] - points[None]) ** 2).sum(axis=2))
        assert np.abs(made @ made.T - want).max() < 1e-6


def test_train_rows_are_shared_out_evenly_with_alike_rows_side_by_side(spark, tmp_path):
    made = spark.range(0, 90_000, 1, 1).select((F.col("id") % 2).alias("label"), (F.col("id") % 7).alias("a"), F.lit(3).alias("b"))
    made.write.parquet(str(tmp_path / "rows"))  # one file, which is read as one part
    ready = M.laid_out(spark.read.parquet(str(tmp_path / "rows")), "label", ["a", "b"])
    parts = ready.rdd.glom().collect()
    assert len(parts) == min(spark.sparkContext.defaultParallelism, 5) and max(map(len, parts)) - min(map(len, parts)) <= 1
    assert all(sum(x.a != y.a for x, y in zip(part, part[1:])) == 6 for part in parts)  # each of the 7 values in one run
    assert sorted(r for part in parts for r in part) == sorted(made.collect())
    assert M.laid_out(made.where("label < 0"), "label", ["a", "b"]).count() == 0


def test_forest_keeps_the_places_of_rows_in_its_trees():
    assert M.forest_classifier("label").getCacheNodeIds()


def test_model_selection_uses_each_customer_once(spark, sf):
    out = bank_models.bank_model_selection(spark, sf).toPandas()
    table = bank.training_rows(bank.feature_table(spark.read.parquet(f"{sf}/bank_customers.parquet")))
    rows = table.toPandas()
    ids = sorted(set(rows.CustomerId), key=lambda i: hashlib.md5(f"42:{i}".encode()).hexdigest())
    fold = rows.CustomerId.map({c: at % 5 for at, c in enumerate(ids)})
    assert len(out) == 15 and (out.n_train + out.n_test == len(rows)).all()
    assert all(n == (fold == f).sum() for f, n in zip(out.fold, out.n_test))
    means = out.groupby("model_type")[["f1", "accuracy"]].mean().sort_values(["f1", "accuracy"])
    assert set(out[out.chosen].model_type) == {means.index[-1]}
    model, schema, meta = open_model(spark, sf, newest_model(spark, sf, bank_models.SELECTION))
    assert meta["model_type"] == means.index[-1] and M.score(model, schema, table).count() == len(rows)


def test_backtest_is_blind_to_the_future(spark, sf, tmp_path):
    before = forecast.demand_backtest(spark, sf).toPandas()
    assert len(before) == 6 and (before.mae <= before.rmse).all()
    last, raw = before.month.max(), spark.read.parquet(f"{sf}/demand_daily.parquet")
    # Rows invented for the test: corrections of old days that arrive once the last month has begun.
    late = raw.where(F.col("date") < F.lit(last)).withColumns({"demand": F.lit(1e6), "loaded_at": F.lit(last).cast(raw.schema["loaded_at"].dataType)})
    raw.union(late).write.parquet(str(tmp_path / "demand_daily.parquet"))
    after = forecast.demand_backtest(spark, str(tmp_path)).toPandas()
    assert list(after.n_train) == list(before.n_train)
    assert after.mae.iloc[-1] < 1e5  # only the first day's previous demand was corrected


def test_unknown_model_type_is_an_error(spark, sf):
    with pytest.raises(ValueError):
        bank_models.bank_train_evaluate(spark, sf, model_type="Boosting")
