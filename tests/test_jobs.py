"""Jobs over small tables built here, with results worked out by hand or by plain loops."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tidemill.operators import drift as D
from tidemill.operators import metrics as E
from tidemill.operators.history import source_runs
from tidemill.plans import bank, bank_models, churn, churn_models, demand, forecast, registry, serving, synthetic
from tidemill.sources import requests as R
from tidemill.sources.tables import named_table, read_csv, read_table, replace_named
from tidemill.streaming import requests as S


def write(df, folder, name):
    df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def test_named_tables_are_replaced_and_survive_a_failed_run(spark, tmp_path):
    area = str(tmp_path)
    replace_named(spark, area, "numbers", spark.range(3))
    with pytest.raises(Exception):
        replace_named(spark, area, "numbers", spark.range(3).select(F.raise_error(F.lit("stop")).alias("id")))
    assert named_table(spark, area, "numbers").count() == 3
    replace_named(spark, area, "numbers", named_table(spark, area, "numbers").where("id > 0"))
    assert named_table(spark, area, "numbers").count() == 2
    with pytest.raises(FileNotFoundError):
        named_table(spark, area, "letters")


def test_staged_csv_keeps_text_and_types(spark, tmp_path):
    names = [' Ann "A", b\n', "Zoë", "NA", "", None, "x\r\ny", "#N/A N/A", "\\"]
    rows = [(i, n, None if i == 2 else i * 10, i / 4 if i else float("nan"), dt.date(2026, 1, i + 1)) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "RowNumber long, Surname string, Age long, Balance double, drop_date date")
    write(df, tmp_path, "bank_customers")
    out = bank.stage_bank_csv(spark, str(tmp_path))
    assert [t for _, t in out.dtypes] == ["bigint", "string", "bigint", "double", "timestamp_ntz"]
    got = {r.RowNumber: r for r in out.collect()}
    assert [got[i].Surname for i in range(8)] == [names[0], "Zoë", None, None, None, "x\r\ny", None, "\\"]
    assert [got[i].Age for i in range(4)] == [0, 10, None, 30]
    assert got[0].Balance is None and got[3].Balance == 0.75
    assert got[1].drop_date == dt.datetime(2026, 1, 2)


def test_csv_numbers_are_told_from_text(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a,b,c,d\n1,1.5,9d,\n-2,3,4,\n,1e3,5,\n")
    out = read_csv(spark, f"{tmp_path}/t.csv")
    assert [t for _, t in out.dtypes] == ["bigint", "double", "string", "string"]


def test_registry_is_stored_under_its_name(spark, sf):
    before = spark.read.parquet(f"{sf}/model_versions.parquet").count()
    added = registry.register_model_versions(spark, sf)
    stored = named_table(spark, sf, "model_versions")
    assert stored.count() == before + added.count() and stored.where("creation_time IS NULL").count() == 0
    decisions = registry.promote_model(spark, sf, stored)
    after = {(r.name, r.version): r.stage for r in named_table(spark, sf, "model_versions").collect()}
    assert len(after) == stored.count()
    assert all(after[r.name, r.version] == r.stage for r in decisions.collect())


def test_uris_lead_to_runs(spark):
    versions = spark.createDataFrame(
        [("m", 1, "a", "Production"), ("m", 2, "b", "Production"), ("m", 3, "c", "None")], "name string, version int, run_id string, stage string"
    )
    want = {
        "runs:/r9/model": "r9", "models:/m/1": "a", "models:/m/Production": "b", "models:/m/Staging": None, "models:/m/7": None,
        "file:///x/r5/artifacts/model": "r5", "s3://x/r5/model": None, None: None,
    }
    got = source_runs(spark.createDataFrame([(u,) for u in want], "model_uri string"), versions)
    assert {r.model_uri: r.source_run_id for r in got.collect()} == want


def test_model_lineage_has_every_version(spark, sf):
    out = registry.model_lineage(spark, sf)
    assert out.count() == spark.read.parquet(f"{sf}/model_versions.parquet").count()
    assert out.where("has_model AND source_run_id IS NULL").count() == 0 < out.where("has_model").count()


def test_sweep_report(spark, tmp_path):
    t = dt.datetime(2026, 1, 1)
    runs = [
        ("a", "e", "FINISHED", t, {"model_type": "RF", "n_estimators": "050"}, {"accuracy": 0.5}),
        ("b", "e", "FINISHED", t, {"model_type": "RF", "n_estimators": " 50 "}, {"accuracy": 0.75}),
        ("c", "e", "FINISHED", t, {"model_type": "RF", "n_estimators": "50"}, {"accuracy": math.nan}),
        ("d", "e", "FAILED", t, {"n_estimators": "many"}, {}),
        ("f", "e", "FINISHED", t, None, None),
    ]
    schema = "run_id string, experiment_id string, status string, start_time timestamp_ntz, params map<string,string>, metrics map<string,double>"
    write(spark.createDataFrame(runs, schema), tmp_path, "runs")
    got = sorted(registry.sweep_report(spark, str(tmp_path)).collect(), key=lambda r: r.n_runs)
    assert tuple(got[0]) == ("e", None, None, None, 1, 0, None, None, None)
    assert tuple(got[1]) == ("e", "RF", 50, None, 3, 2, 0.625, 0.75, "b")


def test_metrics_by_hand(spark):
    df = spark.createDataFrame([("m", 1, 1), ("m", 1, 0), ("m", 0, 1), ("m", 0, 0), ("m", 1, 1), ("n", 0, 0)], "k string, y int, p int")
    got = {r.k: r for r in E.classification_metrics(df, "y", "p", ["k"]).collect()}
    assert tuple(got["m"])[1:] == pytest.approx((5, 0.6, 2 / 3, 2 / 3, 2 / 3))
    assert tuple(got["n"])[1:] == (1, 1.0, 0.0, 0.0, 0.0)
    pairs = {(r.k, r.actual, r.predicted): r.n_records for r in E.confusion_matrix(df, "y", "p", ["k"]).collect()}
    assert len(pairs) == 8 and pairs["m", 1, 1] == 2 and pairs["n", 0, 0] == 1 and pairs["n", 1, 0] == 0
    reg = spark.createDataFrame([(1.0, 2.0), (3.0, 3.0), (5.0, 2.0)], "y double, p double")
    assert tuple(E.regression_metrics(reg, "y", "p").first()) == pytest.approx((3, 4 / 3, 10 / 3, math.sqrt(10 / 3), 1 - 10 / 8))


def test_served_quality_counts_matched_predictions(spark, sf):
    matched = serving.matched(spark, sf).select("model_name", "actual", "prediction").collect()
    for r in serving.classification_metrics_served(spark, sf).collect():
        mine = [m for m in matched if m.model_name == r.model_name]
        assert r.accuracy == pytest.approx(sum(m.actual == m.prediction for m in mine) / len(mine))
    assert sum(r.n_records for r in serving.confusion_matrix_served(spark, sf).collect()) == len(matched)


def test_outcomes_latest_and_distinct(spark, tmp_path):
    t = [dt.datetime(2026, 3, d) for d in (1, 2)]
    rows = [(1, 0, 0, t[0]), (1, 0, 1, t[1]), (1, 0, 0, t[1]), (1, 0, 0, t[1]), (2, 0, 0, t[0])]
    write(spark.createDataFrame(rows, "request_id long, row_pos int, actual int, observed_at timestamp_ntz"), tmp_path, "request_outcomes")
    assert sorted((r.request_id, r.actual) for r in serving.latest_outcomes(spark, str(tmp_path)).collect()) == [(1, 1), (2, 0)]
    assert serving.drop_duplicate_outcomes(spark, str(tmp_path)).count() == 4


def test_drift_by_hand(spark):
    """Ten baseline values 0..9, then a day of only nines."""
    day = [dt.datetime(2026, 3, d, 5) for d in (1, 8)]
    recs = spark.createDataFrame([("m", day[0], float(i)) for i in range(10)] + [("m", day[1], 9.0)] * 4, "model_name string, sent_at timestamp_ntz, x double")
    flagged = D.with_baseline_flag(recs, D.first_days(recs))
    cuts = D.baseline_cuts(flagged, ["x"])
    assert cuts.first().cuts == pytest.approx([0.9 * i for i in range(1, 10)])
    counts = D.bin_counts(flagged, cuts, ["x"], "day")
    got = D.data_drift(D.feature_psi(counts, D.baseline_shares(counts), cuts, "day"), "day").collect()
    want = 9 * (1e-6 - 0.1) * math.log(1e-6 / 0.1) + 0.9 * math.log(10)
    assert [(r.day, r.worst_feature) for r in got] == [(dt.date(2026, 3, 8), "x")]
    assert got[0].data_drift_score == pytest.approx(want)


def test_drift_alerts_pass_their_limits(spark, sf):
    scores = {(r.model_name, r.day): r for r in serving.drift_scores_daily(spark, sf).collect()}
    want = {(*k, "DATA_DRIFT_ALERT") for k, r in scores.items() if r.data_drift_score > 0.1}
    want |= {(*k, "PREDICTION_DRIFT_ALERT") for k, r in scores.items() if (r.prediction_drift_score or 0) > 0.2}
    for _ in range(2):
        assert {(r.model_name, r.day, r.alert) for r in serving.drift_alerts(spark, sf).collect()} == want
    from tidemill.sources.storage import stable_dir
    assert spark.read.parquet(stable_dir(spark, sf, "alerts", "daily_drift")).count() == len(want)


def test_monitoring_repeats_nothing(spark, sf):
    first = S.monitoring_job(spark, sf)
    again = S.monitoring_job(spark, sf)
    assert first.count() == first.select("model_name", "window_start").distinct().count() > 0
    assert sorted(map(str, first.collect())) == sorted(map(str, again.collect()))


def test_stream_scores_with_each_versions_own_model(spark, sf):
    got = {(r.request_id, r.row_pos): r for r in S.score_request_stream(spark, sf).collect()}
    cards = {r.model_name: r for r in S.production_scorecards(spark, sf).collect()}
    want = {}
    for r in serving.request_records(spark, sf).collect():
        card = cards.get(r.model_name)
        if card and card.weights and all(k in R.FEATURE_NAMES and r[k] is not None for k in card.weights):
            want[r.request_id, r.row_pos] = int(card.intercept + sum(w * r[k] for k, w in card.weights.items()) > 0)
    assert want and {k: r.prediction for k, r in got.items()} == want
    assert S.score_quarantine(spark, sf).count() == serving.request_records(spark, sf).count() - len(want)


def test_quantiles_and_features_of_requests(spark, sf):
    values = sorted(r.age for r in serving.request_records(spark, sf).where("age IS NOT NULL AND model_name = 'subscriber-churn-w00'").collect())
    for r in serving.approx_feature_quantiles(spark, sf).where("feature = 'age' AND model_name = 'subscriber-churn-w00'").collect():
        assert r.n_values == len(values) and abs(sum(v <= r.p50 for v in values) - len(values) / 2) <= len(values) / 1000 + values.count(r.p50)
    assert serving.request_features_from_training(spark, sf).count() == serving.request_records(spark, sf).count()


def test_batch_scores_cover_current_subscribers(spark, sf):
    out = churn_models.score_batch_churn(spark, sf)
    assert out.count() == churn.churn_table(spark, sf).select("subscriber_id").distinct().count()
    assert out.where("prediction != CAST(probability > 0.5 AS INT)").count() == 0


def test_bank_model_is_trained_validated_and_released(spark, sf):
    trained = bank_models.bank_train_evaluate(spark, sf).first()
    label = bank_models.training_split(spark, sf).where("split = 'test'").agg(F.avg("label")).first()[0]
    assert trained.accuracy >= max(label, 1 - label)
    report = bank_models.bank_validate_model(spark, sf).first()
    assert (report.accuracy, report.f1_score) == pytest.approx((trained.accuracy, trained.f1))
    out = bank_models.bank_release_and_score(spark, sf)
    assert out.where("prediction IS NULL OR best_run_prediction IS NULL").count() == 0
    assert named_table(spark, sf, "model_versions").where(F.col("name") == bank_models.MODEL_NAME).count() > 0


def test_svm_beats_guessing(spark, sf):
    row = churn_models.fit_svm_churn(spark, sf).first()
    assert row.n_train > row.n_test > 0 and row.accuracy > 0.5


def test_gated_regression_matches_least_squares(spark, tmp_path):
    rows = [(i, 20.0 + i % 7, i % 5, float(i % 11), None if i == 3 else 2.0 + 3.0 * (20 + i % 7) - (i % 5) + 0.5 * (i % 11)) for i in range(200)]
    write(spark.createDataFrame(rows, "subscriber_id long, age double, tenure long, monthly_charges double, total_charges double"), tmp_path, "subscribers")
    out = forecast.gated_regression(spark, str(tmp_path)).first()
    assert out.gate == "cleaned" and out.n_train + out.n_test == 199
    assert (out.intercept, out.coef_age, out.coef_tenure, out.coef_monthly_charges, out.test_rmse) == pytest.approx((2, 3, -1, 0.5, 0), abs=1e-6)


def test_demand_models(spark, sf):
    assert forecast.demand_forecast(spark, sf).first().r2 > 0
    days = demand.demand_features(spark, sf)
    low, high = days.agg(F.min("demand"), F.max("demand")).first()
    ahead = forecast.next_day_demand(spark, sf).collect()
    assert len(ahead) == days.select("store_id", "product").distinct().count()
    assert all(r.forecast is None or low <= r.forecast <= high for r in ahead)
    assert {r.term for r in demand.fit_linear_demand(spark, sf).collect()} >= set(demand.LINEAR_TERMS)


def test_regular_days_fill_from_later_days(spark, tmp_path):
    nan, t = float("nan"), dt.datetime(2026, 2, 1)
    rows = [("A", 1, 5.0), ("A", 4, nan), ("A", 5, 8.0), ("A", 6, None), ("B", 2, 1.0)]
    df = spark.createDataFrame(
        [(1, p, dt.date(2026, 1, d), 1.0, 0.0, 0, 0, 2.0, 0, v, t) for p, d, v in rows],
        "store_id long, product string, date date, average_temperature double, rainfall double, weekend int, holiday int, "
        "price_per_kg double, promo int, demand double, loaded_at timestamp_ntz",
    )
    write(df, tmp_path, "demand_daily")
    got = sorted((r["product"], r.date.day, r.recorded, r.demand, r.previous_days_demand) for r in demand.demand_regular_days(spark, str(tmp_path)).collect())
    assert got == [
        ("a", 1, True, 5.0, 5.0), ("a", 2, False, 8.0, 5.0), ("a", 3, False, 8.0, 8.0), ("a", 4, True, 8.0, 8.0),
        ("a", 5, True, 8.0, 8.0), ("a", 6, True, None, 8.0), ("b", 2, True, 1.0, 1.0),
    ]


def test_synthetic_tables_repeat_and_follow_their_rules(spark, sf):
    rows = synthetic.generate_churn(spark, sf)
    assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, synthetic.generate_churn(spark, sf).collect()))
    assert rows.where("contract_type NOT IN (0, 1, 2) OR payment_method NOT BETWEEN 0 AND 3 OR churn NOT IN (0, 1)").count() == 0
    days = synthetic.generate_demand(spark, sf)
    assert days.count() == days.select("store_id", "product", "date").distinct().count()
    assert days.where("month(date) IN (4, 10) AND promo != 1").count() == 0


def test_releases_at_the_same_time_lose_no_version(spark, sf01):
    before = read_table(spark, sf01, "model_versions")
    name = registry.DEFAULT_MODEL
    top = before.where(F.col("name") == name).agg(F.max("version")).first()[0]
    got = registry.concurrent_releases(spark, sf01).collect()
    ends = {r.run_id: r.end_time for r in read_table(spark, sf01, "runs").collect()}
    assert sorted(r.version for r in got) == list(range(top + 1, top + 1 + len(got))) and len(got) > 1
    by_experiment = {}
    for r in sorted(got, key=lambda r: r.version):
        by_experiment.setdefault(r.experiment_id, []).append(r)
    assert len(by_experiment) > 1
    for rows in by_experiment.values():
        assert [r.stage for r in rows] == ["None"] * (len(rows) - 1) + ["Production"]
        assert rows == sorted(rows, key=lambda r: (ends[r.run_id] is not None, ends[r.run_id], r.run_id))
    after = named_table(spark, sf01, "model_versions")
    assert after.count() == before.count() + len(got) and before.select("name", "version", "stage").exceptAll(after.select("name", "version", "stage")).isEmpty()
