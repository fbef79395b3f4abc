"""Jobs that judge models on known outcomes, and serving after a promotion."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemill.plans import churn_models, replay, serving
from tidemill.plans.tracking import newest_model, open_model
from tidemill.sources import requests as R
from tidemill.sources.tables import read_table, replace_named
from tidemill.streaming import release, requests


def test_every_staged_version_predicts_all_labelled_records(spark, sf):
    labelled = {}
    for r in serving.request_records(spark, sf).join(serving.latest_outcomes(spark, sf), serving.RECORD_KEY).collect():
        labelled.setdefault(r.model_name, []).append(r)
    cards = replay.staged_scorecards(read_table(spark, sf, "model_versions"), read_table(spark, sf, "saved_models")).collect()
    want = {}
    for c in cards:
        if c.stage in ("Production", "Staging") and c.weights and set(c.weights) <= set(R.FEATURE_NAMES) and c.model_name in labelled:
            rows = labelled[c.model_name]
            right = [(c.intercept + sum(w * r[k] for k, w in c.weights.items()) > 0) == r.actual for r in rows]
            want[c.model_name, c.version] = (c.stage, len(rows), sum(right) / len(rows))
    got = {(r.model_name, r.version): (r.stage, r.n_records, r.accuracy) for r in replay.staged_version_replay(spark, sf).collect()}
    assert want and got.keys() == want.keys()
    assert all(got[k][:2] == want[k][:2] and got[k][2] == pytest.approx(want[k][2]) for k in want)


def test_training_labels_are_known_before_the_test_week(spark):
    def day(d, hour=0):
        return dt.datetime(2026, 3, d, hour)

    records = spark.createDataFrame(
        [(1, 0, day(1), "m"), (2, 0, day(2), "m"), (3, 0, day(3), "m"), (4, 0, day(4), "m"), (5, 0, day(10, 9), "m"), (6, 0, day(11), "m")],
        "request_id long, row_pos int, sent_at timestamp_ntz, model_name string",
    )
    outcomes = spark.createDataFrame(
        [
            (1, 0, 0, day(2)), (1, 0, 1, day(20)),  # corrected after the cutoff: the earlier label counts
            (2, 0, 0, day(3)), (2, 0, 1, day(3)),  # a tie goes to 1
            (3, 0, 1, day(4)),  # observed at the cutoff itself
            (4, 0, 0, day(12)), (4, 0, 1, day(13)), (5, 0, 1, day(12)), (5, 0, 1, day(12)),
        ],
        "request_id long, row_pos int, actual int, observed_at timestamp_ntz",
    )
    got = {r.request_id: (r.split, r.label) for r in replay.outcome_split(records, outcomes).collect()}
    assert got == {1: ("train", 0), 2: ("train", 1), 4: ("test", 1), 5: ("test", 1)}


def test_retrained_models_are_saved_and_judged(spark, sf):
    out = replay.retrain_on_outcomes(spark, sf).collect()
    assert {r.model_name for r in out} == {r.model_name for r in serving.matched(spark, sf).select("model_name").distinct().collect()}
    assert all(r.n_test > 0 and r.cutoff.time() == dt.time() and (r.new_accuracy is None) == (r.n_train == 0) for r in out)
    _, schema, _ = open_model(spark, sf, newest_model(spark, sf, replay.RETRAINING))
    assert schema.fieldNames() == R.FEATURE_NAMES


def test_promoted_model_scores_the_log_once(spark, sf):
    churn_models.churn_model(spark, sf)
    run_id = newest_model(spark, sf, churn_models.EXPERIMENT).split("/")[1]
    registry = spark.createDataFrame(
        [(churn_models.MODEL_NAME, 1, run_id, "Production", f"runs:/{run_id}/model")], "name string, version int, run_id string, stage string, model_uri string"
    )
    registered = read_table(spark, sf, "model_versions")
    replace_named(spark, sf, "model_versions", registry)
    try:
        uri = f"models:/{churn_models.MODEL_NAME}/Production"
        release.start_serving(spark, sf, uri)
        scored = release.score_with_model(spark, sf, uri)
    finally:
        replace_named(spark, sf, "model_versions", registered)
    asked = serving.request_records(spark, sf).where(F.col("model_name") == churn_models.MODEL_NAME)
    assert scored.count() == scored.select("request_id", "row_pos").distinct().count() == asked.count() > 0
    assert scored.where("prediction IS NULL").count() == 0


def test_best_cutoff_equals_a_plain_search(spark, sf):
    outcomes = {(r.request_id, r.row_pos): r.actual for r in serving.latest_outcomes(spark, sf).collect()}
    cards = {c.model_name: c for c in requests.production_scorecards(spark, sf).collect()}
    scored = {}
    for r in serving.request_records(spark, sf).collect():
        card, actual = cards.get(r.model_name), outcomes.get((r.request_id, r.row_pos))
        if actual is not None and card and card.weights and set(card.weights) <= set(R.FEATURE_NAMES):
            scored.setdefault(r.model_name, []).append((round(card.intercept + sum(w * r[k] for k, w in card.weights.items()), 9), actual))

    def f1(rows, called):
        right = sum(a for s, a in rows if called(s))
        return 2 * right / max(sum(called(s) for s, _ in rows) + sum(a for _, a in rows), 1)

    got = {r.model_name: r for r in replay.tune_decision_threshold(spark, sf).collect()}
    assert got.keys() == scored.keys() and got
    for name, rows in scored.items():
        best, cutoff = max((f1(rows, lambda s: s >= c), c) for c in {s for s, _ in rows})
        pairs = [(one > zero) + (one == zero) / 2 for one, a in rows if a for zero, b in rows if not b]
        r = got[name]
        assert (r.version, r.n_records, r.passes) == (cards[name].version, len(rows), best >= 0.75)
        assert (r.current_f1, r.cutoff, r.best_f1) == pytest.approx((f1(rows, lambda s: s > 0), cutoff, best))
        assert r.auc == (pytest.approx(sum(pairs) / len(pairs)) if pairs else None)
