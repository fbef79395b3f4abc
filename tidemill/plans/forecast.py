"""Regression jobs: the demand forest and the quality-gated least-squares fit."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.scalars import calendar_features, split_label
from tidemill.operators import models as M
from tidemill.operators.clean import drop_missing, no_nulls
from tidemill.operators.metrics import regression_metrics
from tidemill.operators.quality import quality_gate
from tidemill.plans import demand
from tidemill.plans.tracking import new_run_id, record_run, save_run_model, train_each
from tidemill.sources.storage import new_run_dir, stored
from tidemill.sources.tables import read_table

DEMAND_FEATURES = [
    "average_temperature", "rainfall", "weekend", "holiday", "price_per_kg", "promo",
    "previous_days_demand", "month", "year", "day_of_week",
]
DEMAND_FOREST = {"trees": 100, "depth": 6, "leaf": 4, "seed": 888}
#: Latest months whose demand is forecast again to judge the model.
BACKTEST_MONTHS = 6
GATE_FEATURES = ["age", "tenure", "monthly_charges"]


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest regressor of daily demand; hold-out MAE, MSE, RMSE and R²."""
    out = new_run_dir(spark, data_dir, "demand_forecast")
    feats = demand.demand_features(spark, data_dir).where(no_nulls(DEMAND_FEATURES + ["demand"]))
    rows = feats.withColumn("split", split_label(42, 0.2, "store_id", "product", "date"))
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    model = Pipeline(stages=[M.assembler(DEMAND_FEATURES), M.forest_regressor("demand", **DEMAND_FOREST)]).fit(train)
    m = regression_metrics(model.transform(test), "demand", "prediction").first()
    metrics = {k: float(m[k]) for k in ("mae", "mse", "rmse", "r2")}
    record_run(spark, data_dir, "demand-forecast", {**DEMAND_FOREST, "features": ",".join(DEMAND_FEATURES)}, metrics)
    M.save_model(spark, model, f"{out}/model", M.schema_of(rows, DEMAND_FEATURES), {"label": "demand"})
    return spark.createDataFrame(
        [(train.count(), int(m["n_rows"]), metrics["mae"], metrics["mse"], metrics["rmse"], metrics["r2"])],
        "n_train bigint, n_test bigint, mae double, mse double, rmse double, r2 double",
    )


def demand_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the demand forest would have forecast each of the latest months, beside the previous day's demand.

    The model of a month knows only rows that are dated and were loaded before the month began, as
    they stood then: later corrections are undone. A month without such rows has no forecast errors.
    """
    raw = read_table(spark, data_dir, demand.DEMAND)
    complete = no_nulls(DEMAND_FEATURES + ["demand"])
    starts = F.trunc("date", "month").alias("month_start")
    days = stored(demand.feature_table(raw).where(complete).select("*", starts))
    months = [r[0] for r in days.select("month_start").distinct().orderBy(F.desc("month_start")).limit(BACKTEST_MONTHS).collect()]

    def forecast(start: dt.date) -> tuple:
        known = raw.where((F.col("date") < F.lit(start)) & (F.col("loaded_at") < F.lit(start)))
        train, test = stored(demand.feature_table(known).where(complete)), days.where(F.col("month_start") == F.lit(start))
        naive = regression_metrics(test, "demand", "previous_days_demand").first()
        n_train, errors = train.count(), (None, None)
        if n_train:
            model = Pipeline(stages=[M.assembler(DEMAND_FEATURES), M.forest_regressor("demand", **DEMAND_FOREST)]).fit(train)
            found = regression_metrics(model.transform(test), "demand", "prediction").first()
            errors = (found.mae, found.rmse)
        return start, n_train, naive.n_rows, *errors, naive.mae, naive.rmse

    columns = ["month", "n_train", "n_test", "mae", "rmse", "naive_mae", "naive_rmse"]
    report = train_each(forecast, sorted(months))
    for row in report:
        found = dict(zip(columns, row, strict=True))
        metrics = {name: value for name, value in found.items() if name != "month" and value is not None}
        record_run(spark, data_dir, "demand-backtest", {**DEMAND_FOREST, "month": found["month"]}, metrics)
    return spark.createDataFrame(report, "month date, n_train bigint, n_test bigint, mae double, rmse double, naive_mae double, naive_rmse double")


def next_day_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand of the day after each series' last one, by a forest fitted on all complete days.

    Weather, price and the previous demand are the latest known ones of the series, the day is no
    holiday, and April and October are promotion months. A series that never had one of these
    readings gets no forecast.
    """
    days = demand.demand_features(spark, data_dir)
    rows = days.where(no_nulls(DEMAND_FEATURES + ["demand"]))
    model = Pipeline(stages=[M.assembler(DEMAND_FEATURES), M.forest_regressor("demand", **DEMAND_FOREST)]).fit(rows)
    save_run_model(spark, data_dir, "next-day-demand", new_run_id(), model, M.schema_of(rows, DEMAND_FEATURES), {"label": "demand"})
    known = {"previous_days_demand": "demand"} | {c: c for c in ("average_temperature", "rainfall", "price_per_kg")}
    latest = days.groupBy(*demand.SERIES).agg(
        F.date_add(F.max("date"), 1).alias("date"), *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("date"))).alias(out) for out, c in known.items()]
    )
    ahead = latest.withColumns({**calendar_features("date"), "holiday": F.lit(0)}).withColumn("promo", F.col("month").isin(4, 10).cast("int"))
    forecast = F.when(no_nulls(list(known)), F.col("prediction")).alias("forecast")
    return model.transform(ahead).select(*demand.SERIES, "date", forecast)


def gated_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null check on total_charges, clean when it fails, split, least squares, save.

    Gate 'passed' uses every row; 'cleaned' only rows with no null in any column. Rows
    that still miss a feature or the target cannot enter the fit.
    """
    out = new_run_dir(spark, data_dir, "gated_regression")
    subs = read_table(spark, data_dir, "subscribers")
    gated, decision = quality_gate(subs, ["total_charges"], clean=drop_missing, gate_col=None)
    rows = gated.withColumn("split", split_label(42, 0.2, "subscriber_id"))
    usable = rows.where(no_nulls(GATE_FEATURES + ["total_charges"]))
    train = usable.where(F.col("split") == "train")
    test = usable.where(F.col("split") == "test")
    model = Pipeline(stages=[M.assembler(GATE_FEATURES), M.linear_regression("total_charges")]).fit(train)
    M.save_model(spark, model, f"{out}/model", M.schema_of(rows, GATE_FEATURES), {"gate": decision})
    lr = model.stages[-1]
    rmse = regression_metrics(model.transform(test), "total_charges", "prediction").first()
    coefs = lr.coefficients.toArray().tolist()
    return spark.createDataFrame(
        [(decision, train.count(), int(rmse["n_rows"]), float(lr.intercept), *[float(c) for c in coefs], float(rmse["rmse"]))],
        "gate string, n_train bigint, n_test bigint, intercept double, coef_age double, coef_tenure double, "
        "coef_monthly_charges double, test_rmse double",
    )
