"""Daily demand jobs: clean series, calendar fields, lags, gaps, formula baseline, fits.

A series is a store and a product (trimmed, lower-cased). Per series and date the row
loaded last wins; late loads and re-sent corrections therefore replace earlier rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemill.functions.scalars import (
    DEMAND_BASE,
    calendar_features,
    demand_formula,
    inflation_multiplier,
    seasonal_effect,
)
from tidemill.functions.text import normalise_label
from tidemill.operators.clean import keep_latest
from tidemill.operators.regression import ols
from tidemill.operators.timeseries import backfill, lag_feature, latest_rows, missing_days, previous_value
from tidemill.sources.storage import new_run_dir
from tidemill.sources.tables import read_table, write_table

DEMAND = "demand_daily"
SERIES = ["store_id", "product"]
READINGS = ["average_temperature", "rainfall", "weekend", "holiday", "price_per_kg", "promo", "demand"]
FEATURE_COLUMNS = [
    "store_id",
    "product",
    "date",
    "average_temperature",
    "rainfall",
    "weekend",
    "holiday",
    "price_per_kg",
    "promo",
    "demand",
    "previous_days_demand",
    "month",
    "year",
    "day_of_week",
]
LINEAR_TERMS = ["price_per_kg", "promo", "weekend", "holiday"]


def series_days(raw: DataFrame) -> DataFrame:
    """One row per series and date: the one loaded last, ties to the greatest readings."""
    normal = raw.withColumn("product", normalise_label("product"))
    latest = keep_latest(normal, [*SERIES, "date"], ["loaded_at"])
    return latest.drop("loaded_at")


def feature_table(raw: DataFrame) -> DataFrame:
    """Clean daily rows with calendar fields and the previous recorded day's demand."""
    days = series_days(raw)
    cal = calendar_features("date")
    with_cal = days.withColumns(cal)
    lagged = previous_value(with_cal, "demand", "date", SERIES, "previous_days_demand")
    return lagged.select(*FEATURE_COLUMNS)


def demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_table(read_table(spark, data_dir, DEMAND))


def demand_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean daily demand per series, ready for training; stored partitioned by store."""
    out = new_run_dir(spark, data_dir, "demand_feature_table")
    features = demand_features(spark, data_dir)
    write_table(features, f"{out}/features", partition_by=["store_id"])
    # Read without a schema, the folder names would make store_id an int.
    return spark.read.schema(features.schema).parquet(f"{out}/features").select(*FEATURE_COLUMNS)


def demand_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every missing day inside each series, with the length of its run of missing days."""
    raw = read_table(spark, data_dir, DEMAND).withColumn("product", normalise_label("product"))
    return missing_days(raw, "date", SERIES).select(*SERIES, "date", "gap_days")


def demand_regular_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per series and calendar day, missing readings filled from the next day that has one.

    A series' first day takes its own demand as the previous day's.
    """
    readings = ["average_temperature", "rainfall", "price_per_kg", "demand"]
    days = demand_features(spark, data_dir).select(
        *SERIES, "date", F.lit(True).alias("recorded"), *[F.nullif(F.col(c), F.lit(float("nan"))).alias(c) for c in readings]
    )
    gaps = missing_days(days, "date", SERIES).select(*SERIES, "date", F.lit(False).alias("recorded"))
    full = days.unionByName(gaps, allowMissingColumns=True)
    for c in readings:
        full = backfill(full, c, "date", SERIES)
    lagged = lag_feature(lag_feature(full, "demand", "date", SERIES, out="previous_days_demand"), "date", "date", SERIES, out="_before")
    previous = F.when(F.col("_before").isNull(), F.col("demand")).otherwise(F.col("previous_days_demand"))
    return lagged.withColumn("previous_days_demand", previous).drop("_before")


def formula_baseline(features: DataFrame, base: float = DEMAND_BASE) -> DataFrame:
    """Noise-free demand formula per series day and its residual against recorded demand."""
    first_year = F.min("year").over(Window.partitionBy(*SERIES))
    infl = inflation_multiplier("year", first_year)
    with_infl = features.withColumn("inflation", infl)
    expected = demand_formula("price_per_kg", seasonal_effect("month"), "promo", "weekend", F.col("inflation"), base)
    return with_infl.select(
        *SERIES, "date", "inflation", expected.alias("expected"), (F.col("demand") - expected).alias("residual")
    )


def demand_formula_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected demand from the fixed formula, and the residual, for each series day."""
    return formula_baseline(demand_features(spark, data_dir))


def naive_metrics(features: DataFrame) -> DataFrame:
    """Per series: error of the previous day's demand used as the forecast."""
    rows = features.where(F.col("demand").isNotNull() & F.col("previous_days_demand").isNotNull())
    err = F.col("demand") - F.col("previous_days_demand")
    per = rows.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop("demand") * F.count(F.lit(1))).alias("_sst"),
    )
    return per.select(
        *SERIES,
        "n_rows",
        "mae",
        "mse",
        F.sqrt("mse").alias("rmse"),
        F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("r2"),
    )


def naive_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, MSE, RMSE and R² of the naive previous-day forecast, per series."""
    return naive_metrics(demand_features(spark, data_dir))


def latest_demand_days(spark: SparkSession, data_dir: str, n: int = 7) -> DataFrame:
    """The last ``n`` recorded days of every series, 1 for the latest."""
    feats = demand_features(spark, data_dir).select(*SERIES, "date", "demand")
    return latest_rows(feats, "date", SERIES, n)


def fit_linear_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of demand on price, promotion, weekend and holiday, with intercept."""
    coefs, n = ols(demand_features(spark, data_dir), "demand", LINEAR_TERMS)
    rows = [(term, float(v), n) for term, v in coefs.items()]
    return spark.createDataFrame(rows, "term string, coefficient double, n_rows bigint")


# ---------------------------------------------------------------- expected results as SQL (DuckDB)

_FEATURES_CTE = """
norm AS (SELECT * REPLACE (lower(trim(product)) AS product) FROM demand_daily),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY store_id, product, date ORDER BY loaded_at DESC,
         average_temperature DESC NULLS LAST, rainfall DESC NULLS LAST, weekend DESC NULLS LAST,
         holiday DESC NULLS LAST, price_per_kg DESC NULLS LAST, promo DESC NULLS LAST,
         demand DESC NULLS LAST) AS rn
  FROM norm),
days AS (SELECT * FROM ranked WHERE rn = 1),
feat AS (
  SELECT store_id, product, date, average_temperature, rainfall,
         CAST(isodow(date) >= 6 AS INTEGER) AS weekend, holiday, price_per_kg, promo, demand,
         CASE WHEN lag(date) OVER s IS NULL THEN demand ELSE lag(demand) OVER s END AS previous_days_demand,
         CAST(month(date) AS INTEGER) AS month, CAST(year(date) AS INTEGER) AS year,
         CAST(isodow(date) - 1 AS INTEGER) AS day_of_week
  FROM days WINDOW s AS (PARTITION BY store_id, product ORDER BY date))
"""

DEMAND_FEATURE_TABLE_SQL = f"WITH {_FEATURES_CTE} SELECT * FROM feat"

DEMAND_GAP_FILL_SQL = """
WITH d AS (SELECT DISTINCT store_id, lower(trim(product)) AS product, date FROM demand_daily),
p AS (SELECT *, lag(date) OVER (PARTITION BY store_id, product ORDER BY date) AS prev FROM d)
SELECT store_id, product, CAST(unnest(generate_series(prev + 1, date - 1, INTERVAL 1 DAY)) AS DATE) AS date,
       CAST(date - prev - 1 AS INTEGER) AS gap_days
FROM p WHERE date - prev > 1
"""

DEMAND_FORMULA_BASELINE_SQL = f"""
WITH {_FEATURES_CTE},
b AS (
  SELECT *, CAST(1 + (year - min(year) OVER (PARTITION BY store_id, product)) * 0.03 AS DOUBLE) AS inflation,
         sin(2 * pi() * (month - 3) / 12) + sin(2 * pi() * (month - 9) / 12) AS season
  FROM feat)
SELECT store_id, product, date, inflation,
       (1000 - 50 * price_per_kg + 50 * season + 200 * promo + 300 * weekend) * inflation AS expected,
       demand - (1000 - 50 * price_per_kg + 50 * season + 200 * promo + 300 * weekend) * inflation AS residual
FROM b
"""

NAIVE_FORECAST_METRICS_SQL = f"""
WITH {_FEATURES_CTE},
r AS (SELECT * FROM feat WHERE demand IS NOT NULL AND previous_days_demand IS NOT NULL)
SELECT store_id, product, CAST(count(*) AS BIGINT) AS n_rows,
       avg(abs(demand - previous_days_demand)) AS mae,
       avg((demand - previous_days_demand) ^ 2) AS mse,
       sqrt(avg((demand - previous_days_demand) ^ 2)) AS rmse,
       CASE WHEN var_pop(demand) > 0
            THEN 1 - sum((demand - previous_days_demand) ^ 2) / (var_pop(demand) * count(*)) END AS r2
FROM r GROUP BY store_id, product
"""

LATEST_DEMAND_DAYS_SQL = f"""
WITH {_FEATURES_CTE},
r AS (SELECT store_id, product, date, demand,
             CAST(row_number() OVER (PARTITION BY store_id, product ORDER BY date DESC) AS INTEGER) AS recency
      FROM feat)
SELECT * FROM r WHERE recency <= 7
"""
