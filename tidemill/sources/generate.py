"""Seeded synthetic tables as distributed sources: churn subscribers and daily demand.

Every random draw is a function of (seed, column, row key) through Spark's xxhash64,
so a row's values do not depend on partitioning or on which task computes it. Normal
draws use Box-Muller, exponential draws -scale ln(u), Poisson draws an inverse CDF
built from the rate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions.scalars import (
    calendar_features,
    churn_logit,
    demand_formula,
    inflation_multiplier,
    logistic,
    promo_flag,
    seasonal_effect,
)

_MASK = (1 << 52) - 1


def uniform(seed: int, name: str, *keys: Column) -> Column:
    """A draw in [0, 1) from the hash of (seed, name, keys)."""
    h = F.xxhash64(F.lit(seed), F.lit(name), *keys)
    return h.bitwiseAND(F.lit(_MASK)).cast("double") / F.lit(float(1 << 52))


def normal(seed: int, name: str, *keys: Column, mean: float = 0.0, std: float = 1.0) -> Column:
    """Normal draw by Box-Muller from two uniforms."""
    u1 = F.lit(1.0) - uniform(seed, name + ":u1", *keys)
    u2 = uniform(seed, name + ":u2", *keys)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    return F.lit(mean) + F.lit(std) * z


def exponential(seed: int, name: str, *keys: Column, mean: float = 1.0) -> Column:
    return F.lit(-mean) * F.log(F.lit(1.0) - uniform(seed, name, *keys))


def poisson(seed: int, name: str, *keys: Column, rate: float = 1.0) -> Column:
    """Poisson draw: the number of CDF points at or below a uniform draw."""
    u = uniform(seed, name, *keys)
    cdf, term, k = [], math.exp(-rate), 0
    total = term
    while total < 1.0 - 1e-15 and k < 10 * rate + 50:
        cdf.append(total)
        k += 1
        term *= rate / k
        total += term
    out = F.lit(0)
    for c in cdf:
        out = out + F.when(u >= F.lit(c), F.lit(1)).otherwise(F.lit(0))
    return out.cast("long")


def generate_churn(ids: DataFrame, key: str = "subscriber_id", seed: int = 42) -> DataFrame:
    """The nine-column churn table, one row per key, with the logistic churn label."""
    k = F.col(key)
    base = ids.select(
        k,
        normal(seed, "age", k, mean=45.0, std=15.0).alias("age"),
        poisson(seed, "tenure", k, rate=15.0).alias("tenure"),
        normal(seed, "monthly_charges", k, mean=65.0, std=30.0).alias("monthly_charges"),
        F.floor(uniform(seed, "contract_type", k) * 3).cast("int").alias("contract_type"),
        F.floor(uniform(seed, "payment_method", k) * 4).cast("int").alias("payment_method"),
        F.floor(uniform(seed, "tech_support", k) * 2).cast("int").alias("tech_support"),
        F.floor(uniform(seed, "online_backup", k) * 2).cast("int").alias("online_backup"),
        normal(seed, "total_noise", k, std=100.0).alias("_noise"),
        uniform(seed, "churn", k).alias("_u"),
    )
    with_total = base.withColumn("total_charges", F.col("monthly_charges") * F.col("tenure") + F.col("_noise"))
    churn = (F.col("_u") < logistic(churn_logit())).cast("int")
    return with_total.select(
        key, "age", "tenure", "monthly_charges", "total_charges", "contract_type", "payment_method",
        "tech_support", "online_backup", churn.alias("churn"),
    )


def generate_demand(spans: DataFrame, series: list[str], seed: int = 9999, base: float = 1000.0) -> DataFrame:
    """Daily demand rows for each series over its [first_date, last_date] span."""
    days = spans.select(*series, F.explode(F.sequence("first_date", "last_date")).alias("date"))
    keys = [F.col(s) for s in series] + [F.col("date")]
    cal = calendar_features("date")
    season = seasonal_effect(cal["month"])
    rows = days.select(
        *series,
        "date",
        (F.lit(10.0) + F.lit(25.0) * uniform(seed, "temperature", *keys)).alias("average_temperature"),
        exponential(seed, "rainfall", *keys, mean=5.0).alias("rainfall"),
        cal["weekend"].alias("weekend"),
        (uniform(seed, "holiday", *keys) < F.lit(0.03)).cast("int").alias("holiday"),
        (F.lit(0.5) + F.lit(2.5) * uniform(seed, "price", *keys) - season / F.lit(2.0)).alias("price_per_kg"),
        promo_flag(cal["month"], (uniform(seed, "promo", *keys) < F.lit(0.15)).cast("int")).alias("promo"),
        cal["month"].alias("month"),
        cal["year"].alias("year"),
        normal(seed, "noise", *keys, std=50.0).alias("_noise"),
    )
    first_year = F.min("year").over(Window.partitionBy(*series))
    demand = demand_formula(
        "price_per_kg", seasonal_effect("month"), "promo", "weekend",
        inflation_multiplier("year", first_year), base, noise=F.col("_noise"),
    )
    with_demand = rows.withColumn("demand", demand)
    w = Window.partitionBy(*series).orderBy("date")
    prev = F.coalesce(F.lag("demand", 1).over(w), F.col("demand"))
    return with_demand.withColumn("previous_days_demand", prev).drop("_noise", "month", "year")
