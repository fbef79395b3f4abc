"""Scalar column expressions: casts, calendar fields, the churn logit and the demand formula."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_int(col: Column | str) -> Column:
    """Text or boolean to a 64-bit integer; with ANSI mode on, bad input raises."""
    return _c(col).cast("long")


def to_datetime(col: Column | str, fmt: str | None = None) -> Column:
    """ISO date or date-time text to a timestamp without time zone."""
    c = _c(col)
    return F.to_timestamp_ntz(c, F.lit(fmt)) if fmt else F.to_timestamp_ntz(c)


def interaction(a: Column | str, b: Column | str) -> Column:
    """Product of two features, such as scaled tenure times the contract code."""
    return _c(a) * _c(b)


def smoothed_ratio(a: Column | str, b: Column | str, offset: float = 1.0) -> Column:
    """a / (b + offset); null when a term is null or the divisor is 0."""
    return F.try_divide(_c(a).cast("double"), _c(b).cast("double") + F.lit(offset))


# Weights of the churn logit of the synthetic churn table: intercept, then
# (65 - age), tenure, monthly_charges, contract_type, tech_support.
CHURN_INTERCEPT = -2.0
CHURN_AGE_PIVOT = 65.0
CHURN_WEIGHTS = {
    "age_gap": 0.04,
    "tenure": -0.2,
    "monthly_charges": 0.01,
    "contract_type": -0.8,
    "tech_support": -0.4,
}


def churn_logit(
    age: Column | str = "age",
    tenure: Column | str = "tenure",
    monthly_charges: Column | str = "monthly_charges",
    contract_type: Column | str = "contract_type",
    tech_support: Column | str = "tech_support",
) -> Column:
    """The fixed linear churn logit; null when any term is null."""
    w = CHURN_WEIGHTS
    return (
        F.lit(CHURN_INTERCEPT)
        + F.lit(w["age_gap"]) * (F.lit(CHURN_AGE_PIVOT) - _c(age).cast("double"))
        + F.lit(w["tenure"]) * _c(tenure).cast("double")
        + F.lit(w["monthly_charges"]) * _c(monthly_charges).cast("double")
        + F.lit(w["contract_type"]) * _c(contract_type).cast("double")
        + F.lit(w["tech_support"]) * _c(tech_support).cast("double")
    )


def logistic(x: Column | str) -> Column:
    """1 / (1 + exp(-x))."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_c(x)))


def day_of_week(date: Column | str) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(_c(date)).cast("int")


def is_weekend(date: Column | str) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return (day_of_week(date) >= 5).cast("int")


def calendar_features(date: Column | str) -> dict[str, Column]:
    """Month, year, day of week and the weekend flag of a date."""
    d = _c(date)
    return {
        "month": F.month(d).cast("int"),
        "year": F.year(d).cast("int"),
        "day_of_week": day_of_week(d),
        "weekend": is_weekend(d),
    }


# Months at which the two seasonal sine terms of the demand formula start.
SEASON_PHASES = (3, 9)
# Yearly linear price inflation of the demand formula.
INFLATION_RATE = 0.03
# Demand formula: base demand and the effects of price, season, promotion and weekend.
DEMAND_BASE = 1000.0
DEMAND_PRICE_EFFECT = -50.0
DEMAND_SEASON_EFFECT = 50.0
DEMAND_PROMO_EFFECT = 200.0
DEMAND_WEEKEND_EFFECT = 300.0
# Months with a promotion every day.
PROMO_PEAK_MONTHS = (4, 10)


def seasonal_effect(month: Column | str, phases: tuple[int, ...] = SEASON_PHASES) -> Column:
    """Sum over phases of sin(2*pi*(month - phase) / 12)."""
    m = _c(month).cast("double")
    terms = [F.sin(F.lit(2.0 * math.pi) * (m - F.lit(float(p))) / F.lit(12.0)) for p in phases]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def inflation_multiplier(year: Column | str, first_year: Column | str, rate: float = INFLATION_RATE) -> Column:
    """1 + (year - first year) * rate: linear, not compounded."""
    return F.lit(1.0) + (_c(year) - _c(first_year)).cast("double") * F.lit(rate)


def promo_flag(month: Column | str, fallback: Column, peaks: tuple[int, ...] = PROMO_PEAK_MONTHS) -> Column:
    """1 in the peak months, otherwise the fallback draw."""
    return F.when(_c(month).isin(*peaks), F.lit(1)).otherwise(fallback).cast("int")


def demand_formula(
    price: Column | str,
    season: Column,
    promo: Column | str,
    weekend: Column | str,
    inflation: Column,
    base: float = DEMAND_BASE,
    noise: Column | None = None,
) -> Column:
    """(base - 50 price + 50 season + 200 promo + 300 weekend [+ noise]) * inflation."""
    core = (
        F.lit(base)
        + F.lit(DEMAND_PRICE_EFFECT) * _c(price).cast("double")
        + F.lit(DEMAND_SEASON_EFFECT) * season
        + F.lit(DEMAND_PROMO_EFFECT) * _c(promo).cast("double")
        + F.lit(DEMAND_WEEKEND_EFFECT) * _c(weekend).cast("double")
    )
    if noise is not None:
        core = core + noise
    return core * inflation


def split_score(seed: int, *keys: Column | str) -> Column:
    """A number in [0, 1) from the first 8 hex digits of md5('<seed>:<key>[:<key>...]').

    It depends only on the key values, so a split built on it is the same whatever the
    row order or partitioning.
    """
    parts = [F.lit(str(seed))] + [_c(k).cast("string") for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(2**32))


def split_label(seed: int, test_size: float, *keys: Column | str) -> Column:
    """'test' when split_score is below ``test_size``, else 'train'."""
    return F.when(split_score(seed, *keys) < F.lit(test_size), F.lit("test")).otherwise(F.lit("train"))


def double_sql(x: float | None) -> str:
    """A double literal for Spark SQL text, exact to the last bit."""
    if x is None:
        return "CAST(NULL AS DOUBLE)"
    if math.isnan(x):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(x):
        return "CAST('Infinity' AS DOUBLE)" if x > 0 else "CAST('-Infinity' AS DOUBLE)"
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def map_value(m: Column | str, key: str) -> Column:
    """Value of one key of a map column; null when the key or the map is missing."""
    return F.try_element_at(_c(m), F.lit(key))


def whole_hour(time: Column | str) -> Column:
    """A zone-free timestamp cut to its hour, whatever the session's time zone."""
    t = F.col(time) if isinstance(time, str) else time
    return t - F.make_dt_interval(F.lit(0), F.lit(0), F.extract(F.lit("MINUTE"), t), F.extract(F.lit("SECOND"), t))
