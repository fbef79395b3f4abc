"""Subscriber churn jobs: clean, repair, scale, derive and encode the churn table.

The fitted state of preprocessing (IQR fences and median of total_charges, minima and
maxima, one-hot levels) is a handful of numbers. It is fitted once on the training
table and turned into SQL expressions, so the very same transform applies to test
rows, scoring requests and streams, and is saved inside the model.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.scalars import churn_logit, double_sql, logistic, split_label
from tidemill.operators.clean import (
    column_mean,
    fill_constant,
    filter_iqr,
    filter_zscore,
    keep_latest,
    null_if_nan,
)
from tidemill.operators.stats import column_stats, quartiles, quartiles_of, select_k_best
from tidemill.sources.storage import new_run_dir
from tidemill.sources.tables import read_splits, read_table, write_splits, write_table

SUBSCRIBERS = "subscribers"
NUMERIC_COLUMNS = [
    "age",
    "tenure",
    "monthly_charges",
    "total_charges",
    "contract_type",
    "payment_method",
    "tech_support",
    "online_backup",
    "churn",
]
SCALED = ["age", "tenure", "monthly_charges", "total_charges"]
CODES = ["contract_type", "payment_method", "tech_support", "online_backup"]
ENCODED = ["contract_type", "payment_method"]
REQUEST_FEATURES = ["age", "tenure", "monthly_charges", "total_charges", *CODES]
CANDIDATE_FEATURES = ["age", "tenure", "monthly_charges", "total_charges", *CODES]
SPLIT_SEED = 42
TEST_SHARE = 0.2


def _dlit(x: float | None) -> str:
    return double_sql(x)


@dataclass
class ChurnState:
    """Fitted preprocessing and encoding state of the churn features."""

    lower_fence: float | None = None
    upper_fence: float | None = None
    median: float | None = None
    bounds: dict[str, list] = field(default_factory=dict)
    levels: dict[str, list] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> ChurnState:
        return ChurnState(**json.loads(text))

    # --- SQL expressions over raw subscriber columns

    def repaired_total(self, col: str = "total_charges") -> str:
        if self.median is None:
            return f"CAST({col} AS DOUBLE)"
        return (
            f"CASE WHEN {col} < {_dlit(self.lower_fence)} OR {col} > {_dlit(self.upper_fence)} "
            f"THEN {_dlit(self.median)} ELSE CAST({col} AS DOUBLE) END"
        )

    def scaled(self, name: str, source: str | None = None) -> str:
        lo, hi = self.bounds.get(name, [None, None])
        src = source or name
        if lo is None or hi is None:
            return "CAST(NULL AS DOUBLE)"
        return f"try_divide(CAST({src} AS DOUBLE) - {_dlit(lo)}, {_dlit(float(hi) - float(lo))})"

    def preprocess_exprs(self) -> dict[str, str]:
        """Scaled age, tenure, monthly_charges and repaired-then-scaled total_charges."""
        out = {c: self.scaled(c) for c in SCALED if c != "total_charges"}
        out["total_charges"] = self.scaled("total_charges", f"({self.repaired_total()})")
        return out

    def indicator_exprs(self) -> dict[str, str]:
        out = {}
        for c in ENCODED:
            for v in self.levels.get(c, [])[1:]:
                out[f"{c}_{v}"] = f"CAST(coalesce({c} = {int(v)}, false) AS INT)"
        return out

    def feature_exprs(self) -> dict[str, str]:
        """Every model feature as SQL over the raw columns, in feature-table order."""
        p = self.preprocess_exprs()
        out = dict(p)
        out["tech_support"] = "tech_support"
        out["online_backup"] = "online_backup"
        out["tenure_contract"] = f"({p['tenure']}) * contract_type"
        out["charges_ratio"] = f"try_divide({p['monthly_charges']}, ({p['total_charges']}) + CAST(1 AS DOUBLE))"
        out.update(self.indicator_exprs())
        return out

    def feature_names(self) -> list[str]:
        return list(self.feature_exprs())


def fit_repair(df: DataFrame, col: str = "total_charges", k: float = 1.5) -> ChurnState:
    """IQR fences and median of ``col`` (exact quantiles)."""
    q = quartiles_of(df, col)
    state = ChurnState()
    if q is not None:
        iqr = q[2] - q[0]
        state.lower_fence, state.median, state.upper_fence = q[0] - k * iqr, q[1], q[2] + k * iqr
    return state


def fit_churn_state(df: DataFrame) -> ChurnState:
    """Fit the whole churn transform on raw subscriber rows: repair, scale, levels."""
    state = fit_repair(df)
    repaired = F.expr(state.repaired_total())
    aggs = []
    for c in SCALED:
        src = repaired if c == "total_charges" else F.col(c).cast("double")
        aggs += [F.min(src).alias(f"lo_{c}"), F.max(src).alias(f"hi_{c}")]
    row = df.agg(*aggs).first()
    state.bounds = {c: [row[f"lo_{c}"], row[f"hi_{c}"]] for c in SCALED}
    lv = df.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in ENCODED]).first()
    state.levels = {c: [int(v) for v in lv[c]] for c in ENCODED}
    return state


def preprocess(df: DataFrame, state: ChurnState) -> DataFrame:
    """Repaired and scaled subscriber rows, in the preprocessed column order."""
    p = state.preprocess_exprs()
    return df.select(
        "subscriber_id",
        *[F.expr(p[c]).alias(c) for c in SCALED],
        "contract_type",
        "payment_method",
        "tech_support",
        "online_backup",
        "churn",
    )


def features(df: DataFrame, state: ChurnState, key: str = "subscriber_id", label: str | None = "churn") -> DataFrame:
    """Model features of raw rows: key, scaled columns, flags, label, derived, indicators."""
    f = state.feature_exprs()
    head = ["age", "tenure", "monthly_charges", "total_charges", "tech_support", "online_backup"]
    cols = [F.col(key)] if isinstance(key, str) else [F.col(k) for k in key]
    cols += [F.expr(f[c]).alias(c) for c in head]
    if label:
        cols.append(F.col(label))
    cols += [F.expr(f[c]).alias(c) for c in f if c not in head]
    return df.select(*cols)


def with_split(df: DataFrame, key: str = "subscriber_id", seed: int = SPLIT_SEED, test_size: float = TEST_SHARE) -> DataFrame:
    """Add ``split``: 'test' for about ``test_size`` of the keys, by a seeded hash."""
    return df.withColumn("split", split_label(seed, test_size, key))


def no_null_features(names: list[str]) -> Column:
    """True when every named feature is present."""
    cond = F.lit(True)
    for n in names:
        cond = cond & F.col(n).isNotNull()
    return cond


def churn_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SUBSCRIBERS)


# ---------------------------------------------------------------- jobs


def churn_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair total_charges outliers with the median, then min-max scale four columns.

    The fitted fences, median, minima and maxima are stored beside the output.
    """
    out = new_run_dir(spark, data_dir, "churn_preprocess")
    subs = churn_table(spark, data_dir)
    state = fit_churn_state(subs)
    spark.createDataFrame([(state.to_json(),)], "state string").write.parquet(f"{out}/state")
    return preprocess(subs, state)


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocessed rows with tenure_contract, charges_ratio and one-hot indicators; stored.

    The level lists are stored with the table so scoring builds the same columns.
    """
    out = new_run_dir(spark, data_dir, "churn_features")
    subs = churn_table(spark, data_dir)
    state = fit_churn_state(subs)
    spark.createDataFrame([(state.to_json(),)], "state string").write.parquet(f"{out}/state")
    write_table(features(subs, state), f"{out}/features")
    return spark.read.parquet(f"{out}/features")


def split_store(spark: SparkSession, data_dir: str, out: str) -> tuple[DataFrame, ChurnState]:
    """Feature rows with their split, stored partitioned by split and read back."""
    subs = churn_table(spark, data_dir)
    state = fit_churn_state(subs)
    table = with_split(features(subs, state))
    write_splits(table, f"{out}/splits")
    spark.createDataFrame([(state.to_json(),)], "state string").write.parquet(f"{out}/state")
    return read_splits(spark, f"{out}/splits", table.columns), state


def churn_split_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split churn feature rows 80/20 by a seeded hash of the subscriber and store both sets."""
    stored, _ = split_store(spark, data_dir, new_run_dir(spark, data_dir, "churn_split_store"))
    return stored


def churn_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subscriber row scored with the fixed churn logit and its logistic probability."""
    subs = churn_table(spark, data_dir)
    logit = churn_logit()
    return subs.select("subscriber_id", "updated_at", logit.alias("logit"), logistic(logit).alias("probability"))


def iqr_filter_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriber rows with total_charges inside the 1.5 IQR fences (nulls stay)."""
    return filter_iqr(churn_table(spark, data_dir), "total_charges")


def zscore_filter_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriber rows with total_charges less than three sample std from the mean."""
    return filter_zscore(churn_table(spark, data_dir), "total_charges")


def keep_latest_subscriber(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per subscriber: the last updated, ties to the greatest values."""
    return keep_latest(churn_table(spark, data_dir), ["subscriber_id"], ["updated_at"])


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """total_charges nulls become 0; age nulls become the mean of the present ages."""
    subs = churn_table(spark, data_dir)
    mean = column_mean(subs, "age")
    filled = fill_constant(subs, "total_charges", 0.0)
    age = null_if_nan("age")
    if mean is not None:
        age = F.coalesce(age, F.lit(float(mean)))
    return filled.withColumn("age", age)


def column_stats_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, mean, sample std, min and max of each numeric subscriber column."""
    return column_stats(churn_table(spark, data_dir), NUMERIC_COLUMNS)


def quartiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated Q1, median and Q3 of age, tenure, monthly and total charges."""
    return quartiles(churn_table(spark, data_dir), SCALED).select("column_name", "n_present", "q1", "median", "q3")


def select_k_best_features(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """ANOVA F of each churn feature against churn, with its rank and whether it is kept."""
    scores = select_k_best(churn_table(spark, data_dir), "churn", CANDIDATE_FEATURES, k)
    return scores.select("feature", "f_score", "n_rows", "rank", "selected")


# ---------------------------------------------------------------- expected results as SQL (DuckDB)

_PREP_CTE = """
q AS (SELECT quantile_cont(total_charges, 0.25) AS q1, quantile_cont(total_charges, 0.5) AS med,
             quantile_cont(total_charges, 0.75) AS q3 FROM subscribers),
r AS (SELECT s.*, CASE WHEN total_charges < q1 - 1.5 * (q3 - q1) OR total_charges > q3 + 1.5 * (q3 - q1)
                       THEN med ELSE total_charges END AS tc
      FROM subscribers s, q),
m AS (SELECT min(age) AS a0, max(age) AS a1, min(tenure) AS t0, max(tenure) AS t1,
             min(monthly_charges) AS m0, max(monthly_charges) AS m1, min(tc) AS c0, max(tc) AS c1 FROM r),
p AS (SELECT subscriber_id,
             (age - a0) / nullif(a1 - a0, 0) AS age,
             (tenure - t0) / nullif(t1 - t0, 0) AS tenure,
             (monthly_charges - m0) / nullif(m1 - m0, 0) AS monthly_charges,
             (tc - c0) / nullif(c1 - c0, 0) AS total_charges,
             contract_type, payment_method, tech_support, online_backup, churn
      FROM r, m)
"""

CHURN_PREPROCESS_SQL = f"WITH {_PREP_CTE} SELECT * FROM p"

_FEATURES_SELECT = """
SELECT subscriber_id, age, tenure, monthly_charges, total_charges, tech_support, online_backup, churn,
       tenure * contract_type AS tenure_contract,
       monthly_charges / nullif(total_charges + 1, 0) AS charges_ratio,
       CAST(coalesce(contract_type = 1, false) AS INTEGER) AS contract_type_1,
       CAST(coalesce(contract_type = 2, false) AS INTEGER) AS contract_type_2,
       CAST(coalesce(payment_method = 1, false) AS INTEGER) AS payment_method_1,
       CAST(coalesce(payment_method = 2, false) AS INTEGER) AS payment_method_2,
       CAST(coalesce(payment_method = 3, false) AS INTEGER) AS payment_method_3
FROM p
"""

CHURN_FEATURES_SQL = f"WITH {_PREP_CTE} {_FEATURES_SELECT}"

CHURN_SPLIT_STORE_SQL = f"""
WITH {_PREP_CTE}, f AS ({_FEATURES_SELECT})
SELECT f.*, CASE WHEN CAST('0x' || substr(md5('42:' || CAST(subscriber_id AS VARCHAR)), 1, 8) AS UBIGINT)
                      / 4294967296.0 < 0.2 THEN 'test' ELSE 'train' END AS split
FROM f
"""

CHURN_PROBABILITY_SQL = """
WITH l AS (
  SELECT subscriber_id, updated_at,
         -2 + 0.04 * (65 - age) - 0.2 * tenure + 0.01 * monthly_charges - 0.8 * contract_type
            - 0.4 * tech_support AS logit
  FROM subscribers)
SELECT subscriber_id, updated_at, CAST(logit AS DOUBLE) AS logit, 1 / (1 + exp(-logit)) AS probability FROM l
"""

IQR_FILTER_CHARGES_SQL = """
WITH q AS (SELECT quantile_cont(total_charges, 0.25) AS q1, quantile_cont(total_charges, 0.75) AS q3 FROM subscribers)
SELECT s.* FROM subscribers s, q
WHERE NOT coalesce(total_charges < q1 - 1.5 * (q3 - q1) OR total_charges > q3 + 1.5 * (q3 - q1), false)
"""

ZSCORE_FILTER_CHARGES_SQL = """
WITH z AS (SELECT avg(total_charges) AS m, stddev_samp(total_charges) AS s FROM subscribers)
SELECT s.* FROM subscribers s, z WHERE abs(total_charges - m) / nullif(z.s, 0) < 3
"""

KEEP_LATEST_SUBSCRIBER_SQL = """
SELECT DISTINCT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY subscriber_id ORDER BY updated_at DESC, age DESC NULLS LAST,
         tenure DESC NULLS LAST, monthly_charges DESC NULLS LAST, total_charges DESC NULLS LAST,
         contract_type DESC NULLS LAST, payment_method DESC NULLS LAST, tech_support DESC NULLS LAST,
         online_backup DESC NULLS LAST, churn DESC NULLS LAST) AS rn
  FROM subscribers) WHERE rn = 1
"""

FILL_MISSING_VALUES_SQL = """
WITH m AS (SELECT avg(age) AS mean_age FROM subscribers)
SELECT subscriber_id, coalesce(age, mean_age) AS age, tenure, monthly_charges,
       coalesce(total_charges, 0.0) AS total_charges, contract_type, payment_method, tech_support,
       online_backup, churn, updated_at
FROM subscribers, m
"""

COLUMN_STATS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count({c}) AS BIGINT) AS n_present,
       CAST(avg({c}) AS DOUBLE) AS mean, CAST(stddev_samp({c}) AS DOUBLE) AS std,
       CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM subscribers"""
    for c in NUMERIC_COLUMNS
)

QUARTILES_EXACT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS n_present,
       CAST(quantile_cont({c}, 0.25) AS DOUBLE) AS q1, CAST(quantile_cont({c}, 0.5) AS DOUBLE) AS median,
       CAST(quantile_cont({c}, 0.75) AS DOUBLE) AS q3 FROM subscribers"""
    for c in SCALED
)

_ANOVA_PER_FEATURE = " UNION ALL ".join(
    f"""SELECT '{c}' AS feature, {i} AS position, churn AS cls, count(*) AS n_c, avg({c}) AS m_c,
       var_pop({c}) AS v_c FROM subscribers WHERE {c} IS NOT NULL AND churn IS NOT NULL GROUP BY churn"""
    for i, c in enumerate(CANDIDATE_FEATURES)
)

SELECT_K_BEST_FEATURES_SQL = f"""
WITH per_class AS ({_ANOVA_PER_FEATURE}),
tot AS (SELECT feature, sum(n_c) AS n, count(*) AS c, sum(n_c * m_c) / sum(n_c) AS grand FROM per_class GROUP BY feature),
f AS (
  SELECT p.feature, p.position, t.n, t.c,
         sum(p.n_c * (p.m_c - t.grand) * (p.m_c - t.grand)) AS ssb, sum(p.n_c * p.v_c) AS ssw
  FROM per_class p JOIN tot t USING (feature) GROUP BY p.feature, p.position, t.n, t.c
), names AS (
  SELECT * FROM (VALUES {", ".join(f"('{c}', {i})" for i, c in enumerate(CANDIDATE_FEATURES))}) v(feature, position)
), scored AS (
  SELECT names.feature, names.position,
         CASE WHEN c >= 2 AND n > c AND ssw > 0 THEN (ssb / (c - 1)) / (ssw / (n - c)) END AS f_score,
         CAST(coalesce(n, 0) AS BIGINT) AS n_rows
  FROM names LEFT JOIN f USING (feature)
)
SELECT feature, f_score, n_rows,
       CAST(row_number() OVER (ORDER BY f_score DESC NULLS LAST, position DESC) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY f_score DESC NULLS LAST, position DESC) <= 10 AS selected
FROM scored
"""
