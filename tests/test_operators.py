"""Operators on small frames built here, including nulls, ties and constant columns."""

import hashlib
import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemill.functions import scalars
from tidemill.functions.text import clean_name
from tidemill.operators import clean as C
from tidemill.operators import stats as S
from tidemill.operators.encode import apply_one_hot, category_codes, fit_min_max, apply_min_max, fit_one_hot
from tidemill.operators.rank import global_row_number, split_exactly
from tidemill.operators.regression import ols
from tidemill.operators.timeseries import backfill, lag_feature, missing_days, previous_value


def ab(spark, a, b):
    f = [None if v is None else float(v) for v in a]
    g = [None if v is None else float(v) for v in b]
    return spark.createDataFrame(list(zip(f, g)), "A double, B double")


def test_fill_constant_and_mean(spark):
    df = ab(spark, [1, 2, None, 4], [5, None, 7, 8])
    out = C.fill_mean(C.fill_constant(df, "A", 0), "B").orderBy(F.monotonically_increasing_id()).collect()
    assert [r.A for r in out] == [1, 2, 0, 4]
    assert [r.B for r in out] == pytest.approx([5, 20 / 3, 7, 8])


def test_distinct_and_keep_first(spark):
    df = spark.createDataFrame([(1, 4), (2, 5), (2, 5), (3, 6)], "A long, B long")
    assert sorted(C.drop_duplicate_rows(df).collect()) == [(1, 4), (2, 5), (3, 6)]
    first = C.keep_first(df, ["A"], [F.col("B")])
    assert sorted(tuple(r) for r in first.collect()) == [(1, 4), (2, 5), (3, 6)]


def test_zscore_keeps_all_six_and_iqr_drops_outlier(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 100, 4, 5]], "x double")
    assert C.filter_zscore(df, "x").count() == 6
    assert sorted(r.x for r in C.filter_iqr(df, "x").collect()) == [1, 2, 3, 4, 5]
    assert sorted(r.x for r in C.replace_outliers(df, "x").collect()) == [1, 2, 3, 3.5, 4, 5]


def test_zscore_constant_column_drops_everything_and_iqr_keeps_nulls(spark):
    df = spark.createDataFrame([(2.0,), (2.0,), (None,)], "x double")
    assert C.filter_zscore(df, "x").count() == 0
    assert C.filter_iqr(df, "x").count() == 3


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 100, 4, 5]], "x double")
    r = S.quartiles(df, ["x"]).first()
    assert (r.q1, r.median, r.q3) == (2.25, 3.5, 4.75)


def test_exact_quantiles_equal_numpy_with_ties(spark):
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.normal(size=3000), np.full(500, 1.5)])  # ties on purpose
    df = spark.createDataFrame([(float(v), int(i % 3)) for i, v in enumerate(vals)], "v double, g int")
    got = S.exact_quantiles(df, ["v"], [0.0, 0.1, 0.25, 0.5, 0.9, 1.0], by=["g"])
    for r in got.collect():
        sub = vals[np.arange(len(vals)) % 3 == r.g]
        assert r.value == pytest.approx(float(np.quantile(sub, r.p)), rel=1e-12, abs=1e-12)


def test_global_row_number_is_a_permutation_in_order(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k"))
    out = global_row_number(df, [F.col("k")], partitions=7).collect()
    assert sorted((r.k, r.row_number) for r in out) == [(k, k + 1) for k in range(5000)]


def test_category_codes_sorted_by_code_point_null_minus_one(spark):
    df = spark.createDataFrame([("b",), ("B",), (None,), ("a",), ("b",)], "s string")
    coded, levels = category_codes(df, ["s"])
    assert sorted(r.s for r in coded.collect()) == [-1, 0, 1, 2, 2]
    assert [r.value for r in levels.orderBy("code").collect()] == ["B", "a", "b"]


def test_one_hot_drops_lowest_and_null_is_zero(spark):
    df = spark.createDataFrame([(0,), (2,), (1,), (None,)], "c int")
    state = fit_one_hot(df, ["c"])
    rows = apply_one_hot(df, state).collect()
    assert state.indicator_names() == ["c_1", "c_2"]
    assert sorted(tuple(r) for r in rows) == [(0, 0), (0, 0), (0, 1), (1, 0)]


def test_min_max_constant_column_gives_null(spark):
    df = spark.createDataFrame([(1.0, 3.0), (3.0, 3.0)], "x double, y double")
    out = apply_min_max(df, fit_min_max(df, ["x", "y"])).collect()
    assert [r.x for r in out] == [0.0, 1.0] and all(r.y is None for r in out)


def test_title_case_and_strip(spark):
    df = spark.createDataFrame([(" John ",), ("JANE",), ("bob",), ("d'arvelle-kine",), (" émile\t",)], "s string")
    got = [r.c for r in df.select(clean_name("s").alias("c")).collect()]
    assert got == ["John", "Jane", "Bob", "D'Arvelle-Kine", "Émile"]


def test_rename_and_drop_check_names(spark):
    df = spark.createDataFrame([(1, 4)], "A long, B long")
    assert C.rename_columns(df, {"A": "ID", "B": "Value"}).columns == ["ID", "Value"]
    with pytest.raises(ValueError):
        C.rename_columns(df, {"Z": "x"})
    with pytest.raises(ValueError):
        C.rename_columns(df, {"A": "B"})
    with pytest.raises(ValueError):
        C.drop_columns(df, ["Z"])


def test_keep_latest_ties_go_to_greatest_values_nulls_lowest(spark):
    df = spark.createDataFrame([(1, 5, None), (1, 5, 2), (1, 4, 9), (2, 1, None)], "k long, t long, v long")
    out = sorted(tuple(r) for r in C.keep_latest(df, ["k"], ["t"]).collect())
    assert out == [(1, 5, 2), (2, 1, None)]


def test_anova_f_matches_formula(spark):
    rows = [(0, 1.0), (0, 2.0), (0, 3.0), (1, 5.0), (1, 7.0), (None, 9.0), (1, None)]
    df = spark.createDataFrame(rows, "y int, x double")
    r = S.anova_f(df, "y", ["x"]).first()
    a, b = np.array([1, 2, 3.0]), np.array([5, 7.0])
    m = np.concatenate([a, b]).mean()
    ssb = 3 * (a.mean() - m) ** 2 + 2 * (b.mean() - m) ** 2
    ssw = ((a - a.mean()) ** 2).sum() + ((b - b.mean()) ** 2).sum()
    assert r.f_score == pytest.approx((ssb / 1) / (ssw / 3)) and r.n_rows == 5


def test_ols_matches_numpy_and_rejects_singular(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 2))
    y = 1.5 + x @ np.array([2.0, -3.0]) + rng.normal(scale=0.1, size=200)
    df = spark.createDataFrame([(float(a), float(b), float(t)) for (a, b), t in zip(x, y)], "a double, b double, y double")
    coefs, n = ols(df, "y", ["a", "b"])
    want = np.linalg.lstsq(np.hstack([np.ones((200, 1)), x]), y, rcond=None)[0]
    assert n == 200 and [coefs["intercept"], coefs["a"], coefs["b"]] == pytest.approx(list(want), rel=1e-9)
    with pytest.raises(ValueError):
        ols(df.withColumn("c", F.col("a") * 2), "y", ["a", "c"])


def test_previous_value_skips_missing_days_and_first_takes_own(spark):
    df = spark.createDataFrame(
        [(1, "2024-01-01", 10.0), (1, "2024-01-03", 30.0), (1, "2024-01-04", 40.0), (2, "2024-01-01", 5.0)],
        "s int, d string, v double",
    ).withColumn("d", F.to_date("d"))
    out = {(r.s, str(r.d)): r.p for r in previous_value(df, "v", "d", ["s"], "p").collect()}
    assert out == {(1, "2024-01-01"): 10.0, (1, "2024-01-03"): 10.0, (1, "2024-01-04"): 30.0, (2, "2024-01-01"): 5.0}
    gaps = [(str(r.d), r.gap_days) for r in missing_days(df, "d", ["s"]).collect()]
    assert gaps == [("2024-01-02", 1)]


def test_column_stats_with_no_values(spark):
    df = spark.createDataFrame([(None, 1.0), (None, float("nan"))], "a double, b double")
    rows = {r.column_name: r for r in S.column_stats(df, ["a", "b"]).collect()}
    assert rows["a"].n_present == 0 and rows["a"].mean is None and rows["a"].std is None
    assert rows["b"].n_present == 1 and rows["b"].std is None and not math.isnan(rows["b"].mean)


def test_exact_quantiles_of_two_values(spark):
    df = spark.range(0, 100_001).select((F.col("id") % 5 == 0).cast("double").alias("v"))
    got = {r.p: r.value for r in S.exact_quantiles(df, ["v"], [0.25, 0.5, 0.9]).collect()}
    assert got == {0.25: 0.0, 0.5: 0.0, 0.9: 1.0}


def test_global_row_number_with_a_carried_column(spark):
    # Enough rows for Spark to sample the ranges instead of looking at all keys.
    n = 1_500_000
    df = spark.range(0, n, 1, 8).select(F.xxhash64("id").alias("k"), F.concat(F.lit("x"), "id").alias("carried"))
    out = global_row_number(df, [F.col("k")])
    seen = out.agg(F.count_distinct("row_number"), F.min("row_number"), F.max("row_number")).first()
    assert tuple(seen) == (n, 1, n)


def test_one_hot_takes_any_number_of_levels(spark):
    from tidemill.operators.encode import fit_one_hot

    state = fit_one_hot(spark.range(2500).withColumnRenamed("id", "v"), ["v"])
    assert len(state.indicator_names()) == 2499


def test_one_long_series_is_worked_on_in_ranges(spark):
    values = [None if i % 7 in (2, 3, 4) or 40 < i < 80 or i > 195 else i * 1.5 for i in range(200)]
    df = spark.createDataFrame(list(enumerate(values)), "t int, v double").repartition(5)
    lagged = {r.t: r.v_lag3 for r in lag_feature(df, "v", "t", n=3).collect()}
    assert lagged == {i: values[i - 3] if i >= 3 else None for i in range(200)}
    filled = {r.t: r.v for r in backfill(df, "v", "t").collect()}
    assert filled == {i: next((v for v in values[i:] if v is not None), None) for i in range(200)}


@pytest.mark.parametrize(("rows", "share"), [(0, "0.2"), (1, "0.2"), (15, "0.2"), (1003, "0.2"), (1000, "0.333"), (50, "1")])
def test_exact_split_has_exactly_its_share(spark, rows, share):
    split = split_exactly(spark.range(rows).withColumn("x", F.lit(1)), ["id"], share)
    test = {r.id for r in split.where("split = 'test'").collect()}
    hashes = sorted((hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], i) for i in range(rows))
    assert test == {i for _, i in hashes[: math.ceil(Fraction(share) * rows)]} and split.count() == rows


def test_small_column_functions(spark):
    df = spark.createDataFrame([("12", 3.0, 4.0, {"k": "v"}), ("-5", 2.0, -1.0, {}), (None, None, 1.0, None)], "t string, a double, b double, m map<string,string>")
    got = df.select(scalars.to_int("t"), scalars.interaction("a", "b"), scalars.smoothed_ratio("a", "b"), scalars.map_value("m", "k")).collect()
    assert [tuple(r) for r in got] == [(12, 12.0, 0.6, "v"), (-5, -2.0, None, None), (None, None, None, None)]
