"""Encoding and scaling: fixed value maps, category codes, one-hot indicators, min-max.

Operators that learn from data are split into a fit step, returning small state, and an
apply step that is a plain projection, so the same transform runs on test sets and streams.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.operators.clean import require_columns
from tidemill.operators.rank import global_row_number

# Fixed code tables of the bank feature table.
GENDER_CODES = {"Female": 0, "Male": 1}
GEOGRAPHY_CODES = {"France": 0, "Spain": 1, "Germany": 2}


def map_values(col: Column | str, mapping: Mapping[str, int]) -> Column:
    """Exact lookup in a fixed table; any other value, or null, gives null."""
    c = F.col(col) if isinstance(col, str) else col
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), c).cast("int")


def fit_category_levels(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Level table (column_name, value, code) of text columns.

    Levels are the distinct non-null values, compared exactly and sorted by code point;
    the code is the 0-based position. The table is built and numbered distributed, so a
    column with millions of levels never goes through the driver.
    """
    require_columns(df, cols)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
    levels = df.select(F.inline(pairs)).where(F.col("value").isNotNull()).distinct()
    numbered = global_row_number(levels, [F.col("column_name"), F.col("value")], out="_pos")
    first = numbered.groupBy("column_name").agg(F.min("_pos").alias("_first"))
    return numbered.join(first, "column_name").select(
        "column_name", "value", (F.col("_pos") - F.col("_first")).cast("int").alias("code")
    )


def apply_category_codes(df: DataFrame, levels: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace each text column by its level code; null and unseen values give -1.

    One equi-join per column. Spark's adaptive execution broadcasts a level table only
    when its measured size is small, and shuffles both sides otherwise.
    """
    require_columns(df, cols)
    out = df
    for c in cols:
        lv = levels.where(F.col("column_name") == c).select(
            F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_code_{c}")
        )
        out = out.join(lv, out[c] == lv[f"_v_{c}"], "left")
        out = out.withColumn(c, F.coalesce(F.col(f"_code_{c}"), F.lit(-1)).cast("int")).drop(
            f"_v_{c}", f"_code_{c}"
        )
    return out.select(*df.columns)


def category_codes(df: DataFrame, cols: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Fit levels on ``df`` and code it. Returns (coded frame, level table)."""
    from tidemill.operators.clean import select_string_columns

    cols = list(cols) if cols is not None else select_string_columns(df)
    if not cols:
        return df, df.sparkSession.createDataFrame([], "column_name string, value string, code int")
    levels = fit_category_levels(df, cols)
    return apply_category_codes(df, levels, cols), levels


@dataclass
class OneHotState:
    """Levels of each encoded column, in ascending order; the lowest one gets no indicator."""

    levels: dict[str, list] = field(default_factory=dict)
    drop_first: bool = True

    def indicator_names(self) -> list[str]:
        names = []
        for c, lv in self.levels.items():
            kept = lv[1:] if self.drop_first else lv
            names += [f"{c}_{v}" for v in kept]
        return names


def fit_one_hot(df: DataFrame, cols: Sequence[str], drop_first: bool = True) -> OneHotState:
    """Distinct non-null levels of each column ; each becomes a column, so the list is as long as the result is wide."""
    require_columns(df, cols)
    aggs = [F.array_sort(F.collect_set(F.col(c))).alias(c) for c in cols]
    row = df.agg(*aggs).first()
    levels = {c: list(row[c]) for c in cols}
    return OneHotState(levels=levels, drop_first=drop_first)


def one_hot_columns(state: OneHotState) -> list[Column]:
    """Indicator expressions: 1 when the value equals the level, 0 otherwise or when null."""
    out = []
    for c, lv in state.levels.items():
        kept = lv[1:] if state.drop_first else lv
        for v in kept:
            out.append(F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0)).alias(f"{c}_{v}"))
    return out


def apply_one_hot(df: DataFrame, state: OneHotState) -> DataFrame:
    """Replace the encoded columns by their indicators, placed at the end."""
    keep = [c for c in df.columns if c not in state.levels]
    return df.select(*keep, *one_hot_columns(state))


@dataclass
class MinMaxState:
    """Minimum and maximum of each scaled column (None when it has no value)."""

    bounds: dict[str, tuple[float | None, float | None]] = field(default_factory=dict)


def fit_min_max(df: DataFrame, cols: Sequence[str]) -> MinMaxState:
    """Minima and maxima of the non-null values, in one aggregate."""
    require_columns(df, cols)
    aggs = []
    for c in cols:
        aggs += [F.min(F.col(c).cast("double")).alias(f"lo_{c}"), F.max(F.col(c).cast("double")).alias(f"hi_{c}")]
    row = df.agg(*aggs).first()
    return MinMaxState({c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in cols})


def min_max_column(col: Column | str, lo: float | None, hi: float | None) -> Column:
    """(x - min) / (max - min); null for null input, a constant column or no bounds."""
    c = F.col(col) if isinstance(col, str) else col
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    return F.try_divide(c.cast("double") - F.lit(float(lo)), F.lit(float(hi) - float(lo)))


def apply_min_max(df: DataFrame, state: MinMaxState) -> DataFrame:
    """Scale the columns in place."""
    return df.withColumns({c: min_max_column(c, lo, hi) for c, (lo, hi) in state.bounds.items()})
