"""Projections, filters and cleaning: drops, renames, fills, outlier rules, de-duplication."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType


def require_columns(df: DataFrame, cols: Sequence[str]) -> None:
    """Raise when any of ``cols`` is not a column of ``df`` (Spark would ignore it)."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in the table: {missing}; it has {df.columns}")


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove identifier or temporary columns; every name must exist."""
    require_columns(df, cols)
    return df.drop(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, keeping their order. Unknown sources or clashing targets are errors."""
    require_columns(df, list(mapping))
    final = [mapping.get(c, c) for c in df.columns]
    clashes = sorted({c for c in final if final.count(c) > 1})
    if clashes:
        raise ValueError(f"renaming would give two columns the same name: {clashes}")
    return df.withColumnsRenamed(dict(mapping))


def select_string_columns(df: DataFrame) -> list[str]:
    """Names of the text-typed columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def no_nulls(cols: Sequence[str]) -> Column:
    """True when none of ``cols`` is null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_missing(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any column (or in ``cols``). Empty strings and NaN are values."""
    return df.where(no_nulls(list(cols) if cols is not None else df.columns))


def null_if_nan(col: Column | str) -> Column:
    """Turn NaN into null; other values pass through."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def _is_fractional(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, (DoubleType, FloatType))


def fill_constant(df: DataFrame, col: str, value: float = 0) -> DataFrame:
    """Replace missing values (null, and NaN for fractional columns) with a literal."""
    require_columns(df, [col])
    src = null_if_nan(col) if _is_fractional(df, col) else F.col(col)
    return df.withColumn(col, F.coalesce(src, F.lit(value).cast(df.schema[col].dataType)))


def column_mean(df: DataFrame, col: str) -> float | None:
    """Mean of the present values of ``col`` (NaN counts as missing)."""
    src = null_if_nan(F.col(col).cast("double"))
    return df.agg(F.avg(src).alias("m")).first()["m"]


def fill_mean(df: DataFrame, col: str) -> DataFrame:
    """Replace missing values with the mean of the present ones, as a double.

    The column becomes double, so the mean is never truncated. With no present value
    the column is left as it is.
    """
    require_columns(df, [col])
    mean = column_mean(df, col)
    src = null_if_nan(F.col(col).cast("double"))
    if mean is None:
        return df.withColumn(col, src)
    return df.withColumn(col, F.coalesce(src, F.lit(float(mean))))


def mean_and_std(df: DataFrame, col: str) -> tuple[float | None, float | None]:
    """Mean and sample standard deviation of the non-null values of ``col``."""
    row = df.agg(F.avg(col).alias("m"), F.stddev_samp(col).alias("s")).first()
    return row["m"], row["s"]


def zscore_keep(col: str, mean: float | None, std: float | None, limit: float = 3.0) -> Column:
    """|x - mean| / std < limit. Null values, a zero and an undefined std all fail."""
    if mean is None or std is None:
        return F.lit(False)
    z = F.try_divide(F.abs(F.col(col) - F.lit(mean)), F.lit(std))
    return F.coalesce(z < F.lit(limit), F.lit(False))


def filter_zscore(df: DataFrame, col: str, limit: float = 3.0) -> DataFrame:
    """Keep rows less than ``limit`` sample standard deviations from the mean; nulls go."""
    mean, std = mean_and_std(df, col)
    return df.where(zscore_keep(col, mean, std, limit))


def iqr_fences(q1: float, q3: float, k: float = 1.5) -> tuple[float, float]:
    """Lower and upper fences Q1 - k IQR and Q3 + k IQR."""
    iqr = q3 - q1
    return q1 - k * iqr, q3 + k * iqr


def outside_fences(col: str, lower: float, upper: float) -> Column:
    """True when the value lies strictly outside the fences; null for null values."""
    return (F.col(col) < F.lit(lower)) | (F.col(col) > F.lit(upper))


def filter_iqr(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Drop rows strictly outside the IQR fences; values on a fence and nulls stay."""
    from tidemill.operators.stats import quartiles_of

    q = quartiles_of(df, col)
    if q is None:
        return df
    lower, upper = iqr_fences(q[0], q[2], k)
    return df.where(~F.coalesce(outside_fences(col, lower, upper), F.lit(False)))


def replace_outliers(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Replace values outside the IQR fences with the median of the original column."""
    from tidemill.operators.stats import quartiles_of

    q = quartiles_of(df, col)
    if q is None:
        return df
    lower, upper = iqr_fences(q[0], q[2], k)
    return df.withColumn(
        col, F.when(outside_fences(col, lower, upper), F.lit(q[1])).otherwise(F.col(col))
    )


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once."""
    return df.distinct()


def keep_latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order_by``, then by every other column in table
    order, nulls lowest.

    Written as a ``max`` over a struct, so Spark combines rows map-side before the shuffle
    and a key holding a large share of the rows never gathers them in one task.
    """
    keys, order_by = list(keys), list(order_by)
    require_columns(df, keys + order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    best = F.max(F.struct(*[F.col(c) for c in order_by + rest])).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*[F.col(k) for k in keys], "_best.*").select(*df.columns)


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """The first row per key by an explicit order (row_number = 1)."""
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
