"""Data-quality checks: non-empty tables, null expectations and the quality gate."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.operators.clean import drop_missing, require_columns


def validate_table(df: DataFrame) -> DataFrame:
    """One row: row_count and is_valid (row_count above zero)."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", (F.col("row_count") > 0).alias("is_valid")
    )


def sample_rows(df: DataFrame, n: int = 5) -> list:
    """Up to ``n`` rows of the table, any ones, for a look at its contents."""
    return df.limit(n).collect()


def expect_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: null_count, row_count, passed, and suite_passed for the whole set.

    A column the table lacks is an error, not a failed check. One aggregate for all columns.
    """
    cols = list(cols)
    require_columns(df, cols)
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(cols)
    ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_null_{i}").alias("null_count"),
                F.col("_rows").alias("row_count"),
            )
            for i, c in enumerate(cols)
        ]
    )
    all_ok = F.lit(True)
    for i in range(len(cols)):
        all_ok = all_ok & (F.col(f"_null_{i}") == 0)
    return wide.select(F.inline(rows), all_ok.alias("suite_passed")).select(
        "column_name", "null_count", "row_count", (F.col("null_count") == 0).alias("passed"), "suite_passed"
    )


def suite_passed(report: DataFrame) -> bool:
    """Whether every check of an expect_not_null report passed."""
    row = report.agg(F.min(F.col("passed").cast("int")).alias("ok")).first()
    return bool(row["ok"]) if row["ok"] is not None else True


def quality_gate(
    df: DataFrame,
    cols: Sequence[str],
    clean: Callable[[DataFrame], DataFrame] = drop_missing,
    gate_col: str | None = "gate",
) -> tuple[DataFrame, str]:
    """Pass the table on unchanged when ``cols`` hold no null, else pass ``clean(df)`` on.

    The decision is made once for the whole table. Returns the frame (with ``gate_col``
    added unless it is None) and the decision, 'passed' or 'cleaned'.
    """
    decision = "passed" if suite_passed(expect_not_null(df, cols)) else "cleaned"
    out = df if decision == "passed" else clean(df)
    if gate_col:
        out = out.withColumn(gate_col, F.lit(decision))
    return out, decision
