"""Scoring with saved scorecards: an intercept and one weight per input column.

A scorecard is a row of a table, so one join gives every record the model it needs, and
records of thousands of models are scored in the same pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.operators.history import source_runs


def staged_scorecards(versions: DataFrame, saved: DataFrame) -> DataFrame:
    """Registered versions with the scorecard that their URI leads to; null when none is saved."""
    models = saved.select(F.col("run_id").alias("source_run_id"), "weights", "intercept")
    traced = source_runs(versions.select("name", "version", "stage", "model_uri"), versions)
    return traced.join(models, "source_run_id", "left").select(
        F.col("name").alias("model_name"), "version", "stage", "weights", "intercept"
    )


def card_score(inputs: Sequence[str], weights: str = "weights", intercept: str = "intercept") -> Column:
    """Intercept + sum of weight x value.

    Null when the scorecard is missing, needs a column outside ``inputs``, or a value it needs is null.
    """
    values = F.create_map(*[part for c in inputs for part in (F.lit(c), F.col(c).cast("double"))])
    return F.aggregate(
        F.map_entries(weights), F.col(intercept).cast("double"), lambda total, w: total + w["value"] * F.try_element_at(values, w["key"])
    )


def predict(inputs: Sequence[str], weights: str = "weights", intercept: str = "intercept") -> Column:
    """Class 1 when the score is above 0, else 0; null without a score."""
    return (card_score(inputs, weights, intercept) > 0).cast("int")
