"""Synthetic tables generated to the shape of the stored ones, for tests and load runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.text import normalise_label
from tidemill.sources import generate as G
from tidemill.sources.tables import read_table


def generate_churn(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A seeded churn table with one synthetic row per stored subscriber id."""
    ids = read_table(spark, data_dir, "subscribers").select("subscriber_id").distinct()
    return G.generate_churn(ids, "subscriber_id", seed)


def generate_demand(spark: SparkSession, data_dir: str, seed: int = 9999) -> DataFrame:
    """Seeded daily demand for every stored series over the span of its stored dates."""
    raw = read_table(spark, data_dir, "demand_daily").withColumn("product", normalise_label("product"))
    spans = raw.groupBy("store_id", "product").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    return G.generate_demand(spans, ["store_id", "product"], seed)
