"""Streaming jobs give the same result as the batch form of the same query, and a rerun
from the checkpoint repeats nothing."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from sqlcheck import rows_of_spark
from tidemill.functions.scalars import whole_hour
from tidemill.plans import serving
from tidemill.streaming import requests as S
from tidemill.streaming import sinks


def test_parse_stream_equals_batch_and_resumes(spark, sf):
    first = rows_of_spark(S.parse_score_requests(spark, sf))
    batch = rows_of_spark(serving.request_records(spark, sf))
    assert sorted(first, key=str) == sorted(batch, key=str)
    again = rows_of_spark(S.parse_score_requests(spark, sf))
    assert sorted(again, key=str) == sorted(first, key=str)


def test_hourly_counts_equal_batch(spark, sf):
    got = S.hourly_request_counts_stream(spark, sf)
    reqs = serving.parsed_requests(spark, sf)
    want = reqs.groupBy("model_name", whole_hour("sent_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("reason").isNotNull()).alias("invalid"),
        F.sum(F.when(F.col("reason").isNull(), F.size("records")).otherwise(0)).cast("long").alias("records"),
        F.count_if(F.col("received_at") > F.col("sent_at") + F.expr("INTERVAL 1 HOUR")).alias("late"),
    )
    assert sorted(rows_of_spark(got), key=str) == sorted(rows_of_spark(want.select(*got.columns)), key=str)


def plain_accuracy(served, outcomes):
    """Counts by model and hour over whole tables."""
    both = served.join(serving.latest_outcome_rows(outcomes), serving.RECORD_KEY, "left")
    return both.groupBy("model_name", whole_hour("sent_at").alias("window_start")).agg(
        F.count("*").alias("n_predictions"), F.count("actual").alias("n_labelled"), F.count_if(F.col("actual") == F.col("prediction")).alias("n_correct")
    ).withColumn("accuracy", F.when(F.col("n_labelled") > 0, F.col("n_correct") / F.col("n_labelled")))


def test_hourly_accuracy_equals_batch(spark, sf):
    want = plain_accuracy(serving.served(spark, sf), spark.read.parquet(f"{sf}/request_outcomes.parquet"))
    assert sorted(rows_of_spark(S.hourly_accuracy_stream(spark, sf)), key=str) == sorted(rows_of_spark(want), key=str)


def test_files_may_arrive_in_any_order(spark, sf, tmp_path, monkeypatch):
    """The log comes in three files, the newest first, with copies of old requests and late outcomes.

    Each delivery is a run of its own, and batches are merged on the way.
    """
    monkeypatch.setattr(sinks, "MERGE_EVERY", 2)
    folder = str(tmp_path)
    requests, outcomes = (spark.read.parquet(f"{sf}/{t}.parquet") for t in ("score_requests", "request_outcomes"))
    third = F.ntile(3).over(Window.orderBy("received_at"))
    parts = requests.withColumn("part", third).persist()
    observed = outcomes.withColumn("part", F.ntile(3).over(Window.orderBy(F.desc("observed_at")))).persist()
    for part, run in ((3, 1), (1, 2), (2, 3)):
        copies = parts.where((F.col("part") != part) & (F.col("request_id") % 7 == 0))
        parts.where(F.col("part") == part).union(copies).drop("part").coalesce(1).write.mode("append").parquet(f"{folder}/score_requests.parquet")
        observed.where(F.col("part") == run).drop("part").coalesce(1).write.mode("append").parquet(f"{folder}/request_outcomes.parquet")
        report = S.monitoring_job(spark, folder)

    def rows(df):
        return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)

    assert rows(report) == rows(S.monitoring_job(spark, sf)) != []
    for job in (S.parse_score_requests, S.hourly_request_counts_stream, S.hourly_accuracy_stream):
        assert rows(job(spark, folder)) == rows(job(spark, sf))
    assert rows(S.request_quarantine(spark, folder)) == rows(S.request_quarantine(spark, sf)) != []


def test_whole_hours_do_not_depend_on_the_time_zone(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ '2026-03-08 02:45:10.5' AS t")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Kolkata", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert str(df.select(whole_hour("t").cast("string")).first()[0]) == "2026-03-08 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
