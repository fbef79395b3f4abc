"""The past of the bank's golden table: one version for each delivery, and each customer's history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemill.plans.bank import BANK_TABLE, DROPS_TABLE, RECORD_VALUES, newest_record, parse_drops, stamped_records
from tidemill.sources import landing
from tidemill.sources.storage import briefly_stored, stable_dir
from tidemill.sources.tables import named_table, read_table, replace_named
from tidemill.streaming.sinks import BatchTables, run_batches, table_stream

VERSIONS_TABLE = "bank_golden_versions"
LINES_SCHEMA = "file_name string, line_no int, line string, received_at timestamp_ntz"


# ---------------------------------------------------------------- versions of the golden table


def record_versions(golden: DataFrame, landed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The record that stands for each customer, with the versions in which it does.

    Version 0 holds the golden rows; each of ``deliveries`` (version, received_at) adds the rows landed
    then. A record stands from ``from_version`` up to, but not in, ``to_version`` (null: to this day).
    ``added`` marks a customer's first record, ``changed`` one whose values differ from the last.
    """
    records = stamped_records(golden, landed).join(deliveries, F.col("updated_at") == F.col("received_at"), "left")
    # Golden rows are line 0, whatever their stamp; a customer then has one row for each delivery at most.
    version = F.when(F.col("line_no") == 0, 0).otherwise(F.col("version"))
    newest = records.withColumn("from_version", version).groupBy("CustomerId", "from_version").agg(newest_record().alias("record"))
    by_version = Window.partitionBy("CustomerId").orderBy("from_version")
    standing = newest.withColumn("record", F.max("record").over(by_version.rowsBetween(Window.unboundedPreceding, 0)))
    standing = standing.withColumn("earlier", F.lag("record").over(by_version)).where(~F.col("record").eqNullSafe(F.col("earlier")))

    def values(record: str) -> Column:
        return F.struct(*(F.col(f"{record}.{c}") for c in RECORD_VALUES))

    return standing.select(
        "CustomerId", "record.RowNumber", *(f"record.{c}" for c in RECORD_VALUES), "record.updated_at", "from_version",
        F.lead("from_version").over(by_version).alias("to_version"), F.col("earlier").isNull().alias("added"),
        (F.col("earlier").isNotNull() & ~values("record").eqNullSafe(values("earlier"))).alias("changed"),
    )


def golden_table_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep every version of the golden table, and tell what each delivery added and changed.

    All versions lie in one table that stores a record once, however many versions hold it, so
    nothing has to be cleared away but what the job itself needed on the way.
    """
    lines = read_table(spark, data_dir, DROPS_TABLE)
    # One row for each delivery, so numbering them in one task is no burden.
    order = Window.orderBy("received_at")
    deliveries = lines.select("received_at").distinct().withColumn("version", F.row_number().over(order))
    with briefly_stored(landing.good_rows(parse_drops(lines))) as landed:
        kept = replace_named(spark, data_dir, VERSIONS_TABLE, record_versions(read_table(spark, data_dir, BANK_TABLE), landed, deliveries))
    counts = kept.groupBy(F.col("from_version").alias("version")).agg(F.count_if("added").alias("n_added"), F.count_if("changed").alias("n_changed"))
    first = spark.createDataFrame([(0, None)], "version int, received_at timestamp_ntz")
    report = first.unionByName(deliveries).join(counts, "version", "left").fillna(0, ["n_added", "n_changed"])
    until = Window.orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    return report.select("version", "received_at", F.sum("n_added").over(until).alias("n_customers"), "n_added", "n_changed")


def golden_version(spark: SparkSession, data_dir: str, version: int) -> DataFrame:
    """The golden table as it stood in ``version``, from what ``golden_table_versions`` stored."""
    kept = named_table(spark, data_dir, VERSIONS_TABLE)
    there = (F.col("from_version") <= version) & (F.coalesce("to_version", F.lit(version + 1)) > version)
    return kept.where(there).drop("from_version", "to_version", "added", "changed")


# ---------------------------------------------------------------- history of each customer


def customer_periods(records: DataFrame) -> DataFrame:
    """Periods in which a customer's values stayed the same, from stamped records in any order.

    Of records with one stamp the newest counts, so a customer has as many as it has stamps.
    """
    newest = records.groupBy("CustomerId", "updated_at").agg(newest_record().alias("r"))
    dated = newest.select("CustomerId", F.struct(*(f"r.{c}" for c in RECORD_VALUES)).alias("values"), F.col("updated_at").alias("valid_from"))
    by_time = Window.partitionBy("CustomerId").orderBy("valid_from")
    # The first record has none before it; a struct of nulls is no null.
    starts = dated.withColumn("same", F.coalesce(F.col("values").eqNullSafe(F.lag("values").over(by_time)), F.lit(False))).where("NOT same")
    return starts.select("CustomerId", "values.*", "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"))


def _types(columns: list[str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in landing.BANK_SCHEMA if name in columns)


def _current(periods: DataFrame) -> DataFrame:
    """The periods that were written last for each customer."""
    newest = periods.groupBy("CustomerId").agg(F.max("written").alias("written"))
    return periods.join(newest, ["CustomerId", "written"], "left_semi")


def bank_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's values over time, kept up to date as drops arrive in any order.

    A run parses the new lines and works out anew the periods of the customers they name, earlier
    ones too when an old file comes late. Bad lines go to the quarantine of the same batch.
    """
    drops = BatchTables(spark, stable_dir(spark, data_dir, "streams", "bank_drops"), {
        "records": f"{_types(landing.BANK_COLUMNS)}, file_name string, received_at timestamp_ntz, line_no int",
        "quarantine": "file_name string, received_at timestamp_ntz, line_no int, line string, reason string",
    })

    def parse(lines: DataFrame) -> dict[str, DataFrame]:
        parsed = parse_drops(lines)
        return {"records": landing.good_rows(parsed), "quarantine": landing.quarantine_rows(parsed)}

    run_batches(table_stream(spark, data_dir, DROPS_TABLE, LINES_SCHEMA), drops, parse)
    periods = f"CustomerId bigint, {_types(RECORD_VALUES)}, valid_from timestamp_ntz, valid_to timestamp_ntz, written bigint"
    history = BatchTables(spark, stable_dir(spark, data_dir, "streams", "bank_history"), {"periods": periods}, {"periods": _current})
    done, now = history.progress(), drops.last()
    if not done or done[0] < now:
        records = stamped_records(read_table(spark, data_dir, BANK_TABLE), drops.read("records", until=now))
        if done:
            records = records.join(drops.read("records", after=done[0]).select("CustomerId").distinct(), "CustomerId", "left_semi")
        number = history.last() + 1
        history.add(number, {"periods": customer_periods(records).withColumn("written", F.lit(number))}, (now,))
    return _current(history.read("periods")).drop("written")
