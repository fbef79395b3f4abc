"""Reading and writing whole tables: Parquet, CSV, and stored train/test splits."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemill.sources.landing import WELL_FORMED
from tidemill.sources.storage import current, newest_version, publish, stable_dir, stored


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan the Parquet table ``name`` stored in ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _normalise(path: str) -> str:
    path = path.rstrip("/")
    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            path = path[len(prefix):]
    return path


def check_not_reading(df: DataFrame, path: str) -> None:
    """Refuse to overwrite a path that the plan of ``df`` reads from.

    Spark deletes the target before the plan runs, so such a write would destroy its input.
    """
    target = _normalise(path)
    for f in df.inputFiles():
        if _normalise(f) == target or _normalise(f).startswith(target + "/"):
            raise ValueError(f"cannot overwrite {path}: the DataFrame reads from it")


def write_table(
    df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None
) -> None:
    """Replace (or append to) the Parquet table at ``path`` with the rows and schema of ``df``."""
    if mode == "overwrite":
        check_not_reading(df, path)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_named(spark: SparkSession, data_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Replace the lasting table ``name`` kept for ``data_dir`` with ``df``; return it as stored.

    The rows go to a new folder, which becomes current once it is complete. Earlier
    versions stay for jobs that still read them.
    """
    area, version = stable_dir(spark, data_dir, "tables", name), uuid.uuid4().hex
    df.write.parquet(f"{area}/{version}")
    publish(spark, area, version)
    return spark.read.parquet(f"{area}/{version}")


def change_named(spark: SparkSession, data_dir: str, name: str, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Replace the lasting table ``name`` by what ``change`` makes of it; return it as stored.

    Several jobs may do so at once. A change counts only if no other came first; else it is made
    again on the newer table, so none is lost.
    """
    area = stable_dir(spark, data_dir, "tables", name)
    while True:
        number, version = newest_version(spark, area)
        if version is None:
            raise FileNotFoundError(f"no job has stored a table {name!r} for {data_dir}")
        changed = uuid.uuid4().hex
        change(spark.read.parquet(f"{area}/{version}")).write.parquet(f"{area}/{changed}")
        if publish(spark, area, changed, after=number):
            return spark.read.parquet(f"{area}/{changed}")


def named_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The current version of the lasting table ``name``, as the last job left it."""
    area = stable_dir(spark, data_dir, "tables", name)
    version = current(spark, area)
    if version is None:
        raise FileNotFoundError(f"no job has stored a table {name!r} for {data_dir}")
    return spark.read.parquet(f"{area}/{version}")


# Texts that a CSV file uses for a missing value.
NULL_TEXTS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "<NA>", "#N/A", "#NA", "#N/A N/A",
    "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]
NUMBER = r"(?i)^\s*[+-]?(\d+\.?\d*(e[+-]?\d+)?|\.\d+(e[+-]?\d+)?|inf|infinity)\s*$"


def infer_numbers(df: DataFrame) -> DataFrame:
    """Turn text columns that hold only whole numbers into bigint, other numeric ones into double.

    Nulls do not count; a column without any value stays text. One aggregate looks at all columns.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    seen = df.agg(*[
        F.struct(
            F.count(c).alias("n"),
            F.count(F.when(c.rlike(NUMBER), 1)).alias("numbers"),
            F.count(F.when(c.rlike(r"^\s*[+-]?\d+\s*$"), c.try_cast("long"))).alias("whole"),
        ).alias(f"c{i}")
        for i, c in enumerate(cols)
    ]).first()
    kinds = ["long" if s.n and s.whole == s.n else "double" if s.n and s.numbers == s.n else "string" for s in seen]
    return df.select(*[c.cast(kind).alias(name) for c, kind, name in zip(cols, kinds, df.columns)])


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of the CSV files at ``path`` but for their headers, as ``record``; large files are read by many tasks.

    A line break belongs to a field if an odd number of quotes comes before it. Each split of a file
    counts its quotes; with the counts of the splits before it, it knows whether it begins inside a
    field. Only the lines of records that have breaks are brought together.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    lines = stored(text.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"), "value",
        ((F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2).alias("odd"),
    ))
    splits, inside = Window.partitionBy("file").orderBy("split"), Window.partitionBy("file", "split").orderBy("line")
    earlier = splits.rowsBetween(Window.unboundedPreceding, -1)
    totals = lines.groupBy("file", "split").agg(F.sum("odd").alias("odds"), F.min("line").alias("head"))
    totals = totals.select("file", "split", F.coalesce(F.sum("odds").over(earlier), F.lit(0)).alias("before"), F.first("head").over(splits).alias("head"))
    quotes = F.col("before") + F.coalesce(F.sum("odd").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    marked = lines.join(totals, ["file", "split"]).withColumn("starts", quotes % 2 == 0)
    marked = marked.withColumn("first", F.last(F.when(F.col("starts"), F.col("line")), ignorenulls=True).over(inside))

    # Lines at the top of a split may go on with the last record of an earlier one.
    begun = marked.groupBy("file", "split").agg(F.max("first").alias("last"))
    begun = begun.select("file", "split", F.last("last", ignorenulls=True).over(earlier).alias("open"))
    body = marked.join(begun, ["file", "split"]).withColumn("first", F.coalesce("first", "open")).where(F.col("first") != F.col("head"))
    whole = F.col("starts") & (F.col("odd") == 0)
    broken = body.where(~whole).groupBy("file", "first").agg(F.sort_array(F.collect_list(F.struct("split", "line", "value"))).alias("lines"))
    return body.where(whole & (F.col("value") != "")).select(F.col("value").alias("record")).union(broken.select(F.array_join("lines.value", "\n")))


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read headed CSV, quoted line breaks included. The usual texts for a missing value become null.

    With no schema, number columns are recognised by their values. If a quote stands where the
    format allows none, its files are read from top to end, each by one task.
    """
    text = spark.read.options(header=True, escape='"', multiLine=True, lineSep="\n", inferSchema=False).csv(path)
    records = stored(csv_records(spark, path))
    if records.where(~F.concat(F.lit(","), "record").rlike(WELL_FORMED)).isEmpty():
        fields = ", ".join(f"`{c.replace('`', '``')}` string" for c in text.columns)
        text = records.select(F.from_csv("record", fields, {"escape": '"'}).alias("r")).select("r.*")
    text = text.select(*[F.when(~F.col(f"`{c}`").isin(NULL_TEXTS), F.col(f"`{c}`")).alias(c) for c in text.columns])
    if schema is None:
        return infer_numbers(text)
    return text.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def write_csv(df: DataFrame, path: str) -> None:
    """Write headed CSV files to the new folder ``path``; text keeps its outer spaces and line breaks.

    A file ends after a million rows, so that other tools can share the work of reading.
    """
    df.write.options(
        header=True, escape='"', quoteAll=True, lineSep="\n", maxRecordsPerFile=1_000_000,
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    ).csv(path)


def stage_csv(spark: SparkSession, data_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Replace the CSV copy of ``name`` that other tools read, and return it as read back."""
    area, version = stable_dir(spark, data_dir, "csv", name), uuid.uuid4().hex
    write_csv(df, f"{area}/{version}")
    publish(spark, area, version)
    return read_csv(spark, f"{area}/{version}")


def write_splits(df: DataFrame, path: str, split_col: str = "split") -> None:
    """Store train and test rows in one table partitioned by ``split_col``."""
    write_table(df, path, partition_by=[split_col])


def read_splits(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read stored splits back with the columns in their original order."""
    return spark.read.parquet(path).select(*columns)
