"""Parsing raw CSV lines of landing files into typed rows, with a quarantine for bad lines.

Input is a table of physical lines (file_name, line_no, line, received_at). Each
(file_name, received_at) pair is one delivered file whose first line is the header.
Lines are parsed with Spark's regular expressions, one projection over the whole table,
so files of any size split across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One CSV field: double-quoted with doubled quotes inside, or unquoted without commas or quotes.
# Runs are possessive: they are never given back, so long fields need no stack.
FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
# A whole line of well-formed fields. Matched against the line with a comma in front.
WELL_FORMED = f"^(?:,{FIELD})++$"
# Each field, preceded by its comma (so no match is empty).
TOKEN = f",({FIELD})"

# Unquoted field values that mean "missing".
NULL_TOKENS = ("", "NA", "N/A", "null", "NaN")

# Plain numbers: an optional minus sign and digits, with a fraction for decimals.
INTEGER_TEXT = r"^-?[0-9]+$"
DECIMAL_TEXT = r"^-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"

# Fixed header schema of the bank-customer drops, in file order.
BANK_SCHEMA = [
    ("RowNumber", "bigint"),
    ("CustomerId", "bigint"),
    ("Surname", "string"),
    ("CreditScore", "bigint"),
    ("Geography", "string"),
    ("Gender", "string"),
    ("Age", "bigint"),
    ("Tenure", "bigint"),
    ("Balance", "double"),
    ("NumOfProducts", "bigint"),
    ("HasCrCard", "bigint"),
    ("IsActiveMember", "bigint"),
    ("EstimatedSalary", "double"),
    ("Exited", "int"),
]
BANK_COLUMNS = [c for c, _ in BANK_SCHEMA]
FILE_KEYS = ["file_name", "received_at"]


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, r"^\x{FEFF}", ""), "\r$", "")


def _typed(text: Column, kind: str) -> tuple[Column, Column]:
    """(typed value, ok flag). ok is false for a non-null value that is not a plain number."""
    if kind == "string":
        return text, F.lit(True)
    pattern = DECIMAL_TEXT if kind == "double" else INTEGER_TEXT
    value = text.try_cast(kind)
    ok = text.isNull() | (text.rlike(pattern) & value.isNotNull())
    return value, ok


def parse_lines(lines: DataFrame, schema: Sequence[tuple[str, str]] = BANK_SCHEMA) -> DataFrame:
    """Classify and parse every data line.

    Returns one row per data line (neither the header nor an empty line) with the key
    columns, the raw line, ``good`` and ``reason`` (null for good lines), and the typed
    fields. Header lines are those numbered 1.
    """
    n = len(schema)
    text = clean_line(F.col("line"))
    base = lines.select(
        "file_name", "received_at", "line_no", "line", text.alias("_text")
    ).where((F.col("line_no") != 1) & (F.col("_text") != ""))
    prefixed = F.concat(F.lit(","), F.col("_text"))
    tokens = base.select(
        "*",
        prefixed.rlike(WELL_FORMED).alias("_formed"),
        F.regexp_extract_all(prefixed, F.lit(TOKEN), 1).alias("_tokens"),
    )
    values = F.transform(
        F.col("_tokens"),
        lambda t: F.when(t.startswith('"'), F.regexp_replace(F.substring(t, 2, 1 << 30), '"$', ""))
        .when(t.isin(*NULL_TOKENS), F.lit(None))
        .otherwise(t),
    )
    values = F.transform(values, lambda v: F.regexp_replace(v, '""', '"'))
    fields = tokens.select("*", values.alias("_values"))
    typed, oks = [], []
    for i, (name, kind) in enumerate(schema):
        raw = F.get(F.col("_values"), i)
        val, ok = _typed(raw, kind)
        typed.append(val.alias(name))
        oks.append((name, ok))
    bad_type = F.lit(None).cast("string")
    for name, ok in reversed(oks):
        bad_type = F.when(~ok, F.lit(f"not a {dict(schema)[name]}: {name}")).otherwise(bad_type)
    reason = (
        F.when(~F.col("_formed"), F.lit("open or stray quote"))
        .when(F.size("_tokens") != n, F.lit(f"expected {n} fields"))
        .otherwise(bad_type)
    )
    return fields.select(
        "file_name", "received_at", "line_no", "line", reason.alias("reason"), *typed
    ).withColumn("good", F.col("reason").isNull())


def good_rows(parsed: DataFrame, schema: Sequence[tuple[str, str]] = BANK_SCHEMA) -> DataFrame:
    """Typed rows of the good lines: the schema's columns, then file_name, received_at, line_no."""
    return parsed.where("good").select(*[c for c, _ in schema], "file_name", "received_at", "line_no")


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    """Bad lines with where they came from, the raw text and the reason."""
    return parsed.where(~F.col("good")).select("file_name", "received_at", "line_no", "line", "reason")


def file_report(parsed: DataFrame, customer_key: str = "CustomerId") -> DataFrame:
    """Per delivered file: data lines, good lines, bad lines, distinct customers, redelivery."""
    per_file = parsed.groupBy(*FILE_KEYS).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("good").alias("n_good"),
        F.count_if(~F.col("good")).alias("n_bad"),
        F.count_distinct(F.when(F.col("good"), F.col(customer_key))).alias("n_customers"),
    )
    return per_file


def delivered_files(lines: DataFrame) -> DataFrame:
    """Every delivered file with ``redelivered``: the name also arrived earlier."""
    files = lines.select(*FILE_KEYS).distinct()
    first = files.groupBy("file_name").agg(F.min("received_at").alias("_first"))
    return files.join(first, "file_name").select(
        *FILE_KEYS, (F.col("received_at") > F.col("_first")).alias("redelivered")
    )
