"""Bank-customer jobs: land raw CSV drops, keep the golden table, check it, encode it.

Flow of the daily job: raw landing lines -> typed golden rows (bad lines quarantined)
-> non-empty check -> numeric feature table. Every job is a function of
(spark, data_dir) that reads the tables in ``data_dir`` and returns a DataFrame; the
tables it stores go to a fresh folder below the session's shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.text import clean_name
from tidemill.operators.clean import drop_columns, drop_missing, rename_columns, select_string_columns
from tidemill.operators.encode import (
    GENDER_CODES,
    GEOGRAPHY_CODES,
    apply_category_codes,
    fit_category_levels,
    map_values,
)
from tidemill.operators.quality import expect_not_null, quality_gate, sample_rows, validate_table
from tidemill.sources import landing
from tidemill.functions.scalars import to_datetime
from tidemill.sources.storage import new_run_dir, stored
from tidemill.sources.tables import read_table, replace_named, stage_csv, write_table

BANK_TABLE = "bank_customers"
DROPS_TABLE = "bank_csv_drops"
IDENTIFIERS = ["RowNumber", "Surname"]
FEATURE_COLUMNS = [
    "CustomerId",
    "CreditScore",
    "Geography",
    "Gender",
    "Age",
    "Tenure",
    "Balance",
    "NumOfProducts",
    "HasCrCard",
    "IsActiveMember",
    "EstimatedSalary",
    "Exited",
]
# What a record says about its customer: all columns but the key and the line it came on.
RECORD_VALUES = landing.BANK_COLUMNS[2:]
TRAINING_FEATURES = FEATURE_COLUMNS[1:-1]
# Columns checked for nulls by default by the expectation suite.
NOT_NULL_DEFAULT = ["Surname", "CreditScore", "Geography", "Gender", "Age", "EstimatedSalary"]
# Old name -> lower snake case name.
SNAKE_CASE_NAMES = {
    "RowNumber": "row_number",
    "CustomerId": "customer_id",
    "Surname": "surname",
    "CreditScore": "credit_score",
    "Geography": "geography",
    "Gender": "gender",
    "Age": "age",
    "Tenure": "tenure",
    "Balance": "balance",
    "NumOfProducts": "num_of_products",
    "HasCrCard": "has_cr_card",
    "IsActiveMember": "is_active_member",
    "EstimatedSalary": "estimated_salary",
    "Exited": "exited",
}


# ---------------------------------------------------------------- operators on frames


def parse_drops(lines: DataFrame) -> DataFrame:
    """Every data line of the landing files, classified and typed."""
    return landing.parse_lines(lines, landing.BANK_SCHEMA)


def feature_table(golden: DataFrame, extra_drops: Sequence[str] = ()) -> DataFrame:
    """Numeric feature table of golden rows.

    Drops rows with any null, *then* the identifier columns (and ``extra_drops``); maps
    Gender and Geography through their fixed tables, where any other spelling becomes
    null and the row stays. CustomerId stays as the key.
    """
    complete = drop_missing(golden)
    dropped = drop_columns(complete, [*IDENTIFIERS, *[c for c in golden.columns if c == "drop_date"], *extra_drops])
    coded = dropped.withColumns(
        {"Gender": map_values("Gender", GENDER_CODES), "Geography": map_values("Geography", GEOGRAPHY_CODES)}
    )
    left_text = select_string_columns(coded)
    if left_text:
        levels = fit_category_levels(coded, left_text)
        coded = apply_category_codes(coded, levels, left_text)
    return coded.select(*FEATURE_COLUMNS)


def training_rows(features: DataFrame, label: str = "Exited") -> DataFrame:
    """Training rows: complete rows only, text coded, CustomerId, the features, then label."""
    complete = drop_missing(features)
    text = select_string_columns(complete)
    if text:
        complete = apply_category_codes(complete, fit_category_levels(complete, text), text)
    feats = [c for c in complete.columns if c not in ("CustomerId", label)]
    return complete.select("CustomerId", *feats, F.col(label).alias("label"))


def stamped_records(golden: DataFrame, landed: DataFrame) -> DataFrame:
    """Golden rows and landed good rows as one set of records, each with its stamp and line.

    Golden rows are stamped at midnight of their drop date and count as line 0; landed
    rows carry their arrival time and line number. Rows without a CustomerId are left out.
    """
    cols = landing.BANK_COLUMNS
    g = golden.select(*cols, F.col("drop_date").cast("timestamp_ntz").alias("updated_at"), F.lit(0).alias("line_no"))
    n = landed.select(*cols, F.col("received_at").alias("updated_at"), "line_no")
    return g.unionByName(n).where(F.col("CustomerId").isNotNull())


def newest_record() -> Column:
    """Aggregate: a customer's newest record as a struct.

    Ties go to the greater line, then RowNumber, then each further column in table order,
    nulls lowest. A ``max`` over a struct is a partial-then-final aggregate, safe for hot customers.
    """
    return F.max(F.struct("updated_at", "line_no", "RowNumber", *RECORD_VALUES))


def merge_latest(golden: DataFrame, landed: DataFrame) -> DataFrame:
    """Newest record per CustomerId over the golden rows and the landed good rows."""
    merged = stamped_records(golden, landed).groupBy("CustomerId").agg(newest_record().alias("_b"))
    return merged.select("CustomerId", "_b.RowNumber", *(f"_b.{c}" for c in RECORD_VALUES), "_b.updated_at")


# ---------------------------------------------------------------- jobs


def ingest_bank_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landing drops into typed golden rows, store them, quarantine bad lines.

    Reads the lines with the fixed header schema (never inferred types). Replaces the
    tables ``bank_golden`` and ``bank_quarantine`` (file_name, received_at, line_no, line,
    reason), and returns the golden rows. Lines are parsed once.
    """
    parsed = stored(parse_drops(read_table(spark, data_dir, DROPS_TABLE)))
    replace_named(spark, data_dir, "bank_quarantine", landing.quarantine_rows(parsed))
    return replace_named(spark, data_dir, "bank_golden", landing.good_rows(parsed))


def bank_golden_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the parsed landing drops into the golden table: newest record per customer.

    Merging the same drops again changes nothing, and a file delivered twice gives the
    same result as once, because the merge keeps one winner per customer. The result
    replaces the table ``bank_customers``.
    """
    landed = ingest_bank_drops(spark, data_dir)
    return replace_named(spark, data_dir, BANK_TABLE, merge_latest(read_table(spark, data_dir, BANK_TABLE), landed))


def validate_golden_table(spark: SparkSession, data_dir: str, show: bool = True) -> DataFrame:
    """Row count of the golden table and whether it holds rows; prints up to five rows."""
    golden = read_table(spark, data_dir, BANK_TABLE)
    report = validate_table(golden)
    if show:
        row = report.first()
        if row["is_valid"]:
            for r in sample_rows(golden, 5):
                print(r)
    return report


def expect_not_null_bank(
    spark: SparkSession, data_dir: str, cols: Sequence[str] = tuple(NOT_NULL_DEFAULT)
) -> DataFrame:
    """Null-count expectations on named columns of the bank table, and the suite verdict."""
    return expect_not_null(read_table(spark, data_dir, BANK_TABLE), list(cols))


def quality_gate_bank(
    spark: SparkSession, data_dir: str, cols: Sequence[str] = tuple(NOT_NULL_DEFAULT)
) -> DataFrame:
    """The bank table unchanged when its null checks pass; else its complete rows only."""
    gated, _ = quality_gate(read_table(spark, data_dir, BANK_TABLE), list(cols))
    return gated


def bank_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the golden bank table into the numeric feature table; replaces ``bank_features``."""
    return replace_named(spark, data_dir, "bank_features", feature_table(read_table(spark, data_dir, BANK_TABLE)))


def bank_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily job: ingest the drops into the golden table, check it, encode and store it.

    With an empty golden table the job stops before encoding and stores no feature
    table; the returned frame is then empty. Each run starts from the raw drops, so a
    rerun after a failed step gives the same tables.
    """
    golden = ingest_bank_drops(spark, data_dir)
    if not validate_table(golden).first()["is_valid"]:
        return spark.createDataFrame([], feature_table(golden).schema)
    feats = feature_table(golden, extra_drops=["file_name", "received_at", "line_no"])
    return replace_named(spark, data_dir, "bank_features", feats)


def stage_bank_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the bank table as headed CSV for other tools; return the rows read back from it.

    Column types come from the values in the file; drop_date becomes midnight of its day.
    """
    back = stage_csv(spark, data_dir, BANK_TABLE, read_table(spark, data_dir, BANK_TABLE))
    return back.withColumn("drop_date", to_datetime("drop_date"))


def bank_training_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of the bank feature table: complete rows, CustomerId, ten features, label."""
    return training_rows(feature_table(read_table(spark, data_dir, BANK_TABLE)))


def clean_surnames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw surname with its cleaned form (stripped, title-cased)."""
    names = read_table(spark, data_dir, BANK_TABLE).select(F.col("Surname").alias("surname"))
    distinct = names.where(F.col("surname").isNotNull()).distinct()
    return distinct.select("surname", clean_name("surname").alias("clean"))


def rename_bank_columns(
    spark: SparkSession, data_dir: str, mapping: Mapping[str, str] = SNAKE_CASE_NAMES
) -> DataFrame:
    """The bank table with its columns renamed to lower snake case."""
    return rename_columns(read_table(spark, data_dir, BANK_TABLE), mapping)


def category_codes_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code Surname, Geography and Gender by their sorted distinct values; null is -1.

    The level table is stored beside the result so later tables get the same codes.
    """
    out = new_run_dir(spark, data_dir, "category_codes_bank")
    bank = read_table(spark, data_dir, BANK_TABLE)
    cols = select_string_columns(bank)
    write_table(fit_category_levels(bank, cols), f"{out}/levels")
    levels = spark.read.parquet(f"{out}/levels")
    coded = apply_category_codes(bank, levels, cols)
    return coded.select("CustomerId", "RowNumber", "drop_date", *cols)


def drop_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bank rows with no null in any column."""
    return drop_missing(read_table(spark, data_dir, BANK_TABLE))


def text_columns_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text-typed columns of the bank table with their 1-based positions (schema only)."""
    bank = read_table(spark, data_dir, BANK_TABLE)
    rows = [(f.name, i + 1) for i, f in enumerate(bank.schema.fields) if f.name in select_string_columns(bank)]
    return spark.createDataFrame(rows, "column_name string, position int")


def drop_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered landing file: data lines, good and bad lines, customers, redelivery.

    The report is stored beside the quarantine of the same run.
    """
    out = new_run_dir(spark, data_dir, "drop_file_report")
    lines = read_table(spark, data_dir, DROPS_TABLE)
    parsed = parse_drops(lines)
    write_table(landing.quarantine_rows(parsed), f"{out}/quarantine")
    counts = landing.file_report(parsed)
    files = landing.delivered_files(lines)
    report = files.join(counts, landing.FILE_KEYS, "left").select(
        *landing.FILE_KEYS,
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_lines", "n_good", "n_bad", "n_customers")],
        "redelivered",
    )
    write_table(report, f"{out}/report")
    return spark.read.parquet(f"{out}/report")


# ---------------------------------------------------------------- expected results as SQL (DuckDB)

_ALL_BANK = (
    "RowNumber, CustomerId, Surname, CreditScore, Geography, Gender, Age, Tenure, Balance, "
    "NumOfProducts, HasCrCard, IsActiveMember, EstimatedSalary, Exited"
)
_NOT_NULL_15 = " AND ".join(f"{c} IS NOT NULL" for c in _ALL_BANK.split(", ") + ["drop_date"])


def _typed_sql(i: int, name: str, kind: str) -> tuple[str, str]:
    f = f"v[{i + 1}]"
    if kind == "string":
        return f"{f} AS {name}", "TRUE"
    pat = r"-?[0-9]+" if kind != "double" else r"-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
    duck = {"bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE"}[kind]
    return (
        f"TRY_CAST({f} AS {duck}) AS {name}",
        f"({f} IS NULL OR (regexp_full_match({f}, '{pat}') AND TRY_CAST({f} AS {duck}) IS NOT NULL))",
    )


_TYPED = [_typed_sql(i, n, k) for i, (n, k) in enumerate(landing.BANK_SCHEMA)]

# Every data line of the landing files, with good = parsed cleanly, and its typed fields.
PARSED_DROPS_SQL = f"""
WITH lines AS (
  SELECT file_name, received_at, line_no, line,
         regexp_replace(regexp_replace(line, '^\\x{{FEFF}}', ''), '\\r$', '') AS t
  FROM bank_csv_drops WHERE line_no <> 1
), data AS (
  SELECT *, ',' || t AS p FROM lines WHERE t <> ''
), tok AS (
  SELECT *, regexp_full_match(p, '(?:,(?:"(?:[^"]|"")*"|[^,"]*))+') AS formed,
         regexp_extract_all(p, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS toks
  FROM data
), vals AS (
  SELECT *, list_transform(toks, lambda x: CASE
             WHEN starts_with(x, '"') THEN replace(substring(x, 2, length(x) - 2), '""', '"')
             WHEN x IN ('', 'NA', 'N/A', 'null', 'NaN') THEN NULL ELSE x END) AS v
  FROM tok
)
SELECT file_name, received_at, line_no, line,
       formed AND len(toks) = 14 AND {" AND ".join(ok for _, ok in _TYPED)} AS good,
       {", ".join(expr for expr, _ in _TYPED)}
FROM vals
"""

INGEST_BANK_DROPS_SQL = f"""
SELECT {_ALL_BANK}, file_name, received_at, line_no FROM ({PARSED_DROPS_SQL}) WHERE good
"""

BANK_GOLDEN_UPSERT_SQL = f"""
WITH landed AS ({INGEST_BANK_DROPS_SQL}),
both_sets AS (
  SELECT {_ALL_BANK}, CAST(drop_date AS TIMESTAMP) AS updated_at, 0 AS line_no FROM bank_customers
  UNION ALL
  SELECT {_ALL_BANK}, received_at AS updated_at, line_no FROM landed
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY CustomerId ORDER BY updated_at DESC, line_no DESC,
    RowNumber DESC NULLS LAST, Surname DESC NULLS LAST, CreditScore DESC NULLS LAST,
    Geography DESC NULLS LAST, Gender DESC NULLS LAST, Age DESC NULLS LAST, Tenure DESC NULLS LAST,
    Balance DESC NULLS LAST, NumOfProducts DESC NULLS LAST, HasCrCard DESC NULLS LAST,
    IsActiveMember DESC NULLS LAST, EstimatedSalary DESC NULLS LAST, Exited DESC NULLS LAST) AS rn
  FROM both_sets WHERE CustomerId IS NOT NULL
)
SELECT CustomerId, * EXCLUDE (CustomerId, updated_at, line_no, rn), updated_at FROM ranked WHERE rn = 1
"""

VALIDATE_GOLDEN_TABLE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS row_count, count(*) > 0 AS is_valid FROM bank_customers
"""

EXPECT_NOT_NULL_BANK_SQL = """
WITH c AS (
  SELECT * FROM (VALUES ('Surname', 1), ('CreditScore', 2), ('Geography', 3), ('Gender', 4), ('Age', 5),
                        ('EstimatedSalary', 6)) t(column_name, pos)
), n AS (
  SELECT count(*) AS row_count,
         count(*) - count(Surname) AS n1, count(*) - count(CreditScore) AS n2,
         count(*) - count(Geography) AS n3, count(*) - count(Gender) AS n4,
         count(*) - count(Age) AS n5, count(*) - count(EstimatedSalary) AS n6
  FROM bank_customers
)
SELECT column_name,
       CAST([n1, n2, n3, n4, n5, n6][pos] AS BIGINT) AS null_count,
       CAST(row_count AS BIGINT) AS row_count,
       [n1, n2, n3, n4, n5, n6][pos] = 0 AS passed,
       (n1 + n2 + n3 + n4 + n5 + n6) = 0 AS suite_passed
FROM c, n
"""

QUALITY_GATE_BANK_SQL = f"""
WITH nulls AS (
  SELECT count(*) FILTER (WHERE Surname IS NULL OR CreditScore IS NULL OR Geography IS NULL
                           OR Gender IS NULL OR Age IS NULL OR EstimatedSalary IS NULL) AS bad
  FROM bank_customers
)
SELECT b.*, CASE WHEN nulls.bad = 0 THEN 'passed' ELSE 'cleaned' END AS gate
FROM bank_customers b, nulls
WHERE nulls.bad = 0 OR ({_NOT_NULL_15.replace('RowNumber', 'b.RowNumber')})
"""

BANK_FEATURE_TABLE_SQL = f"""
SELECT CustomerId, CreditScore,
       CAST(CASE Geography WHEN 'France' THEN 0 WHEN 'Spain' THEN 1 WHEN 'Germany' THEN 2 END AS INTEGER) AS Geography,
       CAST(CASE Gender WHEN 'Female' THEN 0 WHEN 'Male' THEN 1 END AS INTEGER) AS Gender,
       Age, Tenure, Balance, NumOfProducts, HasCrCard, IsActiveMember, EstimatedSalary, Exited
FROM bank_customers WHERE {_NOT_NULL_15}
"""

BANK_DATA_JOB_SQL = f"""
SELECT CustomerId, CreditScore,
       CAST(CASE Geography WHEN 'France' THEN 0 WHEN 'Spain' THEN 1 WHEN 'Germany' THEN 2 END AS INTEGER) AS Geography,
       CAST(CASE Gender WHEN 'Female' THEN 0 WHEN 'Male' THEN 1 END AS INTEGER) AS Gender,
       Age, Tenure, Balance, NumOfProducts, HasCrCard, IsActiveMember, EstimatedSalary, Exited
FROM ({INGEST_BANK_DROPS_SQL})
WHERE {_NOT_NULL_15.replace(" AND drop_date IS NOT NULL", "")}
"""

BANK_TRAINING_PREP_SQL = f"""
SELECT CustomerId, CreditScore, Geography, Gender, Age, Tenure, Balance, NumOfProducts, HasCrCard,
       IsActiveMember, EstimatedSalary, Exited AS label
FROM ({BANK_FEATURE_TABLE_SQL}) WHERE Geography IS NOT NULL AND Gender IS NOT NULL
"""

_WS = (
    r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

CLEAN_SURNAMES_SQL = f"""
WITH s AS (SELECT DISTINCT Surname AS surname FROM bank_customers WHERE Surname IS NOT NULL),
t AS (SELECT surname, regexp_replace(surname, '^{_WS}+|{_WS}+$', '', 'g') AS stripped FROM s)
SELECT surname,
       array_to_string(list_transform(regexp_extract_all(stripped, '(\\p{{L}}+|\\P{{L}}+)', 1),
         lambda r: CASE WHEN regexp_matches(r, '^\\p{{L}}') THEN upper(substring(r, 1, 1)) || lower(substring(r, 2))
                   ELSE r END), '') AS clean
FROM t
"""

RENAME_BANK_COLUMNS_SQL = """
SELECT RowNumber AS row_number, CustomerId AS customer_id, Surname AS surname, CreditScore AS credit_score,
       Geography AS geography, Gender AS gender, Age AS age, Tenure AS tenure, Balance AS balance,
       NumOfProducts AS num_of_products, HasCrCard AS has_cr_card, IsActiveMember AS is_active_member,
       EstimatedSalary AS estimated_salary, Exited AS exited, drop_date
FROM bank_customers
"""

CATEGORY_CODES_BANK_SQL = """
WITH s AS (SELECT DISTINCT Surname AS v FROM bank_customers WHERE Surname IS NOT NULL),
g AS (SELECT DISTINCT Geography AS v FROM bank_customers WHERE Geography IS NOT NULL),
x AS (SELECT DISTINCT Gender AS v FROM bank_customers WHERE Gender IS NOT NULL),
sc AS (SELECT v, CAST(row_number() OVER (ORDER BY v COLLATE "binary") - 1 AS INTEGER) AS code FROM s),
gc AS (SELECT v, CAST(row_number() OVER (ORDER BY v COLLATE "binary") - 1 AS INTEGER) AS code FROM g),
xc AS (SELECT v, CAST(row_number() OVER (ORDER BY v COLLATE "binary") - 1 AS INTEGER) AS code FROM x)
SELECT b.CustomerId, b.RowNumber, b.drop_date,
       coalesce(sc.code, -1) AS Surname, coalesce(gc.code, -1) AS Geography, coalesce(xc.code, -1) AS Gender
FROM bank_customers b
LEFT JOIN sc ON b.Surname = sc.v LEFT JOIN gc ON b.Geography = gc.v LEFT JOIN xc ON b.Gender = xc.v
"""

DROP_MISSING_ROWS_SQL = f"SELECT * FROM bank_customers WHERE {_NOT_NULL_15}"

TEXT_COLUMNS_BANK_SQL = """
SELECT column_name, CAST(ordinal_position AS INTEGER) AS position
FROM information_schema.columns
WHERE table_name = 'bank_customers' AND data_type = 'VARCHAR'
"""

DROP_FILE_REPORT_SQL = f"""
WITH parsed AS ({PARSED_DROPS_SQL}),
files AS (SELECT DISTINCT file_name, received_at FROM bank_csv_drops),
counts AS (
  SELECT file_name, received_at, count(*) AS n_lines, count(*) FILTER (WHERE good) AS n_good,
         count(*) FILTER (WHERE NOT good) AS n_bad,
         count(DISTINCT CASE WHEN good THEN CustomerId END) AS n_customers
  FROM parsed GROUP BY file_name, received_at
)
SELECT f.file_name, f.received_at,
       CAST(coalesce(n_lines, 0) AS BIGINT) AS n_lines, CAST(coalesce(n_good, 0) AS BIGINT) AS n_good,
       CAST(coalesce(n_bad, 0) AS BIGINT) AS n_bad, CAST(coalesce(n_customers, 0) AS BIGINT) AS n_customers,
       f.received_at > min(f.received_at) OVER (PARTITION BY f.file_name) AS redelivered
FROM files f LEFT JOIN counts c ON f.file_name = c.file_name AND f.received_at = c.received_at
"""
