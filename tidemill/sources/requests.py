"""Scoring request payloads and logged responses, parsed with Spark's JSON functions.

A payload is either an object of eight lists (one per feature) or a list of record
objects. It is parsed under both schemas in one projection; its first character picks
which parse applies. Invalid payloads give no records and a reason for the quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Payload features in payload key order, with the type each one is delivered as.
FEATURES = [
    ("age", "double"),
    ("tenure", "bigint"),
    ("monthly_charges", "double"),
    ("total_charges", "double"),
    ("contract_type", "bigint"),
    ("payment_method", "bigint"),
    ("tech_support", "bigint"),
    ("online_backup", "bigint"),
]
FEATURE_NAMES = [n for n, _ in FEATURES]
RECORD_TYPE = "struct<" + ",".join(f"{n}:string" for n in FEATURE_NAMES) + ">"
OBJECT_SCHEMA = "struct<" + ",".join(f"{n}:array<string>" for n in FEATURE_NAMES) + ">"
LIST_SCHEMA = f"array<{RECORD_TYPE}>"
# A number, also as text; a cast alone would take Java's "9d" as well.
NUMBER_TEXT = r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"
REQUEST_COLUMNS = ["request_id", "sent_at", "model_name", "customer_id"]


def parse_requests(requests: DataFrame) -> DataFrame:
    """Per request: its columns plus ``records`` (typed, null when invalid) and ``reason``.

    Staged projections parse each payload once: first the JSON under the schema its
    first character selects, then the list of raw records, then the typed records and
    the checks. Spark keeps the stages apart because the parse is not cheap to repeat.
    """
    # Spark parses the first JSON value and ignores what follows, so the last character counts too.
    text = F.btrim(F.col("payload"), F.lit(" \t\r\n"))
    is_obj = text.startswith("{") & text.endswith("}")
    is_list = text.startswith("[") & text.endswith("]")
    parsed = requests.select(
        "*",
        F.when(is_obj, F.lit("object")).when(is_list, F.lit("list")).alias("_form"),
        F.when(is_obj, F.from_json("payload", OBJECT_SCHEMA)).alias("_obj"),
        F.when(is_list, F.from_json("payload", LIST_SCHEMA)).alias("_lst"),
    )
    arrays = [F.col("_obj").getField(n) for n in FEATURE_NAMES]
    all_lists = F.lit(True)
    even = F.lit(True)
    for arr in arrays:
        all_lists = all_lists & arr.isNotNull()
        even = even & (F.size(arr) == F.size(arrays[0]))
    zipped = F.arrays_zip(*arrays).cast(LIST_SCHEMA)
    staged = parsed.select(
        "*",
        F.when(F.col("_form") == "object", F.when(all_lists & even, zipped)).otherwise(F.col("_lst")).alias("_raw"),
        (all_lists | (F.col("_form") != "object")).alias("_all_lists"),
        (even | (F.col("_form") != "object")).alias("_even"),
    )

    def as_doubles(r: Column) -> Column:
        return F.struct(*[F.when(r.getField(n).rlike(NUMBER_TEXT), r.getField(n).try_cast("double")).alias(n) for n in FEATURE_NAMES])

    doubles = staged.select("*", F.transform("_raw", as_doubles).alias("_dbl"))

    def usable(r: Column) -> Column:
        ok = r.isNotNull()
        for n, kind in FEATURES:
            d = r.getField(n)
            good = d.isNotNull() & ~F.isnan(d) & (F.abs(d) < F.lit(float("inf")))
            if kind != "double":
                good = good & (d == F.floor(d)) & (F.abs(d) < F.lit(9.0e18))
            ok = ok & good
        return ok

    def typed(r: Column) -> Column:
        return F.struct(*[(r.getField(n) if k == "double" else r.getField(n).cast("bigint")).alias(n) for n, k in FEATURES])

    reason = (
        F.when(F.col("payload").isNull(), F.lit("null payload"))
        .when(F.col("_form").isNull(), F.lit("not a JSON object or list"))
        .when((F.col("_form") == "object") & F.col("_obj").isNull(), F.lit("unparseable"))
        .when((F.col("_form") == "list") & F.col("_lst").isNull(), F.lit("unparseable"))
        .when(~F.col("_all_lists"), F.lit("missing key or not a list"))
        .when(~F.col("_even"), F.lit("lists of unequal length"))
        .when(F.size("_raw") == 0, F.lit("empty"))
        .when(~F.forall("_dbl", usable), F.lit("null or unusable value"))
    )
    checked = doubles.select("*", reason.alias("reason"))
    return checked.select(
        *requests.columns,
        F.when(F.col("reason").isNull(), F.transform("_dbl", typed)).alias("records"),
        "reason",
    )


def explode_records(parsed: DataFrame) -> DataFrame:
    """One row per record of a valid payload: request columns, row_pos, the eight features.

    Invalid payloads carry null records and so explode to nothing. The output rows are
    built inside the array and expanded with ``inline``, so no nested field is read
    after the explode and the payload is parsed once per request.
    """
    rows = F.transform(
        "records",
        lambda r, i: F.struct(i.cast("int").alias("row_pos"), *[r.getField(n).alias(n) for n in FEATURE_NAMES]),
    )
    return parsed.select(*REQUEST_COLUMNS, F.inline(rows)).select(
        "request_id", "row_pos", "sent_at", "model_name", "customer_id", *FEATURE_NAMES
    )


def invalid_requests(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: request_id, arrival time and why its payload cannot be used."""
    bad = F.when(
        F.col("reason").isNotNull(),
        F.array(F.struct(F.col("request_id"), F.col("received_at"), F.col("reason"))),
    )
    return parsed.select(F.inline(bad))


def response_predictions(response: Column) -> Column:
    """The prediction list of a response: an object's ``predictions`` or a bare list."""
    text = F.ltrim(response)
    obj = F.from_json(response, "struct<predictions:array<string>>").getField("predictions")
    bare = F.from_json(response, "array<string>")
    return F.when(text.startswith("{"), obj).when(text.startswith("["), bare)


def served_predictions(parsed: DataFrame) -> DataFrame:
    """One row per logged prediction tied to its record (request_id, row_pos).

    A response whose list length differs from the payload's record count, or an error,
    null or unparseable response, gives no rows. The check sits inside the exploded
    expression rather than in a filter, so the optimizer has no filter to push into
    the parse and each JSON text is parsed once.
    """
    staged = parsed.select(
        "request_id", "sent_at", "model_name",
        response_predictions(F.col("response")).alias("_preds"),
        F.when(F.col("reason").isNull(), F.size("records")).otherwise(F.lit(0)).alias("_n"),
    )
    ok = F.col("_preds").isNotNull() & (F.size("_preds") == F.col("_n")) & (F.col("_n") > 0)
    return staged.select(
        "request_id", "sent_at", "model_name", F.posexplode(F.when(ok, F.col("_preds"))).alias("row_pos", "_p")
    ).select(
        "request_id", F.col("row_pos").cast("int"), "sent_at", "model_name",
        F.col("_p").try_cast("double").cast("int").alias("prediction"),
    )
