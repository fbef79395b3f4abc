"""Landing CSV lines and scoring payloads: odd rows built here, parsed as the rules say."""

import csv
import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemill.sources import landing
from tidemill.sources import requests as R
from tidemill.sources.tables import read_csv

HEADER = ",".join(landing.BANK_COLUMNS)
GOOD = '1,15000001,"Smith, Jr",600,France,Female,40,3,0.00,1,1,0,1000.50,0'


def lines(spark, rows):
    t = dt.datetime(2026, 1, 1)
    data = [("f.csv", i + 1, line, t) for i, line in enumerate(rows)]
    return spark.createDataFrame(data, "file_name string, line_no int, line string, received_at timestamp_ntz")


def test_landing_lines(spark):
    # Made-up CSV lines covering each rule.
    rows = [
        "\ufeff" + HEADER,
        GOOD + "\r",
        "",
        '2,15000002,"O""Neil",NA,Spain,Male,,3,N/A,1,1,0,null,1',
        "3,15000003,Doe,forty,Spain,Male,30,3,0,1,1,0,1,0",
        "4,15000004,Doe,600,Spain,Male,4 2,3,0,1,1,0,1,0",
        '5,15000005,"Open,600,Spain,Male,30,3,0,1,1,0,1,0',
        "6,15000006,Doe,600,Spain,Male,30,3,0,1,1,0,1",
        "7,15000007,Doe,-1,Spain,Male,250,3,0,1,1,0,1,0",
    ]
    parsed = landing.parse_lines(lines(spark, rows)).orderBy("line_no").collect()
    good = {r.line_no: r for r in parsed if r.good}
    assert sorted(good) == [2, 4, 9]
    assert good[2].Surname == "Smith, Jr" and good[2].EstimatedSalary == 1000.5
    assert good[4].Surname == 'O"Neil' and good[4].CreditScore is None and good[4].Balance is None
    assert good[9].CreditScore == -1 and good[9].Age == 250
    assert len(parsed) == 7


def test_very_long_landing_fields(spark):
    # Made-up lines with a field of a million characters, closed and left open.
    long = "ab" * 500_000
    rows = [HEADER, GOOD.replace("Smith, Jr", long), GOOD.replace('"Smith, Jr"', '"' + long), GOOD.replace("Smith, Jr", '""' * 500_000)]
    parsed = landing.parse_lines(lines(spark, rows)).orderBy("line_no").collect()
    assert [r.good for r in parsed] == [True, False, True]
    assert parsed[0].Surname == long


def payload_rows(spark, payloads):
    t = dt.datetime(2026, 3, 1)
    data = [(i, t, t, "m", 7, p, None) for i, p in enumerate(payloads)]
    return spark.createDataFrame(
        data,
        "request_id long, sent_at timestamp_ntz, received_at timestamp_ntz, model_name string, "
        "customer_id long, payload string, response string",
    )


REC = '{"age": 41.5, "tenure": 9, "monthly_charges": 75.0, "total_charges": 695.1, "contract_type": 0, "payment_method": 3, "tech_support": 0, "online_backup": 1}'
OBJ = '{"age": [40.0, 50], "tenure": [16, "3"], "monthly_charges": [53.2, 1], "total_charges": [955.3, 2], "contract_type": [1, 0], "payment_method": [3, 0], "tech_support": [1, 0], "online_backup": [1, 0], "extra": [1]}'


def test_payload_forms_and_rejections(spark):
    # Made-up payloads: the two valid forms, then one of each invalid kind.
    payloads = [
        f"[{REC}]",
        OBJ,
        None,
        REC[:40],
        "[]",
        OBJ.replace('"age": [40.0, 50], ', ""),
        OBJ.replace("[16, \"3\"]", "[16]"),
        OBJ.replace("[1, 0], \"payment", "[null, 0], \"payment"),
        OBJ.replace("[16, \"3\"]", "[16, 3.5]"),
    ]
    parsed = R.parse_requests(payload_rows(spark, payloads))
    recs = R.explode_records(parsed).orderBy("request_id", "row_pos").collect()
    assert [(r.request_id, r.row_pos) for r in recs] == [(0, 0), (1, 0), (1, 1)]
    assert recs[2].tenure == 3 and recs[2].age == 50.0
    bad = dict((r.request_id, r.reason) for r in R.invalid_requests(parsed).collect())
    assert sorted(bad) == [2, 3, 4, 5, 6, 7, 8]


def test_payload_edges(spark):
    # Made-up payloads: text after the value, a line break before it, and a number only Java would read.
    payloads = [f"[{REC}] trailing", f"\n[{REC}]\n", f"[{REC}]".replace("9,", '"9d",'), f"[{REC}]".replace("9,", '"9",')]
    parsed = R.parse_requests(payload_rows(spark, payloads))
    assert sorted(r.request_id for r in R.explode_records(parsed).collect()) == [1, 3]


def test_served_predictions_need_matching_length(spark):
    df = payload_rows(spark, [f"[{REC}]", OBJ, OBJ, f"[{REC}]"]).withColumn(
        "response",
        F.element_at(F.array(F.lit('{"predictions": [1]}'), F.lit("[0, 1]"), F.lit("[1]"), F.lit('{"error": "x"}')),
                     (F.col("request_id") + 1).cast("int")),
    )
    got = sorted((r.request_id, r.row_pos, r.prediction) for r in R.served_predictions(R.parse_requests(df)).collect())
    assert got == [(0, 0, 1), (1, 0, 0), (1, 1, 1)]


def test_one_csv_file_with_line_breaks_is_read_by_many_tasks(spark, tmp_path):
    # Made-up notes with breaks, quotes and commas; splits of 2 kB cut through many of them.
    rows = [(str(i), ["plain", "two\nlines", 'a "quoted"\n\n,end', "x" * 3000 + "\n\ny", " spaced "][i % 5], f"e{i}") for i in range(400)]
    path = tmp_path / "notes.csv"
    with path.open("w", newline="") as out:
        csv.writer(out, lineterminator="\n").writerows([("id", "a note", "end"), *rows])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        assert spark.read.text(str(path)).select(F.col("_metadata.file_block_start")).distinct().count() > 50
        got = read_csv(spark, str(path), StructType.fromDDL("id string, `a note` string, end string"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, got.collect())) == sorted(rows)
    path.write_text('a,b\n1,5" pipe\n2,x\n')
    assert sorted(map(tuple, read_csv(spark, str(path)).collect())) == [(1, '5" pipe'), (2, "x")]
