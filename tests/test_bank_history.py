"""Versions and history of the golden table against merges of the same drops and a plain loop."""

from pyspark.sql import functions as F

from sqlcheck import rows_of_spark
from tidemill.plans import bank, bank_history
from tidemill.sources import landing
from tidemill.sources.tables import read_table

VALUES = bank.RECORD_VALUES


def landed(spark, folder):
    return landing.good_rows(bank.parse_drops(read_table(spark, folder, "bank_csv_drops")))


def test_every_version_can_be_read_back(spark, sf):
    report = sorted(bank_history.golden_table_versions(spark, sf).collect())
    golden, drops = read_table(spark, sf, "bank_customers"), landed(spark, sf).persist()
    before = {}
    for row in report:
        until = drops.where(F.col("received_at") <= F.lit(row.received_at)) if row.received_at else drops.limit(0)
        want = bank.merge_latest(golden, until)
        got = bank_history.golden_version(spark, sf, row.version)
        assert got.columns == want.columns and sorted(rows_of_spark(got), key=str) == sorted(rows_of_spark(want), key=str)
        now = {r.CustomerId: [r[c] for c in VALUES] for r in want.collect()}
        changed = sum(c in before and before[c] != v for c, v in now.items())
        assert (row.n_customers, row.n_added, row.n_changed) == (len(now), len(now.keys() - before.keys()), changed)
        before = now
    assert len(report) == 1 + read_table(spark, sf, "bank_csv_drops").select("received_at").distinct().count() > 2


def test_history_does_not_depend_on_the_order_of_files(spark, sf, tmp_path):
    """The newest delivery comes first, in a run of its own."""
    lines, folder = read_table(spark, sf, "bank_csv_drops"), str(tmp_path)
    read_table(spark, sf, "bank_customers").write.parquet(f"{folder}/bank_customers.parquet")
    for (received,) in lines.select("received_at").distinct().orderBy(F.desc("received_at")).collect():
        lines.where(F.col("received_at") == F.lit(received)).coalesce(1).write.mode("append").parquet(f"{folder}/bank_csv_drops.parquet")
        late = bank_history.bank_customer_history(spark, folder)
    records = bank.stamped_records(read_table(spark, sf, "bank_customers"), landed(spark, sf)).collect()

    def tie(r):
        return [(v is not None, v) for v in (r.line_no, r.RowNumber, *(r[c] for c in VALUES))]

    newest = {}
    for r in records:
        key = (r.CustomerId, r.updated_at)
        if key not in newest or tie(r) > tie(newest[key]):
            newest[key] = r
    want = []
    for (customer, stamp), r in sorted(newest.items(), key=lambda item: item[0]):
        values = [r[c] for c in VALUES]
        if want and want[-1][0] == customer:
            if want[-1][1] == values:
                continue
            want[-1][3] = stamp
        want.append([customer, values, stamp, None])
    got = [[r.CustomerId, [r[c] for c in VALUES], r.valid_from, r.valid_to] for r in late.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sorted(rows_of_spark(bank_history.bank_customer_history(spark, sf)), key=str) == sorted(rows_of_spark(late), key=str)
