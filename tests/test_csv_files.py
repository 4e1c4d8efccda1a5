"""CSV files read from a path; the rows are made up for the tests."""

import pytest

from refundguard.sources import csv_files

ONE = "COMPANY_ID,FF_ID,TRANSACTION_ON,PAYMENT_AMOUNT,AMOUNT_REFUNDED,IS_DISPUTE\n" \
    "1,10,2024-01-02 03:04:05,5.00,0.00,0\n1,10,2024-01-02 03:04:05,5.00,0.00,0\n\n2,11,soon,\"1,234.50\",NA,True\n"
OTHER = "\r\nis_dispute,CURRENCY,AMOUNT_REFUNDED,PAYMENT_AMOUNT,TRANSACTION_ON,FF_ID, company_id \r\n" \
    "1,\"a,b\",1.5,7,2024-02-01,12,3\r\n"


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "one.csv").write_text(ONE, newline="")
    (tmp_path / "other.csv").write_text(OTHER, newline="")
    return tmp_path


def ledger(spark, path):
    rows = csv_files.load_ledger_csv(spark, str(path)).collect()
    return sorted((r.file_name, r.company_id, r.ff_id, str(r.transaction_on), str(r.payment_amount), r.is_dispute) for r in rows)


def test_ledger_fields_bind_by_each_files_header(spark, folder):
    first = ("one.csv", 1, 10, "2024-01-02 03:04:05", "5.00", 0)
    one = [first, first, ("one.csv", 2, 11, "None", "None", 1)]
    assert ledger(spark, folder) == [*one, ("other.csv", 3, 12, "2024-02-01 00:00:00", "7.00", 1)]
    assert ledger(spark, folder / "one.csv") == one


def test_large_ledger_file_is_split(spark, tmp_path):
    head, record = ONE.split("\n")[:2]
    (tmp_path / "large.csv").write_text("\n".join([head, *[record] * 5000]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = csv_files.load_ledger_csv(spark, str(tmp_path))
        assert rows.rdd.getNumPartitions() > 5
        assert rows.where("company_id = 1 and payment_amount = 5").count() == rows.count() == 5000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_account_text_keeps_lines_and_blanks(spark, tmp_path):
    (tmp_path / "accounts.csv").write_text(
        'COMPANY_ID,ADDRESS,COMPANY_TYPE,ACCOUNT_ID\n7,"1 Some ""Long"" Road,\nTown", NA ,70\n8,NA,Tutor,80\n')
    rows = {r.company_id: r for r in csv_files.load_accounts_csv(spark, str(tmp_path)).collect()}
    assert (rows[7].address, rows[7].company_type, rows[7].account_id) == ('1 Some "Long" Road,\nTown', " NA ", 70)
    assert (rows[8].address, rows[8].file_name) == (None, "accounts.csv")


def test_byte_order_marks_are_not_part_of_the_first_name(spark, tmp_path):
    from refundguard.sources import exports
    accounts = '"COMPANY_ID",ACCOUNT_ID\n7,70\n'
    for name, text, load in (("ledger", ONE, csv_files.load_ledger_csv), ("accounts", accounts, csv_files.load_accounts_csv)):
        (tmp_path / name).write_text("﻿" + text, newline="")
        assert {r.company_id for r in load(spark, str(tmp_path / name)).collect()} <= {1, 2, 7}
    stored = spark.createDataFrame([("x", "﻿" + ONE)], "file_name string, body string")
    assert [r.company_id for r in exports.scan_ledger_exports(stored).collect()] == [1, 1, 2]
    stored = spark.createDataFrame([("x", "﻿" + accounts)], "file_name string, body string")
    assert [r.company_id for r in exports.scan_account_exports(stored).collect()] == [7]
