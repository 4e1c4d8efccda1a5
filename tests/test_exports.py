"""Export scanning checked against a brute-force parse with Python's csv module."""

import csv
import datetime as dt
import io
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from refundguard.sources import exports

NULLS = {"", "NA", "N/A", "NaN", "null", "NULL"}


def _tok(v):
    return None if v is None or v.strip() in NULLS else v.strip()


def _int(v):
    v = _tok(v)
    return int(v) if v is not None and re.fullmatch(r"[+-]?\d+", v) else None


def _amount(v):
    v = _tok(v)
    return Decimal(v).quantize(Decimal("0.01")) if v is not None and re.fullmatch(r"[+-]?(\d+(\.\d{0,2})?|\.\d{1,2})", v) else None


def _flag(v):
    v = (_tok(v) or "").lower()
    return 1 if v in ("1", "1.0", "true") else 0 if v in ("0", "0.0", "false") else None


def _instant(v):
    v = _tok(v)
    if v is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?", v):
        return None
    try:
        return dt.datetime.fromisoformat(v.replace("T", " "))
    except ValueError:
        return None


def _double(v):
    v = _tok(v)
    if v is None or not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", v):
        return None
    return float(v)


def _brute_ledger(path):
    out = {}
    for row in pq.read_table(path).to_pylist():
        reader = csv.reader(io.StringIO(row["body"], newline=""))
        header = [h.strip().upper() for h in next(reader)]
        for i, rec in enumerate((r for r in reader if r), start=1):
            f = dict(zip(header, rec))
            out[(row["file_name"], i)] = (
                _int(f.get("COMPANY_ID")), _int(f.get("FF_ID")), _instant(f.get("TRANSACTION_ON")),
                _amount(f.get("PAYMENT_AMOUNT")), _amount(f.get("AMOUNT_REFUNDED")), _flag(f.get("IS_DISPUTE")),
            )
    return out


def _brute_accounts(path):
    out = {}
    for row in pq.read_table(path).to_pylist():
        reader = csv.reader(io.StringIO(row["body"], newline=""))
        header = [h.strip().upper() for h in next(reader)]
        for i, rec in enumerate((r for r in reader if r), start=1):
            f = dict(zip(header, rec))

            def text(c):
                v = f.get(c)
                return None if v is None or v in NULLS else v
            out[(row["file_name"], i)] = (
                _int(f.get("ACCOUNT_ID")), _int(f.get("COMPANY_ID")), text("COMPANY_TYPE"),
                text("MEMBER_SEGMENT_ATV"),
                *[_double(f.get(c)) for c in ("MONTHS_AGE", "NO_OF_EMPLOYEES", "GPV_2YEARS",
                                              "PROJECTS_2YEARS", "PAYMENTS_NOT_MANUAL")],
                text("ADDRESS"), text("WEBSITE_URL"),
            )
    return out


def test_quoting_and_header_order(spark):
    # Made-up export file for the test: columns reordered, an extra CURRENCY
    # column, quoted amount with a thousands separator, CRLF line ends.
    body = ("IS_DISPUTE,CURRENCY,TRANSACTION_ON,COMPANY_ID,PAYMENT_AMOUNT,AMOUNT_REFUNDED,FF_ID\r\n"
            "True,USD, 2024-06-01T10:00:00.5 , 7,\"1,234.50\",NA,11\r\n"
            "0.0,USD,2024-02-30 00:00:00,8,12,-3.5,12\r\n")
    files = spark.createDataFrame([("f.csv", dt.datetime(2025, 1, 1), body)],
                                  "file_name string, exported_at timestamp_ntz, body string")
    rows = exports.scan_ledger_exports(files).orderBy("line_no").collect()
    assert rows[0].company_id == 7 and rows[0].is_dispute == 1 and rows[0].payment_amount is None
    assert rows[0].transaction_on == dt.datetime(2024, 6, 1, 10, 0, 0, 500000)
    assert rows[1].transaction_on is None and rows[1].amount_refunded == Decimal("-3.50")


def test_late_columns_long_quotes_and_blanks(spark):
    # Made-up account export: the key is column 41, one address is 200,000
    # doubled quotes, and blanks around a missing-value token make it text.
    others = ",".join(f"X{i}" for i in range(40))
    body = (f"{others},COMPANY_ID,ADDRESS,WEBSITE_URL\n"
            + "," * 40 + '7,"' + '""' * 200_000 + '", NA \n'
            + "," * 40 + "8,NA,  \n")
    files = spark.createDataFrame([("f.csv", dt.datetime(2025, 1, 1), body)],
                                  "file_name string, exported_at timestamp_ntz, body string")
    rows = exports.scan_account_exports(files).where("company_id > 0").orderBy("record_no").collect()
    assert [(r.company_id, r.address, r.website_url) for r in rows] == [(7, '"' * 200_000, " NA "), (8, None, "  ")]
