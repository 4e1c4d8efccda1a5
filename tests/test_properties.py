"""Properties of the feature table and of the export parser."""

import csv
import datetime as dt
import io
import random

import pytest
from pyspark.sql import functions as F

from refundguard.plans import features
from refundguard.sources import exports


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_feature_identities(spark, request, folder):
    df = features.all_transaction_features(spark, request.getfixturevalue(folder))
    broken = df.where(
        (F.col("total_txns") != F.col("num_transactions"))
        | (F.col("txn_period_days") != F.col("active_days") + 1)
        | (F.col("last_30_days_txn_count") > F.col("last_90_days_txn_count"))
        | (F.col("last_90_days_txn_count") > F.col("last_120_days_txn_count"))
        | F.col("last_7_days_total_paid").eqNullSafe(F.col("last_30_days_total_paid")).__invert__()
        | (F.col("days_since_last_txn") < 335)
        | (F.col("active_days") < 0)
    )
    assert broken.count() == 0
    # A vendor absent from a narrow window may still be in a wider one, never the reverse.
    assert df.where(F.col("last_30_days_txn_count").isNotNull() & F.col("last_120_days_txn_count").isNull()).count() == 0


def _random_text(rng):
    # Made-up field text for the test: commas, quotes, line breaks, blanks, non-ASCII.
    pieces = ["a", "Zoë", ",", '"', "\n", " ", "x y", "12", "NA", "", "ß", "\r\n"]
    return "".join(rng.choice(pieces) for _ in range(rng.randint(0, 6)))


def test_account_records_round_trip(spark):
    rng = random.Random(11)
    header = list(exports.ACCOUNT_HEADER)
    rng.shuffle(header)
    rows = []
    for i in range(300):
        rec = {h: str(rng.randint(0, 99)) for h in header}
        rec["ADDRESS"] = _random_text(rng)
        rec["WEBSITE_URL"] = _random_text(rng)
        rec["COMPANY_TYPE"] = rng.choice(["Venue", "Venue ", "venue", "", "NaN", "Hair & Makeup"])
        rec["ACCOUNT_ID"] = str(i)
        rows.append(rec)
    buf = io.StringIO()
    writer = csv.DictWriter(buf, fieldnames=header, lineterminator="\n")
    writer.writeheader()
    writer.writerows(rows)
    files = spark.createDataFrame([("a.csv", dt.datetime(2025, 1, 1), buf.getvalue())],
                                  "file_name string, exported_at timestamp_ntz, body string")
    got = {r.account_id: r for r in exports.scan_account_exports(files).collect()}
    assert len(got) == len(rows)
    tokens = {"", "NA", "N/A", "NaN", "null", "NULL"}
    for rec in rows:
        r = got[int(rec["ACCOUNT_ID"])]
        for col in ("ADDRESS", "WEBSITE_URL", "COMPANY_TYPE"):
            expected = None if rec[col] in tokens else rec[col]
            assert r[col.lower()] == expected, (col, rec[col], r[col.lower()])
        assert r.months_age == float(rec["MONTHS_AGE"])
