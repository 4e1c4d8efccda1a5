import datetime as dt
import re
from decimal import Decimal

import pytest

from refundguard.config import PAID, REFUNDED, TRAINING
from refundguard.functions.arithmetic import amount_sum, with_amount_parts
from refundguard.operators.features import transaction_features
from refundguard.operators.timeline import refund_labels
from refundguard.plans import features
from tests.ledgers import LEDGER_DDL

ORACLE_JOBS = [
    ("lifetime_features", features.lifetime_features),
    ("recency_features", features.recency_features),
    ("frequency_features", features.frequency_features),
    ("recent_features", features.recent_features),
    ("trailing_window_features", features.trailing_window_features),
    ("trailing_window_features_true_week", features.trailing_window_features_true_week),
    ("transaction_features", features.all_transaction_features),
    ("time_extent", features.time_extent),
    ("cutoff_split", features.cutoff_split),
    ("scoring_snapshot", features.scoring_snapshot),
    ("trailing_slice", features.trailing_slice),
    ("refund_labels", features.refund_labels),
    ("monthly_refund_trend", features.monthly_refund_trend),
    ("vendor_refund_history", features.vendor_refund_history),
]


def test_sums_of_very_large_amounts_are_exact(spark):
    most = "9999999999999999.99"
    rows = hand_rows(spark, [(1, most), (1, most), (1, "-0.01"), (2, "-1234567.89"), (2, "1000000.00"), (2, None), (3, None)])
    ready = with_amount_parts(rows, PAID)
    found = ready.groupBy("company_id").agg(amount_sum(ready, PAID).alias("total"), amount_sum(ready, PAID, f"{PAID} < 0").alias("below"))
    assert sorted(found.collect()) == [
        (1, Decimal("19999999999999999.97"), Decimal("-0.01")), (2, Decimal("-234567.89"), Decimal("-1234567.89")), (3, None, None)]


def test_ledger_rows_are_not_added_up_as_wide_decimals(spark):
    ledger = hand_rows(spark, [(1, "1.50")])
    plans = [transaction_features(ledger, TRAINING), refund_labels(ledger, TRAINING.cutoff)]
    for plan in plans:
        text = plan._jdf.queryExecution().optimizedPlan().toString()
        assert "UnscaledValue" in text and not re.search(rf"sum\((?:{PAID}|{REFUNDED})#\d+\)(?! FILTER)", text)


def hand_rows(spark, amounts):
    """Ledger rows made up for the test: vendor and amount, paid and refunded."""
    day = dt.datetime(2023, 6, 1)
    return spark.createDataFrame([(k, 1, day, a and Decimal(a), a and Decimal(a), 0) for k, a in amounts], LEDGER_DDL)
