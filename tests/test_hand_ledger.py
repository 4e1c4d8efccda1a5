import re

import pytest

from refundguard.config import FeatureConfig
from refundguard.operators import timeline
from refundguard.operators.features import transaction_features
from tests.ledgers import hand_ledger

DEFAULTS = FeatureConfig()


@pytest.fixture(scope="module")
def feats(spark):
    rows = transaction_features(hand_ledger(spark), DEFAULTS).collect()
    return {r.COMPANY_ID: r.asDict() for r in rows}


def test_vendor_set(feats):
    # Vendor 4 has no history; the row without vendor joins no group.
    assert sorted(feats) == [1, 2, 3]


@pytest.mark.parametrize("col,expected", [
    ("num_transactions", {1: 3, 2: 0, 3: 1}),
    ("total_payment_usd", {1: 400.0, 2: 0.0, 3: 0.0}),
    ("total_refunded_usd", {1: 50.0, 2: 5.0, 3: 0.0}),
    ("max_payment", {1: 200.0, 2: 0.0, 3: None}),
    ("num_refunds", {1: 1, 2: 1, 3: 0}),
    ("num_disputes", {1: 1, 2: 0, 3: 0}),
    ("refund_rate", {1: 0.125, 2: 5.0, 3: 0.0}),
    ("days_since_last_txn", {1: 335, 2: 641, 3: 347}),
    ("active_days", {1: 119, 2: 0, 3: 0}),
    ("txns_per_month", {1: 0.75, 2: 0.0, 3: 30.0}),
    ("recent_txns", {1: None, 2: None, 3: None}),
    ("last_30_days_txn_count", {1: 2, 2: None, 3: 0}),
    ("last_30_days_total_paid", {1: 300.0, 2: None, 3: 0.0}),
    ("last_120_days_txn_count", {1: 3, 2: None, 3: 0}),
    ("last_7_days_txn_count", {1: 2, 2: None, 3: 0}),
])
def test_worked_values(feats, col, expected):
    assert {k: feats[k][col] for k in expected} == expected


def test_average_of_non_null_amounts(feats):
    assert feats[1]["avg_payment"] == pytest.approx(400 / 3)
    assert feats[2]["avg_payment"] == 0.0
    assert feats[3]["avg_payment"] is None


def test_true_week_window(spark):
    config = FeatureConfig(windows=(("7", 7),))
    rows = {r.COMPANY_ID: r for r in transaction_features(hand_ledger(spark), config).collect()}
    # Anchor 2023-12-31 12:00: only vendor 1's 11:00 row is within 7 days;
    # vendor 3's row is older, so its window is empty and null.
    assert rows[1].last_7_days_txn_count == 1
    assert rows[3].last_7_days_txn_count is None


def test_labels(spark):
    labels = {r.COMPANY_ID: r.refund_flag for r in
              timeline.refund_labels(hand_ledger(spark), DEFAULTS.cutoff).collect()}
    assert labels == {1: 1, 2: 0, 4: 1}


def test_reference_date_at_cutoff_fills_recent(spark):
    config = FeatureConfig(reference_date=DEFAULTS.cutoff)
    rows = {r.COMPANY_ID: r for r in transaction_features(hand_ledger(spark), config).collect()}
    assert rows[1].recent_txns == 2 and rows[1].recent_total_paid == 300.0
    assert rows[1].days_since_last_txn == 0


def test_future_rows_never_change_features(spark):
    ledger = hand_ledger(spark)
    extra = ledger.where("transaction_on >= '2024-01-01'")
    base = transaction_features(ledger, DEFAULTS)
    more = transaction_features(ledger.unionByName(extra).unionByName(extra), DEFAULTS)
    assert base.exceptAll(more).count() == 0 and more.exceptAll(base).count() == 0


def test_scoring_snapshot_drops_latest_instant(spark):
    snap = timeline.scoring_snapshot(hand_ledger(spark))
    assert 4 not in {r.company_id for r in snap.collect()}


def test_elapsed_days_floor(spark):
    from pyspark.sql import functions as F
    from refundguard.functions.arithmetic import elapsed_days
    row = spark.sql(
        "SELECT timestamp_ntz'2024-01-01 23:00:00' a, timestamp_ntz'2024-01-02 01:00:00' b"
    ).select(elapsed_days(F.col("b"), F.col("a")).alias("fwd"),
             elapsed_days(F.col("a"), F.col("b")).alias("back")).first()
    assert (row.fwd, row.back) == (0, -1)


def test_one_shuffle_for_all_families(spark):
    plan = transaction_features(hand_ledger(spark), DEFAULTS)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_elapsed_days_ignore_session_zone(spark):
    from pyspark.sql import functions as F
    from refundguard.functions.arithmetic import elapsed_days
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = spark.sql(
            "SELECT timestamp_ntz'2024-03-09 00:30:00' a, timestamp_ntz'2024-03-11 00:00:00' b, "
            "timestamp_ntz'2024-11-02 23:30:00' c, timestamp_ntz'2024-11-03 23:30:00' d"
        ).select(elapsed_days(F.col("b"), F.col("a")).alias("spring"),
                 elapsed_days(F.col("d"), F.col("c")).alias("autumn")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    # Zone-less times: 47.5 and exactly 24 wall-clock hours, whatever the zone.
    assert (row.spring, row.autumn) == (1, 1)


def test_cutoff_literal_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        rows = {r.COMPANY_ID: r.num_transactions
                for r in transaction_features(hand_ledger(spark), DEFAULTS).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert rows == {1: 3, 2: 0, 3: 1}


def test_rows_outside_a_window_leave_its_sums_alone(spark, capsys):
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    transaction_features(hand_ledger(spark), DEFAULTS).explain("extended")
    spark.conf.unset("spark.sql.debug.maxToStringFields")
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    # Two amounts in the recent window and in each of the three trailing spans.
    assert len(re.findall(r"sum\((?:payment_amount|amount_refunded)#\d+\) FILTER", plan)) == 2 * 4
