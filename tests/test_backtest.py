"""Later refunds, calibration bands and changed recommendations on small made-up rows."""

import datetime as dt
import threading

import pytest

from refundguard.config import ModelConfig
from refundguard.plans import backtest
from refundguard.plans.backtest import calibration, later_refunds, retrain_comparison
from refundguard.plans.modeling import recommendation_changes


def test_calibration_bands_hold_their_edges(spark):
    rows = [(0.0, 0), (0.3, 1), (0.29, 0), (0.7, 1), (1.0, 1), (0.95, 0), (None, 1)]
    found = {r.band: r for r in calibration(spark.createDataFrame(rows, "predicted_refund_risk double, refund_flag int")).collect()}
    assert [found[b].n_rows for b in range(1, 11)] == [1, 0, 1, 1, 0, 0, 0, 1, 0, 2]
    assert (found[10].n_refunded, found[10].refund_share, found[10].mean_risk) == (1, 0.5, pytest.approx(0.975))
    assert found[2].mean_risk is None and found[2].refund_share is None and found[2].n_refunded == 0


def test_later_refunds_start_at_the_instant(spark):
    since = dt.datetime(2024, 7, 1)
    rows = [(1, since, 10, 5), (1, since - dt.timedelta(seconds=1), 99, 99), (2, since, None, 3), (3, None, 1, 1)]
    ledger = spark.createDataFrame(rows, "company_id long, transaction_on timestamp_ntz, payment_amount int, amount_refunded int")
    assert sorted(map(tuple, later_refunds(ledger, since).collect())) == [(1, 10.0, 5.0, 0.5), (2, 0.0, 3.0, 3.0)]


def test_changes_compare_the_highest_rows(spark):
    schema = "COMPANY_ID long, predicted_refund_risk double, recommended_collateral_pct double"
    before = spark.createDataFrame([(1, 0.5, 0.2), (1, 0.6, 0.3), (2, 0.5, 0.2), (3, 0.1, 0.1)], schema)
    now = spark.createDataFrame([(1, 0.5, 0.2), (2, 0.7, 0.4), (3, 0.2, 0.1), (4, 0.1, 0.1)], schema)
    rows = {r.COMPANY_ID: r for r in recommendation_changes(before, now).collect()}
    assert {k: r.change for k, r in rows.items()} == {1: "lowered", 2: "raised", 3: "unchanged", 4: "new"}
    assert rows[4].previous_collateral_pct is None and rows[1].previous_refund_risk == 0.6


def test_both_models_train_at_the_same_time(spark, sf001, monkeypatch):
    both = threading.Barrier(2, timeout=30)

    def wait_for_the_other(ledger, accounts, cutoff, end, config):
        both.wait()
        return cutoff, end

    monkeypatch.setattr(backtest, "train_before", wait_for_the_other)
    monkeypatch.setattr(backtest, "_quality", lambda name, run, *_: spark.createDataFrame(
        [(name, *run)], "model string, cutoff timestamp_ntz, end timestamp_ntz"))
    old, middle, new = (dt.datetime(*day) for day in ((2023, 7, 1), (2024, 1, 1), (2024, 7, 1)))
    assert list(map(tuple, retrain_comparison(spark, sf001).collect())) == [("saved", old, middle), ("retrained", middle, new)]


@pytest.mark.slow
def test_both_models_score_the_same_rows(spark, sf001):
    saved, retrained = retrain_comparison(spark, sf001, config=ModelConfig(max_iter=2, max_depth=3)).collect()
    assert (saved.model, retrained.model) == ("saved", "retrained")
    assert (saved.n_rows, saved.n_positive) == (retrained.n_rows, retrained.n_positive)
    assert saved.n_rows > saved.n_positive > 0
    assert min(saved.roc_auc, retrained.roc_auc) >= 0.6
