"""Calibrated risk, and policies compared on later refunds."""

import random

import pytest
from pyspark.ml.regression import IsotonicRegressionModel

from refundguard.config import ModelConfig, PolicyConfig
from refundguard.operators import calibration
from refundguard.plans import backtest
from refundguard.session import work_dir

SCORED = "COMPANY_ID long, refund_flag int, predicted_refund_risk double"


def band_gap(rows, risk):
    total = 0.0
    for band in range(10):
        inside = [r for r in rows if min(int(r[risk] * 10), 9) == band]
        total += abs(sum(r[risk] - r["refund_flag"] for r in inside))
    return total / len(rows)


def test_calibration_lowers_overstated_risk(spark):
    rng = random.Random(2)
    risks = [rng.random() for _ in range(6000)]
    rows = [(i, int(rng.random() < r ** 3), r) for i, r in enumerate(risks)] + [(-1, 1, None), (-2, None, 0.5)]
    path = f"{work_dir(spark, 'test_calibration')}/curve"
    calibration.fit(spark.createDataFrame(rows[:3000] + rows[-2:], SCORED)).write().save(path)
    later = spark.createDataFrame([*rows[3000:6000], (7, 0, 0.0), (8, 1, 1.0)], SCORED)
    found = calibration.calibrate(IsotonicRegressionModel.load(path), later).collect()
    assert band_gap(found, "calibrated_risk") < 0.05 < band_gap(found, "predicted_refund_risk")
    in_order = [r.calibrated_risk for r in sorted(found, key=lambda r: r.predicted_refund_risk)]
    assert in_order == sorted(in_order) and 0 <= in_order[0] and in_order[-1] <= 1


def test_policies_on_worked_vendors(spark):
    rows = [
        (1, 0.2, 0.9, 100.0, 30.0, 0.3), (1, 0.8, 0.0, 100.0, 30.0, 0.3),  # two account rows
        (2, 0.45, 0.1, 200.0, 0.0, 0.0), (3, 0.9, 0.9, None, None, None), (4, 0.1, 0.0, 0.0, 5.0, 5.0),
    ]
    scored = spark.createDataFrame(rows, "COMPANY_ID long, predicted_refund_risk double, historical_rate double, "
                                         "later_paid_usd double, later_refunded_usd double, later_refund_rate double")
    (r,) = backtest.compare_policies(scored, [PolicyConfig()]).collect()
    # Vendor 1: weight 0.7, 0.56, capped at 0.50. Vendor 2: weight 0.35, 0.2225, so 0.20. Vendor 4: flat 0.10.
    assert (r.n_vendors, r.mean_collateral_pct, r.held_usd) == (3, pytest.approx(0.8 / 3), pytest.approx(90))
    assert (r.uncovered_usd, r.covered_share) == (pytest.approx(5), pytest.approx(2 / 3))
    found = backtest.compare_policies(scored).collect()
    assert len({(p.min_prob_threshold, p.weight_pred_min, p.weight_pred_max) for p in found}) == 27


@pytest.mark.slow
def test_calibrated_risk_of_later_vendors(spark, sf001):
    found = backtest.calibrated_refund_risk(spark, sf001, config=ModelConfig(max_iter=5, max_depth=3))
    assert found.columns == ["COMPANY_ID", "refund_flag", "predicted_refund_risk", "calibrated_risk"]
    rows = found.collect()
    assert len(rows) >= 500 and band_gap(rows, "calibrated_risk") < band_gap(rows, "predicted_refund_risk")
