"""Drift of model inputs against exact distributions."""

import random
from collections import Counter

import pytest

from refundguard.config import ACCOUNT_NUMERICS, COMPACT, ModelConfig
from refundguard.operators.drift import distributions, drift
from refundguard.operators.encoding import SEGMENT_VALUE, TYPE_VALUE
from refundguard.plans.drift import feature_drift

NUMBERS = [*COMPACT.feature_columns(), *ACCOUNT_NUMERICS]


def table(spark, n, moved, seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        values = {c: float(rng.choice([0, 0, 0, rng.gauss(0, 5)])) for c in NUMBERS}
        values |= {"refund_rate": rng.random() + moved, "MONTHS_AGE": None, "max_payment": rng.choice([None, 1.0 + round(moved)])}
        values |= {TYPE_VALUE: rng.choice(["Tutor", "tutor", None] + ["Florist"] * round(9 * moved)), SEGMENT_VALUE: "0-250"}
        rows.append(tuple(values.values()))
    schema = ", ".join([f"`{c}` double" for c in NUMBERS] + [f"`{TYPE_VALUE}` string", f"`{SEGMENT_VALUE}` string"])
    return spark.createDataFrame(rows, schema)


def exact_shift(one, other):
    one, other = ([v for v in values if v is not None] for values in (one, other))
    if not one or not other:
        return None
    a, b = Counter(one), Counter(other)
    gaps = {v: a[v] / len(one) - b[v] / len(other) for v in a | b}
    if isinstance(one[0], str):
        return sum(map(abs, gaps.values())) / 2
    total = highest = 0.0
    for v in sorted(gaps):
        total += gaps[v]
        highest = max(highest, abs(total))
    return highest


def test_shift_matches_exact_distributions(spark):
    before, after = table(spark, 3000, 0, 1), table(spark, 2000, 0.6, 2)
    found = {r.driver: r for r in drift(distributions(before, COMPACT), distributions(after, COMPACT)).collect()}
    assert len(found) == len(NUMBERS) + 2
    one, other = before.collect(), after.collect()
    for driver, r in found.items():
        column = {"COMPANY_TYPE": TYPE_VALUE, "MEMBER_SEGMENT_ATV": SEGMENT_VALUE}.get(driver, driver)
        a, b = [x[column] for x in one], [x[column] for x in other]
        expected = exact_shift(a, b)
        assert r["shift"] == (None if expected is None else pytest.approx(expected, abs=0.01)), driver
        assert (r.train_rows, r.score_rows, r.train_null_share) == (3000, 2000, pytest.approx(a.count(None) / 3000))
    assert found["refund_rate"]["shift"] > 0.5 > 0.1 > found["num_refunds"]["shift"]


def test_equal_and_empty_tables(spark):
    rows = distributions(table(spark, 500, 0, 3), COMPACT)
    assert all(r["shift"] in (None, pytest.approx(0, abs=0.01)) for r in drift(rows, rows).collect())
    nothing = drift(rows, distributions(table(spark, 1, 0, 3).limit(0), COMPACT)).collect()
    assert len(nothing) == len(NUMBERS) + 2 and all(r["shift"] is None and r.score_rows == 0 for r in nothing)


@pytest.mark.slow
def test_drift_of_a_scoring_run(spark, sf0001):
    found = feature_drift(spark, sf0001, ModelConfig(max_iter=2, max_depth=2)).collect()
    assert len(found) == 39 and all(r["shift"] is None or 0 <= r["shift"] <= 1 for r in found)
