import pytest
from refundguard.operators import policy
from refundguard.operators.encoding import HAS_ACCOUNT, SEGMENT_VALUE, TYPE_VALUE, Vocabulary

CASES = [
    (0.39, 0.90, 0.10), (0.40, 0.00, 0.10), (0.40, 0.20, 0.25), (0.60, 0.02, 0.30),
    (0.70, 0.05, 0.45), (0.80, 0.00, 0.50), (0.40, 5.00, 0.50), (0.40, -0.50, 0.05),
]


def test_peer_fallback_cases(spark):
    vocab = Vocabulary.from_values({"COMPANY_TYPE": ["A"], "MEMBER_SEGMENT_ATV": ["S"]})
    rows = spark.createDataFrame([
        (1, "A", "S", True, 5, 0.10), (2, "A", "S", True, 4, 0.30), (3, None, "S", True, 1, 0.40),
        (4, "Z", "S", True, 1, 0.20), (5, "Z", "Y", True, 1, 0.80), (6, None, None, False, 1, 0.00),
    ], f"COMPANY_ID long, {TYPE_VALUE} string, {SEGMENT_VALUE} string, {HAS_ACCOUNT} boolean, "
       "num_transactions long, refund_rate double")
    got = {r.COMPANY_ID: (r.rate_source, r.historical_rate)
           for r in policy.with_historical_rate(rows, vocab).collect()}
    expected = {1: ("own", 0.10), 2: ("type", 0.20), 3: ("type", 0.40), 4: ("segment", 0.25),
                5: ("global", 0.30), 6: ("global", 0.30)}
    for k, (src, rate) in expected.items():
        assert got[k][0] == src and got[k][1] == pytest.approx(rate)
    counts = {r.rate_source: r.n_rows for r in policy.source_counts(policy.with_historical_rate(rows, vocab)).collect()}
    assert counts == {"own": 1, "type": 2, "segment": 1, "global": 2}


def test_peer_tables_are_broadcast(spark):
    vocab = Vocabulary.from_values({"COMPANY_TYPE": ["A"], "MEMBER_SEGMENT_ATV": ["S"]})
    rows = spark.createDataFrame([(1, "A", "S", True, 1, 0.1)],
                                 f"COMPANY_ID long, {TYPE_VALUE} string, {SEGMENT_VALUE} string, "
                                 f"{HAS_ACCOUNT} boolean, num_transactions long, refund_rate double")
    plan = policy.with_historical_rate(rows, vocab)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
