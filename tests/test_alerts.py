"""Refund alerts against the definition, checked instant by instant."""

import datetime as dt
import random
from decimal import Decimal

from refundguard.operators.alerts import refund_alerts, sums_by_instant
from refundguard.session import work_dir
from refundguard.streaming import alerts
from tests.ledgers import LEDGER_DDL

MONTH, SECOND = dt.timedelta(days=30), dt.timedelta(seconds=1)


def expected_alerts(rows):
    """All times are whole seconds, so the state changes only right after a
    payment's time or 30 days later."""
    timed = [r for r in rows if r[2] is not None]
    latest = max(r[2] for r in timed)
    found = []
    for vendor in {r[0] for r in timed} - {None}:
        own = [r for r in timed if r[0] == vendor]
        began, peak = None, None
        for at in sorted({t for r in own for t in (r[2], r[2] + MONTH) if t < latest}):
            inside = [r for r in own if at + SECOND - MONTH <= r[2] < at + SECOND]
            paid = sum(r[3] or 0 for r in inside) or 1
            rate = Decimal(sum(r[4] or 0 for r in inside)) / paid
            if sum(r[1] is not None for r in inside) >= 5 and rate > Decimal("0.5"):
                began, peak = began or at, max(peak or rate, rate)
            elif began:
                found.append((vendor, began, at, round(float(peak), 9)))
                began = peak = None
        if began:
            found.append((vendor, began, None, round(float(peak), 9)))
    return sorted(found, key=str)


def ledger_rows(n=700):
    rng = random.Random(4)
    start = dt.datetime(2023, 11, 20)
    rows = []
    for i in range(n):
        at = start + dt.timedelta(days=rng.randint(0, 150), hours=rng.choice([0, 12]))
        paid = rng.choice([None, 0, 10, 20, 40])
        refunded = rng.choice([None, 0, 0, 5, 20, 30, -5])
        money = lambda x: None if x is None else Decimal(x)
        rows.append((rng.choice([1, 1, 1, 2, 3, 4, 5, None]), rng.choice([None, i, i, i]),
                     rng.choice([at] * 20 + [None]), money(paid), money(refunded), 0))
    # Exactly half refunded is no alert, and a single cent more is one.
    for vendor, refund in ((8, "50.00"), (9, "50.01")):
        rows += [(vendor, i, start, Decimal(20), Decimal(refund) if i == 0 else Decimal(0), 0) for i in range(5)]
    return rows + rows[:30]


def as_rows(found):
    return sorted([(r.COMPANY_ID, r.started_at, r.ended_at, round(r.peak_refund_rate, 9)) for r in found.collect()], key=str)


def test_alerts_follow_the_definition(spark):
    rows = ledger_rows()
    expected = expected_alerts(rows)
    assert len(expected) > 8 and any(e[2] is None for e in expected)
    assert {e[0] for e in expected} & {8, 9} == {9}
    assert as_rows(refund_alerts(sums_by_instant(spark.createDataFrame(rows, LEDGER_DDL)))) == expected


def test_order_batches_and_restarts_change_nothing(spark):
    rows = ledger_rows()
    folder = work_dir(spark, "test_alerts")
    schema = spark.createDataFrame([], LEDGER_DDL).schema
    for i, part in enumerate((rows[500:], [], rows[:200], rows[200:500])):
        spark.createDataFrame(part, LEDGER_DDL).write.parquet(f"{folder}/source/part{i}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 3)
        alerts.watch(stream.parquet(f"{folder}/source"), f"{folder}/state").awaitTermination()
    assert as_rows(alerts.alerts_so_far(spark, f"{folder}/state")) == expected_alerts(rows)


def test_no_payments_no_alerts(spark):
    assert refund_alerts(sums_by_instant(spark.createDataFrame([], LEDGER_DDL))).count() == 0


def test_payments_are_read_and_shuffled_once(spark):
    found = refund_alerts(sums_by_instant(spark.createDataFrame(ledger_rows(), LEDGER_DDL)).checkpoint())
    plan = found._jdf.queryExecution().executedPlan().toString()
    # One shuffle of the payments, and one of the few parts of alerts.
    assert plan.count("Exchange hashpartitioning") == 2
