"""Small ledgers and account tables built by the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

LEDGER_DDL = ("company_id BIGINT, ff_id BIGINT, transaction_on TIMESTAMP_NTZ, "
              "payment_amount DECIMAL(18,2), amount_refunded DECIMAL(18,2), is_dispute INT")
ACCOUNT_DDL = ("account_id BIGINT, company_id BIGINT, company_type STRING, member_segment_atv STRING, "
               "months_age DOUBLE, no_of_employees DOUBLE, gpv_2years DOUBLE, projects_2years DOUBLE, "
               "payments_not_manual DOUBLE, address STRING, website_url STRING")


def _t(s):
    return None if s is None else dt.datetime.fromisoformat(s)


def _d(x):
    return None if x is None else Decimal(str(x))


def hand_ledger(spark: SparkSession) -> DataFrame:
    """Worked example: vendor 1 sits on the window bounds, vendor 2 has only a
    null ff_id before the cutoff, vendor 3 has a null amount, vendor 4 only
    future rows, and a row without vendor sets the trailing anchor. The row
    with an unparseable time is already null here."""
    rows = [
        (1, 1, "2023-09-02 12:00:00", 100, 0, 0),
        (1, 2, "2023-12-01 12:00:00", 200, 50, 1),
        (1, 3, "2023-12-31 11:00:00", 100, None, 0),
        (1, 4, "2024-01-01 00:00:00", 80, 10, 0),
        (1, 5, None, 999, 999, 1),
        (2, None, "2023-03-01 00:00:00", 0, 5, 0),
        (2, 7, "2024-02-01 00:00:00", 40, None, 0),
        (3, 8, "2023-12-20 00:00:00", None, None, 0),
        (4, 9, "2024-03-01 00:00:00", 60, 60, 0),
        (None, 10, "2023-12-31 12:00:00", 10, 0, 0),
    ]
    data = [(k, f, _t(t), _d(p), _d(r), d) for k, f, t, p, r, d in rows]
    return spark.createDataFrame(data, LEDGER_DDL)


def accounts(spark: SparkSession, rows) -> DataFrame:
    """Account rows from (account_id, company_id, type, segment, months_age) tuples."""
    full = [(a, c, t, s, m, 1.0, 100.0, 2.0, 3.0, "1 Main St", None) for a, c, t, s, m in rows]
    return spark.createDataFrame(full, ACCOUNT_DDL)
