"""Cleaning, cut-offs, anchors and labels over the ledger.

The ledger has the columns of ``config.LEDGER_COLUMNS``. Anchors such as the
ledger's latest instant are global values: they are planned as scalar
subqueries, which Spark computes once and ships to every task as a literal,
so no step funnels ledger rows through one task or the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refundguard.config import KEY, LABEL, LEDGER_COLUMNS, REFUNDED, TS, VENDOR, ts
from refundguard.functions.arithmetic import amount_sum, with_amount_parts

Instant = dt.datetime | dt.date | str | Column


def instant(value: Instant) -> Column:
    """A zone-less timestamp column from a Python value or an existing column.

    Built from ISO text, so neither the Python process's zone nor the
    session zone shifts it.
    """
    if isinstance(value, Column):
        return value
    return F.lit(ts(value).isoformat(sep=" ")).cast("timestamp_ntz")


def days_before(anchor: Column, days: int) -> Column:
    """``anchor`` minus ``days`` whole days."""
    return anchor - F.make_dt_interval(F.lit(days))


def clean_transactions(ledger: DataFrame) -> DataFrame:
    """Lenient cleaning: drop rows whose transaction time is missing.

    Times are already typed in the ledger table; for raw exports an unparseable
    time has become null in the scan, so this also drops malformed times.
    Nothing else is dropped.
    """
    return ledger.where(F.col(TS).isNotNull())


def latest_instant(ledger: DataFrame) -> Column:
    """Latest non-null transaction time of ``ledger``, rows without a vendor included."""
    return ledger.select(F.max(TS)).scalar()


def time_extent(ledger: DataFrame) -> DataFrame:
    """One row: rows with a time, earliest and latest time."""
    return ledger.agg(
        F.count(TS).alias("n_rows"),
        F.min(TS).alias("first_transaction_on"),
        F.max(TS).alias("last_transaction_on"),
    )


def history(ledger: DataFrame, cutoff: Instant) -> DataFrame:
    """Rows strictly before ``cutoff``; rows without a time fail the comparison."""
    return ledger.where(F.col(TS) < instant(cutoff))


def future(ledger: DataFrame, cutoff: Instant) -> DataFrame:
    """Rows at or after ``cutoff``, with no end date."""
    return ledger.where(F.col(TS) >= instant(cutoff))


def cutoff_split(ledger: DataFrame, cutoff: Instant) -> DataFrame:
    """Every timed row tagged ``side`` = 'past' (before the cutoff) or 'future'."""
    c = instant(cutoff)
    return clean_transactions(ledger).select(
        *LEDGER_COLUMNS,
        F.when(F.col(TS) < c, F.lit("past")).otherwise(F.lit("future")).alias("side"),
    )


def scoring_snapshot(ledger: DataFrame) -> DataFrame:
    """Rows strictly before the ledger's latest instant.

    Rows at that instant are dropped, and with them a vendor seen only then.
    """
    return history(ledger, latest_instant(ledger)).select(*LEDGER_COLUMNS)


def trailing_slice(ledger: DataFrame, cutoff: Instant, days: int = 90) -> DataFrame:
    """History rows on or after the latest history instant minus ``days``."""
    past = history(ledger, cutoff)
    anchor = latest_instant(past)
    return past.where(F.col(TS) >= days_before(anchor, days)).select(*LEDGER_COLUMNS)


def refund_labels(ledger: DataFrame, cutoff: Instant) -> DataFrame:
    """Per vendor active at or after the cutoff: 1 when its later refunds sum above 0.

    Negative refunds cancel positive ones; vendors with no later row are absent,
    not 0. One partial-then-final hash aggregation, so a heavy vendor is
    combined map-side before the shuffle.
    """
    rows = with_amount_parts(future(ledger, cutoff).where(F.col(KEY).isNotNull()), REFUNDED)
    return rows.groupBy(F.col(KEY).alias(VENDOR)).agg(
        (F.coalesce(amount_sum(rows, REFUNDED), F.lit(0)) > 0).cast("int").alias(LABEL))
