"""Stretches of time in which a vendor's recent refunds exceed a limit.

A payment counts from right after its time until ``days`` later, so a vendor's
recent sums change only at these two instants of each payment. Running totals
over the changes give the sums at every instant. They start anew each month, with
the payments that still count then, so that no task has to hold all payments of a
very active vendor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refundguard.config import FF_ID, KEY, PAID, REFUNDED, TS, VENDOR
from refundguard.functions.arithmetic import guarded_ratio

_MONEY = "decimal(30,2)"
_SUMS = ("n", "paid", "refunded")


def sums_by_instant(ledger: DataFrame) -> DataFrame:
    """Transactions and amounts per vendor and payment time; rows without a time
    are left out. Such sums of several batches can be put together."""
    return ledger.where(F.col(TS).isNotNull()).groupBy(KEY, TS).agg(
        F.count(FF_ID).alias("n"),
        *[F.coalesce(F.sum(amount), F.lit(0)).cast(_MONEY).alias(name) for amount, name in ((PAID, "paid"), (REFUNDED, "refunded"))])


def _exceeds(limit: float) -> Column:
    """Whether refunds are above ``limit`` times the payments, without rounding;
    payments of 0 count as 1."""
    paid = F.when(F.col("paid") == 0, F.lit(1)).otherwise(F.col("paid")).cast(_MONEY)
    most = paid * F.lit(str(limit)).cast("decimal(6,4)")
    return F.when(paid > 0, F.col("refunded") > most).otherwise(F.col("refunded") < most)


def refund_alerts(sums: DataFrame, days: int = 30, limit: float = 0.50, min_transactions: int = 5) -> DataFrame:
    """One row per unbroken alert of a vendor, from ``sums_by_instant``.

    A vendor is on alert while its payments of the last ``days`` days are at least
    ``min_transactions`` and more than ``limit`` of their amount was refunded.
    ``started_at`` is the instant right after which the alert begins, ``ended_at``
    the last one at which it holds, null if it still holds at the latest payment
    of all vendors. Payments without a vendor raise no alert.
    """
    latest = sums.select(F.max(TS)).scalar()
    leaves = F.col(TS) + F.make_dt_interval(F.lit(days))
    first_day = lambda at: F.trunc(at.cast("date"), "month")
    change = lambda at, month, sign: F.struct(
        month.alias("month"), at.alias("at"), *[(F.col(n) * sign).cast("bigint" if n == "n" else _MONEY).alias(n) for n in _SUMS])
    enters = F.transform(F.sequence(first_day(F.col(TS)), first_day(leaves), F.expr("INTERVAL 1 MONTH")),
                         lambda month: change(F.greatest(F.col(TS), month.cast("timestamp_ntz")), month, 1))
    changes = sums.where(F.col(KEY).isNotNull()).select(
        F.col(KEY).alias(VENDOR), F.explode(F.concat(enters, F.array(change(leaves, first_day(leaves), -1)))).alias("c")).select(VENDOR, "c.*")
    steps = changes.where(F.col("at") < latest).repartition(VENDOR, "month").groupBy(VENDOR, "month", "at").agg(
        *[F.sum(n).alias(n) for n in _SUMS])
    by_time = Window.partitionBy(VENDOR, "month").orderBy("at")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, 0)
    states = steps.withColumns({n: F.sum(n).over(so_far) for n in _SUMS}).select(
        VENDOR, "month", "at", guarded_ratio(F.col("refunded"), F.col("paid")).alias("rate"),
        ((F.col("n") >= min_transactions) & _exceeds(limit)).alias("on"))
    # Within a month: each alert with the quiet state that ends it, and a quiet
    # first state, which ends an alert of the month before.
    on, begins = F.col("on"), lambda before: (F.col("on") & ~F.coalesce(before, F.lit(False))).cast("int")
    parts = states.withColumn("was_on", F.lag("on").over(by_time)) \
        .withColumn("nth", F.sum(begins(F.col("was_on"))).over(so_far)) \
        .where(on | F.coalesce("was_on", F.lit(True))).groupBy(VENDOR, "month", "nth").agg(
            F.min(F.when(on, F.col("at"))).alias("started_at"), F.min(F.when(~on, F.col("at"))).alias("ended_at"),
            F.max(F.when(on, F.col("rate"))).alias("peak_refund_rate"), F.max("on").alias("on"))
    # An alert that no state of its month ends goes on in the next.
    in_order = Window.partitionBy(VENDOR).orderBy("month", "nth")
    return parts.withColumn("goes_on", F.lag(on & F.col("ended_at").isNull()).over(in_order)) \
        .withColumn("nth", F.sum(begins(F.col("goes_on"))).over(in_order)).groupBy(VENDOR, "nth").agg(
            F.min("started_at").alias("started_at"), F.min("ended_at").alias("ended_at"),
            F.max("peak_refund_rate").alias("peak_refund_rate")).where("started_at IS NOT NULL").drop("nth")
