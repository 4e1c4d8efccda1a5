"""Portfolio views of the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refundguard.config import DISPUTE, KEY, PAID, REFUNDED, TS
from refundguard.functions.arithmetic import guarded_ratio, money


def monthly_refund_trend(ledger: DataFrame) -> DataFrame:
    """Per calendar month: payments, paid and refunded amounts, refund rate,
    disputes, dispute rate and vendors with a payment that month.

    Two aggregation levels: vendor-month partial sums first (combined map-side,
    so a heavy vendor shrinks to one row per month before the shuffle), then
    month totals, which count vendors exactly without a distinct-count expand.
    """
    month = F.trunc(F.col(TS).cast("date"), "month").alias("month")
    per_vendor = (
        ledger.where(F.col(TS).isNotNull())
        .groupBy(month, F.col(KEY))
        .agg(F.count("*").alias("n"), F.sum(PAID).alias("paid"),
             F.sum(REFUNDED).alias("refunded"), F.sum(DISPUTE).alias("disputes"))
    )
    totals = per_vendor.groupBy("month").agg(
        F.sum("n").alias("n_payments"),
        money(F.coalesce(F.sum("paid"), F.lit(0))).alias("total_paid"),
        money(F.coalesce(F.sum("refunded"), F.lit(0))).alias("total_refunded"),
        F.coalesce(F.sum("disputes"), F.lit(0)).cast("bigint").alias("n_disputes"),
        F.count(KEY).alias("active_vendors"),
    )
    return totals.select(
        "month", F.col("n_payments").cast("bigint").alias("n_payments"), "total_paid",
        "total_refunded", guarded_ratio(F.col("total_refunded"), F.col("total_paid")).alias("refund_rate"),
        "n_disputes", (F.col("n_disputes") / F.col("n_payments")).alias("dispute_rate"),
        "active_vendors",
    )


def vendor_refund_history(ledger: DataFrame) -> DataFrame:
    """Per vendor and calendar month with a timed payment: payments, paid and
    refunded amounts, refund rate and disputes — the history a reviewer reads
    next to a vendor's recommended collateral.

    One aggregation on (vendor, month); partial sums are combined map-side, so
    a vendor with a large share of the ledger adds one row per month to the
    shuffle per input partition, not its payments.
    """
    month = F.trunc(F.col(TS).cast("date"), "month").alias("month")
    grouped = (
        ledger.where(F.col(TS).isNotNull() & F.col(KEY).isNotNull())
        .groupBy(F.col(KEY).alias("COMPANY_ID"), month)
        .agg(F.count("*").alias("n_payments"), F.sum(PAID).alias("paid"),
             F.sum(REFUNDED).alias("refunded"), F.sum(DISPUTE).alias("disputes"))
    )
    paid = money(F.coalesce(F.col("paid"), F.lit(0)))
    refunded = money(F.coalesce(F.col("refunded"), F.lit(0)))
    return grouped.select(
        "COMPANY_ID", "month", "n_payments", paid.alias("total_paid"),
        refunded.alias("total_refunded"), guarded_ratio(refunded, paid).alias("refund_rate"),
        F.coalesce(F.col("disputes"), F.lit(0)).cast("bigint").alias("n_disputes"),
    )
