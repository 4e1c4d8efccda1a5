"""Per-vendor transaction features as one fused aggregation.

Lifetime, recency, frequency, recent and trailing-window families are all
conditional aggregates of a single ``groupBy(vendor)``: one partial aggregation
per input partition, one hash shuffle of partial rows, one final aggregation.
Every aggregate is decomposable (count, sum, min, max), so a vendor holding a
large share of the ledger is reduced map-side and never lands whole in a task.

Null rules: a vendor with no row in a window gets null in that window's
columns, counts included; a window whose amounts are all null gets count 0 and
sum 0, while mean and max stay null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refundguard.config import (
    DISPUTE, FF_ID, KEY, PAID, REFUNDED, TRAILING_SUFFIXES, TS, VENDOR, FeatureConfig,
)
from refundguard.functions.arithmetic import amount_sum, elapsed_days, guarded_ratio, money, with_amount_parts
from refundguard.operators.timeline import Instant, days_before, history, instant, latest_instant


def _sum_or_zero(col: Column, present: Column) -> Column:
    return F.when(present, F.coalesce(col, F.lit(0)))


def _flagged(function: str, column: str, flag: str) -> Column:
    """An aggregate of the rows with ``flag``. Other rows do not touch its sum,
    which is most of the work where a window is short and the history long."""
    return F.expr(f"{function}({column}) FILTER (WHERE {flag})")


def vendor_features(
    ledger: DataFrame,
    cutoff: Instant,
    reference_date: Instant,
    windows: tuple[tuple[str, int], ...] | None,
    recent_days: int = 90,
) -> DataFrame:
    """Feature table of every vendor with history before ``cutoff``.

    ``reference_date`` anchors recency and the recent window; trailing windows
    end at the latest history instant, rows without a vendor included.
    """
    past = history(ledger, cutoff)
    rows = with_amount_parts(past.where(F.col(KEY).isNotNull()), PAID, REFUNDED)
    ref = instant(reference_date)
    ts = F.col(TS)
    paid, refunded, dispute, ff = F.col(PAID), F.col(REFUNDED), F.col(DISPUTE), F.col(FF_ID)

    flags = {"_recent": ts >= days_before(ref, recent_days)}
    aggs = [
        F.count(ff).alias("n_ff"),
        amount_sum(rows, PAID).alias("sum_paid"),
        F.count(paid).alias("n_paid"),
        F.max(paid).alias("max_paid"),
        amount_sum(rows, REFUNDED).alias("sum_refunded"),
        F.count_if(refunded > 0).alias("n_refunds"),
        F.sum(dispute).alias("sum_disputes"),
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
        _flagged("count", "*", "_recent").alias("recent_rows"),
        _flagged("count", FF_ID, "_recent").alias("recent_ff"),
        _flagged("sum", PAID, "_recent").alias("recent_paid"),
        _flagged("sum", REFUNDED, "_recent").alias("recent_refunded"),
    ]
    spans = sorted({days for _, days in windows or ()})
    if spans:
        # Where each window begins is worked out once, not for every ledger row.
        end = past.select(F.max(TS).alias("end"))
        begins = end.select(F.array(*[days_before(F.col("end"), days) for days in spans])).scalar()
        for i, days in enumerate(spans):
            inside = f"_w{days}"
            flags[inside] = ts >= begins[i]
            aggs += [
                _flagged("count", "*", inside).alias(f"w{days}_rows"),
                _flagged("count", PAID, inside).alias(f"w{days}_n_paid"),
                _flagged("sum", PAID, inside).alias(f"w{days}_paid"),
                _flagged("sum", REFUNDED, inside).alias(f"w{days}_refunded"),
                _flagged("sum", DISPUTE, inside).alias(f"w{days}_disputes"),
            ]

    grouped = rows.withColumns(flags).groupBy(F.col(KEY).alias(VENDOR)).agg(*aggs)

    return grouped.select(VENDOR, *feature_columns(ref, windows))


def feature_columns(ref: Column, windows: tuple[tuple[str, int], ...] | None) -> list[Column]:
    """The features, from one row of sums and counts per vendor."""
    total_paid = money(F.coalesce(F.col("sum_paid"), F.lit(0)))
    total_refunded = money(F.coalesce(F.col("sum_refunded"), F.lit(0)))
    active_days = elapsed_days(F.col("last_ts"), F.col("first_ts"))
    has_recent = F.col("recent_rows") > 0
    recent_paid = money(_sum_or_zero(F.col("recent_paid"), has_recent))
    recent_refunded = money(_sum_or_zero(F.col("recent_refunded"), has_recent))
    cols = [
        F.col("n_ff").alias("num_transactions"),
        total_paid.alias("total_payment_usd"),
        total_refunded.alias("total_refunded_usd"),
        (money(F.col("sum_paid")) / F.col("n_paid")).alias("avg_payment"),
        money(F.col("max_paid")).alias("max_payment"),
        F.col("n_refunds").alias("num_refunds"),
        F.coalesce(F.col("sum_disputes"), F.lit(0)).cast("bigint").alias("num_disputes"),
        guarded_ratio(total_refunded, total_paid).alias("refund_rate"),
        elapsed_days(ref, F.col("last_ts")).alias("days_since_last_txn"),
        active_days.alias("active_days"),
        F.col("n_ff").alias("total_txns"),
        (active_days + 1).alias("txn_period_days"),
        (F.col("n_ff") / ((active_days + 1) / F.lit(30.0))).alias("txns_per_month"),
        F.when(has_recent, F.col("recent_ff")).alias("recent_txns"),
        recent_paid.alias("recent_total_paid"),
        recent_refunded.alias("recent_refunds"),
        F.when(has_recent, guarded_ratio(recent_refunded, recent_paid)).alias("recent_refund_ratio"),
    ]
    for name, days in windows or ():
        present = F.col(f"w{days}_rows") > 0
        values = (
            F.when(present, F.col(f"w{days}_n_paid")),
            money(_sum_or_zero(F.col(f"w{days}_paid"), present)),
            money(_sum_or_zero(F.col(f"w{days}_refunded"), present)),
            _sum_or_zero(F.col(f"w{days}_disputes"), present).cast("bigint"),
        )
        cols += [v.alias(f"last_{name}_days_{s}") for v, s in zip(values, TRAILING_SUFFIXES)]
    return cols


def transaction_features(ledger: DataFrame, config: FeatureConfig) -> DataFrame:
    """Features at the fixed anchors of ``config`` (training and back-testing)."""
    return vendor_features(
        ledger, config.cutoff, config.reference_date, config.windows, config.recent_days
    )


def scoring_features(ledger: DataFrame, config: FeatureConfig, as_of: Instant | None = None) -> DataFrame:
    """Features for scoring: cutoff and reference date both at ``as_of``.

    By default ``as_of`` is the ledger's latest instant, so rows at that
    instant are left out (the snapshot of the scoring job).
    """
    anchor = latest_instant(ledger) if as_of is None else instant(as_of)
    return vendor_features(ledger, anchor, anchor, config.windows, config.recent_days)
