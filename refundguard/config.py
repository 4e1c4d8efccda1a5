"""Column names, default dates, window map and model and policy parameters."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Ledger columns as stored in the typed ledger table.
KEY = "company_id"
FF_ID = "ff_id"
TS = "transaction_on"
PAID = "payment_amount"
REFUNDED = "amount_refunded"
DISPUTE = "is_dispute"
LEDGER_COLUMNS = (KEY, FF_ID, TS, PAID, REFUNDED, DISPUTE)

# Vendor key as it appears in every per-vendor output.
VENDOR = "COMPANY_ID"
LABEL = "refund_flag"
RISK = "predicted_refund_risk"
COLLATERAL = "recommended_collateral_pct"

# Account columns (typed table, lower case) and their feature names.
TYPE_FIELD = "COMPANY_TYPE"
SEGMENT_FIELD = "MEMBER_SEGMENT_ATV"
CATEGORY_FIELDS = (TYPE_FIELD, SEGMENT_FIELD)
ACCOUNT_NUMERICS = ("MONTHS_AGE", "GPV_2YEARS", "PROJECTS_2YEARS", "PAYMENTS_NOT_MANUAL")
EMPLOYEES = "NO_OF_EMPLOYEES"

LIFETIME_COLUMNS = (
    "num_transactions", "total_payment_usd", "total_refunded_usd", "avg_payment",
    "max_payment", "num_refunds", "num_disputes", "refund_rate",
)
RECENCY_COLUMNS = ("days_since_last_txn", "active_days")
FREQUENCY_COLUMNS = ("total_txns", "txn_period_days", "txns_per_month")
RECENT_COLUMNS = ("recent_txns", "recent_total_paid", "recent_refunds", "recent_refund_ratio")
TRAILING_SUFFIXES = ("txn_count", "total_paid", "total_refunds", "total_disputes")

# Trailing windows of the established feature set: the window named 7
# subtracts 30 days, so its columns repeat those of the 30-day window. Kept so
# feature tables and models stay comparable across runs; order is the column
# order of the feature table.
LEGACY_WINDOWS = (("30", 30), ("90", 90), ("120", 120), ("7", 30))
# The same windows with the 7-day window spanning a true week.
TRUE_WEEK_WINDOWS = (("30", 30), ("90", 90), ("120", 120), ("7", 7))


def trailing_columns(windows) -> tuple[str, ...]:
    return tuple(f"last_{name}_days_{s}" for name, _ in windows for s in TRAILING_SUFFIXES)


def ts(value) -> dt.datetime:
    """Zone-less instant from a date, datetime or ISO text."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


@dataclass(frozen=True)
class FeatureConfig:
    """Anchors of the per-vendor features.

    ``cutoff``: history is ``transaction_on < cutoff``, labels come from the rest.
    ``reference_date``: origin of ``days_since_last_txn`` and the ``recent_*``
    window. With the training defaults it lies 335 days after the cutoff, so the
    recent window is empty in training; set it equal to the cutoff to fill it.
    ``windows``: trailing windows as ``(name, days)``, anchored at the latest
    history instant. ``None`` leaves them out (the compact feature set).
    """

    cutoff: dt.datetime = dt.datetime(2024, 1, 1)
    reference_date: dt.datetime = dt.datetime(2024, 12, 1)
    recent_days: int = 90
    windows: tuple[tuple[str, int], ...] | None = LEGACY_WINDOWS

    def __post_init__(self):
        # Accept dates and ISO text as well as datetimes.
        object.__setattr__(self, "cutoff", ts(self.cutoff))
        object.__setattr__(self, "reference_date", ts(self.reference_date))

    def feature_columns(self) -> tuple[str, ...]:
        cols = LIFETIME_COLUMNS + RECENCY_COLUMNS + FREQUENCY_COLUMNS + RECENT_COLUMNS
        if self.windows:
            cols += trailing_columns(self.windows)
        return cols


TRAINING = FeatureConfig()
COMPACT = FeatureConfig(windows=None)


@dataclass(frozen=True)
class ModelConfig:
    """Boosted-tree refund classifier: 100 trees of depth 5, rate 0.1, no row
    sampling, seed 42, positives weighted by 0.8 x negatives / positives."""

    max_iter: int = 100
    max_depth: int = 5
    step_size: float = 0.1
    subsampling_rate: float = 1.0
    max_bins: int = 32
    seed: int = 42
    test_share: float = 0.2
    weight_damping: float = 0.8
    # Training rows are dealt over this many partitions by vendor and sorted,
    # so that split points, which come from a row sample, repeat.
    partitions: int = 16
    # Missing feature values become this sentinel in the model input only, so
    # trees can split them off from every real value.
    missing_value: float = -1.0e12


@dataclass(frozen=True)
class PolicyConfig:
    """Collateral policy.

    Below ``threshold`` the flat rate ``0.2 * threshold`` on the 0.05 grid
    applies. From it the model's weight rises linearly from ``weight_min`` to
    ``weight_max`` at certainty; the blend is clipped to [``floor``, ``cap``]
    and rounded to the ``step`` grid, ties to even. Vendors with fewer than
    ``min_transactions`` use their peers' mean refund rate.
    """

    threshold: float = 0.4
    weight_min: float = 0.3
    weight_max: float = 0.9
    floor: float = 0.05
    cap: float = 0.50
    step: float = 0.05
    min_transactions: int = 5


SWEEP_THRESHOLDS = tuple(k / 10.0 for k in range(1, 10))
