"""Ledger and feature jobs at the training defaults (cutoff 2024-01-01,
reference date 2024-12-01)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refundguard.config import (
    FeatureConfig, FREQUENCY_COLUMNS, LIFETIME_COLUMNS, RECENCY_COLUMNS, RECENT_COLUMNS, TRAINING,
    TRUE_WEEK_WINDOWS, VENDOR, trailing_columns,
)
from refundguard.operators import portfolio, timeline
from refundguard.operators.features import transaction_features
from refundguard.plans.tables import TableFolder


def _features(spark: SparkSession, data_dir: str, config=TRAINING) -> DataFrame:
    return transaction_features(TableFolder(spark, data_dir).ledger(), config)


def lifetime_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each vendor was paid and refunded before the cutoff, and its refund rate."""
    return _features(spark, data_dir).select(VENDOR, *LIFETIME_COLUMNS)


def recency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from each vendor's last payment to the reference date, and its active span."""
    return _features(spark, data_dir).select(VENDOR, *RECENCY_COLUMNS)


def frequency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction count, inclusive active period and transactions per 30 days."""
    return _features(spark, data_dir).select(VENDOR, *FREQUENCY_COLUMNS)


def recent_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, paid, refunded and refund ratio over the 90 days before the reference date."""
    return _features(spark, data_dir).select(VENDOR, *RECENT_COLUMNS)


def trailing_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing-window counts and sums of the established feature set
    (the window named 7 spans 30 days)."""
    return _features(spark, data_dir).select(VENDOR, *trailing_columns(TRAINING.windows))


def trailing_window_features_true_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing-window features with the window named 7 spanning 7 days."""
    config = FeatureConfig(windows=TRUE_WEEK_WINDOWS)
    return _features(spark, data_dir, config).select(VENDOR, *trailing_columns(TRUE_WEEK_WINDOWS))


def all_transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 33 per-vendor transaction features in one row per vendor."""
    return _features(spark, data_dir)


def ordered_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` vendors of the feature table in key order (a top-k report)."""
    return _features(spark, data_dir).orderBy(VENDOR).limit(n)


def time_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest payment time of the ledger."""
    return timeline.time_extent(TableFolder(spark, data_dir).ledger())


def cutoff_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows tagged past or future at the training cutoff."""
    return timeline.cutoff_split(TableFolder(spark, data_dir).ledger(), TRAINING.cutoff)


def scoring_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows strictly before the ledger's latest instant."""
    return timeline.scoring_snapshot(TableFolder(spark, data_dir).ledger())


def trailing_slice(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    """History rows in the trailing ``days`` before the latest history instant."""
    return timeline.trailing_slice(TableFolder(spark, data_dir).ledger(), TRAINING.cutoff, days)


def refund_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund flag of each vendor active after the training cutoff."""
    return timeline.refund_labels(TableFolder(spark, data_dir).ledger(), TRAINING.cutoff)


def clean_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed ledger without rows that lack a transaction time."""
    return timeline.clean_transactions(TableFolder(spark, data_dir).ledger())


def monthly_refund_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly payments, refunds, disputes and active vendors of the ledger."""
    return portfolio.monthly_refund_trend(TableFolder(spark, data_dir).ledger())


def vendor_refund_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly payments, refunds and disputes of every vendor."""
    return portfolio.vendor_refund_history(TableFolder(spark, data_dir).ledger())
