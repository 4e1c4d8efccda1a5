"""Rows with their peer keys for the policy, and the global peer-rate job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refundguard.config import TRAINING, VENDOR
from refundguard.operators import encoding, policy
from refundguard.operators.encoding import Manifest, Vocabulary
from refundguard.operators.features import scoring_features
from refundguard.plans.tables import TableFolder
from refundguard.plans.training import scoring_frame


def scoring_rows(ledger: DataFrame, accounts: DataFrame, vocab: Vocabulary,
                 encode_with: Vocabulary | None = None) -> DataFrame:
    """Scoring-table rows aligned to the manifest of ``vocab``, with the raw
    categories kept in hidden columns for the peer fallback; lineage cut by a
    checkpoint because the peer means and the rows read it several times."""
    manifest = Manifest.build(TRAINING.feature_columns(), vocab)
    rows = scoring_frame(ledger, accounts, manifest, encode_with=encode_with, peer_columns=True)
    return rows.checkpoint(eager=True)


def peer_rows(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """The scoring table's rows with only what peers and policy read: vendor,
    ``num_transactions``, ``refund_rate`` and the hidden peer columns."""
    features = scoring_features(ledger, TRAINING).select(VENDOR, "num_transactions", "refund_rate")
    joined = encoding.join_accounts(features, accounts, Vocabulary(()), peer_columns=True)
    return joined.select(*features.columns, *encoding.PEER_COLUMNS)


def global_refund_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean refund rate over every scored row, the last peer fallback."""
    tables = TableFolder(spark, data_dir)
    return policy.global_refund_rate(peer_rows(tables.ledger(), tables.accounts()))
