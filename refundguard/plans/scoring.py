"""The scoring job over the ledger history plus fresh exports."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundguard.config import COLLATERAL, RISK, TRAINING, PolicyConfig
from refundguard.operators import encoding, policy
from refundguard.operators.encoding import Manifest
from refundguard.plans.ingest import combined_accounts, combined_ledger
from refundguard.plans.tables import TableFolder
from refundguard.plans.training import scoring_frame
from refundguard.sources import sinks


def recommend(ledger: DataFrame, accounts: DataFrame, manifest: Manifest,
              risk: Callable[[DataFrame], DataFrame],
              policy_config: PolicyConfig = PolicyConfig()) -> DataFrame:
    """Recommendations for every vendor with history in ``ledger``.

    Features are anchored at the ledger's latest instant, encoded with the
    manifest's vocabulary and aligned to it; ``risk`` adds the
    ``predicted_refund_risk`` column (a fitted model, or any other score);
    peers use the manifest's vocabulary. The aligned rows are checkpointed
    because the peer means and the rows read them several times.
    """
    vocab = manifest.vocabulary()
    rows = scoring_frame(ledger, accounts, manifest, TRAINING, peer_columns=True).checkpoint(eager=True)
    recs = policy.recommend_collateral(policy.with_historical_rate(risk(rows), vocab, policy_config),
                                       policy_config)
    return recs.select(*[F.col(encoding.quoted(c)) for c in manifest.names], RISK, COLLATERAL)


def recommend_for(spark: SparkSession, data_dir: str, manifest: Manifest,
                  risk: Callable[[DataFrame], DataFrame], output: str | None = None,
                  policy_config: PolicyConfig = PolicyConfig()) -> DataFrame:
    """``recommend`` over the ledger history plus its accepted exports and the
    account table plus its exported records. With ``output`` the result is
    written there as CSV and read back."""
    out = recommend(combined_ledger(spark, data_dir), combined_accounts(spark, data_dir),
                    manifest, risk, policy_config)
    if output is None:
        return out
    sinks.write_csv(out, output)
    return sinks.read_csv(spark, output, out.schema)


def score_and_recommend_with(spark: SparkSession, data_dir: str,
                             risk: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """As the scoring job, with the training vocabulary fitted on the account
    table and risk supplied by ``risk``."""
    vocab = encoding.fit_vocabulary(TableFolder(spark, data_dir).accounts())
    return recommend_for(spark, data_dir, Manifest.build(TRAINING.feature_columns(), vocab), risk)
