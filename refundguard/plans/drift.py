"""Drift between the training data of a saved model and a scoring run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refundguard.config import TRAINING, FeatureConfig, ModelConfig
from refundguard.operators import drift
from refundguard.operators.encoding import Manifest
from refundguard.plans.ingest import combined_accounts, combined_ledger
from refundguard.plans.modeling import train
from refundguard.plans.training import scoring_frame


def feature_drift(spark: SparkSession, data_dir: str, config: ModelConfig = ModelConfig()) -> DataFrame:
    """Which inputs of the scoring job have moved away from the training data.

    Trains, unless this session has, with the recent features filled as in
    scoring. The comparison reads only what the training run saved.
    """
    features = FeatureConfig(reference_date=TRAINING.cutoff)
    saved = train(spark, data_dir, features, config).saved
    manifest = Manifest.load(spark, f"{saved.path}/manifest")
    rows = scoring_frame(combined_ledger(spark, data_dir), combined_accounts(spark, data_dir), manifest, peer_columns=True)
    return drift.drift(spark.read.parquet(f"{saved.path}/distributions"), drift.distributions(rows, features))
