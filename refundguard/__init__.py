"""Vendor refund-risk analytics on Spark.

From a payment ledger and a vendor account table the library builds
point-in-time vendor features and refund labels, trains and evaluates a
boosted-tree refund classifier with Spark MLlib, scores vendors in batch and
turns each score, blended with the vendor's own or its peers' refund history,
into the share of payments to hold as collateral.

Every step is a ``DataFrame -> DataFrame`` function so that Catalyst plans the
whole job and the work is spread over the cluster.
"""

from refundguard.config import FeatureConfig, ModelConfig, PolicyConfig

__all__ = ["FeatureConfig", "ModelConfig", "PolicyConfig"]
