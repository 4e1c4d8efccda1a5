"""Holdout split and class-weight jobs over the labelled vendors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundguard.config import KEY, TRAINING, VENDOR, FeatureConfig, ModelConfig
from refundguard.operators import evaluation, timeline
from refundguard.plans.tables import TableFolder


def labelled_vendors(ledger: DataFrame, config: FeatureConfig = TRAINING) -> DataFrame:
    """Each vendor of the training table once, with its label.

    The same vendors as the distinct keys of the training table (history
    before the cutoff and a label after it), found without building the
    feature table: the labels, semi-joined to the vendors with history.
    """
    # distinct() aggregates map-side first, so a vendor with a large share
    # of the ledger is reduced before the shuffle instead of skewing the join.
    with_history = (
        timeline.history(ledger, config.cutoff)
        .where(F.col(KEY).isNotNull())
        .select(F.col(KEY).alias(VENDOR))
        .distinct()
    )
    return timeline.refund_labels(ledger, config.cutoff).join(with_history, VENDOR, "left_semi")


def split_vendors(ledger: DataFrame, config: FeatureConfig = TRAINING,
                  model: ModelConfig = ModelConfig()) -> DataFrame:
    return evaluation.stratified_split(labelled_vendors(ledger, config), model.test_share, model.seed)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of the labelled vendors, exact per class."""
    return split_vendors(TableFolder(spark, data_dir).ledger())


def approx_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded split where each labelled vendor is test with probability 0.2."""
    model = ModelConfig()
    labelled = labelled_vendors(TableFolder(spark, data_dir).ledger())
    return evaluation.approx_stratified_split(labelled, model.test_share, model.seed)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-part class counts and the positive-class weight."""
    return evaluation.class_weights(split_vendors(TableFolder(spark, data_dir).ledger()),
                                    ModelConfig().weight_damping)
