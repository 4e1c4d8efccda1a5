"""Empty and degenerate inputs."""

import datetime as dt

from pyspark.sql import functions as F

from refundguard.config import FeatureConfig
from refundguard.operators import encoding, evaluation, policy, timeline
from refundguard.operators.encoding import Vocabulary
from refundguard.operators.features import scoring_features, transaction_features
from refundguard.operators.portfolio import monthly_refund_trend
from tests.ledgers import ACCOUNT_DDL, LEDGER_DDL, hand_ledger


def test_empty_ledger(spark):
    empty = spark.createDataFrame([], LEDGER_DDL)
    assert transaction_features(empty, FeatureConfig()).count() == 0
    assert scoring_features(empty, FeatureConfig()).count() == 0
    assert timeline.refund_labels(empty, FeatureConfig().cutoff).count() == 0
    extent = timeline.time_extent(empty).first()
    assert extent.n_rows == 0 and extent.last_transaction_on is None
    assert monthly_refund_trend(empty).count() == 0


def test_only_future_or_untimed_rows(spark):
    rows = [(1, 1, None, None, None, 0), (2, 2, dt.datetime(2025, 1, 1), None, None, 0)]
    ledger = spark.createDataFrame(rows, LEDGER_DDL)
    assert transaction_features(ledger, FeatureConfig()).count() == 0
    labels = timeline.refund_labels(ledger, FeatureConfig().cutoff).collect()
    assert [(r.COMPANY_ID, r.refund_flag) for r in labels] == [(2, 0)]


def test_empty_vocabulary_and_accounts(spark):
    accounts = spark.createDataFrame([], ACCOUNT_DDL)
    vocab = encoding.fit_vocabulary(accounts)
    assert [e.column_name for e in vocab.entries] == ["COMPANY_TYPE_nan", "MEMBER_SEGMENT_ATV_nan"]
    feats = transaction_features(hand_ledger(spark), FeatureConfig())
    joined = encoding.join_accounts(feats, accounts, vocab, peer_columns=True)
    assert joined.count() == feats.count()
    rates = policy.with_historical_rate(joined, Vocabulary.from_values({}))
    sparse = rates.where("num_transactions < 5").select("rate_source").distinct().collect()
    assert {r.rate_source for r in sparse} == {"global"}


def test_split_with_one_class(spark):
    labelled = spark.range(1, 11).select(F.col("id").alias("COMPANY_ID"), F.lit(1).alias("refund_flag"))
    split = evaluation.stratified_split(labelled)
    assert split.where("is_test").count() == 2
    weights = evaluation.class_weights(split).first()
    assert weights.n_train_neg == 0 and weights.pos_weight == 0.0
    none_positive = labelled.withColumn("refund_flag", F.lit(0))
    assert evaluation.class_weights(evaluation.stratified_split(none_positive)).first().pos_weight is None


def test_metrics_on_empty_input(spark):
    empty = spark.createDataFrame([], "COMPANY_ID long, refund_flag int, score double")
    cells = evaluation.confusion_matrix(empty, "score").collect()
    assert sorted((r.actual, r.predicted, r.n) for r in cells) == [(0, 0, 0), (0, 1, 0), (1, 0, 0), (1, 1, 0)]
    report = {r.label: r for r in evaluation.classification_report(evaluation.confusion_matrix(empty, "score")).collect()}
    assert report["1"].precision == 0.0 and report["accuracy"].support == 0
    assert evaluation.roc_auc(empty, "score").first().roc_auc is None
    assert evaluation.approx_roc_auc(empty, "score").first().roc_auc is None
    assert {r.tp for r in evaluation.threshold_sweep(empty, "score").collect()} == {0}
