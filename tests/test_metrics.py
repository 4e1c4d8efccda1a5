import random

import pytest
from pyspark.sql import functions as F

from refundguard.operators import evaluation

LABELS = [0, 0, 0, 1, 1]
SCORES = [0.1, 0.5, 0.7, 0.5, 0.9]


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame(
        [(i, y, s) for i, (y, s) in enumerate(zip(LABELS, SCORES))],
        "COMPANY_ID long, refund_flag int, score double")


def test_confusion_and_report(small):
    cells = {(r.actual, r.predicted): r.n for r in evaluation.confusion_matrix(small, "score").collect()}
    assert cells == {(0, 0): 2, (0, 1): 1, (1, 0): 1, (1, 1): 1}
    report = {r.label: r for r in evaluation.classification_report(evaluation.confusion_matrix(small, "score")).collect()}
    assert report["accuracy"].f1_score == pytest.approx(0.6)
    assert report["accuracy"].precision is None
    assert report["1"].precision == pytest.approx(0.5) and report["1"].support == 2


def test_sweep_uses_at_least(small):
    rows = {r.threshold: r for r in evaluation.threshold_sweep(small, "score").collect()}
    assert len(rows) == 9
    assert rows[0.5].precision == pytest.approx(0.5) and rows[0.5].recall == 1.0
    assert rows[0.5].f1_score == pytest.approx(2 / 3)
    recalls = [rows[t].recall for t in sorted(rows)]
    assert recalls == sorted(recalls, reverse=True)


def test_auc_counts_ties_half(small):
    row = evaluation.roc_auc(small, "score").first()
    assert (row.n_pos, row.n_neg) == (2, 3) and row.roc_auc == pytest.approx(0.75)


def _brute_auc(pairs):
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_auc_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    data = [(i, rng.random() < 0.3, round(rng.random(), rng.choice([1, 2, 6]))) for i in range(700)]
    pairs = [(int(y), s) for _, y, s in data]
    df = spark.createDataFrame([(i, int(y), s) for i, y, s in data], "COMPANY_ID long, refund_flag int, score double")
    exact = evaluation.roc_auc(df.repartition(5), "score", buckets=16).first().roc_auc
    assert exact == pytest.approx(evaluation.roc_auc(df, "score").first().roc_auc, abs=1e-12)
    assert exact == pytest.approx(_brute_auc(pairs), abs=1e-12)
    approx = evaluation.approx_roc_auc(df, "score").first().roc_auc
    assert abs(approx - exact) <= 0.005


def test_auc_empty_class_is_null(spark):
    df = spark.createDataFrame([(1, 1, 0.3)], "COMPANY_ID long, refund_flag int, score double")
    assert evaluation.roc_auc(df, "score").first().roc_auc is None


def test_stratified_split_exact_and_stable(spark):
    labelled = spark.range(1, 3001).select(
        F.col("id").alias("COMPANY_ID"), (F.col("id") % 4 == 0).cast("int").alias("refund_flag"))
    a = evaluation.stratified_split(labelled, 0.2, 42)
    b = evaluation.stratified_split(labelled.repartition(7), 0.2, 42)
    counts = {r.refund_flag: r.n for r in a.where("is_test").groupBy("refund_flag").count()
              .withColumnRenamed("count", "n").collect()}
    assert counts == {0: int(0.2 * 2250 + 0.5), 1: int(0.2 * 750 + 0.5)}
    assert a.exceptAll(b).count() == 0
    assert a.count() == 3000
    other = evaluation.stratified_split(labelled, 0.2, 7)
    assert other.exceptAll(a).count() > 0
    # Spread across the id range, not a block of ids.
    test_ids = [r.COMPANY_ID for r in a.where("is_test").collect()]
    assert min(test_ids) < 300 and max(test_ids) > 2700


def test_approx_split_within_bound(spark):
    labelled = spark.range(1, 5001).select(
        F.col("id").alias("COMPANY_ID"), (F.col("id") % 3 == 0).cast("int").alias("refund_flag"))
    split = evaluation.approx_stratified_split(labelled, 0.2, 42)
    for r in split.groupBy("refund_flag").agg(F.count("*").alias("n"), F.count_if("is_test").alias("t")).collect():
        assert abs(r.t - 0.2 * r.n) <= 4 * (0.16 * r.n) ** 0.5 + 1


def test_class_weights(spark):
    split = spark.createDataFrame([(1, 1, False), (2, 0, False), (3, 0, False), (4, 1, True)],
                                  "COMPANY_ID long, refund_flag int, is_test boolean")
    row = evaluation.class_weights(split).first()
    assert (row.n_train_pos, row.n_train_neg, row.pos_weight) == (1, 2, pytest.approx(1.6))


def test_auc_with_crowded_scores(spark):
    # Almost all scores in a tiny range next to one far outlier.
    rng = random.Random(5)
    data = [(i, int(rng.random() < 0.4), 0.5 + rng.random() * 1e-6) for i in range(2000)]
    data.append((9999, 0, 1000.0))
    df = spark.createDataFrame(data, "COMPANY_ID long, refund_flag int, score double")
    got = evaluation.roc_auc(df, "score", buckets=32).first().roc_auc
    assert got == pytest.approx(_brute_auc([(y, s) for _, y, s in data]), abs=1e-12)


def test_auc_single_score(spark):
    df = spark.createDataFrame([(1, 1, 0.5), (2, 0, 0.5), (3, 0, 0.5)],
                               "COMPANY_ID long, refund_flag int, score double")
    assert evaluation.roc_auc(df, "score").first().roc_auc == pytest.approx(0.5)


def test_approx_auc_with_crowded_scores(spark):
    rng = random.Random(9)
    data = [(i, int(rng.random() < 0.5), 0.3 + rng.random() * 1e-7 + (0.2 if i % 3 == 0 else 0)) for i in range(3000)]
    data = [(i, int(y or (s > 0.4 and rng.random() < 0.3)), s) for i, y, s in data]
    data.append((99999, 0, 50.0))
    df = spark.createDataFrame(data, "COMPANY_ID long, refund_flag int, score double")
    approx = evaluation.approx_roc_auc(df, "score").first().roc_auc
    assert abs(approx - _brute_auc([(y, s) for _, y, s in data])) <= 0.005
