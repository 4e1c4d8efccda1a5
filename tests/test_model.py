"""Model checks with a short forest so the suite stays quick."""

import pytest
from pyspark.sql import functions as F

from refundguard.config import ModelConfig
from refundguard.operators import calibration, evaluation, model as classifier
from refundguard.operators.encoding import Manifest
from refundguard.plans import modeling
from refundguard.plans.evaluation import labelled_vendors
from refundguard.session import work_dir
from tests.ledgers import ACCOUNT_DDL, LEDGER_DDL

QUICK = ModelConfig(max_iter=15)


@pytest.fixture(scope="module")
def run(spark, sf001):
    return modeling.train(spark, sf001, config=QUICK)


@pytest.mark.slow
def test_probabilities_and_quality(run):
    holdout = classifier.score(run.model, run.holdout())
    bounds = holdout.agg(F.min("predicted_refund_risk"), F.max("predicted_refund_risk")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    auc = evaluation.roc_auc(holdout, "predicted_refund_risk").first().roc_auc
    assert auc >= 0.60


@pytest.mark.slow
def test_reloaded_model_scores_identically(spark, run):
    model, manifest = run.saved.load(spark.newSession())
    assert manifest == run.manifest
    both = classifier.score(model, classifier.score(run.model, run.table, "a"), "b")
    assert both.where("a != b").count() == 0


@pytest.mark.slow
def test_all_null_columns_are_accepted(run):
    # recent_* is null in every training row with the default dates.
    assert run.table.where("recent_txns IS NOT NULL").count() == 0
    assert "recent_txns" in run.manifest.inputs


@pytest.mark.slow
def test_same_seed_same_scores(spark, sf001, run):
    again = modeling._train(spark, sf001, modeling.TRAINING, QUICK)
    both = classifier.score(again.model, classifier.score(run.model, run.table, "a"), "b")
    assert both.where("a != b").count() == 0


@pytest.mark.slow
def test_recommend_from_dataframes(spark, sf001, run):
    from refundguard.plans import scoring
    from refundguard.plans.tables import TableFolder
    tables = TableFolder(spark, sf001)
    recs = scoring.recommend(tables.ledger(), tables.accounts(), run.manifest,
                             lambda rows: classifier.score(run.model, rows))
    assert recs.columns == run.manifest.names + ["predicted_refund_risk", "recommended_collateral_pct"]
    grid = {round(0.05 * k, 2) for k in range(1, 11)}
    levels = {r[0] for r in recs.select("recommended_collateral_pct").distinct().collect()}
    assert levels <= grid
    bounds = recs.agg(F.min("predicted_refund_risk"), F.max("predicted_refund_risk")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0


@pytest.mark.slow
def test_row_order_does_not_change_the_fit(spark):
    manifest = Manifest(((1, "COMPANY_ID", "key", None, None), (2, "x", "transaction", None, None)))
    rows = spark.range(12_000).select(
        F.col("id").alias("COMPANY_ID"), F.rand(3).alias("x"), (F.rand(4) < 0.3).cast("int").alias("refund_flag"))
    rows = classifier.with_weights(rows, 2.0).checkpoint()
    config = ModelConfig(max_iter=3)
    one = classifier.fit(rows, manifest, config)
    other = classifier.fit(rows.repartition(5).orderBy(F.desc("x")), manifest, config)
    both = classifier.score(other, classifier.score(one, rows, "a"), "b")
    assert both.where("abs(a - b) > 1e-9").count() == 0


@pytest.mark.slow
def test_training_reads_the_ledger_once_for_each_of_its_sums(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for rows in batches:
            read.add(len(rows))
            yield rows

    # Made up for the test: 200 vendors, each with a payment before and one after the cutoff.
    made_up = spark.range(400).selectExpr(
        "id % 200 AS company_id", "id AS ff_id",
        "IF(id < 200, TIMESTAMP_NTZ'2023-06-01', TIMESTAMP_NTZ'2024-06-01') AS transaction_on",
        "CAST(id AS DECIMAL(18,2)) AS payment_amount", "CAST(id % 2 AS DECIMAL(18,2)) AS amount_refunded", "0 AS is_dispute")
    accounts = spark.createDataFrame([], ACCOUNT_DDL)
    run = modeling.train_on(made_up.mapInPandas(counted, LEDGER_DDL), accounts, work_dir(spark, "refund_model"),
                            config=ModelConfig(max_iter=1, max_depth=1, partitions=2))
    # Features, the end of the history, and labels.
    assert read.value == 3 * 400
    split = spark.read.parquet(f"{run.folder}/split").select("COMPANY_ID", "refund_flag")
    assert sorted(split.collect()) == sorted(labelled_vendors(made_up).select("COMPANY_ID", "refund_flag").collect())


def counting(rows, read):
    """``rows``, each counted in ``read`` whenever it is made."""
    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch
    return rows.mapInPandas(counted, rows.schema)


@pytest.mark.slow
def test_a_fit_goes_through_its_input_once(spark):
    read = spark.sparkContext.accumulator(0)
    manifest = Manifest(((1, "COMPANY_ID", "key", None, None), (2, "x", "transaction", None, None)))
    made_up = spark.range(300).selectExpr("id AS COMPANY_ID", "id % 7 AS x", "CAST(id % 2 AS INT) AS refund_flag")
    classifier.fit(classifier.with_weights(counting(made_up, read), 2.0), manifest, ModelConfig(max_iter=2, partitions=2))
    assert read.value == 300


def test_a_calibration_goes_through_its_input_once(spark):
    read = spark.sparkContext.accumulator(0)
    made_up = spark.range(300).selectExpr("id / 300D AS predicted_refund_risk", "CAST(id % 2 AS INT) AS refund_flag")
    calibration.fit(counting(made_up, read))
    assert read.value == 300
