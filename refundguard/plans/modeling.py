"""Training, evaluation and scoring jobs of the refund classifier.

Training reads the ledger and the accounts, writes the labelled feature table
and the manifest, splits the labelled vendors 80/20 per class, fits the
boosted trees on the training part with the positive-class weight, evaluates
on the holdout and saves the model beside the manifest. The fitted model is
reused for the rest of the session for the same table folder and feature set,
so the evaluation and scoring jobs do not refit it.
"""

from __future__ import annotations

import logging
import threading
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundguard.config import COLLATERAL, COMPACT, LABEL, RISK, TRAINING, VENDOR, FeatureConfig, ModelConfig, PolicyConfig
from refundguard.operators import drift, encoding, evaluation, importance, model as classifier, policy
from refundguard.operators.encoding import Manifest
from refundguard.plans.scoring import recommend_for
from refundguard.plans.tables import TableFolder
from refundguard.plans.training import labelled_features, scoring_frame, with_accounts, write_table
from refundguard.session import work_dir
from refundguard.sources import sinks


@dataclass(frozen=True)
class TrainedRun:
    """What one training run leaves behind."""

    folder: str
    table: DataFrame          # labelled feature table with ``is_test``
    model: PipelineModel
    manifest: Manifest
    saved: classifier.SavedModel

    def holdout(self) -> DataFrame:
        return self.table.where(F.col("is_test"))

    def scored(self) -> DataFrame:
        return classifier.score(self.model, self.table)


_LOG = logging.getLogger("refundguard.training")
_RUNS: dict[tuple, TrainedRun] = {}
_LOCK = threading.Lock()


def train(spark: SparkSession, data_dir: str, features: FeatureConfig = TRAINING,
          config: ModelConfig = ModelConfig()) -> TrainedRun:
    """Run the training job once per session, table folder and configuration."""
    key = (spark.sparkContext.applicationId, data_dir, features, config)
    with _LOCK:
        if key not in _RUNS:
            _RUNS[key] = _train(spark, data_dir, features, config)
        return _RUNS[key]


def _train(spark: SparkSession, data_dir: str, features: FeatureConfig,
           config: ModelConfig) -> TrainedRun:
    tables = TableFolder(spark, data_dir)
    return train_on(tables.ledger(), tables.accounts(), work_dir(spark, "refund_model"),
                    features, config)


def train_on(ledger: DataFrame, accounts: DataFrame, folder: str,
             features: FeatureConfig = TRAINING, config: ModelConfig = ModelConfig()) -> TrainedRun:
    """Train, evaluate and save the refund classifier from ledger and account
    DataFrames; everything the run writes goes under ``folder``."""
    spark = ledger.sparkSession
    vocab = encoding.fit_vocabulary(accounts)
    manifest = Manifest.build(features.feature_columns(), vocab)
    manifest.save(spark, f"{folder}/manifest")

    # Both are read several times, and would go through the ledger each time.
    vendors = write_table(labelled_features(ledger, features), f"{folder}/labelled_vendors")
    split = write_table(evaluation.stratified_split(vendors.select(VENDOR, LABEL), config.test_share, config.seed),
                        f"{folder}/split")
    weights = evaluation.class_weights(split, config.weight_damping)
    # The raw categories ride along in hidden columns for the peer fallback.
    labelled = with_accounts(vendors, accounts, vocab, features, peer_columns=True)
    table = write_table(
        labelled.join(split.select(VENDOR, "is_test"), VENDOR), f"{folder}/training_table"
    )
    # One scalar reaches the driver; MLlib reads its input several times and
    # a literal weight keeps each pass from recomputing the split.
    pos_weight = weights.select("pos_weight").first()[0]
    if pos_weight is None:
        raise ValueError("the training part has no positive vendor")
    train_rows = classifier.with_weights(table.where(~F.col("is_test")), pos_weight)
    fitted = classifier.fit(train_rows, manifest, config)
    saved = classifier.SavedModel(f"{folder}/saved")
    saved.save(spark, fitted, manifest)
    # Later scoring runs compare their inputs with these.
    write_table(drift.distributions(table, features), f"{saved.path}/distributions")
    run = TrainedRun(folder, table, fitted, manifest, saved)
    _report(run)
    return run


def _report(run: TrainedRun) -> None:
    """Writes the holdout confusion matrix, class report, ROC AUC and sweep.

    The holdout is scored once and checkpointed; the four reports read it.
    """
    holdout = classifier.score(run.model, run.holdout()).select(VENDOR, LABEL, RISK) \
        .checkpoint(eager=True)
    cells = evaluation.confusion_matrix(holdout, RISK)
    reports = {
        "confusion_matrix": cells,
        "classification_report": evaluation.classification_report(cells),
        "roc_auc": evaluation.roc_auc(holdout, RISK),
        "threshold_sweep": evaluation.threshold_sweep(holdout, RISK),
    }
    for name, df in reports.items():
        path = f"{run.folder}/reports/{name}"
        df.coalesce(1).write.mode("overwrite").parquet(path)
        # Each report has at most nine rows.
        rows = run.table.sparkSession.read.parquet(path).collect()
        _LOG.info("holdout %s: %s", name, [r.asDict() for r in rows])


def read_report(run: TrainedRun, name: str) -> DataFrame:
    return run.table.sparkSession.read.parquet(f"{run.folder}/reports/{name}")


# ------------------------------------------------------------------- jobs

def train_refund_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training job; returns every training-table row with its holdout flag and score."""
    run = train(spark, data_dir)
    return run.scored().select(VENDOR, LABEL, "is_test", RISK)


def train_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout rows scored by the classifier fitted on the training part."""
    run = train(spark, data_dir)
    return classifier.score(run.model, run.holdout()).select(VENDOR, LABEL, RISK)


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout confusion counts, accuracy, class-1 precision, recall, F1 and ROC AUC."""
    run = train(spark, data_dir)
    return evaluation.holdout_metrics(classifier.score(run.model, run.holdout()), RISK)


def feature_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered feature manifest saved beside the fitted model, as reloaded."""
    run = train(spark, data_dir)
    return Manifest.load(spark, f"{run.saved.path}/manifest").frame(spark)


def model_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout precision, recall and F1 at thresholds 0.1 to 0.9."""
    run = train(spark, data_dir)
    return read_report(run, "threshold_sweep")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the fitted model and of the saved model reloaded in a new
    session, side by side on every training-table row."""
    run = train(spark, data_dir)
    fresh = spark.newSession()
    model, manifest = run.saved.load(fresh)
    table = encoding.align_features(fresh.read.parquet(f"{run.folder}/training_table"), manifest)
    before = classifier.score(run.model, table, "score_before")
    return classifier.score(model, before, "score_after").select(VENDOR, "score_before", "score_after")


def risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the holdout ROC AUC falls without each of the classifier's inputs."""
    run = train(spark, data_dir)
    return importance.auc_drops(run.model, run.manifest, run.holdout())


def predict_refund_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scoring-table row scored by the fitted classifier."""
    run = train(spark, data_dir)
    tables = TableFolder(spark, data_dir)
    rows = scoring_frame(tables.ledger(), tables.accounts(), run.manifest)
    return classifier.score(run.model, rows).select(VENDOR, RISK)


def recommend_with_saved_model(spark: SparkSession, data_dir: str, model_folder: str, output: str) -> DataFrame:
    """Scoring job: loads the model and manifest that a training run saved in
    ``model_folder``, scores the ledger and account exports with the history,
    applies the collateral policy and writes the recommendations to ``output``
    as CSV. Never trains."""
    model, manifest = classifier.SavedModel(model_folder).load(spark)
    return recommend_for(spark, data_dir, manifest, lambda rows: classifier.score(model, rows), output=output)


def recommendation_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Per vendor of ``current``, risk and collateral of both scoring runs (the
    highest among its rows) and whether the collateral was raised or lowered."""
    highest = lambda rows, prefix: rows.groupBy(VENDOR).agg(
        F.max(RISK).alias(f"{prefix}_refund_risk"), F.max(COLLATERAL).alias(f"{prefix}_collateral_pct"))
    before, now = F.col("previous_collateral_pct"), F.col("recommended_collateral_pct")
    change = F.when(~F.coalesce("known", F.lit(False)), "new").when(now > before, "raised") \
        .when(now < before, "lowered").otherwise("unchanged")
    return highest(current, "predicted").withColumnRenamed("predicted_collateral_pct", COLLATERAL) \
        .join(highest(previous, "previous").withColumn("known", F.lit(True)), VENDOR, "left") \
        .select(VENDOR, "previous_refund_risk", RISK, "previous_collateral_pct", COLLATERAL, change.alias("change"))


def rescore_with_saved_model(spark: SparkSession, data_dir: str, model_folder: str, previous: str,
                             output: str) -> DataFrame:
    """A later scoring run: as ``recommend_with_saved_model``, then compared
    with the recommendations that an earlier run wrote to ``previous``."""
    current = recommend_with_saved_model(spark, data_dir, model_folder, output)
    earlier = spark.read.option("header", True).csv(sinks.current_run(spark, previous)).select(
        F.col(VENDOR).cast("bigint"), F.col(RISK).cast("double"), F.col(COLLATERAL).cast("double"))
    return recommendation_changes(earlier, current)


def score_and_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains, unless this session has, then runs the scoring job on the saved model."""
    run = train(spark, data_dir)
    return recommend_with_saved_model(spark, data_dir, run.saved.path, f"{work_dir(spark, 'recommendations')}/csv")


def train_and_recommend_labelled(spark: SparkSession, data_dir: str,
                                 policy_config: PolicyConfig = PolicyConfig()) -> DataFrame:
    """One-shot job on the compact features: train, evaluate with a sweep,
    then recommend collateral for every labelled row and write a summary."""
    run = train(spark, data_dir, COMPACT)
    scored = classifier.score(run.model, run.table).checkpoint(eager=True)
    recs = policy.recommend_collateral(
        policy.with_historical_rate(scored, run.manifest.vocabulary(), policy_config), policy_config)
    out = recs.select(VENDOR, RISK, "recommended_collateral_pct")
    path = f"{run.folder}/summary_csv"
    sinks.write_csv(out, path)
    return sinks.read_csv(spark, path, out.schema)
