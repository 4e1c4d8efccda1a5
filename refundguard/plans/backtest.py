"""Checks of the classifier and the collateral policy against later refunds."""

from __future__ import annotations

import datetime as dt
import itertools
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundguard.config import COLLATERAL, KEY, LABEL, PAID, REFUNDED, RISK, VENDOR, FeatureConfig, ModelConfig, PolicyConfig
from refundguard.functions.arithmetic import amount_sum, guarded_ratio, with_amount_parts
from refundguard.functions.policy import collateral
from refundguard.operators import calibration as risk_curve, evaluation, model as classifier, policy, timeline
from refundguard.plans.modeling import TrainedRun, train_on, train_risk_model
from refundguard.plans.tables import TableFolder
from refundguard.plans.training import scoring_frame
from refundguard.session import work_dir


def train_before(ledger: DataFrame, accounts: DataFrame, cutoff: dt.datetime, end: dt.datetime,
                 config: ModelConfig = ModelConfig()) -> TrainedRun:
    """Trains on ledger rows before ``end`` only: history up to ``cutoff``, labels after it."""
    return train_on(timeline.history(ledger, end), accounts, work_dir(ledger.sparkSession, "refund_model"),
                    FeatureConfig(cutoff=cutoff, reference_date=cutoff), config)


def later_refunds(ledger: DataFrame, since: dt.datetime) -> DataFrame:
    """What each vendor was paid and refunded from ``since`` on, and the ratio."""
    rows = with_amount_parts(timeline.future(ledger, since), PAID, REFUNDED)
    total = lambda c: F.coalesce(amount_sum(rows, c), F.lit(0)).cast("double")
    sums = rows.groupBy(F.col(KEY).alias(VENDOR)).agg(
        total(PAID).alias("later_paid_usd"), total(REFUNDED).alias("later_refunded_usd"))
    return sums.withColumn("later_refund_rate", guarded_ratio(F.col("later_refunded_usd"), F.col("later_paid_usd")))


def collateral_backtest(spark: SparkSession, data_dir: str, cutoff: dt.datetime = dt.datetime(2024, 1, 1),
                        as_of: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """Collateral recommended at ``as_of``, by a model that has seen nothing
    later, beside the refunds that followed; ``covered`` tells whether the
    collateral would have met them."""
    tables = TableFolder(spark, data_dir)
    ledger, accounts = tables.ledger(), tables.accounts()
    run = train_before(ledger, accounts, cutoff, as_of)
    rows = scoring_frame(ledger, accounts, run.manifest, as_of=as_of, peer_columns=True).checkpoint(eager=True)
    scored = classifier.score(run.model, rows)
    advised = policy.recommend_collateral(policy.with_historical_rate(scored, run.manifest.vocabulary()))
    return advised.select(VENDOR, RISK, "historical_rate", COLLATERAL) \
        .join(later_refunds(ledger, as_of), VENDOR, "left") \
        .withColumn("covered", F.col("later_refund_rate") <= F.col(COLLATERAL))


def retrain_comparison(spark: SparkSession, data_dir: str, saved_cutoff: dt.datetime = dt.datetime(2023, 7, 1),
                       cutoff: dt.datetime = dt.datetime(2024, 1, 1),
                       as_of: dt.datetime = dt.datetime(2024, 7, 1), config: ModelConfig = ModelConfig()) -> DataFrame:
    """Quality of an older saved model and of one retrained on newer rows, on
    the refunds after ``as_of``. The older model has seen the ledger up to
    ``cutoff``, the retrained one up to ``as_of``; each is saved in a folder of
    its own and loaded from there."""
    tables = TableFolder(spark, data_dir)
    ledger, accounts = tables.ledger(), tables.accounts()
    spans = {"saved": (saved_cutoff, cutoff), "retrained": (cutoff, as_of)}
    # Trees grow level by level. Cores that wait for a level's end work on the other model.
    with ThreadPoolExecutor(len(spans)) as pool:
        started = {name: pool.submit(inheritable_thread_target(spark)(train_before), ledger, accounts, *span, config)
                   for name, span in spans.items()}
        runs = {name: run.result() for name, run in started.items()}
    truth = timeline.refund_labels(ledger, as_of)
    older, newer = (_quality(name, run, ledger, accounts, truth, as_of) for name, run in runs.items())
    return older.unionByName(newer)


def _quality(name: str, run: TrainedRun, ledger: DataFrame, accounts: DataFrame, truth: DataFrame,
             as_of: dt.datetime) -> DataFrame:
    model, manifest = run.saved.load(ledger.sparkSession)
    rows = scoring_frame(ledger, accounts, manifest, as_of=as_of).join(truth, VENDOR)
    scored = classifier.score(model, rows).select(VENDOR, LABEL, RISK).checkpoint(eager=True)
    refunds = evaluation.classification_report(evaluation.confusion_matrix(scored, RISK)).where("label = '1'")
    return evaluation.roc_auc(scored, RISK).select(
        F.lit(name).alias("model"), (F.col("n_pos") + F.col("n_neg")).alias("n_rows"), F.col("n_pos").alias("n_positive"),
        "roc_auc", *[refunds.select(m).scalar().alias(m) for m in ("precision", "recall", "f1_score")])


def calibrated_refund_risk(spark: SparkSession, data_dir: str, saved_cutoff: dt.datetime = dt.datetime(2023, 7, 1),
                           cutoff: dt.datetime = dt.datetime(2024, 1, 1),
                           as_of: dt.datetime = dt.datetime(2024, 7, 1), config: ModelConfig = ModelConfig()) -> DataFrame:
    """Risk as the model gives it and as a probability, beside the refunds after ``as_of``.

    The model has seen the ledger up to ``cutoff``. Its calibration is learned from
    the refunds between ``cutoff`` and ``as_of`` and saved with it; both are then
    loaded to score the vendors as of ``as_of``.
    """
    tables = TableFolder(spark, data_dir)
    ledger, accounts = tables.ledger(), tables.accounts()
    saved = train_before(ledger, accounts, saved_cutoff, cutoff, config).saved

    def scored(end: dt.datetime, truth: DataFrame) -> DataFrame:
        model, manifest = saved.load(spark)
        rows = scoring_frame(ledger, accounts, manifest, as_of=end).join(truth, VENDOR)
        return classifier.score(model, rows).select(VENDOR, LABEL, RISK)

    between = timeline.refund_labels(timeline.history(ledger, as_of), cutoff)
    risk_curve.fit(scored(cutoff, between)).write().save(f"{saved.path}/calibration")
    curve = IsotonicRegressionModel.load(f"{saved.path}/calibration")
    return risk_curve.calibrate(curve, scored(as_of, timeline.refund_labels(ledger, as_of)))


# Settings to choose the collateral policy from.
POLICIES = tuple(PolicyConfig(threshold=t, weight_min=low, weight_max=high)
                 for t, low, high in itertools.product((0.3, 0.4, 0.5), (0.1, 0.3, 0.5), (0.7, 0.9, 1.0)))


def compare_policies(scored: DataFrame, policies: Iterable[PolicyConfig] = POLICIES) -> DataFrame:
    """What each policy would have held, and which later refunds it would have left
    uncovered.

    ``scored`` has risk, historical rate and later payments, as the back-test
    returns them. A vendor counts once, with the highest collateral of its rows.
    One shuffle by vendor serves all policies.
    """
    policies = tuple(policies)
    later = ("later_paid_usd", "later_refunded_usd", "later_refund_rate")
    vendors = scored.where(F.col("later_paid_usd").isNotNull()).groupBy(VENDOR).agg(
        *[F.max(c).alias(c) for c in later],
        F.array(*[F.max(collateral(F.col(RISK), F.col("historical_rate"), p)) for p in policies]).alias("held"))
    settings = F.array(*[F.struct(
        F.lit(p.threshold).alias("min_prob_threshold"), F.lit(p.weight_min).alias("weight_pred_min"),
        F.lit(p.weight_max).alias("weight_pred_max"), F.col("held")[i].alias("c")) for i, p in enumerate(policies)])
    each = vendors.select(*later, F.explode(settings).alias("p")).select(*later, "p.*")
    held = F.col("c") * F.col("later_paid_usd")
    return each.groupBy("min_prob_threshold", "weight_pred_min", "weight_pred_max").agg(
        F.count("*").alias("n_vendors"), F.avg("c").alias("mean_collateral_pct"), F.sum(held).alias("held_usd"),
        F.sum(F.greatest(F.col("later_refunded_usd") - held, F.lit(0.0))).alias("uncovered_usd"),
        F.avg((F.col("later_refund_rate") <= F.col("c")).cast("double")).alias("covered_share"))


def collateral_policy_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """The back-test's vendors under each of ``POLICIES``."""
    return compare_policies(collateral_backtest(spark, data_dir))


def calibration(scored: DataFrame, bands: int = 10) -> DataFrame:
    """Mean predicted risk and observed refund share in ``bands`` equal ranges
    of risk, empty ones included; the last range includes 1."""
    band = sum(((F.col(RISK) >= F.lit(k / bands)).cast("int") for k in range(1, bands)), F.lit(1))
    found = scored.where(F.col(RISK).isNotNull()).groupBy(band.alias("band")).agg(
        F.count("*").alias("n"), F.count_if(F.col(LABEL) == 1).alias("refunded"), F.avg(RISK).alias("mean_risk"))
    every = scored.sparkSession.range(1, bands + 1).select(F.col("id").cast("int").alias("band"))
    return every.join(found, "band", "left").select(
        "band", F.coalesce("n", F.lit(0)).alias("n_rows"), F.coalesce("refunded", F.lit(0)).alias("n_refunded"),
        "mean_risk", (F.col("refunded") / F.col("n")).alias("refund_share"))


def risk_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the holdout's predicted risk can be read as a probability."""
    return calibration(train_risk_model(spark, data_dir))
