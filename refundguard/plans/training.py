"""Labelled and unlabelled feature tables, vocabulary and manifest jobs.

A training table is the fused transaction features of the vendors with
history, left-joined to their encoded account rows, inner-joined to the
refund labels. A scoring table is the same without labels, anchored at the
ledger's latest instant (or a chosen back-test instant), aligned to a saved
manifest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundguard.config import (
    ACCOUNT_NUMERICS, COMPACT, LABEL, TRAINING, VENDOR, FeatureConfig,
)
from refundguard.operators import encoding, timeline
from refundguard.operators.encoding import Manifest, Vocabulary
from refundguard.operators.features import scoring_features, transaction_features
from refundguard.plans.tables import TableFolder
from refundguard.session import claim_output, work_dir


# ------------------------------------------------------------ composition

def labelled_features(ledger: DataFrame, config: FeatureConfig = TRAINING) -> DataFrame:
    """Transaction features and ``refund_flag`` of each labelled vendor, one row each."""
    return encoding.attach_labels(transaction_features(ledger, config), timeline.refund_labels(ledger, config.cutoff))


def training_frame(ledger: DataFrame, accounts: DataFrame, vocab: Vocabulary,
                   config: FeatureConfig = TRAINING, peer_columns: bool = False) -> DataFrame:
    """Labelled feature table in manifest order, ``refund_flag`` last."""
    return with_accounts(labelled_features(ledger, config), accounts, vocab, config, peer_columns)


def with_accounts(vendors: DataFrame, accounts: DataFrame, vocab: Vocabulary,
                  config: FeatureConfig = TRAINING, peer_columns: bool = False) -> DataFrame:
    """The training table of ``labelled_features``."""
    labelled = encoding.join_accounts(vendors, accounts, vocab, peer_columns=peer_columns)
    manifest = Manifest.build(config.feature_columns(), vocab)
    keep = (LABEL,) + (encoding.PEER_COLUMNS if peer_columns else ())
    return encoding.align_features(labelled, manifest, keep=keep)


def scoring_frame(ledger: DataFrame, accounts: DataFrame, manifest: Manifest,
                  config: FeatureConfig = TRAINING, as_of=None,
                  encode_with: Vocabulary | None = None, peer_columns: bool = False) -> DataFrame:
    """Unlabelled feature table aligned to ``manifest``.

    Cutoff and reference date are ``as_of``, by default the ledger's latest
    instant. Accounts are encoded with ``encode_with`` (default: the
    manifest's own vocabulary), then aligned: indicators the manifest lacks
    are dropped, ones the encoding lacks become 0.
    """
    feats = scoring_features(ledger, config, as_of)
    vocab = encode_with or manifest.vocabulary()
    joined = encoding.join_accounts(feats, accounts, vocab, peer_columns=peer_columns)
    keep = encoding.PEER_COLUMNS if peer_columns else ()
    return encoding.align_features(joined, manifest, keep=keep, encoded_with=vocab)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return the written table, lineage cut."""
    claim_output(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# ------------------------------------------------------------------- jobs

def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted vocabulary of both account categories with column names and positions."""
    return encoding.vocabulary_frame(TableFolder(spark, data_dir).accounts())


def account_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor key, the two categories and the five numeric account fields."""
    return encoding.account_projection(TableFolder(spark, data_dir).accounts())


def one_hot_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account rows with numerics and one indicator per category value."""
    accounts = TableFolder(spark, data_dir).accounts()
    return encoding.one_hot_accounts(accounts, encoding.fit_vocabulary(accounts))


def join_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction features with account numerics and indicators attached."""
    tables = TableFolder(spark, data_dir)
    accounts = tables.accounts()
    feats = transaction_features(tables.ledger(), TRAINING)
    return encoding.join_accounts(feats, accounts, encoding.fit_vocabulary(accounts))


def _training_job(spark: SparkSession, data_dir: str, config: FeatureConfig, name: str) -> DataFrame:
    tables = TableFolder(spark, data_dir)
    accounts = tables.accounts()
    vocab = encoding.fit_vocabulary(accounts)
    out = work_dir(spark, name)
    Manifest.build(config.feature_columns(), vocab).save(spark, f"{out}/manifest")
    return write_table(training_frame(tables.ledger(), accounts, vocab, config), f"{out}/table")


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the labelled feature table and its manifest; returns the written table."""
    return _training_job(spark, data_dir, TRAINING, "training_table")


def training_table_aligned_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled table with the reference date at the cutoff, so recent features fill."""
    config = FeatureConfig(reference_date=TRAINING.cutoff)
    return _training_job(spark, data_dir, config, "training_table_aligned_reference")


def compact_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 21-feature labelled table without trailing windows."""
    return _training_job(spark, data_dir, COMPACT, "compact_training_table")


def feature_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saves the ordered feature manifest and returns it as reloaded from storage."""
    vocab = encoding.fit_vocabulary(TableFolder(spark, data_dir).accounts())
    path = f"{work_dir(spark, 'feature_manifest')}/manifest"
    Manifest.build(TRAINING.feature_columns(), vocab).save(spark, path)
    return Manifest.load(spark, path).frame(spark)


def scoring_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled features at the ledger's latest instant, in manifest order."""
    tables = TableFolder(spark, data_dir)
    accounts = tables.accounts()
    manifest = Manifest.build(TRAINING.feature_columns(), encoding.fit_vocabulary(accounts))
    return scoring_frame(tables.ledger(), accounts, manifest)


def scoring_table_as_of(spark: SparkSession, data_dir: str,
                        as_of: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """Unlabelled features as of a past instant, for back-testing scores."""
    tables = TableFolder(spark, data_dir)
    accounts = tables.accounts()
    manifest = Manifest.build(TRAINING.feature_columns(), encoding.fit_vocabulary(accounts))
    return scoring_frame(tables.ledger(), accounts, manifest, as_of=as_of)


def training_population_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor counts of the training population: with history, labelled,
    positive, sparse, without account, zero paid, and scored."""
    tables = TableFolder(spark, data_dir)
    ledger, accounts = tables.ledger(), tables.accounts()
    feats = transaction_features(ledger, FeatureConfig(windows=None))
    labels = timeline.refund_labels(ledger, TRAINING.cutoff)
    with_account = accounts.select(F.col("company_id").alias(VENDOR)).distinct() \
        .withColumn("_acct", F.lit(True))
    scored = scoring_features(ledger, FeatureConfig(windows=None))
    vendors = (
        feats.select(VENDOR, "num_transactions", "total_payment_usd")
        .join(labels, VENDOR, "left")
        .join(with_account, VENDOR, "left")
    )
    profile = vendors.agg(
        F.count("*").alias("with_history"),
        F.count(LABEL).alias("labelled"),
        F.count_if(F.col(LABEL) == 1).alias("positive"),
        F.count_if(F.col("num_transactions") < 5).alias("sparse"),
        F.count_if(F.col("_acct").isNull()).alias("without_account"),
        F.count_if(F.col("total_payment_usd") == 0).alias("zero_paid"),
    )
    return profile.withColumn("scored", scored.select(F.count("*")).scalar())


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fixed feature: rows, non-null count and mean in the training and
    scoring tables, which exposes the skew between training and scoring."""
    tables = TableFolder(spark, data_dir)
    ledger, accounts = tables.ledger(), tables.accounts()
    vocab = encoding.fit_vocabulary(accounts)
    manifest = Manifest.build(TRAINING.feature_columns(), vocab)
    fixed = list(TRAINING.feature_columns()) + list(ACCOUNT_NUMERICS)
    train = training_frame(ledger, accounts, vocab).select(*fixed)
    score = scoring_frame(ledger, accounts, manifest).select(*fixed)

    def summary(df: DataFrame, prefix: str) -> DataFrame:
        # One pass computes every column's counts and sums; the result is
        # unpivoted to one row per feature.
        aggs = [F.count("*").alias("_rows")]
        for c in fixed:
            aggs += [F.count(c).alias(f"{c}__n"), F.avg(F.col(c).cast("double")).alias(f"{c}__m")]
        wide = df.agg(*aggs)
        stack = ", ".join(f"'{c}', {i}, `{c}__n`, `{c}__m`" for i, c in enumerate(fixed, start=1))
        return wide.selectExpr(
            f"stack({len(fixed)}, {stack}) AS (feature, position, {prefix}_non_null, {prefix}_mean)",
            f"_rows AS {prefix}_rows",
        )

    t = summary(train, "train")
    s = summary(score, "score").drop("position")
    return t.join(s, "feature").select(
        "feature", F.col("position").cast("int").alias("position"),
        "train_rows", "train_non_null", "train_mean", "score_rows", "score_non_null", "score_mean",
    )


