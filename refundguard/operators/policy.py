"""Peer refund rates and the collateral policy.

A vendor with few transactions borrows its peers' mean refund rate: first its
company type's, then its value segment's, then the global mean. Peer groups
come from the fitted vocabulary: a null category is its own group, a value
the vocabulary has never seen has no group, and a vendor without an account
has neither. Peer means cover every row being scored, the vendor itself,
sparse vendors and fan-out copies included.

The per-group means have at most a row for each vocabulary entry. The plan
names every entry as it is, so they are broadcast to the scored rows; the
global mean is a scalar subquery. Nothing scans the scored table once per sparse vendor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refundguard.config import RISK, VENDOR, PolicyConfig
from refundguard.functions import policy as expr
from refundguard.operators.encoding import HAS_ACCOUNT, SEGMENT_VALUE, TYPE_VALUE, Vocabulary

TYPE_KNOWN = "_type_known"
SEGMENT_KNOWN = "_segment_known"


def _known(value: Column, vocab_values: list[str]) -> Column:
    in_vocab = value.isin(*vocab_values) if vocab_values else F.lit(False)
    return F.col(HAS_ACCOUNT) & (value.isNull() | in_vocab)


def with_peer_groups(rows: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Mark whether each row's type and segment form a peer group under ``vocab``.

    ``rows`` carries the hidden raw-category columns added by
    ``join_accounts(..., peer_columns=True)``.
    """
    return rows.withColumn(
        TYPE_KNOWN, _known(F.col(TYPE_VALUE), vocab.values("COMPANY_TYPE"))
    ).withColumn(
        SEGMENT_KNOWN, _known(F.col(SEGMENT_VALUE), vocab.values("MEMBER_SEGMENT_ATV"))
    )


def _group_rates(rows: DataFrame, known: str, value: str, name: str) -> DataFrame:
    return (
        rows.where(F.col(known))
        .groupBy(F.col(value).alias(name))
        .agg(F.count("*").alias("n_rows"), F.avg("refund_rate").alias("peer_refund_rate"))
    )


def peer_rate_by_type(rows: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Mean refund rate per company type group (null type is its own group)."""
    return _group_rates(with_peer_groups(rows, vocab), TYPE_KNOWN, TYPE_VALUE, "company_type")


def peer_rate_by_segment(rows: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Mean refund rate per value segment group, across all types."""
    return _group_rates(
        with_peer_groups(rows, vocab), SEGMENT_KNOWN, SEGMENT_VALUE, "member_segment_atv"
    )


def global_refund_rate(rows: DataFrame) -> DataFrame:
    """Row count and unweighted mean refund rate of all scored rows."""
    return rows.agg(
        F.count("*").alias("n_rows"), F.avg("refund_rate").alias("global_refund_rate")
    )


def with_historical_rate(rows: DataFrame, vocab: Vocabulary,
                         policy: PolicyConfig = PolicyConfig()) -> DataFrame:
    """Adds ``rate_source`` ('own', 'type', 'segment', 'global') and ``historical_rate``."""
    grouped = with_peer_groups(rows, vocab)
    by_type = _group_rates(grouped, TYPE_KNOWN, TYPE_VALUE, "_t").select(
        F.col("_t"), F.col("peer_refund_rate").alias("_type_rate"))
    by_segment = _group_rates(grouped, SEGMENT_KNOWN, SEGMENT_VALUE, "_s").select(
        F.col("_s"), F.col("peer_refund_rate").alias("_segment_rate"))
    overall = rows.select(F.avg("refund_rate")).scalar()

    joined = (
        grouped
        .join(F.broadcast(by_type), F.col(TYPE_VALUE).eqNullSafe(F.col("_t")) & F.col(TYPE_KNOWN), "left")
        .join(F.broadcast(by_segment),
              F.col(SEGMENT_VALUE).eqNullSafe(F.col("_s")) & F.col(SEGMENT_KNOWN), "left")
    )
    own = F.col("num_transactions") >= F.lit(policy.min_transactions)
    source = (
        F.when(own, F.lit("own"))
        .when(F.col(TYPE_KNOWN), F.lit("type"))
        .when(F.col(SEGMENT_KNOWN), F.lit("segment"))
        .otherwise(F.lit("global"))
    )
    rate = (
        F.when(own, F.col("refund_rate"))
        .when(F.col(TYPE_KNOWN), F.col("_type_rate"))
        .when(F.col(SEGMENT_KNOWN), F.col("_segment_rate"))
        .otherwise(overall)
    )
    return joined.withColumn("rate_source", source).withColumn("historical_rate", rate).drop(
        "_t", "_s", "_type_rate", "_segment_rate", TYPE_KNOWN, SEGMENT_KNOWN
    )


def source_counts(rates: DataFrame) -> DataFrame:
    """Rows per rate source, all four sources always present."""
    counts = rates.agg(*[
        F.count_if(F.col("rate_source") == s).alias(s) for s in ("own", "type", "segment", "global")
    ])
    return counts.selectExpr(
        "stack(4, 'own', own, 'type', type, 'segment', segment, 'global', global) "
        "AS (rate_source, n_rows)"
    )


def blended_risk(rows: DataFrame, policy: PolicyConfig = PolicyConfig(),
                 risk: str = RISK) -> DataFrame:
    """Model weight and blended estimate per row (null below the threshold)."""
    p, h = F.col(risk), F.col("historical_rate")
    return rows.select(
        F.col(VENDOR), p.alias(RISK), h.alias("historical_rate"),
        expr.model_weight(p, policy).alias("model_weight"),
        expr.blended_estimate(p, h, policy).alias("estimated_risk"),
    )


def recommend_collateral(rows: DataFrame, policy: PolicyConfig = PolicyConfig(),
                         risk: str = RISK) -> DataFrame:
    """Adds ``recommended_collateral_pct`` from the risk and ``historical_rate``."""
    return rows.withColumn(
        "recommended_collateral_pct",
        expr.collateral(F.col(risk), F.col("historical_rate"), policy),
    )


def collateral_distribution(recommended: DataFrame) -> DataFrame:
    """Rows per recommended collateral level."""
    return recommended.groupBy("recommended_collateral_pct").agg(F.count("*").alias("n_rows"))
