"""Vendors who carry on under another account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refundguard.config import KEY, VENDOR
from refundguard.functions.arithmetic import guarded_ratio
from refundguard.operators.groups import connected_groups
from refundguard.operators.partial_sums import partial_sums
from refundguard.operators.timeline import scoring_snapshot
from refundguard.plans.tables import TableFolder


def same_text(text: Column) -> Column:
    """Lower case, with single spaces and none at the ends."""
    return F.btrim(F.regexp_replace(F.lower(text), r"[ \t\r\n]+", " "))


def same_site(url: Column) -> Column:
    """A web address without its scheme, ``www.`` and closing slashes."""
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(same_text(url), "^https?://", ""), r"^www\.", ""), "/+$", "")


def vendor_groups(accounts: DataFrame) -> DataFrame:
    """``COMPANY_ID, group_id`` of every vendor with an account. Vendors that share
    an address or a web site are one group, as are those they share others with."""
    marks = F.array(F.struct(F.lit("address").alias("kind"), same_text(F.col("address")).alias("text")),
                    F.struct(F.lit("site").alias("kind"), same_site(F.col("website_url")).alias("text")))
    known = accounts.where(F.col("company_id").isNotNull())
    shared = known.select("company_id", F.explode(marks).alias("mark")).where("mark.text != ''") \
        .select("company_id", "mark.kind", F.sha2("mark.text", 256).alias("text")).distinct()
    # All vendors with a text are linked to the smallest one, not to each other.
    first = shared.groupBy("kind", "text").agg(F.min("company_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    groups = connected_groups(shared.join(first, ["kind", "text"]).select(F.col("company_id").alias("a"), "b"))
    return known.select(F.col("company_id").alias(VENDOR)).distinct().join(groups, F.col(VENDOR) == F.col("id"), "left") \
        .select(VENDOR, F.coalesce("group_id", VENDOR).alias("group_id"))


def linked_vendor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vendor's refund history beside that of all accounts linked to it."""
    tables = TableFolder(spark, data_dir)
    groups = vendor_groups(tables.accounts()).checkpoint(eager=True)
    history = scoring_snapshot(tables.ledger()).where(F.col(KEY).isNotNull())
    own = groups.join(partial_sums(history, F.col(KEY).alias(VENDOR)).select(VENDOR, "n_ff", "paid", "refunded", "n_rows"),
                      VENDOR, "left").checkpoint(eager=True)
    rate = lambda paid, refunded, rows: F.when(rows > 0, guarded_ratio(
        F.coalesce(refunded, F.lit(0)).cast("double"), F.coalesce(paid, F.lit(0)).cast("double")))
    whole = own.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.sum("n_ff").alias("group_transactions"),
        rate(F.sum("paid"), F.sum("refunded"), F.sum("n_rows")).alias("group_refund_rate"))
    return own.join(whole, "group_id").select(
        VENDOR, "group_id", "group_size", F.col("n_ff").alias("num_transactions"),
        rate(F.col("paid"), F.col("refunded"), F.col("n_rows")).alias("refund_rate"), "group_transactions", "group_refund_rate")
