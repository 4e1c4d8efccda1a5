"""Typed ledger and account tables.

Columns are selected by name and cast to the declared types, so a table with
extra columns or another column order reads the same. Parquet scans then
read only the selected columns, and filters on them are pushed to the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundguard.config import DISPUTE, FF_ID, KEY, PAID, REFUNDED, TS

LEDGER_TYPES = (
    (KEY, "bigint"),
    (FF_ID, "bigint"),
    (TS, "timestamp_ntz"),
    (PAID, "decimal(18,2)"),
    (REFUNDED, "decimal(18,2)"),
    (DISPUTE, "int"),
)

ACCOUNT_TYPES = (
    ("account_id", "bigint"),
    ("company_id", "bigint"),
    ("company_type", "string"),
    ("member_segment_atv", "string"),
    ("months_age", "double"),
    ("no_of_employees", "double"),
    ("gpv_2years", "double"),
    ("projects_2years", "double"),
    ("payments_not_manual", "double"),
    ("address", "string"),
    ("website_url", "string"),
)


def typed(df: DataFrame, types) -> DataFrame:
    return df.select(*[F.col(name).cast(kind).alias(name) for name, kind in types])


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The typed payment ledger stored as Parquet at ``path``."""
    return typed(spark.read.parquet(path), LEDGER_TYPES)


def read_accounts(spark: SparkSession, path: str) -> DataFrame:
    """The typed vendor account table stored as Parquet at ``path``."""
    return typed(spark.read.parquet(path), ACCOUNT_TYPES)


def union_batches(batches: list[DataFrame], source_names: list[str] | None = None) -> DataFrame:
    """Append ledger batches by column name, keeping every row and duplicate.

    With ``source_names`` each row is tagged with its batch's name in ``source``.
    """
    parts = [typed(b, LEDGER_TYPES) for b in batches]
    if source_names is not None:
        parts = [p.withColumn("source", F.lit(n)) for p, n in zip(parts, source_names)]
    return reduce(lambda a, b: a.unionByName(b), parts)
