"""Where a job finds its input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from refundguard.sources.tables import read_accounts, read_ledger


@dataclass(frozen=True)
class TableFolder:
    """A folder with one Parquet table per name: ``payments``, ``vendor_accounts``,
    ``ledger_files`` and ``account_files``."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def ledger(self) -> DataFrame:
        return read_ledger(self.spark, self.path("payments"))

    def accounts(self) -> DataFrame:
        return read_accounts(self.spark, self.path("vendor_accounts"))

    def ledger_files(self) -> DataFrame:
        return self.spark.read.parquet(self.path("ledger_files"))

    def account_files(self) -> DataFrame:
        return self.spark.read.parquet(self.path("account_files"))
