"""Refund alerts over a ledger that arrives as a stream.

Payments may arrive in any order and years late, and all of them count, so the
job keeps sums per vendor and payment time instead of expiring windows. Each
micro-batch writes the sums of its own rows to the folder of its batch id. A
batch that runs again after a failure replaces that folder, so every payment
counts once; no batch reads what earlier ones wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from refundguard.operators.alerts import refund_alerts, sums_by_instant
from refundguard.plans.tables import TableFolder
from refundguard.session import work_dir
from refundguard.sources.tables import LEDGER_TYPES, typed
from refundguard.streaming.jobs import file_stream


def watch(ledger_stream: DataFrame, folder: str) -> StreamingQuery:
    """Take in all ledger rows that have arrived; progress and sums stay in ``folder``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        sums_by_instant(typed(batch, LEDGER_TYPES)).write.mode("overwrite").parquet(f"{folder}/sums/batch={batch_id}")

    return ledger_stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint") \
        .foreachBatch(write).trigger(availableNow=True).start()


def alerts_so_far(spark: SparkSession, folder: str) -> DataFrame:
    """The alerts in all rows taken in by ``watch``."""
    return refund_alerts(spark.read.parquet(f"{folder}/sums").drop("batch"))


def stream_refund_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When vendors' refunds over 30 days outgrew the highest collateral, with the
    ledger read as a stream that is stopped and started again."""
    folder, source = work_dir(spark, "refund_alerts"), TableFolder(spark, data_dir).path("payments")
    schema = spark.read.parquet(source).schema
    for _ in range(2):
        watch(file_stream(spark, source, schema), folder).awaitTermination()
    return alerts_so_far(spark, folder)
