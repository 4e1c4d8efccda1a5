"""Streaming jobs over arriving files.

Sources are file streams: a folder where new Parquet files of ledger rows or
of raw export files appear. Progress lives in a checkpoint folder, so a job
stopped at any point resumes where it stopped. No watermark is set: the
aggregations are per vendor over all time and late rows must count, so state
is one row per vendor and never expires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundguard.config import DISPUTE, FF_ID, KEY, LABEL, LIFETIME_COLUMNS, PAID, REFUNDED, TRAINING, TS, VENDOR
from refundguard.functions.arithmetic import guarded_ratio, money
from refundguard.operators.timeline import instant
from refundguard.plans.ingest import ingest_ledger_batch, read_ledger_table
from refundguard.plans.tables import TableFolder
from refundguard.session import work_dir
from refundguard.sources.tables import LEDGER_TYPES, typed
from refundguard.streaming import changelog


def file_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``path``: a folder, or one file (read
    through its parent folder with a name filter)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", hpath.getName()).parquet(str(hpath.getParent()))


def run_ledger_ingest(spark: SparkSession, source: str, warehouse: str) -> None:
    """Load every export file that has arrived in ``source`` into ``warehouse``."""
    schema = spark.read.parquet(source).schema
    query = (file_stream(spark, source, schema).writeStream
             .option("checkpointLocation", f"{warehouse}/_checkpoint")
             .foreachBatch(lambda batch, _id: ingest_ledger_batch(batch, warehouse))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def lifetime_updates(ledger_stream: DataFrame, cutoff=TRAINING.cutoff) -> DataFrame:
    """Running lifetime features per vendor over a ledger stream."""
    rows = typed(ledger_stream, LEDGER_TYPES).where(
        (F.col(TS) < instant(cutoff)) & F.col(KEY).isNotNull())
    agg = rows.groupBy(F.col(KEY).alias(VENDOR)).agg(
        F.count(FF_ID).alias("num_transactions"),
        F.sum(PAID).alias("_paid"), F.count(PAID).alias("_n_paid"), F.max(PAID).alias("_max_paid"),
        F.sum(REFUNDED).alias("_refunded"),
        F.count_if(F.col(REFUNDED) > 0).alias("num_refunds"),
        F.sum(DISPUTE).alias("_disputes"),
    )
    paid = money(F.coalesce(F.col("_paid"), F.lit(0)))
    refunded = money(F.coalesce(F.col("_refunded"), F.lit(0)))
    return agg.select(
        VENDOR, "num_transactions", paid.alias("total_payment_usd"),
        refunded.alias("total_refunded_usd"),
        (money(F.col("_paid")) / F.col("_n_paid")).alias("avg_payment"),
        money(F.col("_max_paid")).alias("max_payment"), "num_refunds",
        F.coalesce(F.col("_disputes"), F.lit(0)).cast("bigint").alias("num_disputes"),
        guarded_ratio(refunded, paid).alias("refund_rate"),
    )


def label_updates(ledger_stream: DataFrame, cutoff=TRAINING.cutoff) -> DataFrame:
    """Running refund label per vendor active at or after the cutoff."""
    rows = typed(ledger_stream, LEDGER_TYPES).where(
        (F.col(TS) >= instant(cutoff)) & F.col(KEY).isNotNull())
    return rows.groupBy(F.col(KEY).alias(VENDOR)).agg(
        (F.coalesce(F.sum(REFUNDED), F.lit(0)) > 0).cast("int").alias(LABEL))


def _run_twice(start) -> None:
    # The second run restarts from the checkpoint and must find nothing new.
    for _ in range(2):
        start().awaitTermination()


def stream_ingest_ledger_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the ledger export files into a fresh warehouse, stops, restarts,
    and returns the accepted rows."""
    warehouse = work_dir(spark, "stream_ingest")
    source = TableFolder(spark, data_dir).path("ledger_files")
    run_ledger_ingest(spark, source, warehouse)
    run_ledger_ingest(spark, source, warehouse)
    return read_ledger_table(spark, warehouse)


def _stream_ledger(spark: SparkSession, data_dir: str, updates, columns, name: str,
                   max_files: int | None = None) -> DataFrame:
    folder = work_dir(spark, name)
    source = TableFolder(spark, data_dir).path("payments")
    schema = spark.read.parquet(source).schema

    def start():
        return changelog.start(updates(file_stream(spark, source, schema, max_files)),
                               f"{folder}/changes", f"{folder}/_checkpoint", VENDOR, columns)
    _run_twice(start)
    return changelog.current(spark, f"{folder}/changes", VENDOR, columns)


def stream_lifetime_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime features maintained by a streaming aggregation over the ledger."""
    return _stream_ledger(spark, data_dir, lifetime_updates, [VENDOR, *LIFETIME_COLUMNS], "stream_lifetime")


def stream_refund_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund labels maintained by a streaming aggregation over the ledger."""
    return _stream_ledger(spark, data_dir, label_updates, [VENDOR, LABEL], "stream_labels")
