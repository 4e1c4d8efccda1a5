"""Ledger and account CSV files read from a storage path, a file or a folder.

Fields follow the same rules as the stored exports of
``refundguard.sources.exports``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundguard.session import work_dir
from refundguard.sources import exports


def load_ledger_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed ledger rows with the ``file_name`` they come from.

    A ledger record is one line, so a large file is split over many tasks. A
    first pass over the text finds each file's header, its first line that is
    not empty; lines equal to it are never records. The headers are written to
    the shared work folder, so the planner knows their size and broadcasts
    them to the lines when they are small.
    """
    lines = spark.read.text(path).where("value != ''").select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"), "value")
    # Ids rise along each block, so the smallest of a file's first block is its first line.
    starts = lines.where("block_start = 0").withColumn("nth", F.monotonically_increasing_id())
    headers = starts.groupBy("file_path").agg(F.min_by("value", "nth").alias("header_line"))
    found = f"{work_dir(spark, 'csv_headers')}/headers"
    headers.write.parquet(found)
    headers = spark.read.schema(headers.schema).parquet(found) \
        .withColumn("header", exports.header_names(F.col("header_line")))
    recs = exports.with_fields(lines.join(headers, "file_path").where("value != header_line"),
                               F.col("value"), "file_name", "header")
    return exports.typed_ledger(recs, "file_name").drop("transaction_on_text")


def load_accounts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed account rows with the ``file_name`` they come from.

    Quoted addresses may span lines, so each file is read whole by one task;
    split very large account exports into several files.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("body"))
    return exports.scan_account_exports(files).drop("record_no")
