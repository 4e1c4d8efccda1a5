"""A keyed result maintained by a streaming aggregation.

Each micro-batch of an ``update``-mode aggregation holds the new values of the
keys it changed. ``foreachBatch`` writes them to the folder of that batch id,
replacing it, so a batch replayed after a failure leaves one copy. Every
``compact_every`` batches the current result is also written as a snapshot;
readers take the latest snapshot plus the batches after it (partition
pruning on the batch id), so reading cost follows the number of keys, not
the length of the stream. The current result is the latest row per key,
found with one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH = "_batch_id"
SNAPSHOTS = "_snapshots"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def latest_snapshot(spark: SparkSession, folder: str) -> int | None:
    """Batch id of the newest complete snapshot, if any."""
    fs, root = _fs(spark, f"{folder}/{SNAPSHOTS}")
    if not fs.exists(root):
        return None
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            ids.append(int(name.removeprefix("upto=")))
    return max(ids) if ids else None


def current(spark: SparkSession, folder: str, key: str, columns: list[str]) -> DataFrame:
    """Latest row per key: the newest snapshot overlaid with later batches."""
    values = [c for c in columns if c != key]
    upto = latest_snapshot(spark, folder)
    parts = []
    fs, batches = _fs(spark, folder)
    has_batches = any(s.getPath().getName().startswith(f"{BATCH}=") for s in fs.listStatus(batches)) \
        if fs.exists(batches) else False
    if has_batches:
        log = spark.read.option("basePath", folder).parquet(f"{folder}/{BATCH}=*")
        if upto is not None:
            log = log.where(F.col(BATCH) > upto)
        parts.append(log.select(key, *values, F.col(BATCH).cast("bigint").alias(BATCH)))
    if upto is not None:
        snap = spark.read.parquet(f"{folder}/{SNAPSHOTS}/upto={upto}")
        parts.append(snap.select(key, *values, F.lit(upto).cast("bigint").alias(BATCH)))
    if not parts:
        raise FileNotFoundError(f"no changelog batches under {folder}")
    log = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    latest = log.groupBy(key).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return latest.select(key, *[F.col(f"_v.{c}").alias(c) for c in values])


def write_batch(folder: str, key: str, columns: list[str], compact_every: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{folder}/{BATCH}={batch_id}"))
        if compact_every and batch_id % compact_every == compact_every - 1:
            spark = batch.sparkSession
            snapshot = current(spark, folder, key, columns)
            snapshot.write.mode("overwrite").parquet(f"{folder}/{SNAPSHOTS}/upto={batch_id}")
    return write


def start(updates: DataFrame, folder: str, checkpoint: str, key: str, columns: list[str],
          compact_every: int = 20, available_now: bool = True) -> StreamingQuery:
    """Run ``updates`` (a streaming aggregation) into the changelog at ``folder``."""
    writer = (updates.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch(folder, key, columns, compact_every)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
