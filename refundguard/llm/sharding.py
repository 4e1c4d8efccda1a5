"""Sharding by longest-processing-time scheduling.

Documents with equal text form a group that stays in one shard. Groups go,
largest first, to the shard with the fewest bytes so far, kept on a heap. A
group that holds at least 1/``ITEMS`` of all bytes is scheduled by itself;
there are at most ``ITEMS`` of those. The many smaller groups are first
gathered into ``ITEMS`` bundles by hash, so the schedule has a fixed size
whatever the number of documents, and shards differ by about one bundle.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refundguard.llm.tables import read_table, text_or_empty

SHARDS = 16
ITEMS = 4096
_CELLS = 1024


def longest_first(sizes: dict, shards: int) -> dict:
    """Shard of each item: largest first, always to the least-loaded shard."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for item, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(heap)
        placed[item] = shard
        heapq.heappush(heap, (load + size, shard))
    return placed


def assign_shards(spark: SparkSession, docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, text_hash, shard, slot`` for every document.

    ``size`` is the UTF-8 length of the text plus one separator byte; a null
    text has none and stays with the empty texts. ``slot`` numbers the
    documents of a shard from 0 without gaps, in a hashed order.
    """
    text = text_or_empty()
    sized = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("_group"),
    ).withColumn("_bundle", F.pmod("_group", F.lit(ITEMS)).cast("int"))
    groups = sized.groupBy("_group", "_bundle").agg(F.sum("size").alias("bytes"))
    total = sized.agg(F.sum("size")).first()[0] or 0
    alone = F.col("bytes") * ITEMS >= F.lit(total)
    items = groups.groupBy(F.when(alone, F.col("_group")).alias("group"), "_bundle") \
        .agg(F.sum("bytes").alias("bytes")).collect()
    placed = longest_first({(r["group"] is None, r["group"] or 0, r["_bundle"]): r["bytes"] for r in items}, shards)

    large = [(group, shard) for (bundled, group, _), shard in placed.items() if not bundled]
    small = [(bundle, shard) for (bundled, _, bundle), shard in placed.items() if bundled]
    large = spark.createDataFrame(large, "_group long, _own int")
    small = spark.createDataFrame(small, "_bundle int, _shared int")
    placed = sized.join(F.broadcast(large), "_group", "left").join(F.broadcast(small), "_bundle", "left") \
        .select("doc_id", "size", "text_crc32", "_group", F.coalesce("_own", "_shared").alias("shard")) \
        .withColumn("_cell", F.pmod(F.xxhash64("doc_id", "_group"), F.lit(_CELLS)).cast("int"))

    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = placed.groupBy("shard", "_cell").count() \
        .select("shard", "_cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy("doc_id", "_group"))
    return placed.withColumn("_row", within).join(F.broadcast(cells), ["shard", "_cell"]) \
        .select("doc_id", "size", "text_crc32", F.col("_group").alias("text_hash"), "shard", (F.col("_before") + F.col("_row") - 1).alias("slot"))


def write_shards(docs: DataFrame, assigned: DataFrame, path: str) -> None:
    """Write each document to the folder of its shard, ``path/shard=N``.

    The text decides the shard, so documents without an id of their own are
    written once too.
    """
    shard_of = assigned.select("text_hash", "shard").distinct()
    docs.join(shard_of, F.xxhash64(text_or_empty()) == shard_of["text_hash"]).drop(shard_of["text_hash"]) \
        .write.partitionBy("shard").parquet(path)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document placed in one of 16 shards of nearly equal bytes."""
    return assign_shards(spark, read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
