"""Groups of ids that links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_groups(links: DataFrame) -> DataFrame:
    """``id, group_id`` of every id in ``links`` (``a, b``); a group is named by
    its smallest id.

    Each round hangs the larger neighbours of an id on its smallest one, then the
    smaller ones, until every group is a star around its smallest id. Long chains
    shorten quickly, and neighbours are only ever summed up or joined, never held
    together in one place.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before = None
    while True:
        links = links.checkpoint(eager=True)
        state = links.select(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = smaller.unionByName(lowest.select("a", F.col("m").alias("b"))).distinct()
    centres = links.select(F.col("b").alias("id"), F.col("b").alias("group_id")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("group_id")).unionByName(centres)
