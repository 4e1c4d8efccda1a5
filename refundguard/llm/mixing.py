"""Mixing sources to target weights by weighted fair queueing.

Each source sends its documents in a seeded shuffled order, again from the
start when it runs out, up to ``max_repeats`` times. A document's virtual
finish time is the number of words its source has sent by its end, divided by
the source's weight; the mix is all documents in order of that time, cut where
the total budget is spent. A source that has nothing left drops out and the
others share on by weight, so the cut clock also fixes each source's target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refundguard.llm.tables import read_table, text_or_empty

MAX_REPEATS = 3
WEIGHT_CYCLE = (5.0, 2.0, 1.0)
_CELLS = 1024
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(_WORD)).cast("long")


def cycled_weights(sources: DataFrame, cycle: tuple[float, ...] = WEIGHT_CYCLE) -> DataFrame:
    """Weights dealt to the sources in name order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(F.array(*map(F.lit, cycle)), place % len(cycle)))


def targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to ``source, source_size, weight``: the source's share of
    a budget of all words, by weight. No source gives more than
    ``max_repeats`` times its size; what it cannot give goes to the others.

    Sources are few, one row each. In order of the clock at which they run
    dry, the first that outlasts its share of what is left fixes the clock.
    """
    dry = F.col("_most") / F.col("weight")
    order = Window.orderBy(dry, F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    clocks = sources.withColumn("_most", F.col("source_size") * float(max_repeats)).withColumn(
        "_clock", (F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(before), F.lit(0.0)))
        / F.sum("weight").over(onward))
    end = F.min(F.when(dry >= F.col("_clock"), F.struct(dry.alias("dry"), F.col("_clock").alias("clock")))).over(everything)
    return clocks.select("source", "source_size", "weight",
                         F.least("_most", end["clock"] * F.col("weight")).alias("target"))


def fair_queue(docs: DataFrame, max_repeats: int = MAX_REPEATS, seed: int = 42) -> DataFrame:
    """The mix as rows ``doc_id, source, size, source_size, target, copy,
    finish, taken``, sorted by ``finish`` across partitions.

    ``taken`` counts the words of this copy that fall within the budget: all
    of them, or the first part for the document each source is sending when
    the budget ends. A document outside the mix has one row with 0. Null
    texts have no words.
    """
    sized = docs.select("doc_id", "source", word_count(text_or_empty()).alias("size"),
                        F.xxhash64(F.lit(seed), "doc_id", "text").alias("_order"))
    sized = sized.withColumn("_cell", F.pmod("_order", F.lit(_CELLS)).cast("int"))
    # A source's running word count: sums of its cells, then of rows within one.
    cells = sized.groupBy("source", "_cell").agg(F.sum("size").alias("_words"))
    plan = targets(cycled_weights(cells.groupBy("source").agg(F.sum("_words").alias("source_size"))), max_repeats)
    before = Window.partitionBy("source").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select("source", "_cell", F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_before"))
    marks = cells.join(plan, cells["source"].eqNullSafe(plan["source"])).select(
        cells["source"].alias("_source"), cells["_cell"].alias("_in"), "_before", "source_size", "weight", "target")
    running = Window.partitionBy("source", "_cell").orderBy("_order", "doc_id") \
        .rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.withColumn("_sum", F.sum("size").over(running)).join(
        marks, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_cell") == F.col("_in")))
    first_start = F.col("_before") + F.col("_sum") - F.col("size")
    copies = placed.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))) \
        .withColumn("_start", F.col("copy") * F.col("source_size") + first_start) \
        .where((F.col("copy") == 0) | (F.col("_start") < F.col("target")))
    within = F.least(F.col("size").cast("double"), F.col("target") - F.col("_start"))
    return copies.select(
        "doc_id", "source", "size", "source_size", "target", "copy",
        ((F.col("_start") + F.col("size")) / F.col("weight")).alias("finish"),
        F.floor(F.greatest(within, F.lit(0.0)) + 1e-6).cast("long").alias("taken"),
    ).repartitionByRange("finish", "doc_id").sortWithinPartitions("finish", "doc_id")


def mix(docs: DataFrame) -> DataFrame:
    """The documents of the mix with their own columns, in mixing order, one
    row per copy. The last document of each source is in if at least half of
    it fits the budget; documents without words are left out."""
    chosen = fair_queue(docs).where((F.col("taken") > 0) & (F.col("taken") * 2 >= F.col("size"))) \
        .select(F.col("doc_id").alias("_doc"), F.col("finish").alias("_finish"))
    return docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("_doc"))) \
        .repartitionByRange("_finish").sortWithinPartitions("_finish").select(*[docs[c] for c in docs.columns])


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words the mix takes, repeats counted."""
    return fair_queue(read_table(spark, folder, "documents")) \
        .groupBy("doc_id", "size", "source_size", "target").agg(F.sum("taken").alias("taken"))
