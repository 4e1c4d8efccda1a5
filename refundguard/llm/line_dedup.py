"""Near-repeated lines by a segment-partition edit join.

Two lines match if at most ``MAX_EDITS`` characters must be inserted, deleted
or replaced to turn one into the other. A line is cut into ``MAX_EDITS + 1``
segments; at least one of them must occur unchanged, and nearly in place, in
any line it matches. Lines therefore meet by joining the segments of each with
the few substrings of the others that could equal one. Pairs whose letter
counts are too far apart never leave the join; the rest are verified by a
bit-parallel automaton over the diagonals within reach.

A line repeats if an equal line, or one it matches, comes earlier in order of
``doc_id`` and line number. Lines under ``MIN_CHARS`` must be equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refundguard.llm.expressions import let
from refundguard.llm.tables import read_table, saved, text_or_empty

MAX_EDITS = 2
MIN_CHARS = 20
BROADCAST_LINES = 500_000
COUNTED = "etaoinsrhldcumf"
_SEGMENTS = MAX_EDITS + 1


def _segment(length: Column, number: int) -> tuple[Column, Column]:
    """Start (from 1) and length of a segment of a line of ``length``; the
    last segments take the characters left over."""
    base, longer = F.floor(length / _SEGMENTS), length % _SEGMENTS
    short = _SEGMENTS - longer
    start = number * base + F.greatest(number - short, F.lit(0)) + 1
    return start.cast("int"), (base + (number >= short).cast("int")).cast("int")


def _key(number: int, length: Column, piece: Column) -> Column:
    return F.xxhash64(F.lit(number), length, piece)


def segment_keys(line: Column, length: Column) -> Column:
    return F.array(*[_key(i, length, F.substring(line, *_segment(length, i))) for i in range(_SEGMENTS)])


def substring_keys(line: Column, length: Column) -> Column:
    """Keys of the substrings that can equal a segment of a match that is no
    longer than ``line``. Edits before a segment shift it, edits after it are
    limited by those left, so few places remain for each."""
    keys = []
    for shorter in range(MAX_EDITS + 1):
        other = length - shorter
        for i in range(_SEGMENTS):
            start, size = _segment(other, i)
            left, right = i, MAX_EDITS - i
            for shift in range(max(-left, shorter - right), min(left, shorter + right) + 1):
                at = start + shift
                keys.append(F.when((at >= 1) & (at + size - 1 <= length), _key(i, other, F.substring(line, at, size))))
    return F.array_compact(F.array(*keys))


def letter_counts(line: Column) -> Column:
    """The length and how often each of the ``COUNTED`` letters occurs, each
    modulo 16, in one number."""
    packed = F.length(line).cast("long").bitwiseAND(15)
    for letter in COUNTED:
        count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(letter), F.lit("")))
        packed = F.shiftleft(packed, 4).bitwiseOR(count.cast("long").bitwiseAND(15))
    return packed


def _count(packed: Column, number: int) -> Column:
    return F.shiftrightunsigned(packed, 4 * number).bitwiseAND(15)


def counts_allow(one: Column, other: Column) -> Column:
    """False if letter counts prove more than ``MAX_EDITS``: an edit changes
    them by two at most. Counts modulo 16 are at least as close as in full."""
    up = [(_count(one, i) - _count(other, i)).bitwiseAND(15) for i in range(len(COUNTED))]
    apart = [F.least(x, 16 - x) for x in up]
    return sum(apart[1:], apart[0]) <= 2 * MAX_EDITS


def lengths_differ(one: Column, other: Column) -> Column:
    """For lines whose lengths are less than 16 apart."""
    return _count(one, len(COUNTED)) != _count(other, len(COUNTED))


def within_edits(one: Column, other: Column) -> Column:
    """Whether two texts are within ``MAX_EDITS``.

    After each character of ``one``, bit k of level e tells whether it can
    have been matched with e edits up to k - ``MAX_EDITS`` characters further
    in ``other``; all places move in one step of shifts and masks.
    """
    width = 2 * MAX_EDITS + 1
    every = (1 << width) - 1
    levels = [f"e{e}" for e in range(_SEGMENTS)]
    start = F.struct(*[F.lit(((1 << (e + 1)) - 1) << MAX_EDITS & every).alias(n) for e, n in enumerate(levels)])

    def step(a: Column, b: Column, state: Column, i: Column) -> Column:
        char = F.get(a, i)
        same = [F.when(F.get(b, i + (k - MAX_EDITS)) == char, 1 << k).otherwise(0) for k in range(width)]

        def advance(mask: Column) -> Column:
            after = [state["e0"].bitwiseAND(mask)]
            for e in range(1, _SEGMENTS):
                before = state[levels[e - 1]]
                after.append(state[levels[e]].bitwiseAND(mask).bitwiseOR(before).bitwiseOR(F.shiftright(before, 1))
                             .bitwiseOR(F.shiftleft(after[-1], 1)).bitwiseAND(every))
            return F.struct(*[x.alias(n) for x, n in zip(after, levels, strict=True)])

        return let(sum(same[1:], same[0]), advance)

    def compare(a: Column, b: Column) -> Column:
        ended = F.aggregate(F.sequence(F.lit(0), F.size(a) - 1), start, lambda s, i: step(a, b, s, i))
        last = F.size(b) - F.size(a) + MAX_EDITS
        return (last >= 0) & (last < width) & (F.getbit(ended[levels[-1]].cast("long"), F.greatest(F.least(last, F.lit(width)), F.lit(0))) == 1)

    chars = lambda text: F.split(text, "")
    return let(chars(one), lambda a: let(chars(other), lambda b: compare(a, b)))


def document_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, line_no, line, place``; ``place`` orders all lines."""
    lines = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.posexplode(F.split(text_or_empty(), "\n")).alias("line_no", "line"))
    place = F.coalesce("doc_id", F.lit(0)).cast("decimal(20,0)") * F.lit(1 << 31).cast("decimal(11,0)") + F.col("line_no")
    return lines.withColumn("place", place.cast("decimal(38,0)"))


def line_links(spark: SparkSession, classes: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of different lines within ``MAX_EDITS``, with the place
    where each first occurs. ``classes`` holds each ``line`` once, with its
    hash ``id``, its ``letters`` and ``place``."""
    long = classes.where(F.length("line") >= MIN_CHARS).withColumn("length", F.length("line"))
    keyed = lambda keys: long.select("id", "letters", F.explode(keys(F.col("line"), F.col("length"))).alias("key"))
    index, probe = keyed(segment_keys).alias("i"), keyed(substring_keys).alias("p")
    letters = F.col("i.letters"), F.col("p.letters")
    once = lengths_differ(*letters) | (F.col("i.id") < F.col("p.id"))
    near = (F.col("i.key") == F.col("p.key")) & once & counts_allow(*letters)
    pairs = saved(spark, index.join(probe, near).select(
        F.least("i.id", "p.id").alias("a"), F.greatest("i.id", "p.id").alias("b")).distinct(), "line-pairs")
    wanted = saved(spark, pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "line-candidates")
    if wanted.count() <= BROADCAST_LINES:
        wanted = F.broadcast(wanted)
    texts = saved(spark, classes.join(wanted, "id", "left_semi").select("id", "line", "place"), "line-texts")
    side = lambda n: texts.select(F.col("id").alias(n), F.col("line").alias(f"line_{n}"), F.col("place").alias(f"place_{n}"))
    return pairs.join(side("a"), "a").join(side("b"), "b") \
        .where(within_edits(F.col("line_a"), F.col("line_b"))).select("a", "b", "place_a", "place_b")


def repeated_lines(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_lines``, ``n_links`` (different lines that
    its lines match) and ``repeated``, the numbers, from 0, of the lines that
    repeat an earlier one. A null text is one empty line; empty lines are never
    repeats. Rows that share a ``doc_id`` count as one document.
    """
    lines = document_lines(docs)
    classes = saved(spark, lines.where("line != ''").groupBy("line").agg(F.min("place").alias("place"), F.count("*").alias("n"))
                    .withColumns({"id": F.xxhash64("line"), "letters": letter_counts(F.col("line"))}), "line-classes", "zstd")
    links = saved(spark, line_links(spark, classes), "line-links")
    both = links.select(F.col("a").alias("id"), (F.col("place_b") < F.col("place_a")).alias("later")).union(
        links.select(F.col("b").alias("id"), (F.col("place_a") < F.col("place_b")).alias("later")))
    linked = both.groupBy("id").agg(F.count("*").alias("links"), F.max("later").alias("later"))
    facts = saved(spark, classes.select("id", F.col("place").alias("first"), "n").join(linked, "id", "left")
                  .where("n > 1 or links > 0"), "line-repeats").drop("n")
    found = lines.select("doc_id", "line_no", "place", F.xxhash64("line").alias("id")).join(facts, "id", "left")
    repeats = F.coalesce(F.col("later"), F.lit(False)) | (F.col("place") > F.col("first"))
    return found.groupBy("doc_id").agg(
        F.count("*").alias("n_lines"), F.coalesce(F.sum("links"), F.lit(0)).alias("n_links"),
        F.array_sort(F.collect_list(F.when(repeats, F.col("line_no")))).alias("repeated"))


def drop_repeated_lines(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """``docs`` with the repeated lines cut from ``text``; all columns stay."""
    found = repeats.select(F.col("doc_id").alias("_doc"), F.col("repeated").alias("_repeated"))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(F.col("_repeated"), i))
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("_doc")), "left") \
        .withColumn("text", F.when(F.size("_repeated") > 0, F.array_join(kept, "\n")).otherwise(F.col("text"))) \
        .select(*docs.columns)


def document_line_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """The repeated lines of every document."""
    return repeated_lines(spark, read_table(spark, folder, "documents"))
