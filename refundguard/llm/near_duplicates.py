"""Near-duplicate documents by BagMinHash.

A document is a bag of five-word shingles; two documents are near-duplicates
if their bags' weighted Jaccard similarity (shared over combined counts) is at
least ``SIMILARITY``. For each shingle, Poisson processes send points to random
components of a signature; each component keeps its earliest point. Counts are
cut into ranges 1, 2, 3-4, 5-8 and so on, each with a process as fast as it is
wide, and a point counts if its place in the range is within the document's
count. Two signatures then agree in a component with exactly the probability
of their bags' similarity. Points come in order of time, so a process stops as
soon as it can no longer win a component.

Documents that share a bucket, an equal band of their signatures, are candidates.
Buckets with the same most connected member are searched together, as they hold
much the same documents. Linked documents form a class, named by its smallest
``doc_id``.

A class needs only enough links to hold together. A search compares one document
at a time with all others and ends when the documents not yet compared are all in
one class: every pair is then compared or in the same class already.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundguard.llm.tables import pass_few_rows, read_table, saved, text_or_empty

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 24, 6
_COMPONENTS = BANDS * BAND_ROWS
_SLICE_WORDS = 100_000
_PART_WORDS = 200_000
_LINKS = 10_000
_KEPT_WORDS = 200_000
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MASK = (1 << 64) - 1
_ODD = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * _ODD[0]
    x = (x ^ (x >> np.uint64(27))) * _ODD[1]
    return x ^ (x >> np.uint64(31))


def _unit(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)) * 2.0 ** -53


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= _KEPT_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def shingles(words: list[list[str]], hashes: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of a slice of texts: place of the text, hash, count.

    A text of fewer than five words is one shingle; one without words has none.
    """
    counts = np.array([len(w) for w in words], dtype=np.int64)
    padded = np.maximum(counts, SHINGLE_WORDS)
    begins = np.cumsum(padded) - padded
    codes = np.zeros(padded.sum() + SHINGLE_WORDS, dtype=np.uint64)
    flat = np.array([hashes[w] for ws in words for w in ws], dtype=np.uint64)
    owner = np.repeat(np.arange(len(words)), counts)
    codes[np.arange(len(flat)) + (begins - np.cumsum(counts) + counts)[owner]] = flat
    runs = np.zeros(padded.sum(), dtype=np.uint64)
    for i in range(SHINGLE_WORDS):
        runs = _mixed(runs + codes[i:i + len(runs)] + _STEP)
    per_text = np.where(counts > 0, padded - SHINGLE_WORDS + 1, 0)
    text = np.repeat(np.arange(len(words)), per_text)
    runs = runs[np.arange(len(text)) + (begins - np.cumsum(per_text) + per_text)[text]]
    order = np.lexsort((runs, text))
    text, runs = text[order], runs[order]
    first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (runs[1:] != runs[:-1]))[:len(text)])
    return text[first], runs[first], np.diff(np.append(first, len(text)))


def signatures(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, texts: int) -> np.ndarray:
    """Earliest point of each component, one row per text; infinite throughout
    for a text without shingles."""
    earliest = np.full((texts, _COMPONENTS), np.inf)
    streams = []
    low, width = 0, 1
    while len(text):
        seed = _mixed(shingle + np.uint64((low + 1) * int(_STEP) & _MASK))  # its own for each range
        streams.append((text, seed, np.full(len(text), low), np.full(len(text), width), count))
        low, width = low + width, max(low + width, 1)
        more = count > low
        text, shingle, count = text[more], shingle[more], count[more]
    if not streams:
        return earliest
    text, seed, low, width, count = (np.concatenate(x) for x in zip(*streams, strict=True))
    time = np.zeros(len(text))
    flat = earliest.reshape(-1)
    while len(text):
        seed = seed + _STEP
        draw = _mixed(seed)
        time = time - np.log1p(-_unit(draw)) / width
        spot = _mixed(draw ^ _STEP)
        place = low + (_unit(_mixed(spot)) * width).astype(np.int64)
        valid = place < count
        at = text * _COMPONENTS + (spot % np.uint64(_COMPONENTS)).astype(np.int64)
        np.minimum.at(flat, at[valid], time[valid])
        running = time < earliest.max(axis=1)[text]
        text, seed, low, width, count, time = (x[running] for x in (text, seed, low, width, count, time))
    return earliest


def band_keys(signature: np.ndarray) -> np.ndarray:
    bits = signature.view(np.uint64).reshape(len(signature), BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bits.shape[:2])
    for row in range(BAND_ROWS):
        keys = _mixed(keys + bits[:, :, row] + _STEP)
    return keys.view(np.int64)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = _WordHashes()
    for batch in batches:
        words, start, held = [], 0, 0
        for i in range(batch.num_rows):
            words.append(batch["text"][i].as_py().lower().split())
            held += len(words[-1])
            if held >= _SLICE_WORDS or i == batch.num_rows - 1:
                keys = band_keys(signatures(*shingles(words, hashes), len(words)))
                lists = [k if w else [] for k, w in zip(keys, words, strict=True)]
                part = batch.slice(start, len(words))
                yield pa.record_batch({"doc_id": part["doc_id"], "copy_a": part["copy_a"], "copy_b": part["copy_b"],
                                       "words": pa.array([len(w) for w in words], pa.int64()),
                                       "bands": pa.array(lists, pa.list_(pa.int64()))})
                words, start, held = [], i + 1, 0


def bag(text: str) -> Counter:
    words = text.lower().split()
    if len(words) < SHINGLE_WORDS:
        return Counter([tuple(words)] if words else [])
    return Counter(zip(*[words[i:] for i in range(SHINGLE_WORDS)], strict=False))


def similarity(one: Counter, other: Counter) -> float:
    """Weighted Jaccard similarity of two bags."""
    shared = sum((one & other).values())
    return shared / max(one.total() + other.total() - shared, 1)


def connecting_links(texts: list[str], hashes: dict[str, int]) -> list[tuple[int, int]]:
    """Places of similar texts, just enough pairs to connect all texts that any
    pairs of similar ones connect."""
    text, shingle, count = shingles([t.lower().split() for t in texts], hashes)
    begins = np.searchsorted(text, np.arange(len(texts) + 1))
    total = np.bincount(text, count, len(texts))
    _, code, holders = np.unique(shingle, return_inverse=True, return_counts=True)
    by_code, starts = np.argsort(code, kind="stable"), np.cumsum(holders) - holders
    # Texts whose shingles are common here come first, as they tend to link most others.
    common = np.bincount(text, count * holders[code], len(texts)) / np.maximum(total, 1)
    waiting = np.argsort(-common, kind="stable")
    label, links, one = np.arange(len(texts)), [], waiting[0]
    while True:
        own = slice(begins[one], begins[one + 1])
        held = holders[code[own]]
        at = by_code[np.repeat(starts[code[own]] - np.cumsum(held) + held, held) + np.arange(held.sum())]
        shared = np.bincount(text[at], np.minimum(count[at], np.repeat(count[own], held)), len(texts))
        near = shared / np.maximum(total + total[one] - shared, 1) >= SIMILARITY
        joined, members = np.unique(np.where(near, label, label[one]), return_index=True)
        links += [(int(one), int(m)) for m in members[joined != label[one]]]
        label[np.isin(label, joined)] = label[one]
        waiting = waiting[waiting != one]
        apart = waiting[label[waiting] != np.argmax(np.bincount(label[waiting], minlength=1))]
        if not len(apart):
            return links
        one = apart[0]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes, links = _WordHashes(), []
    rows = (row for b in batches for row in zip(*(b[c].to_pylist() for c in ("search", "id", "text")), strict=True))
    packed = lambda: pa.record_batch({"a": pa.array([a for a, _ in links], pa.int64()),
                                      "b": pa.array([b for _, b in links], pa.int64())})
    for _, group in groupby(rows, itemgetter(0)):
        _, ids, texts = zip(*group, strict=True)
        links += [(ids[a], ids[b]) for a, b in connecting_links(texts, hashes)]
        if len(links) >= _LINKS:
            yield packed()
            links = []
    yield packed()


def _searches(spark: SparkSession, members: DataFrame, part_words: int) -> DataFrame:
    """``search, id``: the documents to search together, from the ``key, id,
    words, n`` of the buckets' members.

    Every two documents of a bucket meet in a search. If the documents of one
    have more than ``part_words`` words, they are dealt into parts, and every
    two parts are searched by themselves.
    """
    met = members.groupBy("id").agg(F.sum("n").alias("met"))
    central = members.join(met, "id").groupBy("key").agg(
        F.max(F.struct("met", F.xxhash64("id"), "id"))["id"].alias("central"))
    together = saved(spark, members.join(central, "key").select("central", "id", "words").distinct(), "near-together")
    sizes = together.groupBy("central").agg(
        F.least(F.count("*"), F.ceil(F.sum("words") / part_words)).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id"), "parts").cast("int")
    others = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), F.col("part")))
    return together.join(sizes, "central").withColumn("part", part).withColumn("other", F.explode(others)) \
        .select(F.xxhash64("central", F.least("part", "other"), F.greatest("part", "other")).alias("search"), "id")


def _linked_classes(spark: SparkSession, members: DataFrame, texts: DataFrame, part_words: int) -> DataFrame:
    """``id, class_id`` of the linked documents among the members of the buckets."""
    found = _searches(spark, members, part_words).join(texts, "id").repartition("search").sortWithinPartitions("search") \
        .select("search", "id", "text").mapInArrow(_search, "a long, b long").where("a != b")
    return connected(spark, saved(spark, found, "near-links"))


def connected(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``id, class_id``: every linked id with the smallest id it is connected
    to. Each pass takes the smallest label among the neighbours, then the
    label of that label, so long chains shorten quickly."""
    edges = saved(spark, links.select("a", "b").union(links.select("b", "a")).distinct(), "class-edges")
    labels = edges.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("id"), F.least("a", "m").alias("label"))
    labels = saved(spark, labels, "class-labels")
    while True:
        near = edges.join(labels, edges["b"] == labels["id"]).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, labels["id"] == near["a"]) \
            .select("id", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("id").alias("label"), F.col("label").alias("further"))
        passed = saved(spark, lower.join(jump, "label", "left").select(
            "id", "old", F.least("label", "further").alias("label")), "class-labels")
        labels = passed.select("id", "label")
        if passed.where("old != label").isEmpty():
            return labels.withColumnRenamed("label", "class_id")


def near_duplicate_classes(spark: SparkSession, docs: DataFrame, part_words: int = _PART_WORDS) -> DataFrame:
    """``doc_id, class_id`` of every document, and ``copies``, the number of
    documents with exactly its text.

    Equal texts always share a class, empty and null ones too. Rows with a
    null ``doc_id`` belong to the class of their text, if others have it, and
    otherwise to none (null).
    """
    pass_few_rows(spark)
    text = text_or_empty()
    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("copy_a"),
                        F.xxhash64(F.lit(1), text).alias("copy_b"))
    signed = saved(spark, known.mapInArrow(
        _signed, "doc_id long, copy_a long, copy_b long, words long, bands array<long>"), "near-signatures")
    copies = ["copy_a", "copy_b"]
    groups = signed.groupBy(*copies).agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    groups = saved(spark, groups, "near-copies")
    firsts = groups.where("id is not null")
    members = signed.withColumnRenamed("doc_id", "id").join(firsts, ["id", *copies], "left_semi") \
        .select(F.explode("bands").alias("key"), "id", "words").distinct()
    buckets = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = saved(spark, members.join(buckets, "key"), "near-members")
    wanted = saved(spark, members.select("id").distinct(), "near-candidates")
    texts = saved(spark, known.select(F.col("doc_id").alias("id"), "text").join(wanted, "id", "left_semi"), "near-texts")
    classes = _linked_classes(spark, members, texts, part_words)
    named = groups.join(classes, "id", "left").select(*copies, "copies", F.coalesce("class_id", "id").alias("class_id"))
    return signed.select("doc_id", *copies).join(named, copies).select("doc_id", "class_id", "copies")


def keep_one_per_class(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class of near-duplicates, the one
    with the smallest ``doc_id``; all columns stay. Documents without an id or
    a class stay too."""
    extra = near_duplicate_classes(spark, docs).where("doc_id != class_id").select("doc_id").distinct()
    return docs.join(saved(spark, extra, "near-removed"), "doc_id", "left_anti").select(*docs.columns)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark, read_table(spark, folder, "documents"))
