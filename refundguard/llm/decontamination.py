"""Benchmark decontamination with suffix arrays over the training text.

Training text is cut into shards of whole documents. Each shard gets a suffix
array of its words; every distinct suffix of the benchmark items, cut to the
window, is looked up in it by binary search. Where one occurs, the match is
followed to its end. Documents with a match are removed.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in
lower case. A match has at least ``WINDOW`` words, or a whole item when the
item is shorter.

The benchmark is searched for one bounded block after the other, with one pass
over the documents for each. Work and memory grow with the words of a shard and
a block, not with the pairs of equal passages in them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refundguard.llm.tables import pass_few_rows, read_table, saved

WINDOW = 10
SHARD_WORDS = 1_000_000
BLOCK_BYTES = 16_000_000
PAIRS_AT_ONCE = 4_000_000

_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
    for c in range(256)
)

_MATCH_SCHEMA = "n_words long, n_hit long, item_ids array<long>, first_words array<long>, match_words array<long>"


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


def _ranges(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``first, first + 1, ...`` of each range, one range after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - firsts, counts)


class TestSuffixes:
    """The distinct suffixes, cut to the window, of a block of benchmark items.

    ``codes`` numbers the distinct words from 1; 0 stands for any other word and
    ends an item. Suffixes are packed, several words to an integer, with a lower
    and an upper bound so that an item shorter than the window matches as a prefix.
    """

    def __init__(self, items: list[tuple[int | None, str | None]], window: int):
        texts = [(-1 if item is None else item, found) for item, text in items if (found := words(text))]
        sizes = np.array([len(found) for _, found in texts], dtype=np.int64)
        codes: dict[bytes, int] = {}
        self.codes, self.window = codes, window
        self.items = np.array([item for item, _ in texts], dtype=np.int64)
        self.text = np.fromiter(
            (0 if w is None else codes.setdefault(w, len(codes) + 1) for _, found in texts for w in (*found, None)),
            dtype=np.int64, count=int(sizes.sum()) + len(texts))
        self.bits = max(1, len(codes).bit_length())
        self.per_key = 63 // self.bits

        counts = np.maximum(sizes - window, 0) + 1
        owner = np.repeat(np.arange(len(texts)), counts)
        places = _ranges(np.cumsum(sizes + 1) - sizes - 1, counts)
        length = np.minimum(sizes, window)[owner]
        low = self.pack(self.text, places, length, 0)
        order = np.lexsort((owner, length, *low[::-1]))
        owner, self.places, length = owner[order], places[order], length[order]
        changes = lambda values: np.append(True, values[1:] != values[:-1])[:len(values)]
        fresh = np.logical_or.reduce([changes(v) for v in (length, *(k[order] for k in low))])
        self.length, self.low = length[fresh], [k[order][fresh] for k in low]
        # Where each suffix occurs in the items, and in which items.
        self.first_place = np.flatnonzero(fresh)
        self.n_places = np.diff(np.append(self.first_place, len(fresh)))
        once = fresh | changes(owner)
        self.owner, self.first_owner = owner[once], np.flatnonzero(fresh[once])
        self.n_owners = np.diff(np.append(self.first_owner, len(self.owner)))
        self.high = self.pack(self.text, self.places[self.first_place], self.length, (1 << self.bits) - 1)

    def pack(self, text: np.ndarray, places: np.ndarray, length: np.ndarray | int, filling: int) -> list[np.ndarray]:
        """Integer keys that order the words from each place on; those after
        ``length`` words count as ``filling``."""
        keys = []
        for first in range(0, self.window, self.per_key):
            key = np.zeros(len(places), dtype=np.int64)
            for i in range(first, min(first + self.per_key, self.window)):
                word = text[np.minimum(places + i, len(text) - 1)]
                key = (key << self.bits) | np.where(i < length, word, filling)
            keys.append(key)
        return keys


def _search(keys: list[np.ndarray], wanted: list[np.ndarray], after: bool) -> np.ndarray:
    """Binary search of every wanted row at once: the first place in the
    sorted ``keys`` that is not below it, or the first above it (``after``)."""
    low = np.zeros(len(wanted[0]), dtype=np.int64)
    high = np.full(len(wanted[0]), len(keys[0]), dtype=np.int64)
    while (open_ := low < high).any():
        middle = np.minimum((low + high) // 2, len(keys[0]) - 1)
        left = np.full(len(low), after)
        for key, want in zip(reversed(keys), reversed(wanted), strict=True):
            found = key[middle]
            left = np.where(found == want, left, found < want)
        low = np.where(open_ & left, middle + 1, low)
        high = np.where(open_ & ~left, middle, high)
    return low


def _covered(firsts: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in any of the ranges."""
    return np.cumsum(np.bincount(firsts, minlength=size + 1) - np.bincount(firsts + counts, minlength=size + 1))[:size] > 0


def _stretches(text: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words ``inside``, with a -1 after each stretch of them, and their places."""
    places = np.flatnonzero(inside | np.append(False, inside[:-1]))
    return np.where(inside[places], text[places], -1), places


def _longest_common(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For each place in ``one``, how many words from there on also occur in
    ``other``. A -1 in either equals nothing.

    Both get a common suffix array, sorted by 1, 2, 4, ... words; the longest
    match of a suffix is with its nearest neighbour from ``other``.
    """
    text = np.concatenate([one, other])
    ends = np.flatnonzero(text < 0)
    text[ends] = -1 - np.arange(len(ends))
    ranks = [np.unique(text, return_inverse=True)[1].astype(np.int32)]
    while ranks[-1].max() + 1 < len(text):
        rank, step = ranks[-1].astype(np.int64), 1 << (len(ranks) - 1)
        later = np.zeros(len(text), dtype=np.int64)
        later[:-step] = rank[step:] + 1
        ranks.append(np.unique(rank * (len(text) + 1) + later, return_inverse=True)[1].astype(np.int32))
    order = np.argsort(ranks[-1])
    number, from_other = np.arange(len(text)), order >= len(one)
    before = np.maximum.accumulate(np.where(from_other, number, -1))
    after = np.minimum.accumulate(np.where(from_other, number, len(text))[::-1])[::-1]
    longest = np.zeros(len(text), dtype=np.int64)
    for neighbour in (before, after):
        able = np.flatnonzero(~from_other & (neighbour >= 0) & (neighbour < len(text)))
        a, b = order[able], order[neighbour[able]]
        common = np.zeros(len(able), dtype=np.int64)
        for level in reversed(range(len(ranks))):
            common += (ranks[level][a + common] == ranks[level][b + common]).astype(np.int64) << level
        longest[a] = np.maximum(longest[a], common)
    return longest[:len(one)]


def search_shard(shard: np.ndarray, ends: np.ndarray, tests: TestSuffixes) -> tuple[np.ndarray, ...]:
    """Verbatim matches in a shard of word codes, whose documents end with a 0 at
    ``ends``: first word and length of each longest match, then the pairs of
    document and item that share a suffix."""
    nothing = (np.zeros(0, dtype=np.int64),) * 4
    if not len(tests.length):
        return nothing
    # Words known to the tests from each place on; shorter runs hold no match.
    stops = np.flatnonzero(shard == 0)
    place = np.arange(len(shard))
    starts = np.flatnonzero(stops[np.searchsorted(stops, place)] - place >= tests.length.min())
    keys = tests.pack(shard, starts, tests.window, 0)
    order = np.lexsort(keys[::-1])
    suffixes, keys = starts[order], [k[order] for k in keys]
    if not len(starts):
        return nothing
    first, last = _search(keys, tests.low, False), _search(keys, tests.high, True)
    found = np.flatnonzero(last > first)
    if not len(found):
        return nothing
    hits = (last - first)[found]
    test, at = np.repeat(found, hits), suffixes[_ranges(first[found], hits)]

    reach = np.zeros(len(shard), dtype=np.int64)
    for length in np.unique(tests.length[found]):
        reach[at[tests.length[test] == length]] = length
    begins = np.flatnonzero(reach)
    text, places = _stretches(shard, _covered(begins, reach[begins], len(shard)))
    n_places = tests.n_places[found]
    in_items = _covered(tests.places[_ranges(tests.first_place[found], n_places)],
                        np.repeat(tests.length[found], n_places), len(tests.text))
    common = _longest_common(text, _stretches(tests.text, in_items)[0])[np.searchsorted(places, begins)]
    length = np.where(common >= tests.window, common, reach[begins])
    # A match that ends where an earlier one does is part of it.
    until = np.maximum.accumulate(begins + length)
    longest = np.append(True, until[1:] > until[:-1])

    pairs = np.unique(np.searchsorted(ends, at) * len(tests.length) + test)
    document, test = np.divmod(pairs, len(tests.length))
    counts = tests.n_owners[test]
    owned = []
    for part in np.split(np.arange(len(pairs)), np.flatnonzero(np.diff(np.cumsum(counts) // PAIRS_AT_ONCE)) + 1):
        owner = tests.owner[_ranges(tests.first_owner[test[part]], counts[part])]
        owned.append(np.unique(np.repeat(document[part], counts[part]) * len(tests.items) + owner))
    document, owner = np.divmod(np.unique(np.concatenate(owned)), len(tests.items))
    return begins[longest], length[longest], document, tests.items[owner]


def _shards(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    shard, size = [], 0
    for text in texts:
        found = words(text)
        if shard and size + len(found) > SHARD_WORDS:
            yield shard
            shard, size = [], 0
        shard.append(found)
        size += len(found)
    if shard:
        yield shard


def _match_shard(shard: list[list[bytes]], tests: TestSuffixes) -> pd.DataFrame:
    counts = np.array([len(d) for d in shard], dtype=np.int64)
    ends = np.cumsum(counts + 1) - 1
    total = int(ends[-1]) + 1
    code = tests.codes.get
    coded = np.fromiter((code(w, 0) for d in shard for w in (*d, None)), dtype=np.int64, count=total)
    at, length, owner_of, items = search_shard(coded, ends, tests)
    hit = np.append(0, np.cumsum(_covered(at, length, total)))
    document = np.searchsorted(ends, at)
    split = lambda values, of: np.split(values, np.searchsorted(of, np.arange(1, len(shard))))
    return pd.DataFrame({
        "n_words": counts, "n_hit": hit[ends] - hit[ends - counts], "item_ids": split(items, owner_of),
        "first_words": split(at - (ends - counts)[document], document), "match_words": split(length, document),
    })


def matchers(spark: SparkSession, benchmark: DataFrame, window: int = WINDOW,
             block_bytes: int = BLOCK_BYTES) -> Iterator[Callable[[Column], Column]]:
    """For each block of the benchmark, a function of a text column that gives a
    struct: ``n_words``, ``n_hit`` (words inside a match), ``item_ids`` (items
    with a match; a null id is -1), and first word and length, in words, of each
    longest match. Null texts have no words.

    A block holds about ``block_bytes`` of text, or one longer item. It reaches
    driver and tasks only when it is asked for.
    """
    pass_few_rows(spark)
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where(F.col("text").isNotNull()).distinct()
    volume = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, math.ceil(volume / block_bytes))
    for b in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == b).collect()
        yield _matcher(spark.sparkContext.broadcast(TestSuffixes([tuple(r) for r in rows], window)))


def _matcher(tests: Broadcast) -> Callable[[Column], Column]:
    @F.pandas_udf(_MATCH_SCHEMA)
    def match(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [_match_shard(s, tests.value) for s in _shards(texts)]
            yield pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(
                {c.split()[0]: [] for c in _MATCH_SCHEMA.split(", ")})

    return match


def _together(one: Column, other: Column) -> Column:
    """The matches of two blocks as one struct."""
    both = lambda name: F.concat(one[name], other[name])
    spans = F.array_sort(F.arrays_zip(both("first_words").alias("first"), both("match_words").alias("words")))

    def add(seen: Column, span: Column) -> Column:
        end = span["first"] + span["words"]
        return F.struct(F.greatest(seen["end"], end).alias("end"),
                        (seen["n"] + F.greatest(F.lit(0), end - F.greatest(seen["end"], span["first"]))).alias("n"))

    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    return F.struct(
        one["n_words"].alias("n_words"), F.aggregate(spans, start, add)["n"].alias("n_hit"),
        F.array_distinct(both("item_ids")).alias("item_ids"),
        F.transform(spans, lambda s: s["first"]).alias("first_words"),
        F.transform(spans, lambda s: s["words"]).alias("match_words"))


def with_matches(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, output: str = "benchmark_matches",
                 window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with what ``matchers`` finds in all blocks, in the column ``output``;
    a column of that name is replaced."""
    found = None
    for match in matchers(spark, benchmark, window, block_bytes):
        if found is None:
            found = docs.withColumn(output, match(F.col("text")))
        else:
            found = saved(spark, found, "benchmark-matches")
            found = found.withColumn(output, _together(F.col(output), match(F.col("text"))))
    return found


def decontaminate(spark: SparkSession, docs: DataFrame, benchmark: DataFrame,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` without the documents that hold a verbatim benchmark passage;
    all columns stay."""
    for i, match in enumerate(matchers(spark, benchmark, block_bytes=block_bytes)):
        docs = (saved(spark, docs, "benchmark-free") if i else docs).where(match(F.col("text"))["n_hit"] == 0)
    return docs


def _item_digest(item_ids: Column) -> Column:
    names = F.transform(item_ids, lambda i: i.cast("string"))
    return F.sha2(F.array_join(F.array_sort(names), ","), 256)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much of it repeats benchmark items word for word."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = with_matches(spark, docs, read_table(spark, folder, "benchmark"), "m")
    return found.select(
        "doc_id", "m.n_words", "m.n_hit",
        F.size("m.item_ids").cast("long").alias("n_items"),
        _item_digest(F.col("m.item_ids")).alias("items_sha256"),
        (F.col("m.n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max("m.match_words"), F.lit(0)).alias("longest_match"),
    )
