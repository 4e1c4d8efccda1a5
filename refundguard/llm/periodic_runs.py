"""Stretches of words that repeat themselves, and texts without the repeats.

A run is a stretch of words with period q: words q apart are the same, and no
neighbouring word continues it. Runs come from the suffixes of a text, joined into
classes by decreasing length of their common beginnings (LCP), as Kruskal's method
joins trees. Each class keeps its places in order. If two places become neighbours
when two classes join, they are a distance q apart and share exactly LCP words; if
q is no more than that, they start a run of q + LCP words.

Suffixes are only sorted where a run can be. Every five words in a run recur q
words away, so all other words are left out first.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refundguard.llm.tables import read_table

# A run repeats at least this often and has at least this many words.
MIN_REPEATS, MIN_WORDS = 4, 6
_GRAM = 5
_SLICE_WORDS = 500_000
_STEP, _ODD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)

RUNS = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")]))


def _sections(inside: np.ndarray, section: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each unbroken stretch of ``inside`` within one section."""
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | (section[1:] != section[:-1])
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | (section[1:] != section[:-1])
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def possible_stretches(codes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches that together hold all runs: begins and ends.

    ``text`` tells which text each word belongs to. Five words that recur nowhere
    near, measured by the stretch around them, are in no run.
    """
    n = len(codes)
    grams = np.flatnonzero(text[_GRAM - 1:] == text[:n - _GRAM + 1]) if n >= _GRAM else np.zeros(0, np.int64)
    mixed = text[grams].astype(np.uint64) * _STEP
    for k in range(_GRAM):
        mixed = (mixed ^ codes[grams + k]) * _ODD
        mixed ^= mixed >> np.uint64(29)
    # Equal hashes side by side, in order of place. A chance match only keeps words in.
    bits = np.uint64(n.bit_length())
    keys = np.sort((mixed >> bits << bits) | grams.astype(np.uint64))
    places = (keys & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    apart = np.where(np.diff(keys >> bits) == 0, np.diff(places), n) if n else places
    nearest = np.full(n, n)
    np.minimum.at(nearest, places[1:], apart)
    np.minimum.at(nearest, places[:-1], apart)
    kept = np.flatnonzero(nearest < n)
    while True:
        covered = np.zeros(n + _GRAM, dtype=np.int64)
        np.add.at(covered, kept, 1)
        np.add.at(covered, kept + _GRAM, -1)
        begins, ends = _sections(np.cumsum(covered)[:n] > 0, text)
        length = (ends - begins)[np.searchsorted(begins, kept, "right") - 1]
        near = (nearest[kept] * MIN_REPEATS <= length) & (length >= MIN_WORDS)
        if near.all():
            return begins, ends
        kept = kept[near]


def suffix_order(codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and how many words each shares with the one before.

    ``ends`` gives for each place where its section ends; suffixes end there too,
    and those of different sections share nothing.
    """
    n, reach, ranks = len(codes), 1, []
    rank = np.unique(ends * np.int64(codes.max() + 1) + codes, return_inverse=True)[1]
    while True:
        ranks.append(rank.astype(np.int32))
        if rank.max() == n - 1:
            break
        ahead = np.arange(n) + reach
        follow = np.where(ahead < ends, rank[np.minimum(ahead, n - 1)] + 1, 0)
        rank = np.unique(rank * np.int64(n + 1) + follow, return_inverse=True)[1]
        reach *= 2
    order = np.argsort(rank)
    one, other = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(n, dtype=np.int64)
    stop, others_stop = ends[one], ends[other]
    for level in range(len(ranks) - 1, -1, -1):
        inside = (one < stop) & (other < others_stop)
        same = inside & (ranks[level][np.minimum(one, n - 1)] == ranks[level][np.minimum(other, n - 1)])
        step = same.astype(np.int64) << level
        one, other = one + step, other + step
        shared[1:] += step
    return order, shared


def runs_by_class(codes: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int]]:
    """``start, length, period`` of all runs in sections of words."""
    order, shared = suffix_order(codes, ends)
    # A run of q + LCP words needs an LCP of at least 3 q, and of 5 for one word.
    joins = np.flatnonzero(shared >= max(MIN_WORDS - 1, MIN_REPEATS - 1))
    joins = joins[np.argsort(-shared[joins], kind="stable")]
    begins = np.append(True, ends[1:] != ends[:-1])
    places, word, opens = order.tolist(), codes.tolist(), begins.tolist()
    leader: dict[int, int] = {}
    members: dict[int, list[int]] = {}
    found = []

    def top(i: int) -> int:
        root = i
        while (up := leader.get(root, root)) != root:
            root = up
        while i != root:
            leader[i], i = root, leader.get(i, i)
        return root

    def neighbours(i: int, j: int, lcp: int) -> None:
        q = j - i
        if lcp >= (MIN_REPEATS - 1) * q and q + lcp >= MIN_WORDS and (opens[i] or word[i - 1] != word[j - 1]):
            found.append((i, q + lcp, q))

    for at, lcp in zip(joins.tolist(), shared[joins].tolist(), strict=True):
        one, other = top(at - 1), top(at)
        large, small = (members.pop(i, None) or [places[i]] for i in (one, other))
        if len(large) < len(small):
            large, small, one, other = small, large, other, one
        last = -1
        for k, place in enumerate(small):
            i = bisect_left(large, place)
            if i and large[i - 1] != last:
                neighbours(large[i - 1], place, lcp)
            if i < len(large) and (k + 1 == len(small) or large[i] < small[k + 1]):
                neighbours(place, large[i], lcp)
            large.insert(i, place)
            last = place
        leader[other], members[one] = one, large
    return found


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """All runs of each text (a list of words), by start, then period."""
    ids: defaultdict[bytes, int] = defaultdict(lambda: len(ids))
    sizes = np.array([len(words) for words in texts], dtype=np.int64)
    codes = np.array([ids[w] for words in texts for w in words], dtype=np.uint64)
    text, first = np.repeat(np.arange(len(texts)), sizes), np.cumsum(sizes) - sizes
    begins, ends = possible_stretches(codes, text)
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not len(begins):
        return out
    lengths = ends - begins
    offset = np.repeat(begins - np.cumsum(lengths) + lengths, lengths)
    where = np.arange(lengths.sum()) + offset
    for start, length, period in sorted(runs_by_class(codes[where].astype(np.int64), np.repeat(np.cumsum(lengths), lengths)),
                                        key=lambda run: (run[0], run[2])):
        owner = text[where[start]]
        out[owner].append((int(where[start] - first[owner]), length, period))
    return out


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by spaces, each run cut down to its first period."""
    if runs:
        dropped = np.zeros(len(words), dtype=bool)
        for start, length, period in runs:
            dropped[start + period:start + length] = True
        words = [w for w, gone in zip(words, dropped.tolist(), strict=True) if not gone]
    return b" ".join(words).decode("utf-8", "replace")


@F.pandas_udf(T.StructType([T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())]))
def _runs_and_rest(texts: pd.Series) -> pd.DataFrame:
    rows, words, held = [], [], 0
    for i, text in enumerate(texts):
        words.append((text or "").encode("utf-8", "replace").split())
        held += len(words[-1])
        if held >= _SLICE_WORDS or i == len(texts) - 1:
            rows += [(runs, collapse(w, runs)) for w, runs in zip(words, find_runs(words), strict=True)]
            words, held = [], 0
    return pd.DataFrame({"runs": [[dict(zip(("start", "length", "period"), r, strict=True)) for r in runs] for runs, _ in rows],
                         "collapsed": [rest for _, rest in rows]})


def with_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``runs``, an array of ``start, length, period`` counted in
    words from 0, and ``collapsed``, the text without the repeats.

    Words are separated by ASCII white space. A null text has no words, so no
    runs and an empty ``collapsed``. Columns of these names are replaced.
    """
    both = docs.select(F.struct("*").alias("doc"), _runs_and_rest(F.col(text)).alias("found"))
    return both.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c not in ("runs", "collapsed")],
                       "found.runs", "found.collapsed")


def strongest(runs: Column) -> Column:
    """The run that repeats most often; ties go to the smaller start, then period."""
    return F.array_max(F.transform(runs, lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"),
        r["length"].alias("length"))))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the strongest one, and digests of all
    runs and of the collapsed text."""
    found = with_runs(docs.select("doc_id", "text")).select("doc_id", "runs", "collapsed", strongest(F.col("runs")).alias("top"))
    listed = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    period = -F.col("top.shorter")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.before")).alias("start"),
        F.col("top.length").alias("length"), period.alias("period"),
        F.call_function("div", F.col("top.length") * 1000, period).alias("exponent_milli"),
        F.sha2(F.array_join(listed, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def document_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The periodic runs of every document."""
    return run_digests(read_table(spark, folder, "documents"))
