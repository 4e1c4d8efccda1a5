"""Document fingerprints by one-permutation MinHash.

Every shingle of five words is hashed once; the top bits of the hash choose
one of ``BINS`` bins, and each bin keeps its smallest hash. An empty bin takes
the value of a filled one, found by trying bins in an order of its own, so the
share of equal bins still estimates the similarity of two shingle sets. Only
the lowest ``BITS`` bits of each bin are stored, packed into 64-bit integers;
``likeness`` corrects for bins that agree by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refundguard.llm.expressions import let
from refundguard.llm.tables import read_table, text_or_empty

SHINGLE_WORDS = 5
BINS = 256
BITS = 4
_TRIES = 8
_BIN_SHIFT = 63 - (BINS.bit_length() - 1)
_VALUE = (1 << _BIN_SHIFT) - 1
_PER_WORD = 64 // BITS


def shingle_hashes(text: Column) -> Column:
    """Hashes of all runs of five words; a shorter text is one shingle."""
    hashed = F.transform(F.split(F.trim(text), r"\s+"), lambda w: F.xxhash64(w))
    return let(hashed, lambda h: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(h) - SHINGLE_WORDS, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(SHINGLE_WORDS)])))


def _bin_of(value: Column) -> Column:
    return F.shiftright(value, _BIN_SHIFT)


def _is_empty(value: Column) -> Column:
    return value.bitwiseAND(_VALUE) == _VALUE


def _smallest_per_bin(hashes: Column) -> Column:
    """One value per bin in bin order. A mark with the largest value a bin can
    hold is added to each, and is what is left in the empty ones."""
    marks = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)),
                        lambda b: F.shiftleft(b.cast("long"), _BIN_SHIFT).bitwiseOR(_VALUE))
    placed = F.transform(hashes, lambda h: F.shiftrightunsigned(h, 1))
    return let(F.sort_array(F.concat(placed, marks)), lambda s: F.filter(
        s, lambda value, i: (i == 0) | (_bin_of(value) != _bin_of(F.get(s, i - 1)))))


def _fill_empty(bins: Column) -> Column:
    """Each empty bin tries a few bins by hash, then takes the filled bin that
    comes first in its own hashed order."""
    def attempt(all_bins: Column, i: Column, n: int) -> Column:
        tried = F.get(all_bins, F.pmod(F.xxhash64(i, F.lit(n)), F.lit(BINS)).cast("int"))
        return F.when(~_is_empty(tried), tried)

    def first_filled(filled: Column, i: Column) -> Column:
        return F.array_min(F.transform(
            filled, lambda v: F.struct(F.xxhash64(i, _bin_of(v)).alias("order"), v.alias("value"))))["value"]

    return let(bins, lambda b: let(F.filter(b, lambda v: ~_is_empty(v)), lambda filled: F.transform(
        b, lambda value, i: F.when(~_is_empty(value), value).otherwise(
            F.coalesce(*[attempt(b, i, n) for n in range(_TRIES)], first_filled(filled, i))))))


def fingerprint(text: Column) -> Column:
    """Packed fingerprint (``array<long>``) of a text; equal texts have equal
    ones. A null text counts as empty, and an empty text as one empty word."""
    digits = F.transform(_fill_empty(_smallest_per_bin(shingle_hashes(F.coalesce(text, F.lit(""))))),
                         lambda v: v.bitwiseAND((1 << BITS) - 1))
    return let(digits, lambda d: F.transform(
        F.sequence(F.lit(1), F.lit(BINS), F.lit(_PER_WORD)),
        lambda first: F.aggregate(F.slice(d, first, _PER_WORD), F.lit(0).cast("long"),
                                  lambda word, digit: F.shiftleft(word, BITS).bitwiseOR(digit))))


def as_text(packed: Column) -> Column:
    """The fingerprint as a hexadecimal string."""
    return F.array_join(F.transform(packed, lambda w: F.lpad(F.lower(F.hex(w)), 16, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """Estimated similarity of two shingle sets, 0 to 1, from fingerprints."""
    lowest = sum(1 << (BITS * i) for i in range(_PER_WORD))

    def differing(a: Column, b: Column) -> Column:
        return let(a.bitwiseXOR(b), lambda x: F.bit_count(
            x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseOR(F.shiftrightunsigned(x, 2))
            .bitwiseOR(F.shiftrightunsigned(x, 3)).bitwiseAND(F.lit(lowest))))

    unequal = F.aggregate(F.zip_with(one, other, differing), F.lit(0), lambda n, x: n + x)
    by_chance = 2.0 ** -BITS
    return F.greatest(F.lit(0.0), ((1 - unequal / BINS) - by_chance) / (1 - by_chance))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, fingerprint`` of every document."""
    return read_table(spark, folder, "documents").select("doc_id", as_text(fingerprint(text_or_empty())).alias("fingerprint"))
