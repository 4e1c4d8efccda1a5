"""Hard negatives for contrastive training, found by pruning on coordinates.

An anchor's positives are the rows of its own label most like it; its hard
negatives are rows of other labels almost as like it as a positive. Both are
searches for large inner products.

Rows are dealt into blocks, and each block is cut into buckets of similar vector
length. A bucket keeps every coordinate as a sorted list. For an anchor and the
least score that still matters, the longest vector of a bucket gives the least
cosine a row can have. That bounds each coordinate of the row to a range around
the anchor's own. The ranges of the anchor's largest coordinates are looked up in
the sorted lists, and only rows that are in all of them are scored.

Every anchor meets every block, so the search is exact. A block of anchors and a
block of rows are one task's work, whatever the size of the tables.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refundguard.llm.tables import saved

BLOCK_ROWS = 65_536
_BUCKET_ROWS = 1_024
_FOCUS = 4
_SLACK = 1e-6  # covers rounding in the bounds; exact scores decide

_FOUND = "anchor_id long, slot int, id long, score long"


def usable_rows(rows: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, vector`` with the components ``floor(scale * x)``.

    Rows with a null label or vector, or with a component that is null or not
    finite, are left out. A ``vec_id`` stands for one row: of several, the
    smallest by label and vector counts.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("long"))
    return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite) \
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"),
                                                                       whole.alias("vector")).alias("row")) \
        .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, short ones filled up with zeros."""
    array = column.combine_chunks()
    sizes = array.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(array), width), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = array.flatten().to_numpy(zero_copy_only=False)
    return out


def _width(column: pa.ChunkedArray) -> int:
    return pc.max(pc.list_value_length(column)).as_py() or 0


class Bucket:
    """Rows of similar length with their coordinates in sorted lists."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.vectors, self.longest = ids, labels, vectors, lengths.max()
        self.units = (vectors / np.maximum(lengths, 1e-300)[:, None]).T.copy()
        self.order = np.argsort(self.units, axis=1, kind="stable")
        self.sorted = np.take_along_axis(self.units, self.order, axis=1)

    def candidates(self, unit: np.ndarray, length: float, focus: np.ndarray, least: int) -> np.ndarray:
        """Places of the rows that may score ``least`` or more with an anchor."""
        everything = np.arange(len(self.ids))
        if least <= 0:
            return everything
        cosine = least / (length * self.longest) if length and self.longest else np.inf
        if cosine > 1 + _SLACK:
            return everything[:0]
        # Two unit vectors at an angle of at most ``open`` differ by no more in the angle to an axis.
        around, opened = np.arccos(unit[focus]), np.arccos(min(cosine, 1.0))
        low = np.cos(np.minimum(around + opened, np.pi)) - _SLACK
        high = np.cos(np.maximum(around - opened, 0.0)) + _SLACK
        ranges = [(np.searchsorted(self.sorted[f], a), np.searchsorted(self.sorted[f], b, "right"))
                  for f, a, b in zip(focus, low, high, strict=True)]
        tightest = min(range(len(focus)), key=lambda i: ranges[i][1] - ranges[i][0])
        places = self.order[focus[tightest], slice(*ranges[tightest])]
        for i, f in enumerate(focus):
            if i != tightest:
                values = self.units[f, places]
                places = places[(values >= low[i]) & (values <= high[i])]
        return places


def _buckets(rows: pa.Table, width: int) -> list[Bucket]:
    ids, labels = (rows[c].to_numpy() for c in ("vec_id", "label"))
    vectors = _matrix(rows["vector"], width)
    lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    return [Bucket(ids[part], labels[part], vectors[part], lengths[part])
            for part in np.split(order, range(_BUCKET_ROWS, len(order), _BUCKET_ROWS))]


def _best(ids: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores, ties by smaller id."""
    return np.lexsort((ids, -scores))[:most]


def _positives(anchor: dict, buckets: list[Bucket], search: Callable, most: int) -> list[tuple]:
    ids, scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), np.iinfo(np.int64).min
    for bucket in buckets:
        at = search(bucket, least)
        at = at[(bucket.labels[at] == anchor["label"]) & (bucket.ids[at] != anchor["vec_id"])]
        ids, scores = np.append(ids, bucket.ids[at]), np.append(scores, bucket.vectors[at] @ anchor["whole"])
        best = _best(ids, scores, most)
        ids, scores = ids[best], scores[best]
        if len(ids) == most:
            least = int(scores[-1])
    return [(0, i, s) for i, s in zip(ids.tolist(), scores.tolist(), strict=True)]


def _negatives(anchor: dict, buckets: list[Bucket], search: Callable, most: int, share: tuple[int, int]) -> list[tuple]:
    """Per positive score the ``most`` best rows of other labels in its range."""
    ranges = [(slot, -(-share[0] * s // share[1]), s) for slot, s in enumerate(anchor["positive_scores"]) if s >= 0]
    if not ranges:
        return []
    least, ids, scores = min(low for _, low, _ in ranges), [], []
    for bucket in buckets:
        at = search(bucket, least)
        at = at[bucket.labels[at] != anchor["label"]]
        found = bucket.vectors[at] @ anchor["whole"]
        ids.append(bucket.ids[at[found >= least]])
        scores.append(found[found >= least])
    ids, scores = np.concatenate(ids), np.concatenate(scores)
    order = _best(ids, scores, len(ids))
    ids, scores = ids[order], scores[order]
    out = []
    for slot, low, high in ranges:
        first, last = np.searchsorted(-scores, -high), np.searchsorted(-scores, -low, "right")
        part = slice(first, min(last, first + most))
        out += [(slot, i, s) for i, s in zip(ids[part].tolist(), scores[part].tolist(), strict=True)]
    return out


def _block_search(find: Callable) -> Callable:
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(rows):
            width = max(_width(anchors["vector"]), _width(rows["vector"]), 1)
            buckets, wholes = _buckets(rows, width), _matrix(anchors["vector"], width)
            for anchor, whole in zip(anchors.drop(["vector"]).to_pylist(), wholes, strict=True):
                length = float(np.sqrt((whole.astype(np.float64) ** 2).sum()))
                unit = np.clip(whole / max(length, 1e-300), -1.0, 1.0)
                focus = np.argsort(-np.abs(unit), kind="stable")[:_FOCUS]
                search = lambda bucket, least: bucket.candidates(unit, length, focus, least)
                found += [(anchor["vec_id"], *f) for f in find(anchor | {"whole": whole}, buckets, search)]
        columns = zip(*found, strict=True) if found else [()] * 4
        kinds = pa.int64(), pa.int32(), pa.int64(), pa.int64()
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["anchor_id", "slot", "id", "score"])
    return run


def _meet(anchors: DataFrame, rows: DataFrame, parts: tuple[int, int], find: Callable, most: int) -> DataFrame:
    """The best ``most`` finds of every anchor and slot over all blocks of rows."""
    theirs, ours = (F.sequence(F.lit(0), F.lit(n - 1)) for n in parts)
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    # Both sides come from one table; the aliases tell their columns apart.
    anchors = anchors.select(*[F.col(c).alias(c) for c in anchors.columns], block(parts[0]).alias("anchor_block")) \
        .withColumn("row_block", F.explode(ours))
    rows = rows.withColumn("row_block", block(parts[1])).withColumn("anchor_block", F.explode(theirs))
    keys = ["anchor_block", "row_block"]
    found = anchors.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(_block_search(find), _FOUND)
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(rows: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 5,
                   share: tuple[int, int] = (80, 100), block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Hard negatives of the anchors among ``rows`` (``vec_id, label, embedding``).

    A score is the inner product of two vectors whose components are
    ``floor(scale * x)``, an integer, so that ties and reruns agree; it must fit
    64 bits. For each anchor and each of its ``positives`` best rows of the same
    label, the result holds the ``negatives`` best rows of other labels that
    score at most as high as the positive and at least ``share`` of it. Ties go
    to the smaller ``vec_id``. Columns: ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``. See ``usable_rows`` for nulls
    and repeated rows.
    """
    spark = rows.sparkSession
    rows = saved(spark, usable_rows(rows, scale), "negative-rows")
    anchors = rows.where(is_anchor)
    counts = rows.select(F.count_if(is_anchor), F.count("*")).first()
    # At least as many blocks of rows as tasks can run at once, unless they get very small.
    fewest = min(spark.sparkContext.defaultParallelism, -(-counts[1] // _BUCKET_ROWS))
    parts = max(-(-counts[0] // block_rows), 1), max(-(-counts[1] // block_rows), fewest, 1)
    best = _meet(anchors, rows, parts, lambda a, b, s: _positives(a, b, s, positives), positives)
    best = best.select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive_id"),
                       F.col("score").alias("positive_score"))
    best = saved(spark, best, "negative-positives")
    scores = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.transform(
        F.array_sort(F.collect_list(F.struct("slot", "positive_score"))), lambda x: x["positive_score"]).alias("positive_scores"))
    hard = _meet(anchors.join(scores, "vec_id"), rows, parts, lambda a, b, s: _negatives(a, b, s, negatives, share), negatives)
    return hard.join(best, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
