"""Document quality by gradient-boosted trees over text statistics.

Each text becomes a row of numbers: shares of kinds of characters, how words and
lines repeat, and how long they are. Trees are grown from histograms of these
numbers on a bounded sample of labelled documents. For scoring, all trees are
laid out in a few arrays, and a whole batch of documents walks down them together.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refundguard.llm.tables import read_table, saved
from refundguard.session import work_dir

TRAINING_ROWS = 20_000
TREES, DEPTH, STEP = 40, 4, 0.2

_BYTES = np.arange(256)
_KINDS = {
    "small_letters": (_BYTES >= ord("a")) & (_BYTES <= ord("z")),
    "capitals": (_BYTES >= ord("A")) & (_BYTES <= ord("Z")),
    "digits": (_BYTES >= ord("0")) & (_BYTES <= ord("9")),
    "blanks": np.isin(_BYTES, list(b" \t\r\n\f\v")),
    "sentence_marks": np.isin(_BYTES, list(b".,;:!?'\"-")),
    "other_marks": (_BYTES > 32) & (_BYTES < 127) & ~np.isin(_BYTES, list(b".,;:!?'\"-"))
    & ~np.array([chr(b).isalnum() for b in _BYTES]),
    "beyond_ascii": _BYTES >= 128,
}
_MASKS = np.array(list(_KINDS.values()), dtype=np.float64)
STATISTICS = (
    *_KINDS, "byte_entropy", "words", "word_length", "distinct_words", "commonest_word", "repeats_in_a_row", "short_words",
    "lines", "words_per_line", "distinct_lines", "lines_ending_a_sentence", "commonest_line",
)


def statistics(text: str | None) -> list[float]:
    """The numbers named by ``STATISTICS``; a null text counts as empty."""
    text = text or ""
    raw = text.encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    shares = counts / max(len(raw), 1)
    present = shares[shares > 0]
    words = text.split()
    lines = [line for line in text.split("\n") if line and not line.isspace()]
    n, m = max(len(words), 1), max(len(lines), 1)
    by_word, by_line = Counter(words), Counter(lines)
    return [
        *(_MASKS @ shares), -float(present @ np.log2(present)),
        math.log1p(len(words)), len(text) / n, len(by_word) / n, max(by_word.values(), default=0) / n,
        sum(map(str.__eq__, words, words[1:])) / n, sum(k for w, k in by_word.items() if len(w) <= 2) / n,
        math.log1p(len(lines)), n / m, len(by_line) / m,
        sum(line.rstrip()[-1] in ".!?" for line in lines) / m, max(map(len, by_line), default=0) / max(len(text), 1),
    ]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def text_statistics(texts: pd.Series) -> pd.Series:
    return pd.Series([statistics(t) for t in texts])


@dataclass(frozen=True)
class FlatTrees:
    """The nodes of all trees in arrays. Node ``i`` sends a row to ``left[i]`` if
    its statistic ``feature[i]`` is at most ``threshold[i]``, else to
    ``right[i]``; a leaf sends it to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of good quality of each row of statistics."""
        at = np.broadcast_to(self.roots, (len(rows), len(self.roots)))
        for _ in range(self.depth):
            low = np.take_along_axis(rows, self.feature[at], axis=1) <= self.threshold[at]
            at = np.where(low, self.left[at], self.right[at])
        return 1 / (1 + np.exp(-2 * self.value[at].sum(axis=1)))


def constant(probability: float) -> FlatTrees:
    """A single leaf, for samples that hold one class or none."""
    zero, value = np.zeros(1, dtype=np.int64), np.clip(probability, 1e-3, 1 - 1e-3)
    return FlatTrees(zero, zero, np.zeros(1), zero, zero, np.array([np.log(value / (1 - value)) / 2]), 0)


def flatten(spark: SparkSession, folder: str, weights: list[float], depth: int) -> FlatTrees:
    """The trees of a boosted classifier saved in ``folder``."""
    node = F.col("nodeData")
    nodes = spark.read.parquet(f"{folder}/data").select(
        "treeID", node["id"].alias("id"), node["prediction"].alias("value"), node["leftChild"].alias("left"),
        node["rightChild"].alias("right"), node["split"]["featureIndex"].alias("feature"),
        F.get(node["split"]["leftCategoriesOrThreshold"], F.lit(0)).alias("threshold"),
    ).orderBy("treeID", "id").toPandas()  # a bounded number of trees of bounded depth
    root = nodes.index[nodes["id"] == 0].to_numpy()
    offset = root[nodes["treeID"]]
    leaf, itself = (nodes["left"] < 0).to_numpy(), nodes.index.to_numpy()
    return FlatTrees(root, nodes["feature"].clip(lower=0).to_numpy(dtype=np.int64), nodes["threshold"].fillna(0.0).to_numpy(),
                     np.where(leaf, itself, nodes["left"] + offset), np.where(leaf, itself, nodes["right"] + offset),
                     nodes["value"].to_numpy() * np.asarray(weights)[nodes["treeID"]], depth)


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> FlatTrees:
    """Fit to at most about ``rows`` labelled documents, chosen by hash.

    ``labels`` holds ``doc_id`` and ``quality``, above 0 for good texts; rows
    with a null in either are left out. Without labels every score is 0.5.
    """
    spark = docs.sparkSession
    usable = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    share = min(1.0, rows / max(usable.count(), 1))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").select(
        "doc_id", (F.col("quality") > 0).cast("double").alias("good"), text_statistics("text").alias("numbers"))
    sample = saved(spark, sample, "quality-sample")
    n, good = sample.select(F.count("*"), F.coalesce(F.sum("good"), F.lit(0.0))).first()
    if good in (0, n):
        return constant((good + 1) / (n + 2))
    # In a fixed order, the rows that split points are drawn from repeat.
    ordered = sample.repartition(8, "doc_id").sortWithinPartitions("doc_id", "numbers") \
        .select("good", array_to_vector("numbers").alias("features")).cache()
    model = GBTClassifier(featuresCol="features", labelCol="good", maxIter=TREES, maxDepth=DEPTH, stepSize=STEP,
                          maxBins=64, minInstancesPerNode=5, seed=7).fit(ordered)
    ordered.unpersist()
    folder = f"{work_dir(spark, 'quality-model')}/trees"
    model.write().save(folder)
    return flatten(spark, folder, model.treeWeights, DEPTH)


def quality(spark: SparkSession, model: FlatTrees, text: str = "text") -> Column:
    """Probability, 0 to 1, that a text is good."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(T.DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        rows = np.array([statistics(t) for t in texts], dtype=np.float64).reshape(len(texts), len(STATISTICS))
        return pd.Series(shared.value.probability(rows))

    return score(F.col(text))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for measuring the model: a fixed third."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; labels of held-out ones are not used."""
    docs = read_table(spark, folder, "documents")
    model = train(docs, read_table(spark, folder, "labels").where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), quality(spark, model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
