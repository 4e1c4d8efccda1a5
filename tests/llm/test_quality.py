"""The quality classifier on texts and labels made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from refundguard.llm import quality


def made_up(rng, good):
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(rng.randint(5, 200))]
    return " ".join(words) + "." if good else " ".join(w + rng.choice(("$$$", "###", "%%%")) for w in words)


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(4)
    rows = [(i, made_up(rng, i % 4 > 0), "x") for i in range(600)]
    return spark.createDataFrame(rows, "doc_id long, text string, good string")


def test_held_out_documents_are_told_apart(spark, documents):
    labels = documents.select("doc_id", (F.col("doc_id") % 4 > 0).cast("int").alias("quality"), F.lit("y").alias("text"))
    odd = labels.limit(1).select(F.lit(None).cast("long").alias("doc_id"), "quality", "text")
    model = quality.train(documents, labels.where("doc_id >= 300").unionByName(odd))
    scored = documents.where("doc_id < 300").select("doc_id", quality.quality(spark, model).alias("score")).collect()
    right = sum((r.score >= 0.5) == (r.doc_id % 4 > 0) for r in scored)
    assert right / len(scored) > 0.97
    strange = spark.createDataFrame([(None,), ("",), ("\n \n",), ("word " * 100_000,), ("é",)], "text string")
    assert all(0 <= r[0] <= 1 for r in strange.select(quality.quality(spark, model)).collect())


def test_flat_trees_send_rows_to_their_leaves():
    # One tree: x0 <= 1 goes left to a leaf of -1; otherwise x1 <= 5 decides between 0 and 2.
    leaf = np.array([0, 1, 0, 3, 4])
    trees = quality.FlatTrees(np.array([0]), np.array([0, 0, 1, 0, 0]), np.array([1.0, 0, 5.0, 0, 0]),
                              np.where(leaf == 0, [1, 0, 3, 0, 0], leaf), np.where(leaf == 0, [2, 0, 4, 0, 0], leaf),
                              np.array([9.0, -1.0, 9.0, 0.0, 2.0]), 2)
    found = trees.probability(np.array([[1.0, 9.0], [2.0, 5.0], [2.0, 6.0]]))
    assert found == pytest.approx(1 / (1 + np.exp([2.0, 0.0, -4.0])))


def test_without_labels_or_with_one_class(spark, documents):
    nothing = spark.createDataFrame([], "doc_id long, quality int")
    score = lambda model, docs: {r[0] for r in docs.select(quality.quality(spark, model)).collect()}
    assert score(quality.train(documents, nothing), documents) == {0.5}
    one = spark.createDataFrame([(i, 1) for i in range(20)], "doc_id long, quality int")
    assert min(score(quality.train(documents, one), documents)) > 0.9
    assert score(quality.train(documents, one), documents.limit(0)) == set()
