"""Toxicity grades by cumulative-link ordinal regression.

The model has one weight per text feature, shared by all grades, and one
threshold per grade: P(grade >= k) = logistic(weights . features + b_k). A
document's severity is its expected grade, the sum of these probabilities.
Features are the distinct words of a text and their first four and five
letters, so inflected and compound forms of a word share evidence.

Labels say only whether a text is toxic. Toxic texts are graded 1 or 2 by how
dense the words typical of toxic texts are in them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refundguard.llm.tables import pass_few_rows, read_table, saved

TRAINING_ROWS = 20_000
MIN_TOXIC_TEXTS = 5
REJECT_FROM = 0.5

_WORD = re.compile(r"[^\W\d_]+")


def features(text: str | None) -> set[str]:
    """Distinct lower-case words, and their beginnings marked with ``*``."""
    words = set(_WORD.findall((text or "").lower()))
    return words | {w[:4] + "*" for w in words if len(w) >= 4} | {w[:5] + "*" for w in words if len(w) >= 5}


@dataclass(frozen=True)
class SeverityModel:
    """Weight of each feature, and the threshold b_k of each grade from 1."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def severity(self, text: str | None) -> float:
        """Expected grade of a text; a text without known features has the
        grade of an ordinary one."""
        score = sum(self.weights[f] for f in features(text) & self.weights.keys())
        return sum(1 / (1 + math.exp(-max(-500.0, min(500.0, score + b)))) for b in self.thresholds)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id, text, toxic`` of about ``rows`` labelled documents, chosen by
    hash; all of them if there are fewer."""
    usable = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    share = min(1.0, rows / max(usable.count(), 1))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
            found = list(features(text))
            yield pa.record_batch({"feature": pa.array(found, pa.string()),
                                   "toxic": pa.array([int(toxic > 0)] * len(found), pa.int32())})


def typical_features(sample: DataFrame) -> list[str]:
    """All features that at least ``MIN_TOXIC_TEXTS`` toxic texts have and that
    are much rarer elsewhere. The bounded sample bounds their number."""
    toxic, ordinary = sample.select(F.count_if(F.col("toxic") > 0), F.count_if(F.col("toxic") <= 0)).first()
    odds = F.log(((F.col("in_toxic") + 0.5) / (toxic + 1)) / ((F.col("in_ordinary") + 0.5) / (ordinary + 1)))
    return [r["feature"] for r in (
        sample.select("text", "toxic").mapInArrow(_feature_rows, "feature string, toxic int")
        .groupBy("feature").agg(F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("toxic")).alias("in_ordinary"))
        .where(F.col("in_toxic") >= MIN_TOXIC_TEXTS).where(odds > math.log(4))
        .orderBy("feature").collect())]


def fit_ordinal(graded: DataFrame, names: list[str], grades: int) -> tuple[np.ndarray, list[float]]:
    """Weights and thresholds from ``found`` (the features of a row that are
    among ``names``) and ``grade`` (0 to ``grades``).

    Every row is used once per threshold, with the question "is the grade at
    least k?" and a marker of k, so one logistic regression fits the shared
    weights and all thresholds together.
    """
    marker = lambda k: F.concat(F.lit("grade "), k.cast("string"))
    asked = graded.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(grades)))).select(
        F.array_append("found", marker(F.col("k"))).alias("found"), (F.col("grade") >= F.col("k")).cast("double").alias("label"))
    markers = [f"grade {k}" for k in range(1, grades + 1)]
    vectors = CountVectorizerModel.from_vocabulary([*names, *markers], inputCol="found", outputCol="features", binary=True)
    rows = vectors.transform(asked).select("features", "label").cache()
    fitted = LogisticRegression(
        regParam=2e-4, elasticNetParam=0.5, maxIter=60, standardization=False, fitIntercept=True).fit(rows)
    rows.unpersist()
    weights = fitted.coefficients.toArray()
    cuts = weights[len(names):] + fitted.intercept
    return weights[:len(names)], sorted(cuts.tolist(), reverse=True)


def train(spark: SparkSession, docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> SeverityModel:
    """Fit the model to at most about ``rows`` labelled documents. Without any
    toxic ones, every text gets severity 0."""
    sample = saved(spark, labelled_sample(docs, labels, rows), "toxicity-sample")
    names = typical_features(sample)
    if not names:
        return SeverityModel({}, ())
    typical = set(names)

    @F.pandas_udf("found array<string>, density double")
    def known(texts: pd.Series) -> pd.DataFrame:
        found = [sorted(features(t) & typical) for t in texts]
        return pd.DataFrame({"found": found, "density": [
            len(f) / (1 + len(_WORD.findall(t or ""))) for f, t in zip(found, texts, strict=True)]})

    known_rows = sample.select("toxic", known("text").alias("_k")).select("toxic", "_k.*")
    middle = known_rows.where("toxic > 0").agg(F.percentile_approx("density", 0.5)).first()[0]
    grade = F.when(F.col("toxic") <= 0, 0).when(F.col("density") <= middle, 1).otherwise(2)
    weights, cuts = fit_ordinal(known_rows.select("found", grade.alias("grade")), names, 2)
    return SeverityModel({n: float(w) for n, w in zip(names, weights, strict=True) if w}, tuple(cuts))


def severity(spark: SparkSession, model: SeverityModel, text: str = "text") -> Column:
    """Expected grade of a text column; a null text counts as empty."""
    pass_few_rows(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(T.DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.severity(t) for t in texts], dtype="float64")

    return score(F.col(text))


def remove_toxic(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the toxic documents; all columns stay."""
    return docs.where(severity(spark, train(spark, docs, labels)) < REJECT_FROM)


def document_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Severity of every document, and whether that makes it toxic."""
    docs = read_table(spark, folder, "documents")
    model = train(spark, docs, read_table(spark, folder, "labels"))
    return docs.select("doc_id", severity(spark, model).alias("severity")) \
        .withColumn("toxic", F.col("severity") >= REJECT_FROM)
