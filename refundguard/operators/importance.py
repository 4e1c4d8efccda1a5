"""How much a fitted classifier relies on each of its inputs.

An input matters if predictions get worse when its values are exchanged at random
among the rows. A driver is one input, or a category field with all its indicator
columns, which move together.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refundguard.config import CATEGORY_FIELDS, LABEL, RISK
from refundguard.operators import model as classifier
from refundguard.operators.encoding import Manifest, quoted
from refundguard.operators.evaluation import random_positions, roc_auc


def drivers(manifest: Manifest) -> dict[str, list[str]]:
    """The input columns of each driver, in manifest order."""
    single = {name: [name] for _, name, kind, _, _ in manifest.rows if kind not in ("key", "indicator")}
    fields = {field: [name for _, name, kind, of, _ in manifest.rows if kind == "indicator" and of == field]
              for field in CATEGORY_FIELDS}
    return single | {field: columns for field, columns in fields.items() if columns}


def exchanged(rows: DataFrame, manifest: Manifest, seed: int = 42) -> DataFrame:
    """``rows`` once as they are (``driver`` empty) and once for each driver with
    that driver's values taken from other rows.

    The rows are put in a random order that the seed and their values decide.
    Each driver takes its values from a distance of its own further on in that
    order, round the end, so every row gives its value to exactly one other.
    """
    inputs = [quoted(c) for c in manifest.inputs]
    columns = drivers(manifest)
    content = F.xxhash64(F.lit(seed), *[F.col(quoted(c)) for c in rows.columns])
    placed = random_positions(rows, content, "_place").checkpoint(eager=True)
    n = placed.count()
    if n < 2:
        steps = {driver: 0 for driver in columns}
    else:
        hashes = rows.sparkSession.range(1).select(*[F.pmod(F.xxhash64(F.lit(seed), F.lit(d)), F.lit(n - 1)) for d in columns]).first()
        steps = {driver: 1 + h for driver, h in zip(columns, hashes, strict=True)}
    as_numbers = lambda names: F.array(*[F.col(quoted(c)).cast("double") for c in names])
    given = placed.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("driver"), F.pmod(F.col("_place") - F.lit(steps[d]), F.lit(n)).alias("_place"),
                 as_numbers(names).alias("_values")) for d, names in columns.items()])).alias("g")).select("g.*")
    place_in = {c: (d, i) for d, names in columns.items() for i, c in enumerate(names)}
    moved = [F.when(F.col("driver") == place_in[c][0], F.col("_values")[place_in[c][1]])
             .otherwise(F.col(q).cast("double")).alias(c) for c, q in zip(manifest.inputs, inputs, strict=True)]
    as_they_are = placed.select(F.lit("").alias("driver"), LABEL, *[
        F.col(q).cast("double").alias(c) for c, q in zip(manifest.inputs, inputs, strict=True)])
    return as_they_are.unionByName(placed.join(given, "_place").select("driver", LABEL, *moved))


def auc_drops(model: PipelineModel, manifest: Manifest, rows: DataFrame, seed: int = 42) -> DataFrame:
    """``driver, base_auc, shuffled_auc, auc_drop``: how far the ROC AUC over the
    labelled ``rows`` falls when a driver's values are exchanged among them."""
    scored = classifier.score(model, exchanged(rows, manifest, seed)).select("driver", LABEL, RISK).checkpoint(eager=True)
    found = roc_auc(scored, RISK, by=("driver",))
    base = found.where("driver = ''").select("roc_auc").scalar()
    return found.where("driver != ''").select(
        "driver", base.alias("base_auc"), F.col("roc_auc").alias("shuffled_auc"), (base - F.col("roc_auc")).alias("auc_drop"))
