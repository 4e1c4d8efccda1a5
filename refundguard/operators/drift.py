"""How far the inputs of a model have moved since it was trained.

The distribution of an input is kept as at most ``STEPS`` quantiles, or as the
share of each text, so it is small enough to lie beside the saved model, and
later runs compare with it without the training rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refundguard.config import ACCOUNT_NUMERICS, CATEGORY_FIELDS, FeatureConfig
from refundguard.operators.encoding import SEGMENT_VALUE, TYPE_VALUE

STEPS = 1000
_ACCURACY = 20_000
_TEXTS = dict(zip(CATEGORY_FIELDS, (TYPE_VALUE, SEGMENT_VALUE), strict=True))


def distributions(rows: DataFrame, features: FeatureConfig) -> DataFrame:
    """``driver, n_rows, n_null, value, text, share``: one row per quantile or text
    of each input of a feature table that carries the accounts' category texts.
    An input without any value has one row without a share."""
    numbers = [*features.feature_columns(), *ACCOUNT_NUMERICS]
    levels = F.array(*[F.lit(k / STEPS) for k in range(1, STEPS + 1)])
    quantiles = {c: F.percentile_approx(F.col(c).cast("double"), levels, _ACCURACY) for c in numbers}
    empty = F.lit(None).cast("array<double>")
    totals = rows.agg(F.array(*[
        F.struct(F.lit(name).alias("driver"), F.count("*").alias("n_rows"), F.count_if(F.col(column).isNull()).alias("n_null"),
                 quantiles.get(name, empty).alias("values"))
        for name, column in ({c: c for c in numbers} | _TEXTS).items()]).alias("d")).select(F.explode("d").alias("d")).select("d.*")
    texts = rows.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("driver"), F.col(c).alias("text")) for name, c in _TEXTS.items()])).alias("t")) \
        .select("t.*").where("text IS NOT NULL").groupBy("driver", "text").agg(F.count("*").alias("n"))
    found = totals.join(texts, "driver", "left").withColumn("value", F.explode_outer("values"))
    share = F.when(F.col("value").isNotNull(), F.lit(1 / STEPS)).otherwise(F.col("n") / (F.col("n_rows") - F.col("n_null")))
    return found.select("driver", "n_rows", "n_null", "value", "text", F.when(F.coalesce("value", "n").isNotNull(), share).alias("share"))


def drift(trained: DataFrame, scored: DataFrame) -> DataFrame:
    """Per input, rows and null shares of two ``distributions``, and their ``shift``.

    For a number, the shift is the largest difference between the shares of values
    up to any point; for a text, half the sum of the differences of its shares.
    """
    both = trained.withColumn("side", F.lit(1)).unionByName(scored.withColumn("side", F.lit(-1)))
    apart = both.where("share IS NOT NULL").groupBy("driver", "value", "text").agg(F.sum(F.col("share") * F.col("side")).alias("d"))
    up_to = F.sum("d").over(Window.partitionBy("driver").orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    shifts = apart.withColumn("up_to", F.when(F.col("value").isNotNull(), up_to)).groupBy("driver").agg(
        F.coalesce(F.max(F.abs("up_to")), F.sum(F.abs("d")) / 2).alias("shift"))
    side = lambda name, s: F.max(F.when(F.col("side") == s, F.col(name)))
    counts = both.groupBy("driver").agg(*[
        side(name, s).alias(f"{table}_{name}") for table, s in (("train", 1), ("score", -1)) for name in ("n_rows", "n_null")])
    null_share = lambda table: F.try_divide(F.col(f"{table}_n_null"), F.col(f"{table}_n_rows"))
    comparable = (F.col("train_n_rows") > F.col("train_n_null")) & (F.col("score_n_rows") > F.col("score_n_null"))
    return counts.join(shifts, "driver", "left").select(
        "driver", F.col("train_n_rows").alias("train_rows"), F.col("score_n_rows").alias("score_rows"),
        null_share("train").alias("train_null_share"), null_share("score").alias("score_null_share"),
        F.when(comparable, F.least(F.col("shift"), F.lit(1.0))).alias("shift"))
