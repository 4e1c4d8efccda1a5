"""Risk drivers on rows and a model made up for the tests."""

import pytest
from pyspark.sql import functions as F

from refundguard.config import ModelConfig
from refundguard.operators import importance, model as classifier
from refundguard.operators.encoding import Manifest, Vocabulary, quoted
from refundguard.operators.evaluation import random_positions, roc_auc

VOCABULARY = Vocabulary.from_values({"COMPANY_TYPE": ["Baker", "D.J."], "MEMBER_SEGMENT_ATV": []})
MANIFEST = Manifest.build(["total", "same"], VOCABULARY)


@pytest.fixture(scope="module")
def rows(spark):
    """The label follows ``total``, and a little the type; other inputs say nothing."""
    base = spark.range(400).withColumn("h", F.pmod(F.xxhash64("id"), F.lit(1000)))
    baker = (F.col("h") % 2).cast("int")
    values = {"COMPANY_ID": F.col("id"), "total": F.when(F.col("id") % 11 > 0, F.col("h")), "same": F.lit(3),
              "MONTHS_AGE": F.xxhash64("id", F.lit(1)) % 50, "COMPANY_TYPE_Baker": baker, "COMPANY_TYPE_D.J.": 1 - baker}
    return base.select(*[values.get(c, F.lit(None).cast("double")).alias(c) for c in MANIFEST.names],
                       ((F.col("h") + 300 * baker) > 650).cast("int").alias("refund_flag"))


def test_each_row_gives_its_values_to_one_other(spark, rows):
    found = importance.exchanged(rows, MANIFEST).cache()
    columns = importance.drivers(MANIFEST)
    assert columns["COMPANY_TYPE"] == ["COMPANY_TYPE_Baker", "COMPANY_TYPE_D.J.", "COMPANY_TYPE_nan"]
    inputs = [quoted(c) for c in MANIFEST.inputs]
    original = sorted(map(repr, rows.select("refund_flag", *[F.col(c).cast("double") for c in inputs]).collect()))
    for driver, moved in columns.items():
        variant = found.where(F.col("driver") == driver)
        others = [c for c in inputs if c.strip("`") not in moved]
        values = lambda table, names: sorted(map(repr, (tuple(r) for r in table.select(
            *[F.col(c).cast("double") for c in names]).collect())))
        assert values(variant, [quoted(c) for c in moved]) == values(rows, [quoted(c) for c in moved])
        assert values(variant, others) == values(rows, others)
    assert sorted(map(repr, found.where("driver = ''").select("refund_flag", *inputs).collect())) == original


def test_the_deciding_input_matters_most(spark, rows):
    fitted = classifier.fit(classifier.with_weights(rows, 1.0), MANIFEST, ModelConfig(max_iter=5, max_depth=3, partitions=2))
    drops = importance.auc_drops(fitted, MANIFEST, rows)
    found = {r.driver: r for r in drops.collect()}
    assert set(found) == set(importance.drivers(MANIFEST))
    assert max(found, key=lambda d: found[d].auc_drop) == "total" and found["total"].auc_drop > 0.2
    assert found["COMPANY_TYPE"].auc_drop > 0
    assert found["same"].auc_drop == found["GPV_2YEARS"].auc_drop == 0
    assert len({r.base_auc for r in found.values()}) == 1
    again = importance.auc_drops(fitted, MANIFEST, rows.repartition(7))
    assert sorted(drops.collect()) == sorted(again.collect())


def test_positions_are_gapless(spark):
    rows = random_positions(spark.range(5000), F.xxhash64("id"), "place").collect()
    assert sorted(r.place for r in rows) == list(range(5000)) and [r.place for r in sorted(rows)] != list(range(5000))


def test_auc_by_group_equals_single_runs(spark):
    scored = spark.range(900).select(
        (F.col("id") % 3).alias("g"), (F.col("id") * 7 % 31 / 31).alias("s"), (F.col("id") * 5 % 13 > 6).cast("int").alias("refund_flag"))
    found = {r.g: r.roc_auc for r in roc_auc(scored, "s", by=("g",)).collect()}
    assert found == {g: roc_auc(scored.where(F.col("g") == g), "s").first().roc_auc for g in range(3)}
