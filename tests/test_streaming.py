"""Streaming jobs resume from their checkpoint without loss or double counting."""

import pytest

from refundguard.operators import timeline
from refundguard.operators.features import transaction_features
from refundguard.config import FeatureConfig, LIFETIME_COLUMNS
from refundguard.session import work_dir
from refundguard.streaming import changelog, jobs


@pytest.mark.slow
def test_lifetime_and_labels_survive_restarts(spark, odd):
    ledger = spark.read.parquet(f"{odd}/payments.parquet")
    folder = work_dir(spark, "test_stream")
    source = f"{folder}/source"
    parts = ledger.randomSplit([0.3, 0.3, 0.4], seed=3)
    # Arrivals: late rows included, a repeated chunk arrives twice.
    arrivals = [parts[2], parts[0], parts[1], parts[0].limit(50)]
    lifetime, labels = f"{folder}/lifetime", f"{folder}/labels"
    for i, part in enumerate(arrivals):
        part.write.mode("overwrite").parquet(f"{source}/batch{i}")
        for updates, out in ((jobs.lifetime_updates, lifetime), (jobs.label_updates, labels)):
            stream = spark.readStream.schema(ledger.schema).option("recursiveFileLookup", "true").parquet(source)
            cols = ["COMPANY_ID", *LIFETIME_COLUMNS] if out == lifetime else ["COMPANY_ID", "refund_flag"]
            changelog.start(updates(stream), f"{out}/changes", f"{out}/_checkpoint", "COMPANY_ID", cols,
                            compact_every=2).awaitTermination()
    arrived = arrivals[0]
    for p in arrivals[1:]:
        arrived = arrived.unionByName(p)
    expected = transaction_features(arrived, FeatureConfig(windows=None)).select("COMPANY_ID", *LIFETIME_COLUMNS)
    got = changelog.current(spark, f"{lifetime}/changes", "COMPANY_ID", ["COMPANY_ID", *LIFETIME_COLUMNS])
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert changelog.latest_snapshot(spark, f"{lifetime}/changes") is not None
    expected_labels = timeline.refund_labels(arrived, FeatureConfig().cutoff)
    got_labels = changelog.current(spark, f"{labels}/changes", "COMPANY_ID", ["COMPANY_ID", "refund_flag"])
    assert got_labels.exceptAll(expected_labels).count() == 0
    assert expected_labels.exceptAll(got_labels).count() == 0
