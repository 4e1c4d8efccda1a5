"""Linked vendors against union-find, on accounts and links made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from refundguard.config import FeatureConfig
from refundguard.operators.features import scoring_features
from refundguard.operators.groups import connected_groups
from refundguard.plans.linked import linked_vendor_history, vendor_groups
from refundguard.plans.tables import TableFolder


def union_find(pairs):
    leader = {}

    def top(i):
        while leader.setdefault(i, i) != i:
            i = leader[i]
        return i

    for a, b in pairs:
        low, high = sorted((top(a), top(b)))
        leader[high] = low
    return {i: top(i) for i in leader}


def test_groups_of_random_links_chains_and_stars(spark):
    rng = random.Random(7)
    pairs = [(rng.randrange(400), rng.randrange(400)) for _ in range(220)]
    chain = rng.sample(range(1000, 1200), 200)
    pairs += list(zip(chain, chain[1:], strict=False)) + [(5000, i) for i in range(2000, 2300)]
    found = connected_groups(spark.createDataFrame(pairs, "a long, b long")).collect()
    expected = union_find(p for p in pairs if p[0] != p[1])
    assert len(found) == len(expected) and {r.id: r.group_id for r in found} == expected
    assert connected_groups(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_texts_that_count_as_equal(spark):
    rows = [(9, "1 Long  Road\r\nTown ", None), (4, " 1 long road town", "https://WWW.Made.up//"), (7, None, "made.up"),
            (8, None, "http://www.made.up/shop"), (5, " \n", "http://"), (6, "", "www./"), (None, "1 long road town", None),
            (2, "Made.up", None), (9, "elsewhere", None), (3, "Élan", None), (1, "elan", None)]
    found = vendor_groups(spark.createDataFrame(rows, "company_id long, address string, website_url string"))
    assert {r.COMPANY_ID: r.group_id for r in found.collect()} == {9: 4, 4: 4, 7: 4, 8: 8, 5: 5, 6: 6, 2: 2, 3: 3, 1: 1}


def test_group_history(spark, sf001):
    found = linked_vendor_history(spark, sf001).cache()
    tables, pairs, first = TableFolder(spark, sf001), [], {}
    plain = lambda text: re.sub(r"[ \t\r\n]+", " ", text.lower()).strip(" ")
    for r in tables.accounts().where("company_id IS NOT NULL").collect():
        pairs.append((r.company_id, r.company_id))
        site = re.sub("/+$", "", re.sub(r"^www\.", "", re.sub("^https?://", "", plain(r.website_url or ""))))
        for mark in (("a", plain(r.address or "")), ("w", site)):
            if mark[1]:
                pairs.append((r.company_id, first.setdefault(mark, r.company_id)))
    assert {r.COMPANY_ID: r.group_id for r in found.collect()} == union_find(pairs)
    single = scoring_features(tables.ledger(), FeatureConfig(windows=None)).select("COMPANY_ID", "num_transactions", "refund_rate")
    known = found.where("num_transactions IS NOT NULL").select("COMPANY_ID", "num_transactions", "refund_rate")
    assert known.exceptAll(single).isEmpty() and known.count() > 900
    sums = found.groupBy("group_id").agg(F.sum("num_transactions").alias("n"), F.max("group_transactions").alias("g"), F.count("*").alias("k"),
                                         F.max("group_size").alias("s"))
    assert sums.where("NOT (n <=> g) OR k != s").isEmpty()
