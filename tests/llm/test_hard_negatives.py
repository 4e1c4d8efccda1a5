"""Hard negatives against a search of all pairs, on vectors made up for the tests."""

import math

import numpy as np
from pyspark.sql import functions as F

from refundguard.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, row string, slot string, score string"


def table(spark, rows):
    """Rows with three extra columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, label, v, "x", "y", "z") for i, label, v in rows], SCHEMA)


def all_pairs(rows, is_anchor, positives=5, negatives=5):
    usable = {}
    for i, label, vector in rows:
        if label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = label, [math.floor(256 * float(np.float32(x))) for x in vector]
        usable[i] = min(usable.get(i, row), row)
    score = lambda a, b: sum(x * y for x, y in zip(usable[a][1], usable[b][1], strict=False))
    out = []
    for a in filter(is_anchor, usable):
        ranked = sorted((-score(a, i), i) for i in usable if i != a)
        same = [(-s, i) for s, i in ranked if usable[i][0] == usable[a][0]][:positives]
        for best, p in same:
            near = [(-s, i) for s, i in ranked if usable[i][0] != usable[a][0] and 80 * best <= -100 * s <= 100 * best]
            out += [(a, p, rank, i, best, s) for rank, (s, i) in enumerate(near[:negatives], 1)]
    return sorted(out)


def test_all_blocks_together_find_what_all_pairs_do(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 12))
    rows = []
    for i in range(900):
        vector = (centres[i % 6] + rng.normal(size=12) * 0.4) * rng.choice([0.05, 0.3, 1.0])
        rows.append((i, int(rng.integers(3)) if i % 5 else i % 6, [float(x) for x in vector]))
    rows += [(1000 + i, i % 2, rows[0][2]) for i in range(40)]  # ties
    rows += [(2000, 1, [0.0] * 12), (2010, 1, None), (2020, None, [1.0] * 12), (2030, 1, [float("nan")] * 12),
             (2040, 1, [float("inf")] + [0.0] * 11), (2050, 1, [None] + [0.0] * 11), (2060, 2, [1.0, 2.0]), (2070, 0, [])]
    rows += rows[:30]  # repeated rows
    rows += [(10, 0, [9.0] * 12)]  # a second row of one id
    found = hard_negatives(table(spark, rows), F.col("vec_id") % 10 == 0, block_rows=200)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    expected = all_pairs(rows, lambda i: i % 10 == 0)
    assert len(expected) > 500 and sorted(map(tuple, found.collect())) == expected


def test_nothing_to_search(spark):
    assert hard_negatives(table(spark, []), F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives(table(spark, [(1, 1, [1.0])]), F.col("vec_id") % 10 == 0).count() == 0
