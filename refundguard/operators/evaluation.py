"""Holdout split, class weights and classifier metrics as DataFrames.

Every metric is an aggregation over (label, score) rows. Ordered work (ranking
within a class for the split, running sums of negatives for the ROC AUC) is
done per range bucket, with bucket offsets computed on a table of bucket
totals that is bounded by the bucket count, not by the data.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refundguard.config import LABEL, SWEEP_THRESHOLDS, VENDOR

_BUCKET_BITS = 12  # 4096 hash-range buckets


def _unit_hash(key: Column, seed: int) -> Column:
    """A uniform value in [0, 1) fixed by the key and the seed."""
    h = F.xxhash64(key, F.lit(seed))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def stratified_split(labelled: DataFrame, test_share: float = 0.2, seed: int = 42,
                     label: str = LABEL, key: str = VENDOR) -> DataFrame:
    """Adds ``is_test``: in each class of n vendors exactly floor(share * n + 0.5)
    are test, the ones with the smallest seeded hash of the key.

    The choice depends only on key and seed, not on row order or partitioning.
    The hash's top bits range-bucket the rows; bucket totals (at most 2 x 4096
    rows) give each bucket's offset, and row numbers are taken inside each
    bucket only, so no task ever ranks a whole class.
    """
    h = F.xxhash64(F.col(key), F.lit(seed))
    rows = labelled.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), 64 - _BUCKET_BITS))
    totals = rows.groupBy(label, "_b").agg(F.count("*").alias("_bn"))
    before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(label)
    offsets = totals.select(
        label, "_b",
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_offset"),
        F.floor(F.sum("_bn").over(whole) * F.lit(test_share) + F.lit(0.5)).alias("_k"),
    )
    within = Window.partitionBy(label, "_b").orderBy("_h", key)
    ranked = rows.join(F.broadcast(offsets), [label, "_b"]).withColumn(
        "_rank", F.col("_offset") + F.row_number().over(within)
    )
    return ranked.select(*labelled.columns, (F.col("_rank") <= F.col("_k")).alias("is_test"))


def random_positions(rows: DataFrame, order: Column, out: str) -> DataFrame:
    """``rows`` numbered from 0 in the order of a 64-bit hash, in ``out``.

    Rows are numbered inside ranges of the hash, after the rows of the ranges
    before; no task sorts the whole table.
    """
    ranged = rows.withColumn("_h", order).withColumn("_b", F.shiftright(F.col("_h"), 64 - _BUCKET_BITS))
    totals = ranged.groupBy("_b").agg(F.count("*").alias("_bn"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_b", F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_offset"))
    place = F.col("_offset") + F.row_number().over(Window.partitionBy("_b").orderBy("_h")) - 1
    return ranged.join(F.broadcast(offsets), "_b").withColumn(out, place).drop("_h", "_b", "_offset")


def approx_stratified_split(labelled: DataFrame, test_share: float = 0.2, seed: int = 42,
                            key: str = VENDOR) -> DataFrame:
    """Adds ``is_test``: each vendor is test with probability ``test_share``,
    decided by its key and the seed alone. A narrow projection, no shuffle."""
    return labelled.withColumn("is_test", _unit_hash(F.col(key), seed) < F.lit(test_share))


def class_weights(split: DataFrame, damping: float = 0.8, label: str = LABEL) -> DataFrame:
    """Training-part class counts and the positive weight ``damping * neg / pos``."""
    train = split.where(~F.col("is_test"))
    counts = train.agg(
        F.count_if(F.col(label) == 1).alias("n_train_pos"),
        F.count_if(F.col(label) == 0).alias("n_train_neg"),
    )
    pos, neg = F.col("n_train_pos"), F.col("n_train_neg")
    return counts.withColumn(
        "pos_weight", F.when(pos > 0, F.lit(damping) * neg.cast("double") / pos)
    )


def confusion_matrix(scored: DataFrame, score: str, label: str = LABEL,
                     threshold: float = 0.5) -> DataFrame:
    """Four rows (actual, predicted, n); predicted is 1 when score > threshold."""
    pred = F.col(score) > F.lit(threshold)
    y = F.col(label) == 1
    cells = scored.agg(
        F.count_if(~y & ~pred).alias("tn"), F.count_if(~y & pred).alias("fp"),
        F.count_if(y & ~pred).alias("fn"), F.count_if(y & pred).alias("tp"),
    )
    return cells.selectExpr(
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, n)"
    ).select(F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("n").cast("bigint"))


def _safe_div(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return _safe_div(F.lit(2.0) * p * r, p + r)


def classification_report(cells: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted
    averages, from the output of ``confusion_matrix``; undefined ratios are 0."""
    wide = cells.agg(*[
        F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("n"))).alias(name)
        for a, p, name in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))
    ])
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp
    p0, r0 = _safe_div(tn, tn + fn), _safe_div(tn, tn + fp)
    p1, r1 = _safe_div(tp, tp + fp), _safe_div(tp, tp + fn)
    f0, f1 = _f1(p0, r0), _f1(p1, r1)
    s0, s1 = tn + fp, tp + fn
    metrics = wide.select(
        p0.alias("p0"), r0.alias("r0"), f0.alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), f1.alias("f1"), s1.alias("s1"),
        _safe_div(tn + tp, total).alias("acc"), total.alias("total"),
    )

    def weighted(a: str, b: str) -> Column:
        return _safe_div(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("total"))

    rows = metrics.select(
        "*", weighted("p0", "p1").alias("wp"), weighted("r0", "r1").alias("wr"),
        weighted("f0", "f1").alias("wf"),
    ).selectExpr(
        "stack(5, "
        "'0', p0, r0, f0, s0, "
        "'1', p1, r1, f1, s1, "
        "'accuracy', CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), acc, total, "
        "'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total, "
        "'weighted avg', wp, wr, wf, total"
        ") AS (label, precision, recall, f1_score, support)"
    )
    return rows.select("label", "precision", "recall", "f1_score", F.col("support").cast("bigint"))


def _quantile_buckets(df: DataFrame, col: str, buckets: int, out: str) -> DataFrame:
    """``out``: index of the range of ``col`` between sampled quantile cuts,
    about ``buckets`` ranges of equal size, found by binary search."""
    cuts = sorted(set(df.approxQuantile(col, [k / buckets for k in range(1, buckets)], 0.1 / buckets)))
    if not cuts:
        return df.withColumn(out, F.lit(0))
    splits = [float("-inf"), *cuts, float("inf")]
    ranged = Bucketizer(splits=splits, inputCol=col, outputCol="_bucket").transform(df)
    return ranged.withColumn(out, F.col("_bucket").cast("int")).drop("_bucket")


def _class_counts(scored: DataFrame, score: str, label: str, by: tuple[str, ...] = ()) -> DataFrame:
    return scored.where(F.col(score).isNotNull()).groupBy(*by, F.col(score).alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg")
    )


def roc_auc(scored: DataFrame, score: str, label: str = LABEL, buckets: int = 1024,
            by: tuple[str, ...] = ()) -> DataFrame:
    """Exact area under the ROC curve, ties counted half: one row
    (n_pos, n_neg, roc_auc), null AUC when a class is empty; with ``by``, one
    row per group.

    Rows are first reduced to one per distinct score. Each positive score
    needs the number of negatives below it. Distinct scores are cut into
    ``buckets`` ranges of about equal size at sampled quantiles (a bounded
    list of cut points, assigned by binary search), so crowded scores cannot
    overload one range; the negatives of earlier ranges come from a small
    table of range totals, and the running sum inside a range is a window
    over that range only.
    """
    g = _quantile_buckets(_class_counts(scored, score, label, by), "_s", buckets, "_b")
    totals = g.groupBy(*by, "_b").agg(F.sum("_neg").alias("_bneg"))
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_b", F.coalesce(F.sum("_bneg").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(*by, "_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("_off") + F.coalesce(F.sum("_neg").over(inside), F.lit(0))
    contrib = g.join(F.broadcast(offsets), [*by, "_b"]).select(
        *by, "_pos", "_neg", (F.col("_pos") * (below + F.col("_neg") / F.lit(2.0))).alias("_c")
    )
    return _auc_row(contrib, by)


def _auc_row(contrib: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    out = contrib.groupBy(*by).agg(
        F.coalesce(F.sum("_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.sum("_neg"), F.lit(0)).cast("bigint").alias("n_neg"),
        F.sum("_c").alias("_area"),
    )
    pairs = F.col("n_pos").cast("double") * F.col("n_neg").cast("double")
    return out.select(*by, "n_pos", "n_neg", F.when(pairs > 0, F.col("_area") / pairs).alias("roc_auc"))


def approx_roc_auc(scored: DataFrame, score: str, label: str = LABEL,
                   bins: int = 2000) -> DataFrame:
    """ROC AUC from a score histogram in one aggregation.

    Bins are cut at sampled quantiles of the scores (a mergeable sketch, one
    pass), so each holds about 1 / ``bins`` of the rows; pairs within a bin
    are counted half, which bounds the error by about 1 / (2 ``bins``)
    whatever the score distribution. Equal scores are exact ties either way.
    """
    rows = scored.where(F.col(score).isNotNull()).select(F.col(score).cast("double").alias(score), label)
    hist = _quantile_buckets(rows, score, bins, "_b").groupBy("_b").agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg")
    )
    # The histogram has at most ``bins`` rows, so one ordered window over it is bounded.
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("_neg").over(before), F.lit(0))
    contrib = hist.select("_pos", "_neg", (F.col("_pos") * (below + F.col("_neg") / F.lit(2.0))).alias("_c"))
    return _auc_row(contrib)


def threshold_sweep(scored: DataFrame, score: str, label: str = LABEL,
                    thresholds=SWEEP_THRESHOLDS) -> DataFrame:
    """Precision, recall and F1 of ``score >= t`` for each threshold, in one pass."""
    y = F.col(label) == 1
    aggs = []
    for i, t in enumerate(thresholds):
        pred = F.col(score) >= F.lit(t)
        aggs += [F.count_if(y & pred).alias(f"tp{i}"), F.count_if(~y & pred).alias(f"fp{i}"),
                 F.count_if(y & ~pred).alias(f"fn{i}")]
    wide = scored.agg(*aggs)
    stack = ", ".join(f"CAST({t!r} AS DOUBLE), tp{i}, fp{i}, fn{i}" for i, t in enumerate(thresholds))
    long = wide.selectExpr(f"stack({len(thresholds)}, {stack}) AS (threshold, tp, fp, fn)")
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    precision, recall = _safe_div(tp, tp + fp), _safe_div(tp, tp + fn)
    return long.select(
        "threshold", tp.cast("bigint").alias("tp"), fp.cast("bigint").alias("fp"),
        fn.cast("bigint").alias("fn"), precision.alias("precision"), recall.alias("recall"),
        _f1(precision, recall).alias("f1_score"),
    )


def holdout_metrics(scored: DataFrame, score: str, label: str = LABEL) -> DataFrame:
    """One row per metric: tn, fp, fn, tp, accuracy, precision_1, recall_1,
    f1_1 and roc_auc of the hard class ``score > 0.5``."""
    cells = confusion_matrix(scored, score, label)
    report = classification_report(cells)
    auc = roc_auc(scored, score, label)
    counts = cells.select(
        F.concat(F.when(F.col("actual") == F.col("predicted"), F.lit("t")).otherwise(F.lit("f")),
                 F.when(F.col("predicted") == 1, F.lit("p")).otherwise(F.lit("n"))).alias("metric"),
        F.col("n").cast("double").alias("value"),
    )
    acc = report.where(F.col("label") == "accuracy").select(
        F.lit("accuracy").alias("metric"), F.col("f1_score").alias("value"))
    one = report.where(F.col("label") == "1").selectExpr(
        "stack(3, 'precision_1', precision, 'recall_1', recall, 'f1_1', f1_score) AS (metric, value)")
    area = auc.select(F.lit("roc_auc").alias("metric"), F.col("roc_auc").alias("value"))
    return counts.unionByName(acc).unionByName(one).unionByName(area)
