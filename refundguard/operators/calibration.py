"""Turning a classifier's risk into a probability.

Training weighs refunded vendors up, so the risk ranks vendors well but is too
high as a probability. A calibration is a rising curve from risk to the share of
vendors with refunds, learned from vendors that the classifier was not fitted on.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refundguard.config import LABEL, RISK

CALIBRATED = "calibrated_risk"


def fit(scored: DataFrame, steps: int = 1000) -> IsotonicRegressionModel:
    """The rising curve that lies closest to the refund labels of ``scored``.

    Vendors are first averaged in ``steps`` equal ranges of risk, so the curve is
    fitted on at most so many points, however many vendors there are.
    """
    known = scored.where(F.col(RISK).isNotNull() & F.col(LABEL).isNotNull())
    points = known.groupBy(F.least(F.floor(F.col(RISK) * steps), F.lit(steps - 1)).alias("step")).agg(
        F.avg(RISK).alias("risk"), F.avg(F.col(LABEL).cast("double")).alias("share"), F.count("*").cast("double").alias("vendors"))
    # The fit asks for its input twice, and would score all vendors each time.
    points.persist()
    try:
        return IsotonicRegression(featuresCol="risk", labelCol="share", weightCol="vendors", predictionCol=CALIBRATED).fit(points)
    finally:
        points.unpersist()


def calibrate(curve: IsotonicRegressionModel, scored: DataFrame) -> DataFrame:
    """``scored`` with ``calibrated_risk``: a higher risk never gets a lower one."""
    return curve.copy().setFeaturesCol(RISK).setPredictionCol(CALIBRATED).transform(scored)
