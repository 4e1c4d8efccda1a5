"""The boosted-tree refund classifier on Spark MLlib.

The fitted artefact is one ``PipelineModel``: a SQL step that turns every
manifest input into a double with missing values replaced by a sentinel far
below any real value (so trees can split them off, and all-null columns are
accepted), a ``VectorAssembler``, and a ``GBTClassifier``. Saving it beside
the feature manifest gives a later scoring run everything it needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundguard.config import LABEL, RISK, VENDOR, ModelConfig
from refundguard.operators.encoding import Manifest, quoted
from refundguard.session import claim_output

WEIGHT = "_weight"
FEATURES = "_features"


def _input_name(i: int) -> str:
    return f"_x{i}"


def input_step(manifest: Manifest, config: ModelConfig) -> SQLTransformer:
    exprs = ", ".join(
        f"coalesce(CAST({quoted(c)} AS DOUBLE), CAST({config.missing_value!r} AS DOUBLE)) AS {_input_name(i)}"
        for i, c in enumerate(manifest.inputs)
    )
    return SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__")


def with_weights(rows: DataFrame, pos_weight) -> DataFrame:
    """Rows labelled 1 weigh ``pos_weight`` (a column or number), others 1."""
    w = pos_weight if not isinstance(pos_weight, (int, float)) else F.lit(float(pos_weight))
    return rows.withColumn(WEIGHT, F.when(F.col(LABEL) == 1, w).otherwise(F.lit(1.0)).cast("double"))


def fit(train_rows: DataFrame, manifest: Manifest, config: ModelConfig = ModelConfig()) -> PipelineModel:
    """Fit the classifier on weighted training rows (``with_weights``)."""
    n = len(manifest.inputs)
    gbt = GBTClassifier(
        featuresCol=FEATURES, labelCol=LABEL, weightCol=WEIGHT,
        maxIter=config.max_iter, maxDepth=config.max_depth, stepSize=config.step_size,
        subsamplingRate=config.subsampling_rate, maxBins=config.max_bins, seed=config.seed,
        checkpointInterval=10,
    )
    rows = train_rows.withColumn(LABEL, F.col(LABEL).cast("double")).repartition(config.partitions, VENDOR) \
        .sortWithinPartitions(VENDOR, F.xxhash64(*[F.col(quoted(c)) for c in manifest.inputs]))
    inputs = Pipeline(stages=[
        input_step(manifest, config),
        VectorAssembler(inputCols=[_input_name(i) for i in range(n)], outputCol=FEATURES),
    ]).fit(rows)
    # The fit goes through its rows several times before the first tree. They are kept
    # on disk, as memory is for the binned rows that every level of every tree reads.
    assembled = inputs.transform(rows).select(LABEL, WEIGHT, FEATURES).persist(StorageLevel.DISK_ONLY)
    try:
        return PipelineModel([*inputs.stages, gbt.fit(assembled)])
    finally:
        assembled.unpersist()


def score(model: PipelineModel, rows: DataFrame, output: str = RISK) -> DataFrame:
    """``rows`` with the class-1 probability in ``output``; input columns unchanged."""
    scored = model.transform(rows)
    extra = [c for c in scored.columns if c not in rows.columns]
    return scored.withColumn(output, vector_to_array(F.col("probability"))[1]).drop(*extra)


@dataclass(frozen=True)
class SavedModel:
    """A fitted pipeline with its manifest, stored under one folder."""

    path: str

    def save(self, spark: SparkSession, model: PipelineModel, manifest: Manifest) -> None:
        claim_output(spark, self.path)
        model.write().overwrite().save(f"{self.path}/model")
        manifest.save(spark, f"{self.path}/manifest")

    def load(self, spark: SparkSession) -> tuple[PipelineModel, Manifest]:
        model = PipelineModel.read().session(spark).load(f"{self.path}/model")
        return model, Manifest.load(spark, f"{self.path}/manifest")
