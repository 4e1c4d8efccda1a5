"""Tables the corpus operators read, and intermediate tables they write."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refundguard.session import work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(spark: SparkSession, rows: DataFrame, job: str, compression: str = "snappy") -> DataFrame:
    """``rows`` written once to the shared work folder and read back.

    Cuts lineage, survives lost executors, and tells the planner the table's
    real size, so it broadcasts the table only when it is small.
    """
    path = f"{work_dir(spark, job)}/rows"
    rows.write.option("compression", compression).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def pass_few_rows(spark: SparkSession) -> None:
    """Let tasks pass texts to Python in batches of 1,000 rows instead of Spark's
    default of 10,000, since texts can be long. Another setting of yours stays."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(setting) == "10000":
        spark.conf.set(setting, "1000")


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))
