"""Which version of a record was known when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KNOWN_FROM, KNOWN_UNTIL = "known_from", "known_until"


def with_validity(oldest: DataFrame, exports: DataFrame, key: str) -> DataFrame:
    """All rows of both tables with the time in which they counted.

    ``exports`` also has ``file_name`` and ``exported_at``. A file that holds a
    ``key`` replaces all rows of older files, and of the ``oldest`` table, with
    that key; the later ``exported_at`` is newer, then the later ``file_name``.
    Rows of one file stand side by side, and a null key is never replaced.
    ``known_from`` is null for the oldest table, ``known_until`` for rows still
    current.
    """
    files = exports.where(F.col(key).isNotNull()).select(key, "exported_at", "file_name").distinct()
    newer = F.lead("exported_at").over(Window.partitionBy(key).orderBy("exported_at", "file_name"))
    replaced = files.select(key, "file_name", newer.alias(KNOWN_UNTIL))
    first = files.groupBy(key).agg(F.min("exported_at").alias(KNOWN_UNTIL))
    columns = [F.col(c) for c in oldest.columns]
    return oldest.join(first, key, "left").select(*columns, F.lit(None).cast("timestamp_ntz").alias(KNOWN_FROM), KNOWN_UNTIL) \
        .unionByName(exports.join(replaced, [key, "file_name"], "left").select(
            *columns, F.col("exported_at").alias(KNOWN_FROM), KNOWN_UNTIL))
