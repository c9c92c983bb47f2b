"""Tables in a folder that are replaced whole, without a moment in which nothing can be read.

Each version is written to a folder of its own.  Only when it is complete does a
small log beside the versions name it, and readers follow the last entry.  A write
that fails leaves the log, and so the table, as it was.  Older versions stay until
their owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

_LOG = "finished"


def record(spark: SparkSession, path: str, number: int, name: str) -> None:
    """Note below ``path`` that the folder ``name`` is complete."""
    spark.createDataFrame([(number, name)], "number long, name string").coalesce(1).write.mode("append").parquet(f"{path}/{_LOG}")


def recorded(spark: SparkSession, path: str) -> list[Row]:
    """What :func:`record` noted below ``path``, by number; nothing if there is no such folder."""
    try:
        log = spark.read.schema("number long, name string").parquet(f"{path}/{_LOG}")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
    return sorted(log.distinct().collect())


def publish(rows: DataFrame, path: str) -> str:
    """Write ``rows`` as the next version of the table at ``path`` and return its folder.

    The rows may come from the current version.  Of two writers at the same time, both
    finish and one of them counts.
    """
    earlier = recorded(rows.sparkSession, path)
    number = earlier[-1].number + 1 if earlier else 0
    name = f"version-{number}-{uuid.uuid4().hex[:8]}"
    rows.write.parquet(f"{path}/{name}")
    record(rows.sparkSession, path, number, name)
    return f"{path}/{name}"


def current(spark: SparkSession, path: str) -> DataFrame:
    """The last version that was completed."""
    versions = recorded(spark, path)
    if not versions:
        raise FileNotFoundError(f"no complete version below {path}")
    return spark.read.parquet(f"{path}/{versions[-1].name}")
