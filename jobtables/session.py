"""Session-level helpers: where jobs write their own tables and snapshots."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """Folder shared by the driver and every executor.

    Jobs that materialise intermediate tables write below the folder that the
    cluster names in ``spark.checkpoint.dir``.  The setting is read from the
    session; it is never invented here, because a machine-local default would
    break on a cluster.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor can reach"
        )
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/jobtables/{name}-{uuid.uuid4().hex[:12]}"


def fresh_name(prefix: str) -> str:
    """A new catalog identifier (database or table name) for one run."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def input_version(spark: SparkSession, data_dir: str, names: list[str]) -> int:
    """A number that changes when files of the named input tables are added, removed or rewritten."""
    paths = [table_path(data_dir, name) for name in names]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    found = files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0]
    return found or 0


def table_path(sf_dir: str, name: str) -> str:
    """Path of one stored input table inside a data folder."""
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, sf_dir: str, name: str):
    """Read one stored Parquet input table of a data folder."""
    return spark.read.parquet(table_path(sf_dir, name))
