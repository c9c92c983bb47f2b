"""Keyed upserts for streams: per-batch versions, latest version per key on read.

Each micro-batch keeps, per key, its latest usable row and writes it as a
folder of its own (``batch=<id>``), replacing that folder when a restarted
query runs the same batch again, so no batch is ever counted twice.  The
current table is the latest version per key over all batch folders, chosen
by ``max(struct(order, ...))``: a late or older row never replaces a newer
one, whatever order the rows arrive in.  Work per batch grows with the batch,
not with the table.

:func:`compact` folds every batch folder so far into one snapshot folder
(``snapshot=<last batch id>``); readers then take the newest complete
snapshot and only the batch folders after it, so reads stay bounded however
many batches have run.  Nothing is deleted: older folders stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtables.operators.snapshots import record, recorded

_BATCH, _SNAPSHOT = "batch=", "snapshot="
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def batch_writer(path: str, keys: list[str], order: str, payload: list[str]):
    """A ``foreachBatch`` function writing the latest row per key of each batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        latest = batch.groupBy(*keys).agg(F.max(F.struct(order, *payload)).alias("__v"))
        latest.select(*keys, "__v.*").write.mode("overwrite").parquet(f"{path}/{_BATCH}{batch_id}")
        record(batch.sparkSession, path, batch_id, f"{_BATCH}{batch_id}")

    return write


def _complete_folders(spark: SparkSession, path: str, prefix: str) -> dict[int, str]:
    """Folders ``<prefix><n>`` below ``path`` whose write is finished, by ``n``."""
    return {r.number: f"{path}/{r.name}" for r in recorded(spark, path) if r.name.startswith(prefix)}


def _live_folders(spark: SparkSession, path: str) -> tuple[list[str], list[int]]:
    """The newest complete snapshot (if any), then the batch folders after it, and those batch ids."""
    snapshots = _complete_folders(spark, path, _SNAPSHOT)
    upto = max(snapshots) if snapshots else -1
    batches = _complete_folders(spark, path, _BATCH)
    newer = sorted(b for b in batches if b > upto)
    return ([snapshots[upto]] if snapshots else []) + [batches[b] for b in newer], newer


def _latest(versions: DataFrame, keys: list[str], order: str, payload: list[str]) -> DataFrame:
    return versions.groupBy(*keys).agg(F.max(F.struct(order, *payload)).alias("__v")).select(*keys, "__v.*")


def current_rows(spark: SparkSession, path: str, keys: list[str], order: str, payload: list[str], schema: str) -> DataFrame:
    """The latest version per key over the newest snapshot and the batch folders after it."""
    folders, _ = _live_folders(spark, path)
    if not folders:
        return spark.createDataFrame([], schema)
    return _latest(spark.read.schema(schema).parquet(*folders), keys, order, payload)


def compact(spark: SparkSession, path: str, keys: list[str], order: str, payload: list[str], schema: str) -> str | None:
    """Fold the batch folders after the newest snapshot into ``snapshot=<last batch id>``.

    Safe to run while the stream keeps writing: later batches get higher ids
    and stay visible after the snapshot.  Returns the new folder, or None
    when no batch is newer than the newest snapshot.
    """
    folders, newer = _live_folders(spark, path)
    if not newer:
        return None
    target = f"{path.rstrip('/')}/{_SNAPSHOT}{newer[-1]}"
    _latest(spark.read.schema(schema).parquet(*folders), keys, order, payload).write.mode("overwrite").parquet(target)
    record(spark, path, newer[-1], f"{_SNAPSHOT}{newer[-1]}")
    return target


def start_with_state(spark: SparkSession, query_builder, partitions: int):
    """Start a query of ``spark`` that keeps its state in ``partitions`` parts.

    A checkpoint that holds state already keeps its own number.
    """
    before = spark.conf.get(_SHUFFLE_PARTITIONS)
    spark.conf.set(_SHUFFLE_PARTITIONS, partitions)
    try:
        return query_builder.start()  # takes a copy of the settings
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, before)


def run_available(query_builder, checkpoint: str, start=lambda builder: builder.start()) -> None:
    """Process every file available now, then stop; progress is kept in ``checkpoint``."""
    q = start(query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True))
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
