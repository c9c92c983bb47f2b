"""Keyed upserts written per batch: latest version per key, compaction, replayed batches."""

from __future__ import annotations

import datetime as dt
import os

from jobtables.session import fresh_dir
from jobtables.streaming import jobs
from jobtables.streaming.versions import batch_writer, compact, current_rows

SCHEMA = "k string, t timestamp_ntz, v string"


def _batch(spark, rows):
    return spark.createDataFrame([(k, dt.datetime(2024, 1, 1, h), v) for k, h, v in rows], SCHEMA)


def _current(spark, path):
    return {r["k"]: (r["t"].hour, r["v"]) for r in current_rows(spark, path, ["k"], "t", ["v"], SCHEMA).collect()}


def test_latest_version_wins_across_batches_and_compaction(spark):
    path = fresh_dir(spark, "versions-test")
    write = batch_writer(path, ["k"], "t", ["v"])
    assert _current(spark, path) == {}
    # Made-up keyed rows: b arrives late with an older time in batch 1.
    write(_batch(spark, [("a", 1, "a1"), ("b", 5, "b5"), ("a", 3, "a3")]), 0)
    write(_batch(spark, [("b", 2, "b2"), ("c", 1, "c1")]), 1)
    assert _current(spark, path) == {"a": (3, "a3"), "b": (5, "b5"), "c": (1, "c1")}

    snapshot = compact(spark, path, ["k"], "t", ["v"], SCHEMA)
    assert snapshot is not None and snapshot.endswith("snapshot=1")
    assert compact(spark, path, ["k"], "t", ["v"], SCHEMA) is None

    write(_batch(spark, [("a", 9, "a9"), ("c", 0, "c0")]), 2)
    assert _current(spark, path) == {"a": (9, "a9"), "b": (5, "b5"), "c": (1, "c1")}

    # A batch replayed after a restart replaces its own folder: no double counting.
    write(_batch(spark, [("a", 9, "a9"), ("c", 0, "c0")]), 2)
    assert _current(spark, path) == {"a": (9, "a9"), "b": (5, "b5"), "c": (1, "c1")}
    assert compact(spark, path, ["k"], "t", ["v"], SCHEMA).endswith("snapshot=2")
    assert _current(spark, path) == {"a": (9, "a9"), "b": (5, "b5"), "c": (1, "c1")}


def test_equal_times_break_ties_by_payload(spark):
    path = fresh_dir(spark, "versions-ties")
    write = batch_writer(path, ["k"], "t", ["v"])
    write(_batch(spark, [("a", 4, "x"), ("a", 4, "y"), ("a", 4, "x")]), 0)
    assert _current(spark, path) == {"a": (4, "y")}


def test_pickup_counts_keep_few_state_parts(spark, tmp_path):
    """Made-up pickups; every run saves each part of the state, so parts must not follow the session's setting."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    folder, checkpoint, output = (str(tmp_path / name) for name in ("in", "checkpoint", "out"))
    try:
        for i in range(2):
            lines = ["Dispatching_base_num,Pickup_date,Affiliated_base_num,locationID", f"B{i},2015-05-17 09:47:00,B1,{i}", "B1,2015-05-17 09:48:00,B1,"]
            spark.createDataFrame([(line,) for line in lines], "line string").coalesce(1).write.mode("append").text(folder)
            jobs.run_pickup_base_counts(spark, folder, checkpoint, output)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, jobs.pickup_base_counts(spark, output).collect())) == [("B0", 1, 1), ("B1", 3, 1)]
    assert len([name for name in os.listdir(f"{checkpoint}/state/0") if name.isdigit()]) == jobs.STATE_PARTITIONS
