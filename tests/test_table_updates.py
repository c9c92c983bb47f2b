"""Tables brought up to date: keyed merges, and days replaced by late files."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from jobtables.operators.merge import merge_by_key
from jobtables.plans import pickups
from jobtables.session import fresh_dir, fresh_name
from jobtables.sources import delimited as dl

SCHEMA = "id int, k string, v string, w string"


def rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_merge_by_key(spark):
    """Made-up rows for each outcome."""
    target = spark.createDataFrame(
        [(1, "a", "old", "x"), (1, "a", "old", "x"), (2, "b", "same", None), (3, "c", "one", None), (4, "c", "two", None), (5, None, "no key", None)], SCHEMA
    )
    source = spark.createDataFrame(
        [
            (None, "a", "new", None), (None, "a", "new", None), (None, "b", "same", None), (None, "c", "three", None),
            (None, "d", "added", None), (None, "e", "this", None), (None, "e", "or this", None), (None, None, "lost", None),
        ],
        SCHEMA,
    )
    merged, unclear = merge_by_key(target, source, "k")
    assert rows(merged) == Counter({
        (1, "a", "new", "x", "updated"): 2, (2, "b", "same", None, "kept"): 1, (3, "c", "one", None, "kept"): 1,
        (4, "c", "two", None, "kept"): 1, (5, None, "no key", None, "kept"): 1, (None, "d", "added", None, "added"): 1,
    })
    assert {(r.k, r.v, r.reason) for r in unclear.collect()} == {
        (None, "lost", "no key"), ("c", "three", "target rows differ"), ("e", "this", "source rows differ"), ("e", "or this", "source rows differ"),
    }
    again, _ = merge_by_key(merged.drop("action"), source, "k")
    assert {r.action for r in again.collect()} == {"kept"}
    none = spark.createDataFrame([], SCHEMA)
    assert merge_by_key(none, source, "k")[0].count() == 4 and merge_by_key(target, none, "k")[0].count() == 6


def test_late_pickups_replace_only_their_days(spark):
    """Made-up pickups: the late file touches one day and the rows without a time."""
    def made(items):
        return spark.createDataFrame(items, "dispatching_base_num string, t string, affiliated_base_num string, locationid int").select(
            "dispatching_base_num", F.col("t").cast("timestamp_ntz").alias("pickup_date"), "affiliated_base_num", "locationid"
        ).select(*dl.PICKUP_COLUMNS)

    def files(day):
        found = spark.table(table).where(day).select(F.col("_metadata.file_path"), F.col("_metadata.file_modification_time"))
        return {tuple(r) for r in found.collect()}

    db = fresh_name("days_test")
    spark.sql(f"CREATE DATABASE {db} LOCATION '{fresh_dir(spark, db)}'")
    table = f"{db}.days"
    pickups.create_pickup_day_table(spark, table, fresh_dir(spark, "days-test"))
    early = [("B1", "2024-01-01 10:00:00", None, 1), ("B1", "2024-01-02 23:59:59", None, 2), ("B2", None, "x", 3), ("B2", None, "x", 3)]
    late = [("B3", "2024-01-02 00:00:00", None, None), ("B4", None, None, None)]
    for _ in range(2):
        pickups.load_all_pickups(spark, table, made(early), fresh_dir(spark, "days-test"))
        assert rows(spark.table(table).drop("pickup_day")) == rows(made(early))
        kept = files("pickup_day = date'2024-01-01'")
        for _ in range(2):
            pickups.load_late_pickups(spark, table, made(late), made(early + late))
            assert rows(spark.table(table).drop("pickup_day")) == rows(made(early + late))
        assert files("pickup_day = date'2024-01-01'") == kept
    plan = spark.sql(f"EXPLAIN SELECT * FROM {table} WHERE pickup_day = date'2024-01-01'").first()[0]
    assert "PartitionFilters: [isnotnull(pickup_day" in plan
    pickups.load_all_pickups(spark, table, made([]), fresh_dir(spark, "days-test"))
    assert spark.table(table).count() == 0
