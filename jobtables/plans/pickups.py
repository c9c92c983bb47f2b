"""Ride pickup jobs over a data folder: typed load, bad lines, counts and format copies.

The stored table ``pickup_lines`` holds pickup CSV files one line per row.
The counts are the full-scan figures a warehouse is timed on: row count,
non-NULL locations and exact distinct bases and locations, over the typed
table and over its copies in five storage formats.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtables.operators import tables as tb
from jobtables.operators.joins import join_null_safe
from jobtables.session import fresh_dir, fresh_name, read_table
from jobtables.sources import delimited as dl
from jobtables.sources import formats as fm


def pickup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed four-column pickup table parsed from the stored file lines."""
    rows, _ = dl.parse_pickup_lines(read_table(spark, data_dir, "pickup_lines"))
    return rows.select(*dl.PICKUP_COLUMNS)


def pickup_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup lines whose fields cannot be read as declared, with the first reason."""
    _, bad = dl.parse_pickup_lines(read_table(spark, data_dir, "pickup_lines"))
    return bad


def _with_day(rows: DataFrame) -> DataFrame:
    return rows.select(*dl.PICKUP_COLUMNS, F.col("pickup_date").cast("date").alias("pickup_day"))


def create_pickup_day_table(spark: SparkSession, table: str, location: str) -> None:
    """An empty pickup table partitioned by day."""
    empty = _with_day(spark.createDataFrame([], dl.PICKUP_SCHEMA))
    tb.create_partitioned_table(spark, table, empty, ["pickup_day"], location)


def load_all_pickups(spark: SparkSession, table: str, rows: DataFrame, location: str) -> None:
    """Full load: ``rows``, written to the unused folder ``location``, replace all that the table holds."""
    tb.replace_rows(spark, table, _with_day(rows), location)


def load_late_pickups(spark: SparkSession, table: str, arrived: DataFrame, rows: DataFrame) -> None:
    """Late load: every day with rows in ``arrived`` is replaced by all that ``rows`` hold for it.

    ``rows`` are those of all files, the late ones included, so a repeated load ends in
    the same table.  A missing day is a day of its own.  Other days keep their files.
    """
    days = _with_day(arrived).select("pickup_day").distinct()
    tb.replace_partitions(spark, table, join_null_safe(_with_day(rows), days, ["pickup_day"], "left_semi"))


def pickup_day_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pickup table by day after a full load of all files but the last, and a late load of that one."""
    rows, _ = dl.parse_pickup_lines(read_table(spark, data_dir, "pickup_lines"))
    rows = tb.stage_snapshot(rows)  # both loads read all rows
    last = read_table(spark, data_dir, "pickup_lines").agg(F.max("file_name")).first()[0]
    db = fresh_name("pickups")
    tb.create_database(spark, db, fresh_dir(spark, f"{db}-db"))
    table = f"`{db}`.pickups_by_day"
    create_pickup_day_table(spark, table, fresh_dir(spark, "pickups-by-day"))
    load_all_pickups(spark, table, rows.where(F.col("file_name") != F.lit(last)), fresh_dir(spark, "pickups-by-day"))
    load_late_pickups(spark, table, rows.where(F.col("file_name") == F.lit(last)), rows)
    return spark.table(table)


def scan_counts(rows: DataFrame) -> DataFrame:
    """One row: rows, non-NULL locations, exact distinct bases and locations."""
    return rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("locationid").alias("location_non_null"),
        F.count_distinct("dispatching_base_num").alias("distinct_bases"),
        F.count_distinct("locationid").alias("distinct_locations"),
    )


def pickup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, non-NULL and exact distinct counts over the pickup table."""
    return scan_counts(pickup_rows(spark, data_dir))


def pickup_counts_by_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups, located pickups, distinct locations and time range per dispatching base."""
    return pickup_rows(spark, data_dir).groupBy("dispatching_base_num").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("locationid").alias("location_non_null"),
        F.count_distinct("locationid").alias("distinct_locations"),
        F.min("pickup_date").alias("first_pickup"),
        F.max("pickup_date").alias("last_pickup"),
    )


def pickup_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups and located pickups per dispatching base and hour of the pickup time.

    The hour is rebuilt from the local date-time fields, so no time zone is
    involved; a NULL base or time is a group of its own.  One aggregation,
    combined map-side, so a busy base costs no more than its partial counts.
    """
    t = F.col("pickup_date")
    hour = F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
    return pickup_rows(spark, data_dir).groupBy("dispatching_base_num", hour.alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("rows"), F.count("locationid").alias("location_non_null")
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimates of distinct bases, affiliated bases, locations and times.

    One pass with DataSketches HLL sketches of ``2**lg_config_k`` buckets:
    each task keeps one small binary sketch per column and the union is
    order-independent.  With the default 14 the relative standard error is
    about 0.8%, so the estimates stay well within 5% of the exact counts;
    small cardinalities are counted exactly.  NULLs are skipped by the
    sketch.  Pickup times are sketched as their text, which is one-to-one.
    """
    rows = pickup_rows(spark, data_dir)

    def estimate(col, name: str):
        return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k)).alias(name)

    return rows.agg(
        estimate(F.col("dispatching_base_num"), "approx_bases"),
        estimate(F.col("affiliated_base_num"), "approx_affiliated"),
        estimate(F.col("locationid"), "approx_locations"),
        estimate(F.col("pickup_date").cast("string"), "approx_times"),
    )


def _to_second(df: DataFrame) -> DataFrame:
    return df.withColumn("pickup_date", F.date_trunc("second", F.col("pickup_date")).cast("timestamp_ntz"))


def _format_copy(spark: SparkSession, rows: DataFrame, fmt: str, path: str) -> DataFrame:
    """Write one format's copy, read it back and count it (one result row)."""
    fm.write_format(rows, fmt, path, mode="overwrite")
    back = fm.read_format(spark, fmt, path, dl.PICKUP_SCHEMA)
    same = fm.same_multiset(_to_second(rows), _to_second(back))
    counts = scan_counts(back).first()
    return (fmt, counts["rows"], counts["location_non_null"], counts["distinct_bases"], counts["distinct_locations"], same)


def pickup_format_copies(spark: SparkSession, data_dir: str, parallelism: int = len(fm.FORMATS)) -> DataFrame:
    """Copy the pickup table into every format by overwrite, read each back, reconcile counts.

    The typed input is materialised once as a checkpoint so all five copies and the
    comparisons start from the same rows without re-parsing the text.  The
    five copies are independent jobs, submitted side by side from a thread
    pool so that one format's short stages do not leave the cluster idle.
    """
    rows = pickup_rows(spark, data_dir).checkpoint(eager=True)
    base = fresh_dir(spark, "pickup-formats")
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        report = list(pool.map(lambda fmt: _format_copy(spark, rows, fmt, f"{base}/{fmt}"), fm.FORMATS))
    return spark.createDataFrame(
        report,
        "format string, rows bigint, location_non_null bigint, distinct_bases bigint, "
        "distinct_locations bigint, same_rows boolean",
    )


PARQUET_CODECS = ["uncompressed", "gzip", "snappy"]


def parquet_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the pickup table as Parquet with each codec and confirm only the size changes."""
    rows = pickup_rows(spark, data_dir).checkpoint(eager=True)
    base = fresh_dir(spark, "pickup-codecs")
    parts = []
    for codec in PARQUET_CODECS:
        path = f"{base}/{codec}"
        fm.write_format(rows, "parquet", path, compression=codec)
        back = spark.read.parquet(path)
        same = fm.same_multiset(rows, back)
        size = fm.folder_bytes(spark, path).first()["bytes"]
        parts.append(
            back.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(codec).alias("codec"),
                "rows",
                F.lit(same).alias("same_rows"),
                F.lit(size).cast("bigint").alias("bytes"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
