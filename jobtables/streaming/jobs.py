"""Streaming jobs: pickup counts per base, search page items and latest details.

Each job reads a watched folder with Structured Streaming, processes every
file available, records its progress in a checkpoint folder and stops.  Run
again with the same checkpoint, it picks up only the files added since, so
a stop and restart neither loses nor double-counts a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtables.operators.snapshots import current, publish
from jobtables.sources import delimited as dl
from jobtables.sources import vacancies as vac
from jobtables.sources.responses import PAGE_KEY, parsed_details, parsed_search
from jobtables.streaming.versions import batch_writer, compact, current_rows, run_available, start_with_state

# ------------------------------------------------------------------- pickups

#: Parts of the running counts.  Each part is saved after every batch, however few bases it holds.
STATE_PARTITIONS = 16


def run_pickup_base_counts(spark: SparkSession, folder: str, checkpoint: str, output: str) -> None:
    """Maintain rows and located rows per dispatching base over the pickup files in ``folder``.

    A stateful streaming aggregation keeps one running count per base in the
    state store; every batch publishes the small result table in ``output`` anew,
    and readers keep the earlier one until then.
    Nothing is dropped for lateness: the counts have no event-time window.
    """
    raw = (
        spark.readStream.schema(dl.PICKUP_TEXT_SCHEMA)
        .options(header="true", recursiveFileLookup="true", **dl.PICKUP_CSV_OPTIONS)
        .csv(folder)
    )
    rows = dl.pickup_rows_from_text(raw)
    counts = rows.groupBy("dispatching_base_num").agg(
        F.count(F.lit(1)).alias("rows"), F.count("locationid").alias("location_non_null")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        publish(batch, output)

    query = counts.writeStream.outputMode("complete").foreachBatch(write)
    run_available(query, checkpoint, lambda q: start_with_state(spark, q, STATE_PARTITIONS))


def pickup_base_counts(spark: SparkSession, output: str) -> DataFrame:
    """The counts that the last completed batch left."""
    return current(spark, output)


# ----------------------------------------------------------- search responses

SEARCH_RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("crawl_id", T.StringType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("region_id", T.StringType()),
        T.StructField("specialization_id", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

DETAIL_RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

_PAGE_VERSION_SCHEMA = (
    "crawl_id string, keyword string, region_id string, specialization_id string, page int, "
    "fetched_at timestamp_ntz, body string"
)


def run_search_pages(
    spark: SparkSession,
    folder: str,
    specializations: DataFrame,
    area_tree: DataFrame,
    checkpoint: str,
    versions: str,
    specialization: str = vac.DEFAULT_SPECIALIZATION,
    country: str = vac.DEFAULT_COUNTRY,
) -> None:
    """Stream search responses into page versions, keeping usable, allowed pages only."""
    stream = spark.readStream.schema(SEARCH_RESPONSE_SCHEMA).parquet(folder)
    regions = vac.country_regions(area_tree, country).select(F.col("id").alias("region_id"))
    allowed = stream.join(vac.specialization_ids(specializations, specialization), "specialization_id", "left_semi").join(
        regions, "region_id", "left_semi"
    )
    usable = parsed_search(allowed).where("usable").select(*PAGE_KEY, "fetched_at", "body")
    writer = batch_writer(versions, PAGE_KEY, "fetched_at", ["body"])
    run_available(usable.writeStream.foreachBatch(writer), checkpoint)


def compact_pages(spark: SparkSession, versions: str) -> str | None:
    """Fold the page versions written so far into one snapshot; reads then start there."""
    return compact(spark, versions, PAGE_KEY, "fetched_at", ["body"], _PAGE_VERSION_SCHEMA)


def current_page_items(spark: SparkSession, versions: str) -> DataFrame:
    """Vacancy occurrences of the latest usable version of every page key."""
    pages = current_rows(spark, versions, PAGE_KEY, "fetched_at", ["body"], _PAGE_VERSION_SCHEMA)
    return vac.items_of_pages(parsed_search(pages.withColumn("status", F.lit(200))))


_DETAIL_VERSION_SCHEMA = "id string, fetched_at timestamp_ntz, body string"


def run_detail_versions(spark: SparkSession, folder: str, checkpoint: str, versions: str) -> None:
    """Stream detail responses into per-batch versions of the usable ones, keyed by id."""
    stream = spark.readStream.schema(DETAIL_RESPONSE_SCHEMA).parquet(folder)
    usable = parsed_details(stream).where("usable").select("id", "fetched_at", "body")
    run_available(usable.writeStream.foreachBatch(batch_writer(versions, ["id"], "fetched_at", ["body"])), checkpoint)


def compact_details(spark: SparkSession, versions: str) -> str | None:
    """Fold the detail versions written so far into one snapshot; reads then start there."""
    return compact(spark, versions, ["id"], "fetched_at", ["body"], _DETAIL_VERSION_SCHEMA)


def current_details(spark: SparkSession, versions: str) -> DataFrame:
    """The details table: the latest usable detail per id over all versions."""
    latest = current_rows(spark, versions, ["id"], "fetched_at", ["body"], _DETAIL_VERSION_SCHEMA)
    return vac.latest_details(latest.withColumn("status", F.lit(200)))
