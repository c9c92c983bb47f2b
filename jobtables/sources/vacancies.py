"""From stored responses to the vacancy analysis table.

The crawl stored every request it made.  These functions keep the responses
that count, pick the latest one per page or vacancy, and flatten the nested
JSON into flat columns:

* :func:`country_regions` - the direct child areas of one country;
* :func:`specialization_ids` - the ids whose name equals one specialization;
* :func:`page_items` - one row per vacancy occurrence on the latest usable page;
* :func:`latest_details` - one row per vacancy id from its latest usable detail;
* :func:`analysis_table` - the ten-column table every salary report reads.

Dictionary sides (regions, specialization ids) are left to the planner, which
broadcasts them only when their measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtables.functions.salary import DEFAULT_TAX, net_salary
from jobtables.sources.responses import PAGE_KEY, parsed_details, parsed_search

DEFAULT_COUNTRY = "Россия"
DEFAULT_SPECIALIZATION = "Информационные технологии, интернет, телеком"

ANALYSIS_COLUMNS = [
    "id",
    "name",
    "employer_name",
    "region",
    "area_name",
    "schedule_name",
    "avg_salary",
    "description",
    "key_skills",
    "experience_name",
]


def country_regions(area_tree: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Direct child areas (``id``, ``name``) of every tree root named ``country``."""
    return (
        area_tree.where(F.col("name") == F.lit(country))
        .select(F.explode("areas").alias("a"))
        .select(F.col("a.id").alias("id"), F.col("a.name").alias("name"))
    )


def specialization_ids(specializations: DataFrame, name: str = DEFAULT_SPECIALIZATION) -> DataFrame:
    """Ids of the specializations whose name equals ``name`` exactly."""
    return specializations.where(F.col("name") == F.lit(name)).select(F.col("id").alias("specialization_id"))


def restrict_to_specialization(responses: DataFrame, specializations: DataFrame, name: str = DEFAULT_SPECIALIZATION) -> DataFrame:
    """Responses requested for the named specialization, all columns unchanged and in their order."""
    kept = responses.join(specialization_ids(specializations, name), "specialization_id", "left_semi")
    return kept.select(*responses.columns)


def latest_usable_pages(search_responses: DataFrame) -> DataFrame:
    """The latest usable response of each page key: page key, ``fetched_at`` and ``body``.

    ``max`` over ``(fetched_at, body)`` picks the latest and breaks exact
    ties by the body, so identical copies count once.  It is a partial
    aggregation: repeated pages are combined before the shuffle.
    """
    usable = parsed_search(search_responses).where("usable")
    return (
        usable.groupBy(*PAGE_KEY)
        .agg(F.max(F.struct("fetched_at", "body")).alias("w"))
        .select(*PAGE_KEY, "w.fetched_at", "w.body")
    )


def items_of_pages(pages: DataFrame) -> DataFrame:
    """One row per item of parsed pages (``parsed_search`` output), flattened."""
    item = F.col("it")
    return pages.select("crawl_id", "keyword", "region_id", "page", F.explode("j.items").alias("it")).select(
        "crawl_id",
        "keyword",
        "region_id",
        "page",
        item["id"].alias("id"),
        item["name"].alias("name"),
        item["employer"]["name"].alias("employer_name"),
        item["area"]["id"].alias("area_id"),
        item["area"]["name"].alias("area_name"),
        item["schedule"]["id"].alias("schedule_id"),
        item["schedule"]["name"].alias("schedule_name"),
        item["salary"]["from"].alias("salary_from"),
        item["salary"]["to"].alias("salary_to"),
        item["salary"]["currency"].alias("salary_currency"),
        item["salary"]["gross"].alias("salary_gross"),
    )


def page_items(
    search_responses: DataFrame,
    specializations: DataFrame,
    area_tree: DataFrame,
    specialization: str = DEFAULT_SPECIALIZATION,
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """One row per vacancy item of the latest usable page of each allowed page key.

    Allowed pages were requested for the named specialization and for a
    direct child region of the named country.  Repeated vacancies stay: the
    same id on several pages, keywords, regions or crawls gives several rows.
    Only the winning body of each page is parsed a second time.
    """
    regions = country_regions(area_tree, country).select(F.col("id").alias("region_id"))
    allowed = (
        search_responses.join(specialization_ids(specializations, specialization), "specialization_id", "left_semi")
        .join(regions, "region_id", "left_semi")
    )
    return items_of_pages(parsed_search(latest_usable_pages(allowed).withColumn("status", F.lit(200))))


def _detail_fields(parsed: DataFrame, keys: list[str]) -> DataFrame:
    j = F.col("j")
    return parsed.select(
        *keys,
        j["description"].alias("description"),
        j["experience"]["id"].alias("experience_id"),
        j["experience"]["name"].alias("experience_name"),
        j["key_skills"]["name"].alias("key_skills"),
    )


def latest_parsed_details(detail_responses: DataFrame) -> DataFrame:
    """The latest usable response per vacancy id, its body parsed into ``j``; ties are broken by the body."""
    usable = parsed_details(detail_responses).where("usable")
    picked = usable.groupBy("id").agg(F.max(F.struct("fetched_at", "body")).alias("w"))
    return parsed_details(picked.select("id", F.lit(200).alias("status"), "w.fetched_at", "w.body"))


def latest_details(detail_responses: DataFrame) -> DataFrame:
    """One row per vacancy id from its latest usable detail response.

    Columns: ``id``, ``description`` (HTML as stored), ``experience_id``,
    ``experience_name``, ``key_skills`` (skill names in body order, unchanged)
    and ``skills_text`` (the names joined by one space).  Exact ties in
    ``fetched_at`` are broken by the body.
    """
    return _detail_fields(latest_parsed_details(detail_responses), ["id"]).withColumn("skills_text", F.array_join("key_skills", " "))


def detail_versions(detail_responses: DataFrame) -> DataFrame:
    """Every version of each vacancy's detail, with the time it held.

    A version starts where description, experience or key skills differ from the
    fetch before it, and holds until the next one; ``valid_to`` of the last is NULL.
    The order in which responses arrived does not matter.  Of several bodies fetched at
    the same time the one that :func:`latest_details` would take counts.

    Copies of a body are combined before the shuffle, and the fetches of an id are then
    compared in one ordered pass.
    """
    usable = parsed_details(detail_responses).where("usable")
    fetched = usable.groupBy("id", "fetched_at").agg(F.max("body").alias("body"))
    parsed = parsed_details(fetched.withColumn("status", F.lit(200)))
    rows = _detail_fields(parsed, ["id", "fetched_at"])
    values = F.struct("description", "experience_id", "experience_name", "key_skills")
    order = Window.partitionBy("id").orderBy("fetched_at")
    changed = ~values.eqNullSafe(F.lag(values).over(order)) | (F.row_number().over(order) == 1)
    starts = rows.withColumn("starts", changed).where("starts")
    return starts.select(
        "id",
        F.row_number().over(order).alias("version"),
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(order).alias("valid_to"),
        "description", "experience_id", "experience_name", "key_skills",
    )


def analysis_table(
    items: DataFrame,
    details: DataFrame,
    regions: DataFrame,
    rates: dict[str, float] | None = None,
    tax: float = DEFAULT_TAX,
) -> DataFrame:
    """The ten-column vacancy analysis table, with net salary in roubles.

    ``items`` are vacancy occurrences (:func:`page_items`), ``details`` one row
    per id (:func:`latest_details`) and ``regions`` the searched regions
    (``id``, ``name``).  Vacancies without a detail keep NULL detail columns.
    """
    names = regions.select(F.col("id").alias("region_id"), F.col("name").alias("region"))
    det = details.select(
        "id",
        "description",
        F.col("skills_text").alias("key_skills"),
        "experience_name",
    )
    joined = items.join(names, "region_id", "left").join(det, "id", "left")
    return joined.select(
        "id",
        "name",
        "employer_name",
        "region",
        "area_name",
        "schedule_name",
        net_salary(
            F.col("salary_from"), F.col("salary_to"), F.col("salary_currency"), F.col("salary_gross"), rates, tax
        ).alias("avg_salary"),
        "description",
        "key_skills",
        "experience_name",
    )
