"""Vacancy jobs over a data folder: ingest, grades and salary reports.

Every function takes ``(spark, data_dir)``: ``data_dir`` holds the stored
response tables as Parquet (``search_responses``, ``detail_responses``,
``specializations``, ``area_tree``).  The analysis table is written once per
session and data folder to a snapshot below the shared folder; every report
then reads that snapshot instead of parsing the raw responses again, as a
data team would resume analysis from a saved table.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtables.functions.grades import NOT_DEFINED
from jobtables.operators import grading
from jobtables.operators.estimates import typical_values
from jobtables.operators.ranks import box_figures, kruskal_wallis
from jobtables.operators.snapshots import current, publish
from jobtables.operators.stats import column_profile, group_summary, histogram, mean_median
from jobtables.session import fresh_dir, input_version, read_table
from jobtables.sources import vacancies as vac

_snapshots: dict[tuple, str] = {}
_lock = threading.Lock()


# ---------------------------------------------------------------- ingestion


def search_page_items(
    spark: SparkSession,
    data_dir: str,
    specialization: str = vac.DEFAULT_SPECIALIZATION,
    country: str = vac.DEFAULT_COUNTRY,
) -> DataFrame:
    """One row per vacancy occurrence of the latest usable page per page key."""
    return vac.page_items(
        read_table(spark, data_dir, "search_responses"),
        read_table(spark, data_dir, "specializations"),
        read_table(spark, data_dir, "area_tree"),
        specialization,
        country,
    )


def vacancy_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest usable detail per vacancy id."""
    return vac.latest_details(read_table(spark, data_dir, "detail_responses"))


def vacancy_detail_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of a vacancy's detail with the time it held, to see what employers edit after publishing."""
    return vac.detail_versions(read_table(spark, data_dir, "detail_responses"))


def country_regions(spark: SparkSession, data_dir: str, country: str = vac.DEFAULT_COUNTRY) -> DataFrame:
    """Direct child regions of one named country in the stored area tree."""
    return vac.country_regions(read_table(spark, data_dir, "area_tree"), country)


def restrict_specialization(
    spark: SparkSession, data_dir: str, specialization: str = vac.DEFAULT_SPECIALIZATION
) -> DataFrame:
    """Stored search responses made for one specialization, unchanged."""
    return vac.restrict_to_specialization(
        read_table(spark, data_dir, "search_responses"),
        read_table(spark, data_dir, "specializations"),
        specialization,
    )


def build_analysis_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lazy plan of the analysis table, straight from the stored responses."""
    return vac.analysis_table(
        search_page_items(spark, data_dir),
        vacancy_details(spark, data_dir),
        country_regions(spark, data_dir),
    )


def write_analysis_table(spark: SparkSession, data_dir: str, path: str | None = None) -> str:
    """Write the analysis table as the current version at ``path`` and return the version's folder.

    Readers keep the earlier version until the new one is complete
    (:mod:`jobtables.operators.snapshots`).
    """
    return publish(build_analysis_table(spark, data_dir), path or fresh_dir(spark, "vacancies"))


def analysis_version(spark: SparkSession, data_dir: str) -> tuple:
    """What a saved result of the analysis table's inputs depends on."""
    version = input_version(spark, data_dir, ["search_responses", "detail_responses", "specializations", "area_tree"])
    return spark.sparkContext.applicationId, data_dir.rstrip("/"), version


def analysis_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis table read from this session's snapshot.

    It is written on first use, and again once the stored responses changed.
    """
    key = analysis_version(spark, data_dir)
    with _lock:
        path = _snapshots.get(key)
        if path is None:
            path = write_analysis_table(spark, data_dir)
            _snapshots[key] = path
    return spark.read.parquet(path)


def vacancy_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write and read back the ten-column vacancy analysis table."""
    return analysis_table(spark, data_dir).select(*vac.ANALYSIS_COLUMNS)


def vacancy_snapshot_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the analysis table as a snapshot and resume from it."""
    path = fresh_dir(spark, "vacancy-snapshot")
    write_analysis_table(spark, data_dir, path)
    return current(spark, path).select(*vac.ANALYSIS_COLUMNS)


# ------------------------------------------------------------------ grading


def vacancy_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seniority labels, grade and grade source per distinct (id, title)."""
    pairs = analysis_table(spark, data_dir).select("id", "name").distinct()
    return grading.with_grades(pairs).select("id", "name", "raw_grade", "grade", "grade_source")


def grade_cohort_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and rows with a salary per cohort: labelled, unlabelled, unmapped."""
    g = grading.with_grades(analysis_table(spark, data_dir))
    cohort = (
        F.when(F.col("grade").isNull(), F.lit("unmapped"))
        .when(F.col("grade") == F.lit(NOT_DEFINED), F.lit("unlabelled"))
        .otherwise(F.lit("labelled"))
    )
    counts = g.groupBy(cohort.alias("cohort")).agg(
        F.count(F.lit(1)).alias("n"), F.count("avg_salary").alias("with_salary")
    )
    spark_ = g.sparkSession
    names = spark_.createDataFrame([("labelled",), ("unlabelled",), ("unmapped",)], "cohort string")
    return names.join(counts, "cohort", "left").select(
        "cohort",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("with_salary", F.lit(0)).cast("bigint").alias("with_salary"),
    )


def salary_by_stated_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median net salary per stated grade after the fixed outlier rules."""
    rows = grading.stated_rows(analysis_table(spark, data_dir))
    return mean_median(rows, ["grade"], "avg_salary")


def outlier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed by the stated-grade rules, each under the first rule that removes it.

    The removed rows are written to a quarantine table, which is returned.
    """
    g = grading.with_grades(analysis_table(spark, data_dir)).withColumn("rule", grading.rule_tag())
    removed = g.where(F.col("rule").isNotNull() & (F.col("rule") != "")).select(
        "rule", "id", "name", "raw_grade", "avg_salary"
    )
    path = fresh_dir(spark, "salary-quarantine")
    removed.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def senior_kruskal_wallis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank test across the senior, senior/team lead and team lead title labels."""
    rows = grading.after_raw_label_rules(analysis_table(spark, data_dir))
    return kruskal_wallis(rows, "raw_grade", "avg_salary", ["senior", "senior/team lead", "team lead"])


# The ten raw labels that recode to a stated grade.
MAPPED_RAW_LABELS = [
    "junior",
    "junior/middle",
    "middle",
    "middle/senior",
    "senior",
    "senior/team lead",
    "architect",
    "architect/team lead",
    "team lead",
    "middle/senior/team lead",
]


def raw_grade_kruskal_wallis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank test across all ten mapped raw title labels at once."""
    rows = grading.after_raw_label_rules(analysis_table(spark, data_dir))
    return kruskal_wallis(rows, "raw_grade", "avg_salary", MAPPED_RAW_LABELS)


def salary_by_region_and_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean and exact median net salary per searched region and stated grade.

    The rows are those of the stated-grade report, so each region's grades
    compare with the country-wide ones; a NULL region forms its own group.
    """
    rows = grading.stated_rows(analysis_table(spark, data_dir))
    return mean_median(rows, ["region", "grade"], "avg_salary").withColumnRenamed("n", "rows")


def employer_salary_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean and exact median net salary per employer and stated grade, beside the grade's own median.

    The rows are those of the stated-grade report; a NULL employer forms its own group.
    """
    rows = grading.stated_rows(analysis_table(spark, data_dir))
    per_employer = mean_median(rows, ["employer_name", "grade"], "avg_salary").withColumnRenamed("n", "rows")
    per_grade = mean_median(rows, ["grade"], "avg_salary").select("grade", F.col("median_salary").alias("grade_median"))
    return per_employer.join(per_grade, "grade").select(
        "employer_name", "grade", "rows", "mean_salary", "median_salary", "grade_median"
    )


def salary_box_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of net salary per stated grade."""
    rows = grading.stated_rows(analysis_table(spark, data_dir))
    return box_figures(rows, ["grade"], "avg_salary")


def salary_box_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of net salary per searched region, before any rule."""
    return box_figures(analysis_table(spark, data_dir), ["region"], "avg_salary")


def salary_histogram(
    spark: SparkSession, data_dir: str, dimension: str = "region", width: float = 10000.0
) -> DataFrame:
    """Binned salary counts per region or per experience level."""
    if dimension not in ("region", "experience_name"):
        raise ValueError("dimension must be 'region' or 'experience_name'")
    return histogram(analysis_table(spark, data_dir), dimension, "avg_salary", width)


def vacancy_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and non-NULL count of every analysis-table column in one pass."""
    return column_profile(analysis_table(spark, data_dir).select(*vac.ANALYSIS_COLUMNS))


# ------------------------------------------------------------ salary reports


def salary_estimates(
    spark: SparkSession, data_dir: str, levels: tuple[str, ...] = ("raw_grade", "experience_name", "region"), strength: float = 20.0
) -> DataFrame:
    """What each vacancy would typically pay, from its stated grade, experience and region.

    Salaries of the vacancy itself never count, so rows that state one show how good
    the estimates are.
    """
    rows = grading.with_grades(analysis_table(spark, data_dir)).select("id", "name", "avg_salary", *levels)
    estimated = typical_values(rows, "id", "avg_salary", list(levels), strength, "estimated_salary")
    return estimated.select("id", "name", "avg_salary", "estimated_salary")


def salary_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, rows with a salary, mean and median net salary per searched region."""
    return group_summary(analysis_table(spark, data_dir), ["region"], "avg_salary")


def salary_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same figures per required experience level."""
    return group_summary(analysis_table(spark, data_dir), ["experience_name"], "avg_salary")


def salary_by_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same figures per work schedule."""
    return group_summary(analysis_table(spark, data_dir), ["schedule_name"], "avg_salary")


def max_salary_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest net salary per searched region."""
    return analysis_table(spark, data_dir).groupBy("region").agg(F.max("avg_salary").alias("max_salary"))


DEFAULT_REGION = "Новосибирская область"


def min_salary_in_region(spark: SparkSession, data_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Lowest net salary in one named region; one row even when there is none."""
    t = analysis_table(spark, data_dir)
    return (
        t.where(F.col("region") == F.lit(region))
        .agg(F.min("avg_salary").alias("min_salary"))
        .select(F.lit(region).alias("region"), "min_salary")
    )


def employer_vacancy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vacancies, rows and mean net salary per employer as stored."""
    return analysis_table(spark, data_dir).groupBy("employer_name").agg(
        F.count_distinct("id").alias("vacancies"),
        F.count(F.lit(1)).alias("rows"),
        F.count("avg_salary").alias("with_salary"),
        F.avg("avg_salary").alias("mean_salary"),
    )


def grade_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and rows with a salary per searched region and recoded grade."""
    g = grading.with_grades(analysis_table(spark, data_dir))
    return g.groupBy("region", "grade").agg(
        F.count(F.lit(1)).alias("rows"), F.count("avg_salary").alias("with_salary")
    )


def currency_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences, distinct vacancies and bound coverage per currency and gross flag."""
    items = search_page_items(spark, data_dir)
    lo, hi = F.col("salary_from"), F.col("salary_to")
    return items.groupBy("salary_currency", "salary_gross").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("vacancies"),
        F.count(F.when(lo.isNotNull() & hi.isNotNull(), 1)).alias("both_bounds"),
        F.count(F.when(lo.isNull() & hi.isNull(), 1)).alias("no_bounds"),
    )


def vacancy_repeat_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vacancy ids seen in more than one occurrence, and how they repeat."""
    items = search_page_items(spark, data_dir)
    return (
        items.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct("keyword").alias("keywords"),
            F.count_distinct("region_id").alias("regions"),
            F.count_distinct("crawl_id").alias("crawls"),
            F.count_distinct("name").alias("names"),
        )
        .where(F.col("occurrences") > 1)
    )
