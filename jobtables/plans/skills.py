"""Key-skill statistics and approximate summaries of the vacancy tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtables.operators import grading
from jobtables.operators.stats import mean_median
from jobtables.operators.tables import stage_snapshot
from jobtables.plans.vacancies import analysis_table, vacancy_details


def normalised_skills(skills: Column) -> Column:
    """Distinct skill names of one vacancy, trimmed and lower-cased; empty names dropped."""
    cleaned = F.transform(skills, lambda s: F.lower(F.regexp_replace(s, r"^\s+|\s+$", "")))
    return F.array_distinct(F.filter(cleaned, lambda s: s.isNotNull() & (s != "")))


def vacancy_skills(details: DataFrame) -> DataFrame:
    """One row per (vacancy id, normalised skill)."""
    return details.select("id", F.explode(normalised_skills(F.col("key_skills"))).alias("skill"))


def skill_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vacancies listing each key skill, case and surrounding white space ignored."""
    return vacancy_skills(vacancy_details(spark, data_dir)).groupBy("skill").agg(
        F.count(F.lit(1)).alias("vacancies")
    )


def skill_pair_counts(details: DataFrame) -> DataFrame:
    """How many vacancies list each two skills together, and how much more often than chance.

    Each vacancy gives its pairs as a stream of rows, which tasks combine before the
    shuffle.  The key is the pair, so the pairs of a very common skill are spread over
    all tasks.  No pair is left out for being rare.
    """
    skills = details.select("id", F.array_sort(normalised_skills(F.col("key_skills"))).alias("skills")).where(F.size("skills") > 0)
    skills = stage_snapshot(skills)  # read again for the pairs and for the number of vacancies
    total = skills.count()
    counts = skills.select(F.explode("skills").alias("skill")).groupBy("skill").agg(F.count(F.lit(1)).alias("n"))
    first = skills.select("skills", F.posexplode("skills").alias("at", "skill_a"))
    pairs = first.select("skill_a", F.explode(F.slice("skills", F.col("at") + 2, F.size("skills"))).alias("skill_b"))
    together = pairs.groupBy("skill_a", "skill_b").agg(F.count(F.lit(1)).alias("vacancies"))
    known = (
        together.join(counts.select(F.col("skill").alias("skill_a"), F.col("n").alias("vacancies_a")), "skill_a")
        .join(counts.select(F.col("skill").alias("skill_b"), F.col("n").alias("vacancies_b")), "skill_b")
    )
    expected = F.col("vacancies_a").cast("double") * F.col("vacancies_b")
    return known.select(
        "skill_a", "skill_b", "vacancies", "vacancies_a", "vacancies_b", (F.col("vacancies") * F.lit(float(total)) / expected).alias("lift")
    )


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which key skills employers ask for together."""
    return skill_pair_counts(vacancy_details(spark, data_dir))


def skill_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean and exact median net salary of vacancy rows per key skill."""
    rows = analysis_table(spark, data_dir).where(F.col("avg_salary").isNotNull()).select("id", "avg_salary")
    per_skill = rows.join(vacancy_skills(vacancy_details(spark, data_dir)), "id")
    return mean_median(per_skill, ["skill"], "avg_salary").withColumnRenamed("n", "rows")


def approx_top_skills(spark: SparkSession, data_dir: str, k: int = 20, tracked: int = 16384) -> DataFrame:
    """The ``k`` most listed skills with approximate counts, in one pass of fixed memory.

    Each task keeps a sketch of at most ``tracked`` skills, and the sketches are merged,
    so memory does not grow with the number of skills.  Counts are exact while there
    are fewer than three quarters as many; beyond that they are off by at most
    3.5 / ``tracked`` of all listings.
    """
    listed = vacancy_skills(vacancy_details(spark, data_dir))
    top = listed.agg(F.expr(f"approx_top_k(skill, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("skill"), F.col("count").alias("approx_vacancies"))


def approx_salary_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per stated grade with bounded memory per group.

    ``percentile_approx`` keeps a fixed-size summary per group and merges the
    summaries across partitions; its rank error is at most ``n / accuracy``.
    """
    rows = grading.stated_rows(analysis_table(spark, data_dir))
    q = F.percentile_approx("avg_salary", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("grade").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "grade",
        "n",
        F.col("__q")[0].alias("q1"),
        F.col("__q")[1].alias("median"),
        F.col("__q")[2].alias("q3"),
    )


def salary_by_skill_and_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean and exact median net salary per key skill within each stated grade.

    The rows are those of the stated-grade report (outlier rules applied), so
    a skill's figures compare with its grade's overall ones.  A vacancy row
    counts once for each distinct skill its detail lists.
    """
    rows = grading.stated_rows(analysis_table(spark, data_dir)).select("id", "grade", "avg_salary")
    per_pair = rows.join(vacancy_skills(vacancy_details(spark, data_dir)), "id")
    return mean_median(per_pair, ["skill", "grade"], "avg_salary").withColumnRenamed("n", "rows")
