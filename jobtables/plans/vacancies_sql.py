"""Reference SQL (DuckDB dialect) for the vacancy jobs, used to test them.

Each constant computes the same rows as the job of the same name in
:mod:`jobtables.plans.vacancies`, over the stored tables registered as views
under their own names.  The statements share common table expressions that
restate the ingest rules in plain SQL: latest usable page per page key, latest
usable detail per id, net salary, and title grades.
"""

from __future__ import annotations

INGEST_CTES = r"""
spec AS (
  SELECT id FROM specializations
  WHERE name = 'Информационные технологии, интернет, телеком'
),
regions AS (
  SELECT r.id AS id, r.name AS name
  FROM (SELECT unnest(areas) AS r FROM area_tree WHERE name = 'Россия')
),
pages AS (
  SELECT crawl_id, keyword, region_id, specialization_id, page, fetched_at, body
  FROM search_responses
  WHERE status = 200
    AND specialization_id IN (SELECT id FROM spec)
    AND region_id IN (SELECT id FROM regions)
    AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.items') = 'ARRAY'
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY crawl_id, keyword, region_id, specialization_id, page
      ORDER BY fetched_at DESC, body DESC) AS rn
    FROM pages)
  WHERE rn = 1
),
raw_items AS (
  SELECT crawl_id, keyword, region_id, page,
         unnest(from_json(json_extract(body, '$.items'), '["JSON"]')) AS it
  FROM latest
),
items AS (
  SELECT crawl_id, keyword, region_id, page,
         it->>'id' AS id,
         it->>'name' AS name,
         it->'employer'->>'name' AS employer_name,
         it->'area'->>'id' AS area_id,
         it->'area'->>'name' AS area_name,
         it->'schedule'->>'id' AS schedule_id,
         it->'schedule'->>'name' AS schedule_name,
         CAST(it->'salary'->>'from' AS BIGINT) AS salary_from,
         CAST(it->'salary'->>'to' AS BIGINT) AS salary_to,
         it->'salary'->>'currency' AS salary_currency,
         CAST(it->'salary'->>'gross' AS BOOLEAN) AS salary_gross
  FROM raw_items
),
details AS (
  SELECT id, description, experience_id, experience_name, key_skills,
         array_to_string(key_skills, ' ') AS skills_text
  FROM (
    SELECT id,
           body->>'description' AS description,
           body->'experience'->>'id' AS experience_id,
           body->'experience'->>'name' AS experience_name,
           CASE WHEN json_type(body, '$.key_skills') = 'ARRAY' THEN
             list_transform(from_json(json_extract(body, '$.key_skills'), '["JSON"]'), lambda x: x->>'name')
           END AS key_skills,
           row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, body DESC) AS rn
    FROM detail_responses
    WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT')
  WHERE rn = 1
),
vacancies AS (
  SELECT i.id, i.name, i.employer_name, g.name AS region, i.area_name, i.schedule_name,
         CASE WHEN i.salary_gross THEN m.conv * CAST(0.87 AS DOUBLE) ELSE m.conv END AS avg_salary,
         d.description, d.skills_text AS key_skills, d.experience_name
  FROM items i
  LEFT JOIN regions g ON g.id = i.region_id
  LEFT JOIN details d ON d.id = i.id
  CROSS JOIN LATERAL (
    SELECT coalesce((CAST(i.salary_from AS DOUBLE) + CAST(i.salary_to AS DOUBLE)) / 2.0,
                    CAST(i.salary_from AS DOUBLE), CAST(i.salary_to AS DOUBLE))
           * CASE i.salary_currency WHEN 'USD' THEN 71.0 WHEN 'EUR' THEN 86.0 ELSE 1.0 END AS conv
  ) m
),
graded AS (
  SELECT v.*, coalesce(nullif(concat_ws('/',
      CASE WHEN contains(lower(name), 'junior') OR contains(lower(name), 'младш') THEN 'junior' END,
      CASE WHEN contains(lower(name), 'middle') OR contains(lower(name), 'старш') THEN 'middle' END,
      CASE WHEN contains(lower(name), 'senior') OR contains(lower(name), 'ведущ') THEN 'senior' END,
      CASE WHEN contains(lower(name), 'architect') OR contains(lower(name), 'архитектор') THEN 'architect' END,
      CASE WHEN contains(lower(name), 'lead') OR contains(lower(name), 'руководит') THEN 'team lead' END
    ), ''), 'not defined') AS raw_grade
  FROM vacancies v
),
graded2 AS (
  SELECT *, CASE
      WHEN raw_grade IN ('junior', 'junior/middle') THEN 'junior'
      WHEN raw_grade = 'middle' THEN 'middle'
      WHEN raw_grade = 'middle/senior' THEN 'middle/senior'
      WHEN raw_grade IN ('senior', 'senior/team lead', 'senior/architect', 'architect',
                         'architect/team lead', 'team lead', 'middle/senior/team lead') THEN 'senior'
      WHEN raw_grade = 'not defined' THEN 'not defined'
    END AS grade
  FROM graded
),
tagged AS (
  SELECT *, CASE
      WHEN avg_salary > 450000 THEN 'r1'
      WHEN raw_grade = 'senior' AND avg_salary < 10000 THEN 'r2'
      WHEN raw_grade = 'middle' AND avg_salary > 320000 THEN 'r3'
      WHEN grade IS NULL THEN ''
      WHEN grade = 'junior' AND avg_salary > 160000 THEN 'r4'
    END AS rule
  FROM graded2
),
stated AS (
  SELECT * FROM tagged
  WHERE rule IS NULL AND grade <> 'not defined' AND avg_salary IS NOT NULL
)
"""


def _with(body: str) -> str:
    return "WITH" + INGEST_CTES + body


SEARCH_PAGE_ITEMS_SQL = _with("SELECT * FROM items")

VACANCY_DETAILS_SQL = _with("SELECT * FROM details")

VACANCY_DETAIL_HISTORY_SQL = """
WITH fetched AS (
  SELECT id, fetched_at, max(body) AS body
  FROM detail_responses
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
  GROUP BY id, fetched_at
),
fields AS (
  SELECT id, fetched_at, body->>'description' AS description,
         body->'experience'->>'id' AS experience_id, body->'experience'->>'name' AS experience_name,
         CASE WHEN json_type(body, '$.key_skills') = 'ARRAY' THEN
           list_transform(from_json(json_extract(body, '$.key_skills'), '["JSON"]'), lambda x: x->>'name')
         END AS key_skills
  FROM fetched
),
compared AS (
  SELECT *, row_number() OVER w = 1
      OR description IS DISTINCT FROM lag(description) OVER w OR experience_id IS DISTINCT FROM lag(experience_id) OVER w
      OR experience_name IS DISTINCT FROM lag(experience_name) OVER w OR key_skills IS DISTINCT FROM lag(key_skills) OVER w AS starts
  FROM fields WINDOW w AS (PARTITION BY id ORDER BY fetched_at)
)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to,
       description, experience_id, experience_name, key_skills
FROM compared WHERE starts WINDOW w AS (PARTITION BY id ORDER BY fetched_at)
"""

VACANCY_INGEST_SQL = _with("SELECT * FROM vacancies")

SALARY_BY_STATED_GRADE_SQL = _with(
    """
SELECT grade, count(*) AS n, avg(avg_salary) AS mean_salary, median(avg_salary) AS median_salary
FROM stated GROUP BY grade
"""
)

SALARY_BY_REGION_AND_GRADE_SQL = _with(
    """
SELECT region, grade, count(*) AS rows, avg(avg_salary) AS mean_salary, median(avg_salary) AS median_salary
FROM stated GROUP BY region, grade
"""
)

OUTLIER_AUDIT_SQL = _with(
    """
SELECT rule, id, name, raw_grade, avg_salary FROM tagged WHERE rule <> ''
"""
)

VACANCY_REPORT_EXPORT_SQL = _with(
    """
SELECT v.id, v.name, v.employer_name, v.region, v.area_name, v.schedule_name, v.avg_salary,
       v.description, v.key_skills, v.experience_name, g.grade, g.grade_source
FROM vacancies v
LEFT JOIN (
  SELECT DISTINCT id, name, grade,
         CASE WHEN grade IN ('junior', 'middle', 'middle/senior', 'senior') THEN 'name'
              WHEN grade = 'not defined' THEN 'description' END AS grade_source
  FROM graded2) g
  ON g.id = v.id AND g.name = v.name
"""
)

VACANCY_GRADES_SQL = _with(
    """
SELECT DISTINCT id, name, raw_grade, grade,
       CASE WHEN grade IN ('junior', 'middle', 'middle/senior', 'senior') THEN 'name'
            WHEN grade = 'not defined' THEN 'description' END AS grade_source
FROM graded2
"""
)

GRADE_COHORT_SPLIT_SQL = _with(
    """
SELECT c.cohort, count(t.cohort) AS n, count(t.avg_salary) AS with_salary
FROM (VALUES ('labelled'), ('unlabelled'), ('unmapped')) c(cohort)
LEFT JOIN (SELECT CASE WHEN grade IS NULL THEN 'unmapped' WHEN grade = 'not defined' THEN 'unlabelled'
                       ELSE 'labelled' END AS cohort, avg_salary FROM graded2) t
  ON t.cohort = c.cohort
GROUP BY c.cohort
"""
)

SALARY_BY_REGION_SQL = _with(
    """
SELECT region, count(*) AS rows, count(avg_salary) AS with_salary,
       avg(avg_salary) AS mean_salary, median(avg_salary) AS median_salary
FROM vacancies GROUP BY region
"""
)

SALARY_BY_EXPERIENCE_SQL = _with(
    """
SELECT experience_name, count(*) AS rows, count(avg_salary) AS with_salary,
       avg(avg_salary) AS mean_salary, median(avg_salary) AS median_salary
FROM vacancies GROUP BY experience_name
"""
)

SALARY_BY_SCHEDULE_SQL = _with(
    """
SELECT schedule_name, count(*) AS rows, count(avg_salary) AS with_salary,
       avg(avg_salary) AS mean_salary, median(avg_salary) AS median_salary
FROM vacancies GROUP BY schedule_name
"""
)

MAX_SALARY_BY_REGION_SQL = _with("SELECT region, max(avg_salary) AS max_salary FROM vacancies GROUP BY region")

MIN_SALARY_IN_REGION_SQL = _with(
    """
SELECT 'Новосибирская область' AS region,
       (SELECT min(avg_salary) FROM vacancies WHERE region = 'Новосибирская область') AS min_salary
"""
)

EMPLOYER_VACANCY_COUNTS_SQL = _with(
    """
SELECT employer_name, count(DISTINCT id) AS vacancies, count(*) AS rows,
       count(avg_salary) AS with_salary, avg(avg_salary) AS mean_salary
FROM vacancies GROUP BY employer_name
"""
)

GRADE_BY_REGION_SQL = _with(
    """
SELECT region, grade, count(*) AS rows, count(avg_salary) AS with_salary
FROM graded2 GROUP BY region, grade
"""
)

CURRENCY_MIX_SQL = _with(
    """
SELECT salary_currency, salary_gross, count(*) AS rows, count(DISTINCT id) AS vacancies,
       count(*) FILTER (WHERE salary_from IS NOT NULL AND salary_to IS NOT NULL) AS both_bounds,
       count(*) FILTER (WHERE salary_from IS NULL AND salary_to IS NULL) AS no_bounds
FROM items GROUP BY salary_currency, salary_gross
"""
)

VACANCY_REPEAT_AUDIT_SQL = _with(
    """
SELECT id, count(*) AS occurrences, count(DISTINCT keyword) AS keywords,
       count(DISTINCT region_id) AS regions, count(DISTINCT crawl_id) AS crawls,
       count(DISTINCT name) AS names
FROM items GROUP BY id HAVING count(*) > 1
"""
)

SALARY_HISTOGRAM_SQL = _with(
    """
SELECT 'region' AS dimension, region AS value,
       CAST(floor(avg_salary / 10000.0) * 10000.0 AS DOUBLE) AS bin_start, count(*) AS n
FROM vacancies WHERE avg_salary IS NOT NULL GROUP BY region, floor(avg_salary / 10000.0)
"""
)

SALARY_BOX_BY_GRADE_SQL = _with(
    """
, q AS (
  SELECT grade, count(*) AS n,
         quantile_cont(avg_salary, 0.25) AS q1, quantile_cont(avg_salary, 0.5) AS median,
         quantile_cont(avg_salary, 0.75) AS q3
  FROM stated GROUP BY grade
)
SELECT q.grade, q.n, q.q1, q.median, q.q3,
       min(s.avg_salary) FILTER (WHERE s.avg_salary >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(s.avg_salary) FILTER (WHERE s.avg_salary <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE s.avg_salary < q.q1 - 1.5 * (q.q3 - q.q1)
                           OR s.avg_salary > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN stated s ON s.grade = q.grade
GROUP BY q.grade, q.n, q.q1, q.median, q.q3
"""
)

SALARY_BOX_BY_REGION_SQL = _with(
    """
, v AS (SELECT * FROM vacancies WHERE avg_salary IS NOT NULL),
q AS (
  SELECT region, count(*) AS n,
         quantile_cont(avg_salary, 0.25) AS q1, quantile_cont(avg_salary, 0.5) AS median,
         quantile_cont(avg_salary, 0.75) AS q3
  FROM v GROUP BY region
)
SELECT q.region, q.n, q.q1, q.median, q.q3,
       min(s.avg_salary) FILTER (WHERE s.avg_salary >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(s.avg_salary) FILTER (WHERE s.avg_salary <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE s.avg_salary < q.q1 - 1.5 * (q.q3 - q.q1)
                           OR s.avg_salary > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN v s ON s.region IS NOT DISTINCT FROM q.region
GROUP BY q.region, q.n, q.q1, q.median, q.q3
"""
)

VACANCY_COLUMN_PROFILE_SQL = _with(
    """
SELECT column_name, CASE WHEN column_name = 'avg_salary' THEN 'double' ELSE 'string' END AS data_type,
       non_null, total FROM (
  SELECT count(*) AS total,
         count(id) AS id, count(name) AS name, count(employer_name) AS employer_name,
         count(region) AS region, count(area_name) AS area_name, count(schedule_name) AS schedule_name,
         count(avg_salary) AS avg_salary, count(description) AS description,
         count(key_skills) AS key_skills, count(experience_name) AS experience_name
  FROM vacancies)
UNPIVOT (non_null FOR column_name IN (id, name, employer_name, region, area_name, schedule_name,
                                      avg_salary, description, key_skills, experience_name))
"""
)

COUNTRY_REGIONS_SQL = "SELECT r.id AS id, r.name AS name FROM (SELECT unnest(areas) AS r FROM area_tree WHERE name = 'Россия')"

RESTRICT_SPECIALIZATION_SQL = """
SELECT * FROM search_responses
WHERE specialization_id IN (
  SELECT id FROM specializations WHERE name = 'Информационные технологии, интернет, телеком')
"""


def _kruskal_wallis_sql(labels: list[str]) -> str:
    """Kruskal-Wallis H and p over the rows after rules r1 to r3 with a raw grade in ``labels``.

    Values are ranked together with mid-ranks for ties.  The p-value is the
    chi-square upper tail with ``d = k - 1`` degrees of freedom in closed
    form, with ``x = h / 2``: for even ``d``, ``exp(-x) * sum(x^j / j!)`` over
    ``j < d / 2``; for odd ``d``, ``erfc(sqrt(x))`` plus
    ``exp(-x) * sum(x^(j + 1/2) / gamma(j + 3/2))`` over ``j < (d - 1) / 2``.
    ``erfc`` is integrated with Simpson's rule over ``[z, z + 8]`` in 20,000
    intervals, far finer than the compared digits.
    """
    listed = ", ".join("'" + label + "'" for label in labels)
    return _with(
        f""",
data AS (
  SELECT raw_grade AS g, avg_salary AS x FROM tagged
  WHERE (rule IS NULL OR rule NOT IN ('r1', 'r2', 'r3')) AND avg_salary IS NOT NULL
    AND raw_grade IN ({listed})
),
ranked AS (
  SELECT g, x, (rank() OVER (ORDER BY x) - 1) + (count(*) OVER (PARTITION BY x) + 1) / 2.0 AS r FROM data
),
sums AS (SELECT g, sum(r) AS rs, CAST(count(*) AS DOUBLE) AS ni FROM ranked GROUP BY g),
ties AS (SELECT coalesce(sum(t * t * t - t), 0) AS tt FROM (SELECT CAST(count(*) AS DOUBLE) AS t FROM data GROUP BY x)),
stats AS (SELECT coalesce(sum(ni), 0) AS n, count(*) AS k, sum(rs * rs / ni) AS s FROM sums),
hs AS (
  SELECT n, k, CASE WHEN k >= 2 AND 1 - tt / (n * n * n - n) > 0
                    THEN (12.0 / (n * (n + 1)) * s - 3 * (n + 1)) / (1 - tt / (n * n * n - n)) END AS h
  FROM stats, ties
),
tails AS (
  SELECT n, k, h, h / 2 AS hx, k - 1 AS d FROM hs
)
SELECT CAST(n AS BIGINT) AS n_total, CAST(k AS INTEGER) AS groups, h,
       CASE WHEN h IS NULL THEN NULL
            WHEN d % 2 = 0 THEN (
              SELECT exp(-hx) * sum(pow(hx, j) / gamma(j + 1)) FROM range(0, d // 2) AS terms(j))
            ELSE (
              SELECT 2 / sqrt(pi()) * (8.0 / 20000) / 3 * sum(
                       CASE WHEN i = 0 OR i = 20000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
                       * exp(-pow(sqrt(hx) + i * (8.0 / 20000), 2)))
              FROM range(0, 20001) AS steps(i))
              + coalesce((SELECT exp(-hx) * sum(pow(hx, j + 0.5) / gamma(j + 1.5))
                          FROM range(0, (d - 1) // 2) AS terms(j)), 0)
       END AS p_value
FROM tails
"""
    )


SENIOR_KRUSKAL_WALLIS_SQL = _kruskal_wallis_sql(["senior", "senior/team lead", "team lead"])

# The ten raw labels that recode to a stated grade.
RAW_GRADE_KRUSKAL_WALLIS_SQL = _kruskal_wallis_sql([
    "junior", "junior/middle", "middle", "middle/senior", "senior", "senior/team lead",
    "architect", "architect/team lead", "team lead", "middle/senior/team lead",
])
