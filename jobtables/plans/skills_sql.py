"""Reference SQL (DuckDB dialect) for the key-skill counts, used to test them."""

from __future__ import annotations

from jobtables.plans.vacancies_sql import INGEST_CTES

SKILL_FREQUENCIES_SQL = f"""
WITH {INGEST_CTES},
skills AS (
  SELECT DISTINCT id, lower(regexp_replace(s, '^\\s+|\\s+$', '', 'g')) AS skill
  FROM (SELECT id, unnest(key_skills) AS s FROM details)
)
SELECT skill, count(*) AS vacancies
FROM skills
WHERE skill IS NOT NULL AND skill <> ''
GROUP BY skill
"""

SKILL_SALARY_SQL = f"""
WITH {INGEST_CTES},
skills AS (
  SELECT DISTINCT id, lower(regexp_replace(s, '^\\s+|\\s+$', '', 'g')) AS skill
  FROM (SELECT id, unnest(key_skills) AS s FROM details)
),
rows AS (
  SELECT k.skill, v.avg_salary
  FROM vacancies v JOIN skills k ON k.id = v.id
  WHERE v.avg_salary IS NOT NULL AND k.skill IS NOT NULL AND k.skill <> ''
)
SELECT skill, count(*) AS rows, avg(avg_salary) AS mean_salary, median(avg_salary) AS median_salary
FROM rows
GROUP BY skill
"""

SALARY_BY_SKILL_AND_GRADE_SQL = f"""
WITH {INGEST_CTES},
skills AS (
  SELECT DISTINCT id, lower(regexp_replace(s, '^\\s+|\\s+$', '', 'g')) AS skill
  FROM (SELECT id, unnest(key_skills) AS s FROM details)
),
rows AS (
  SELECT k.skill, s.grade, s.avg_salary
  FROM stated s JOIN skills k ON k.id = s.id
  WHERE k.skill IS NOT NULL AND k.skill <> ''
)
SELECT skill, grade, count(*) AS rows, avg(avg_salary) AS mean_salary, median(avg_salary) AS median_salary
FROM rows
GROUP BY skill, grade
"""

SKILL_PAIRS_SQL = f"""
WITH {INGEST_CTES},
skills AS (
  SELECT DISTINCT id, lower(regexp_replace(s, '^\\s+|\\s+$', '', 'g')) AS skill
  FROM (SELECT id, unnest(key_skills) AS s FROM details)
),
named AS (SELECT * FROM skills WHERE skill IS NOT NULL AND skill <> ''),
counts AS (SELECT skill, count(*) AS n FROM named GROUP BY skill),
pairs AS (
  SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS vacancies
  FROM named a JOIN named b ON a.id = b.id AND a.skill < b.skill
  GROUP BY a.skill, b.skill
)
SELECT skill_a, skill_b, vacancies, a.n AS vacancies_a, b.n AS vacancies_b,
       vacancies * CAST((SELECT count(DISTINCT id) FROM named) AS DOUBLE) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN counts a ON a.skill = skill_a JOIN counts b ON b.skill = skill_b
"""
