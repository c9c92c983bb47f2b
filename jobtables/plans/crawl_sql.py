"""Reference SQL (DuckDB dialect) for the crawl bookkeeping jobs, used to test them.

A count response is usable when its status is 200 and its body is a JSON
object with an integer ``found``; a search response when its body is an
object with an ``items`` array; a detail response when its body is an
object with a non-null ``id``.
"""

from __future__ import annotations

from jobtables.plans.vacancies_sql import INGEST_CTES

_PLAN_CTES = r"""
count_keys AS (
  SELECT DISTINCT crawl_id, keyword, region_id, specialization_id FROM count_responses
),
usable_counts AS (
  SELECT crawl_id, keyword, region_id, specialization_id, fetched_at,
         CAST(json_extract(body, '$.found') AS BIGINT) AS found
  FROM count_responses
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.found') IN ('UBIGINT', 'BIGINT')
),
latest_counts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY crawl_id, keyword, region_id, specialization_id
      ORDER BY fetched_at DESC, found DESC) AS rn
    FROM usable_counts)
  WHERE rn = 1
),
plan AS (
  SELECT k.crawl_id, k.keyword, k.region_id, k.specialization_id,
         CAST(unnest(range(0, coalesce(c.found, 0) // 100 + 1)) AS INTEGER) AS page,
         coalesce(c.found, 0) AS found
  FROM count_keys k
  LEFT JOIN latest_counts c
    ON c.crawl_id = k.crawl_id AND c.keyword = k.keyword
   AND c.region_id = k.region_id AND c.specialization_id = k.specialization_id
)
"""

CRAWL_PAGE_PLAN_SQL = f"""
WITH {_PLAN_CTES}
SELECT crawl_id, keyword, region_id, specialization_id, page, found FROM plan
"""

CRAWL_RESUME_LIST_SQL = f"""
WITH {_PLAN_CTES},
per_page AS (
  SELECT crawl_id, keyword, region_id, specialization_id, page,
         count(*) AS attempts,
         bool_or(status = 200 AND CASE WHEN coalesce(json_valid(body), false)
                 THEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.items') = 'ARRAY', false)
                 ELSE false END) AS done
  FROM search_responses
  GROUP BY ALL
)
SELECT p.crawl_id, p.keyword, p.region_id, p.specialization_id, p.page, p.found,
       coalesce(s.attempts, 0) AS attempts
FROM plan p
LEFT JOIN per_page s
  ON s.crawl_id = p.crawl_id AND s.keyword = p.keyword AND s.region_id = p.region_id
 AND s.specialization_id = p.specialization_id AND s.page = p.page
WHERE NOT coalesce(s.done, false)
"""



def _usable(member_test: str) -> str:
    """SQL that is true when ``body`` is a JSON object passing ``member_test``.

    DuckDB does not short-circuit AND, so the JSON functions only run on
    bodies already known to be valid JSON.
    """
    return (
        "CASE WHEN coalesce(json_valid(body), false) "
        f"THEN json_type(body) = 'OBJECT' AND coalesce({member_test}, false) ELSE false END"
    )


CRAWL_STATUS_SUMMARY_SQL = f"""
WITH tagged AS (
  SELECT 'count' AS source, status, fetched_at,
         NOT {_usable("json_type(body, '$.found') IN ('UBIGINT', 'BIGINT')")} AS bad
  FROM count_responses
  UNION ALL
  SELECT 'search', status, fetched_at,
         NOT {_usable("json_type(body, '$.items') = 'ARRAY'")}
  FROM search_responses
  UNION ALL
  SELECT 'detail', status, fetched_at,
         NOT {_usable("json_type(body, '$.id') <> 'NULL'")}
  FROM detail_responses
)
SELECT source, status, count(*) AS requests, count(*) FILTER (WHERE bad) AS bad_bodies,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM tagged
GROUP BY source, status
"""

# The tree is walked through its JSON form, so every level has one type and
# the recursion goes as deep as the data does.
AREA_TREE_PATHS_SQL = r"""
WITH RECURSIVE walk(id, name, parent_id, root_id, depth, path, kids) AS (
  SELECT id, name, CAST(NULL AS VARCHAR), id, 0, name, CAST(to_json(areas) AS VARCHAR)
  FROM area_tree
  UNION ALL
  SELECT k->>'id', k->>'name', w.id, w.root_id, w.depth + 1, w.path || ' / ' || (k->>'name'),
         CAST(k->'areas' AS VARCHAR)
  FROM walk w, unnest(from_json(w.kids, '["JSON"]')) AS u(k)
  WHERE w.kids IS NOT NULL AND json_type(w.kids) = 'ARRAY'
)
SELECT id, name, parent_id, root_id, depth, path FROM walk
"""

MISSING_DETAILS_SQL = f"""
WITH {INGEST_CTES},
found_ids AS (SELECT DISTINCT id FROM items),
missing AS (
  SELECT f.id FROM found_ids f LEFT JOIN details d ON d.id = f.id WHERE d.id IS NULL
),
history AS (
  SELECT id, count(*) OVER (PARTITION BY id) AS attempts, status,
         row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, status DESC) AS rn
  FROM detail_responses
)
SELECT m.id, coalesce(h.attempts, 0) AS attempts, h.status AS last_status
FROM missing m
LEFT JOIN (SELECT * FROM history WHERE rn = 1) h ON h.id = m.id
"""

DETAIL_FETCH_DELAY_SQL = f"""
WITH seen AS (
  SELECT crawl_id, it->>'id' AS id, min(fetched_at) AS seen_at
  FROM (
    SELECT crawl_id, fetched_at, unnest(from_json(json_extract(body, '$.items'), '["JSON"]')) AS it
    FROM (SELECT * FROM search_responses
          WHERE status = 200 AND {_usable("json_type(body, '$.items') = 'ARRAY'")}))
  WHERE it->>'id' IS NOT NULL
  GROUP BY crawl_id, it->>'id'
),
fetched AS (
  SELECT id, fetched_at AS detail_at
  FROM detail_responses
  WHERE status = 200 AND {_usable("true")}
),
firsts AS (
  SELECT s.crawl_id, s.id, s.seen_at, min(f.detail_at) AS detail_at
  FROM seen s LEFT JOIN fetched f ON f.id = s.id AND f.detail_at >= s.seen_at
  GROUP BY s.crawl_id, s.id, s.seen_at
),
delays AS (
  SELECT *, CAST(epoch_us(detail_at) - epoch_us(seen_at) AS DOUBLE) / 1e6 AS delay_sec FROM firsts
)
SELECT crawl_id, count(*) AS vacancies, count(detail_at) AS with_detail,
       avg(delay_sec) AS mean_delay_sec, median(delay_sec) AS median_delay_sec,
       max(delay_sec) AS max_delay_sec
FROM delays
GROUP BY crawl_id
"""

CRAWL_PAGE_REPEATS_SQL = f"""
WITH per_page AS (
  SELECT crawl_id, keyword, region_id, specialization_id, page, count(*) AS requests,
         max(CAST(status = 200 AND {_usable("json_type(body, '$.items') = 'ARRAY'")} AS INTEGER)) AS usable
  FROM search_responses
  GROUP BY crawl_id, keyword, region_id, specialization_id, page
)
SELECT crawl_id, CAST(sum(requests) AS BIGINT) AS requests, count(*) AS pages,
       CAST(sum(usable) AS BIGINT) AS usable_pages, count(*) FILTER (WHERE requests > 1) AS repeated_pages,
       CAST(sum(requests) - count(*) AS BIGINT) AS extra_requests
FROM per_page
GROUP BY crawl_id
"""
