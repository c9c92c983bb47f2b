"""Reference SQL (DuckDB dialect) for the pickup counts, used to test them.

The statements restate the pickup file rules in plain SQL over the stored
``pickup_lines`` table: the first line of each file is its header, lines are
trimmed and blank ones skipped, fields split on every comma, lines with other
than four fields left out, and values typed when their text is valid.
"""

from __future__ import annotations

_PICKUP_ROWS_CTES = r"""
numbered AS (
  SELECT file_name, line_no, line,
         regexp_replace(line, '^\s+|\s+$', '', 'g') AS text,
         row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS pos
  FROM pickup_lines
),
fields AS (
  SELECT file_name, line_no, line, string_split(text, ',') AS f FROM numbered WHERE pos > 1 AND text <> ''
),
pickups AS (
  SELECT nullif(f[1], '') AS dispatching_base_num,
         CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(f[2], '%Y-%m-%d %H:%M:%S') END AS pickup_date,
         nullif(f[3], '') AS affiliated_base_num,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN try_cast(f[4] AS INTEGER) END AS locationid
  FROM fields
  WHERE len(f) = 4
)
"""

PICKUP_ROWS_SQL = f"""
WITH {_PICKUP_ROWS_CTES}
SELECT dispatching_base_num, pickup_date, affiliated_base_num, locationid FROM pickups
"""

PICKUP_DAY_TABLE_SQL = f"""
WITH {_PICKUP_ROWS_CTES}
SELECT dispatching_base_num, pickup_date, affiliated_base_num, locationid, CAST(pickup_date AS DATE) AS pickup_day FROM pickups
"""

PICKUP_COUNTS_SQL = f"""
WITH {_PICKUP_ROWS_CTES}
SELECT count(*) AS rows,
       count(locationid) AS location_non_null,
       count(DISTINCT dispatching_base_num) AS distinct_bases,
       count(DISTINCT locationid) AS distinct_locations
FROM pickups
"""

PICKUP_COUNTS_BY_BASE_SQL = f"""
WITH {_PICKUP_ROWS_CTES}
SELECT dispatching_base_num,
       count(*) AS rows,
       count(locationid) AS location_non_null,
       count(DISTINCT locationid) AS distinct_locations,
       min(pickup_date) AS first_pickup,
       max(pickup_date) AS last_pickup
FROM pickups
GROUP BY dispatching_base_num
"""

PICKUP_BAD_LINES_SQL = f"""
WITH {_PICKUP_ROWS_CTES},
checked AS (
  SELECT file_name, line_no, line, CASE
      WHEN len(f) <> 4 THEN 'field_count'
      WHEN f[2] <> '' AND NOT coalesce(
        regexp_full_match(f[2], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
        AND try_strptime(f[2], '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) THEN 'bad_timestamp'
      WHEN f[4] <> '' AND NOT coalesce(
        regexp_full_match(f[4], '[+-]?[0-9]+') AND try_cast(f[4] AS INTEGER) IS NOT NULL, false) THEN 'bad_location'
    END AS reason
  FROM fields
)
SELECT file_name, line_no, line, reason FROM checked WHERE reason IS NOT NULL
"""

# Every format's copy reads back the same rows, so each reports the table's counts.
PICKUP_FORMAT_COPIES_SQL = f"""
WITH {_PICKUP_ROWS_CTES},
counts AS (
  SELECT count(*) AS rows, count(locationid) AS location_non_null,
         count(DISTINCT dispatching_base_num) AS distinct_bases, count(DISTINCT locationid) AS distinct_locations
  FROM pickups
)
SELECT f.format, c.rows, c.location_non_null, c.distinct_bases, c.distinct_locations, true AS same_rows
FROM (VALUES ('text'), ('sequencefile'), ('parquet'), ('orc'), ('avro')) AS f(format), counts c
"""

PICKUP_HOURLY_COUNTS_SQL = f"""
WITH {_PICKUP_ROWS_CTES}
SELECT dispatching_base_num, date_trunc('hour', pickup_date) AS pickup_hour,
       count(*) AS rows, count(locationid) AS location_non_null
FROM pickups
GROUP BY ALL
"""
