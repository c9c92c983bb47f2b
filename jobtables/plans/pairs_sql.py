"""Reference SQL (DuckDB dialect) for the pair sums, used to test them.

Each non-blank line of ``pair_lines`` splits on '|'; the first two fields
read as 32-bit integers when their text is one, else NULL, and NULL counts
as 0 in the sum.
"""

from __future__ import annotations

PAIR_FILE_SUMS_SQL = r"""
WITH fields AS (
  SELECT string_split(line, '|') AS f
  FROM pair_lines
  WHERE regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
),
pairs AS (
  SELECT CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS INTEGER) END AS col_1,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN try_cast(f[2] AS INTEGER) END AS col_2
  FROM fields
)
SELECT CAST(coalesce(CAST(col_1 AS BIGINT), 0) + coalesce(CAST(col_2 AS BIGINT), 0) AS VARCHAR) AS my_sum
FROM pairs
"""
