"""Reference SQL (DuckDB dialect) for the airport jobs, used to test them.

The shared table expressions restate the airport file rules over the stored
``airport_lines`` table: one trailing carriage return dropped, the first line
of each file skipped as its header, blank lines skipped, fields split on
commas outside double quotes, quotes removed with doubled quotes undone, empty
fields NULL and missing trailing fields NULL.  Lines with more than 18 fields
or an id that is not a 64-bit base-10 integer are quarantined.
"""

from __future__ import annotations

from jobtables.sources.delimited import AIRPORT_COLUMNS

_PICKED = ",\n         ".join(
    ["CAST(v[1] AS BIGINT) AS id"] + [f"v[{i + 1}] AS {c}" for i, c in enumerate(AIRPORT_COLUMNS) if i > 0]
)

AIRPORT_CTES = r"""
numbered AS (
  SELECT file_name, line_no, line,
         CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END AS text,
         row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS pos
  FROM airport_lines
),
split AS (
  SELECT file_name, line_no, line,
         regexp_extract_all(text, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS raw
  FROM numbered
  WHERE pos > 1 AND NOT regexp_full_match(text, '[\x{00}-\x{20}]*')
),
checked AS (
  SELECT file_name, line_no, line, v, CASE
      WHEN len(v) > 18 THEN 'too_many_fields'
      WHEN NOT coalesce(regexp_full_match(v[1], '[+-]?[0-9]+') AND try_cast(v[1] AS BIGINT) IS NOT NULL, false)
        THEN 'bad_id'
    END AS reason
  FROM (
    SELECT file_name, line_no, line,
           list_transform(raw, lambda f: nullif(
             CASE WHEN len(f) >= 2 AND f[1] = '"' AND f[-1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END,
             '')) AS v
    FROM split)
),
airports AS (
  SELECT file_name, line_no,
         """ + _PICKED + r"""
  FROM checked
  WHERE reason IS NULL
)
"""


def _with(body: str) -> str:
    return "WITH " + AIRPORT_CTES + body


def _columns(last: list[str]) -> str:
    return ", ".join([c for c in AIRPORT_COLUMNS if c not in last] + last)


AIRPORT_ROWS_SQL = _with(f"SELECT {', '.join(AIRPORT_COLUMNS)} FROM airports")

AIRPORT_BAD_LINES_SQL = _with("SELECT file_name, line_no, line, reason FROM checked WHERE reason IS NOT NULL")

AIRPORT_DISTINCT_TYPES_SQL = _with("SELECT type, count(*) AS airports FROM airports GROUP BY type")

AIRPORT_TYPE_PARTITIONS_SQL = _with(f"SELECT {_columns(['type'])} FROM airports")

AIRPORT_TYPE_COUNTRY_PARTITIONS_SQL = _with(f"SELECT {_columns(['type', 'iso_country'])} FROM airports")

AIRPORT_SPLIT_SAMPLE_SQL = _with(
    f"""SELECT file_name, {', '.join(AIRPORT_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS rn FROM airports)
WHERE rn <= 1000"""
)

AIRPORT_NEW_TYPE_ROWS_SQL = _with(
    """SELECT ident, name, elevation_ft, continent, iso_region, municipality, gps_code, iata_code,
       local_code, coordinates, iso_country, type
FROM airport_feed f
WHERE f.type IS NULL OR f.type NOT IN (SELECT type FROM airports WHERE type IS NOT NULL)"""
)

AIRPORT_INCREMENTAL_LOAD_SQL = _with(
    f""",
feed AS (
  SELECT CAST(NULL AS BIGINT) AS id, ident, nullif(type, '') AS type, name,
         trim(CASE WHEN contains(coordinates, ',') THEN split_part(coordinates, ',', 1) ELSE coordinates END)
           AS latitude_deg,
         CASE WHEN contains(coordinates, ',')
              THEN trim(coordinates[strpos(coordinates, ',') + 1:]) END AS longitude_deg,
         elevation_ft, continent, iso_country, iso_region, municipality,
         CAST(NULL AS VARCHAR) AS scheduled_service, gps_code, iata_code, local_code,
         CAST(NULL AS VARCHAR) AS home_link, CAST(NULL AS VARCHAR) AS wikipedia_link,
         CAST(NULL AS VARCHAR) AS keywords
  FROM airport_feed
)
SELECT {_columns(['type'])} FROM airports
UNION ALL
SELECT {_columns(['type'])} FROM feed n
WHERE NOT EXISTS (SELECT 1 FROM airports a WHERE a.type IS NOT DISTINCT FROM n.type)"""
)

# After both drops: the external table's files still hold every loaded row,
# the managed table's are gone, and neither table is in the catalog.
DATABASE_LIFECYCLE_SQL = _with(
    """SELECT 'E' AS table_name, false AS in_catalog, (SELECT count(*) FROM airports) AS rows_left
UNION ALL
SELECT 'M', false, 0"""
)


def _inventory_rows() -> str:
    rows = []
    for table, last in (("airport_codes", []), ("airport_codes_part", ["type"])):
        order = [c for c in AIRPORT_COLUMNS if c not in last] + last
        for i, c in enumerate(order, start=1):
            kind = "bigint" if c == "id" else "string"
            rows.append(f"('{table}', '{c}', '{kind}', {'true' if c in last else 'false'}, {i})")
    return ",\n  ".join(rows)


TABLE_INVENTORY_SQL = f"""
SELECT * FROM (VALUES
  {_inventory_rows()}
) AS t(table_name, column_name, data_type, is_partition, ordinal)
"""

_FEED_TEXTS = ", ".join(f"nullif({c}, '') AS {c}" for c in AIRPORT_COLUMNS if c != "id")
_VALUES = [c for c in AIRPORT_COLUMNS if c != "ident"]

AIRPORT_FEED_MERGE_SQL = _with(f""",
feed AS (
  SELECT DISTINCT CAST(NULL AS BIGINT) AS id, {_FEED_TEXTS}
  FROM (
    SELECT *, trim(string_split(coordinates, ',')[1]) AS latitude_deg,
           CASE WHEN contains(coordinates, ',') THEN trim(coordinates[strpos(coordinates, ',') + 1:]) END AS longitude_deg,
           NULL AS scheduled_service, NULL AS home_link, NULL AS wikipedia_link, NULL AS keywords
    FROM airport_feed)
),
held AS (SELECT ident, count(DISTINCT airports::VARCHAR) AS n FROM (SELECT {", ".join(AIRPORT_COLUMNS)} FROM airports) airports GROUP BY ident),
clear AS (
  SELECT f.* FROM feed f LEFT JOIN held h ON h.ident = f.ident
  WHERE f.ident IN (SELECT ident FROM feed WHERE ident IS NOT NULL GROUP BY ident HAVING count(*) = 1) AND coalesce(h.n, 1) = 1
)
SELECT a.id, a.ident, {", ".join(f"coalesce(c.{v}, a.{v}) AS {v}" for v in _VALUES[1:])},
       CASE WHEN {" OR ".join(f"c.{v} IS DISTINCT FROM a.{v} AND c.{v} IS NOT NULL" for v in _VALUES)} THEN 'updated' ELSE 'kept' END AS action
FROM airports a LEFT JOIN clear c ON c.ident = a.ident
UNION ALL
SELECT {", ".join(AIRPORT_COLUMNS)}, 'added' FROM clear WHERE ident NOT IN (SELECT ident FROM airports WHERE ident IS NOT NULL)
""")
