"""Piping rows through an external command with Spark SQL's ``TRANSFORM``.

The command runs on the executors, one process per task, reading rows as
tab-separated text on standard input (NULL sent as ``\\N``) and writing one
tab-separated row per output line.  The command is a fixed string chosen by
the caller and is never built from table data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Sums the first two tab-separated fields of each line; awk reads '\N' as 0.
SUM_PAIR_COMMAND = "awk -F '\\t' '{ printf \"%.0f\\n\", $1 + $2 }'"


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def script_transform(df: DataFrame, columns: list[str], command: str, output: str) -> DataFrame:
    """Rows of ``df`` piped through ``command``; ``output`` is the DDL of its columns.

    Input and output rows are tab-delimited, stated on both sides so the
    script sees one field per column.
    """
    view = f"__transform_{abs(hash((tuple(columns), command, output))) % 10**9}"
    df.createOrReplaceTempView(view)
    cols = ", ".join(f"`{c}`" for c in columns)
    fmt = "ROW FORMAT DELIMITED FIELDS TERMINATED BY '\\t' LINES TERMINATED BY '\\n' NULL DEFINED AS '\\\\N'"
    sql = f"SELECT TRANSFORM({cols}) {fmt} USING {_sql_string(command)} AS ({output}) {fmt} FROM {view}"
    return df.sparkSession.sql(sql)
