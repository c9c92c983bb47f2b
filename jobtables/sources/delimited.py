"""Delimited text: airport files, ride pickup files and integer pair files.

Each kind of file is read two ways that share one set of rules:

* a folder of files, scanned by Spark's CSV reader with a declared schema,
  which is how the tables are exposed to SQL (``read_*_folder``);
* a table of lines ``(file_name, line_no, line)``, parsed line by line with
  ``from_csv`` or ``split``, which keeps the position of every line and so
  can quarantine bad lines by file and line number (``parse_*_lines``).

Fields are read as text first and converted with explicit rules, so a bad
value never aborts a scan and the same rows come out of both paths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtables.functions.once import with_column_once

CORRUPT = "_corrupt_record"

# ------------------------------------------------------------------ airports

# Header columns of an airport file, in file order.
AIRPORT_COLUMNS = [
    "id",
    "ident",
    "type",
    "name",
    "latitude_deg",
    "longitude_deg",
    "elevation_ft",
    "continent",
    "iso_country",
    "iso_region",
    "municipality",
    "scheduled_service",
    "gps_code",
    "iata_code",
    "local_code",
    "home_link",
    "wikipedia_link",
    "keywords",
]

AIRPORT_TEXT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in AIRPORT_COLUMNS] + [T.StructField(CORRUPT, T.StringType())]
)

AIRPORT_TEXT_DDL = ", ".join(f"{c} string" for c in [*AIRPORT_COLUMNS, CORRUPT])

AIRPORT_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())] + [T.StructField(c, T.StringType()) for c in AIRPORT_COLUMNS[1:]]
)

# Quoted fields with doubled quotes inside; an empty field, quoted or not, is NULL.
AIRPORT_CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
}

_INTEGER = r"^[+-]?[0-9]+$"


def csv_field_count(line: Column) -> Column:
    """Number of comma-separated fields, commas inside double quotes not counting."""
    unquoted = F.regexp_replace(line, r'"[^"]*+"', "")
    return F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1


def integer_text(text: Column, type_name: str) -> Column:
    """The text as an integer of ``type_name`` when it is base-10 and in range, else NULL."""
    return F.when(text.rlike(_INTEGER), text.try_cast(type_name))


def whole_line_parsed(columns: list[str]) -> Column:
    """Always true, but refers to every field of the line.

    A CSV scan parses only the fields a query needs; when a query needs the
    corrupt-record column alone, Spark refuses the scan, and a scan that
    parsed fewer fields could not tell the field count.  Referring to every
    field keeps whole lines parsed.
    """
    return F.length(F.concat_ws("\u0001", *[F.col(c) for c in columns])) >= 0


def _airport_checked(raw: DataFrame) -> DataFrame:
    """Add ``reason`` ('too_many_fields', 'bad_id' or NULL) and the typed ``id``."""
    too_many = (
        F.col(CORRUPT).isNotNull()
        & (csv_field_count(F.col(CORRUPT)) > len(AIRPORT_COLUMNS))
        & whole_line_parsed(AIRPORT_COLUMNS)
    )
    typed_id = integer_text(F.col("id"), "bigint")
    checks = F.struct(typed_id.alias("id"), too_many.alias("too_many"))
    out = with_column_once(raw, "__c", checks)
    return out.withColumn("__id", F.col("__c.id")).withColumn(
        "reason",
        F.when(F.col("__c.too_many"), F.lit("too_many_fields")).when(F.col("__id").isNull(), F.lit("bad_id")),
    ).drop("__c")


def _airport_rows(checked: DataFrame, extra: list[str]) -> DataFrame:
    cols = [F.col("__id").alias("id")] + [F.col(c) for c in AIRPORT_COLUMNS[1:]]
    return checked.where(F.col("reason").isNull()).select(*extra, *cols)


def read_airport_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Airport rows of every file in ``folder``; bad lines are left out.

    Each file starts with a header line, which is skipped, as are blank lines.
    Lines with more than 18 fields or an id that is not a base-10 64-bit
    integer are quarantined (see :func:`parse_airport_lines`).
    """
    raw = spark.read.schema(AIRPORT_TEXT_SCHEMA).options(header="true", **AIRPORT_CSV_OPTIONS).csv(folder)
    return airport_rows_from_text(raw)


def airport_rows_from_text(raw: DataFrame) -> DataFrame:
    """Typed airport rows from a CSV scan with :data:`AIRPORT_TEXT_SCHEMA`, bad lines left out."""
    return _airport_rows(_airport_checked(raw), [])


def _strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\r$", "")


def _is_blank(line: Column) -> Column:
    return line.rlike(r"^[\x00-\x20]*$")


def _parsed_airport_lines(lines: DataFrame) -> DataFrame:
    body = lines.where(F.col("line_no") != 1).withColumn("__text", _strip_cr(F.col("line")))
    body = body.where(~_is_blank(F.col("__text")))
    parsed = F.from_csv(F.col("__text"), AIRPORT_TEXT_DDL, AIRPORT_CSV_OPTIONS)
    out = with_column_once(body, "__r", parsed).select("file_name", "line_no", "line", "__r.*")
    return _airport_checked(out)


def parse_airport_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Airport rows and quarantined lines from a table of file lines.

    ``lines`` has ``file_name``, ``line_no`` (1-based) and ``line``.  Line 1 of
    every file is its header.  Returns ``(rows, bad)``: ``rows`` has
    ``file_name``, ``line_no`` and the 18 airport columns; ``bad`` has
    ``file_name``, ``line_no``, ``line`` as stored and ``reason``.
    """
    checked = _parsed_airport_lines(lines)
    rows = _airport_rows(checked, ["file_name", "line_no"])
    bad = checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return rows, bad


# ------------------------------------------------------------------- pickups

PICKUP_COLUMNS = ["dispatching_base_num", "pickup_date", "affiliated_base_num", "locationid"]

PICKUP_TEXT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in PICKUP_COLUMNS] + [T.StructField(CORRUPT, T.StringType())]
)

PICKUP_SCHEMA = T.StructType(
    [
        T.StructField("dispatching_base_num", T.StringType()),
        T.StructField("pickup_date", T.TimestampNTZType()),
        T.StructField("affiliated_base_num", T.StringType()),
        T.StructField("locationid", T.IntegerType()),
    ]
)

# No quoting: every comma separates fields.
PICKUP_CSV_OPTIONS = {
    "sep": ",",
    "quote": "\u0000",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
}

_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_WS = r"[\s\x00-\x20]"


def timestamp_text(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as TIMESTAMP_NTZ when it is a real calendar time."""
    return F.when(text.rlike(_TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))


def _empty_null(text: Column) -> Column:
    return F.when(text != "", text)


def _pickup_checked(fields: DataFrame) -> DataFrame:
    """Add typed columns and ``reason`` to rows of text fields ``f0..f3`` and ``n_fields``."""
    typed = F.struct(
        _empty_null(F.col("f0")).alias("dispatching_base_num"),
        timestamp_text(F.col("f1")).alias("pickup_date"),
        _empty_null(F.col("f2")).alias("affiliated_base_num"),
        integer_text(F.col("f3"), "int").alias("locationid"),
    )
    out = with_column_once(fields, "__t", typed)
    t = F.col("__t")
    reason = (
        F.when(F.col("n_fields") != 4, F.lit("field_count"))
        .when((F.col("f1") != "") & t["pickup_date"].isNull(), F.lit("bad_timestamp"))
        .when((F.col("f3") != "") & t["locationid"].isNull(), F.lit("bad_location"))
    )
    return out.select("*", *[t[c].alias(c) for c in PICKUP_COLUMNS], reason.alias("reason")).drop("__t")


def _pickup_rows(checked: DataFrame, extra: list[str]) -> DataFrame:
    return checked.where(F.col("n_fields") == 4).select(*extra, *PICKUP_COLUMNS)


def read_pickup_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Typed pickup rows of every file in ``folder`` (header and blank lines skipped).

    The line is trimmed of surrounding white space, split on every comma, and
    lines with other than four fields are left out.  Values that do not parse
    as declared read as NULL.
    """
    raw = spark.read.schema(PICKUP_TEXT_SCHEMA).options(header="true", **PICKUP_CSV_OPTIONS).csv(folder)
    return pickup_rows_from_text(raw)


def pickup_rows_from_text(raw: DataFrame) -> DataFrame:
    """Typed pickup rows from a CSV scan with :data:`PICKUP_TEXT_SCHEMA`."""
    ws_l, ws_r = f"^{_WS}+", f"{_WS}+$"
    text = F.struct(
        F.coalesce(F.regexp_replace("dispatching_base_num", ws_l, ""), F.lit("")).alias("f0"),
        F.coalesce(F.col("pickup_date"), F.lit("")).alias("f1"),
        F.coalesce(F.col("affiliated_base_num"), F.lit("")).alias("f2"),
        F.coalesce(F.regexp_replace("locationid", ws_r, ""), F.lit("")).alias("f3"),
        F.when(F.col(CORRUPT).isNull() & whole_line_parsed(PICKUP_COLUMNS), F.lit(4))
        .otherwise(F.size(F.split(F.regexp_replace(F.col(CORRUPT), f"^{_WS}+|{_WS}+$", ""), ",", -1)))
        .alias("n_fields"),
    )
    fields = with_column_once(raw, "__f", text).select("__f.*")
    return _pickup_rows(_pickup_checked(fields), [])


def _pickup_line_fields(lines: DataFrame) -> DataFrame:
    text = F.regexp_replace(F.col("line"), f"^{_WS}+|{_WS}+$", "")
    body = lines.where(F.col("line_no") != 1).withColumn("__text", text).where(F.col("__text") != "")
    body = with_column_once(body, "__parts", F.split(F.col("__text"), ",", -1))
    parts = F.col("__parts")
    return body.select(
        "file_name",
        "line_no",
        "line",
        *[F.coalesce(F.get(parts, i), F.lit("")).alias(f"f{i}") for i in range(4)],
        F.size(parts).alias("n_fields"),
    )


def parse_pickup_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed pickup rows and failing lines from a table of file lines.

    Returns ``(rows, bad)``.  ``rows`` keeps ``file_name`` and ``line_no``
    beside the four typed columns; ``bad`` lists lines with other than four
    fields, a non-empty time that is not a valid ``yyyy-MM-dd HH:mm:ss``, or a
    non-empty location that is not a 32-bit integer, with the first reason.
    """
    checked = _pickup_checked(_pickup_line_fields(lines))
    rows = _pickup_rows(checked, ["file_name", "line_no"])
    bad = checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return rows, bad


# --------------------------------------------------------------------- pairs

PAIR_SCHEMA = T.StructType([T.StructField("col_1", T.StringType()), T.StructField("col_2", T.StringType())])


def read_pair_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Pipe-separated integer pairs without a header as ``col_1 INT, col_2 INT``.

    Blank lines give no row; a missing, non-numeric or out-of-range field is
    NULL and fields after the second are ignored.
    """
    raw = spark.read.schema(PAIR_SCHEMA).options(sep="|", quote="\u0000", mode="PERMISSIVE").csv(folder)
    return raw.select(
        integer_text(F.col("col_1"), "int").alias("col_1"),
        integer_text(F.col("col_2"), "int").alias("col_2"),
    )
