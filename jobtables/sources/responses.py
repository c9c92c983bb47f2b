"""Stored responses of the vacancy search service, parsed with declared schemas.

Three response tables are read: hit counts (``count_responses``), search pages
(``search_responses``) and vacancy details (``detail_responses``).  Each row is
one HTTP request with its status and raw body.  Bodies are parsed with
``from_json`` against the schemas below, never inferred.  A
``_corrupt_record`` field in every schema tells a body that is not JSON at all
(empty, truncated, an array) from a JSON object whose fields merely have an
unexpected type: the first leaves every declared field NULL, the second keeps
the fields that did parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtables.functions.once import with_column_once

CORRUPT = "_corrupt_record"

_id_name = T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())])

SALARY_SCHEMA = T.StructType(
    [
        T.StructField("from", T.LongType()),
        T.StructField("to", T.LongType()),
        T.StructField("currency", T.StringType()),
        T.StructField("gross", T.BooleanType()),
    ]
)

ITEM_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField(
            "area",
            T.StructType(
                [
                    T.StructField("id", T.StringType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("url", T.StringType()),
                ]
            ),
        ),
        T.StructField("salary", SALARY_SCHEMA),
        T.StructField("schedule", _id_name),
        T.StructField("employer", _id_name),
        T.StructField("published_at", T.StringType()),
    ]
)

SEARCH_BODY_SCHEMA = T.StructType(
    [
        T.StructField("items", T.ArrayType(ITEM_SCHEMA)),
        T.StructField("found", T.LongType()),
        T.StructField("pages", T.LongType()),
        T.StructField("per_page", T.LongType()),
        T.StructField("page", T.LongType()),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

COUNT_BODY_SCHEMA = T.StructType(
    [T.StructField("found", T.LongType()), T.StructField(CORRUPT, T.StringType())]
)

DETAIL_BODY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("experience", _id_name),
        T.StructField(
            "key_skills", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))
        ),
        T.StructField("schedule", _id_name),
        T.StructField("employer", _id_name),
        T.StructField("area", _id_name),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

PAGE_KEY = ["crawl_id", "keyword", "region_id", "specialization_id", "page"]
COUNT_KEY = ["crawl_id", "keyword", "region_id", "specialization_id"]

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}


def parse_body(body: Column, schema: T.StructType) -> Column:
    """Parse a JSON body against a declared schema (NULL for an empty body)."""
    return F.from_json(body, schema, _JSON_OPTIONS)


def is_whole(parsed: Column) -> Column:
    """True when the body was complete JSON.

    A mistyped field also fills the corrupt-record field, so its text is then
    read again without any types.
    """
    return parsed[CORRUPT].isNull() | F.get_json_object(parsed[CORRUPT], "$").isNotNull()


def is_json_object(parsed: Column, schema: T.StructType) -> Column:
    """True when the parsed body was a JSON object.

    A body that is not JSON, or cut off, is none; an object with a mistyped
    field keeps the fields that did parse.
    """
    any_field = F.lit(False)
    for f in schema.fields:
        if f.name != CORRUPT:
            any_field = any_field | parsed[f.name].isNotNull()
    return parsed.isNotNull() & (parsed[CORRUPT].isNull() | (any_field & is_whole(parsed)))


def parsed_search(responses: DataFrame) -> DataFrame:
    """Search responses with ``items`` parsed; ``usable`` marks pages that count.

    A page counts when its status is 200 and its body is a JSON object holding
    an ``items`` array.
    """
    j = parse_body(F.col("body"), SEARCH_BODY_SCHEMA)
    return with_column_once(responses, "j", j).withColumn(
        "usable", (F.col("status") == 200) & F.col("j.items").isNotNull() & is_whole(F.col("j"))
    )


def parsed_counts(responses: DataFrame) -> DataFrame:
    """Count responses with ``found`` parsed; ``usable`` marks rows that count."""
    j = parse_body(F.col("body"), COUNT_BODY_SCHEMA)
    return with_column_once(responses, "j", j).withColumn("found", F.col("j.found")).withColumn(
        "usable", (F.col("status") == 200) & F.col("found").isNotNull()
    )


def parsed_details(responses: DataFrame) -> DataFrame:
    """Detail responses with the body parsed into ``j``.

    ``is_object`` marks bodies that are JSON objects and ``usable`` the rows
    that count as a successful fetch (status 200 and an object body).
    """
    j = parse_body(F.col("body"), DETAIL_BODY_SCHEMA)
    return (
        with_column_once(responses, "j", j)
        .withColumn("is_object", is_json_object(F.col("j"), DETAIL_BODY_SCHEMA))
        .withColumn("usable", (F.col("status") == 200) & F.col("is_object"))
    )
