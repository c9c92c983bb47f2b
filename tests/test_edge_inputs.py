"""Inputs that the stored tables lack: cut-off bodies, long fields, changed tables, rare labels."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from jobtables.plans import vacancies
from jobtables.session import fresh_dir, read_table
from jobtables.sources import delimited, responses
from jobtables.sources import vacancies as vac


def test_cut_off_detail_bodies_never_replace_whole_ones(spark):
    """A made-up body cut at every position."""
    body = json.dumps({"id": "1", "name": "Dev", "description": "text", "key_skills": [{"name": "SQL"}]})
    day = dt.datetime(2024, 3, 1)
    rows = [("1", 200, day, body)] + [("1", 200, day + dt.timedelta(days=n), body[:n]) for n in range(1, len(body))]
    table = spark.createDataFrame(rows, "id string, status int, fetched_at timestamp_ntz, body string")
    found = vac.latest_details(table).collect()
    assert len(found) == 1 and found[0]["key_skills"] is not None
    mistyped = spark.createDataFrame([('{"id": "1", "name": "Dev", "key_skills": 5}',)], "body string")
    parsed = responses.parse_body(F.col("body"), responses.DETAIL_BODY_SCHEMA)
    assert mistyped.select(responses.is_json_object(parsed, responses.DETAIL_BODY_SCHEMA)).first()[0]


def test_long_quoted_fields_are_counted(spark):
    """Made-up fields of a million characters."""
    long_field = '"' + "a,b" * 350_000 + '"'
    table = spark.createDataFrame([(f"1,{long_field}",), (f'"say ""x,y""",{long_field},3',)], "line string")
    assert [r[0] for r in table.select(delimited.csv_field_count(F.col("line"))).collect()] == [2, 3]


def test_snapshot_follows_its_inputs(spark, sf001):
    folder = fresh_dir(spark, "changing-input")
    for name in ("search_responses", "detail_responses", "specializations", "area_tree"):
        read_table(spark, sf001, name).write.parquet(f"{folder}/{name}.parquet")
    assert vacancies.vacancy_ingest(spark, folder).count() > 0
    read_table(spark, sf001, "search_responses").limit(0).write.mode("overwrite").parquet(f"{folder}/search_responses.parquet")
    assert vacancies.vacancy_ingest(spark, folder).count() == 0


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_employer_rows_add_up_to_the_grade_report(spark, request, which):
    folder = request.getfixturevalue(which)
    report = {r.grade: r for r in vacancies.salary_by_stated_grade(spark, folder).collect()}
    found = vacancies.employer_salary_by_grade(spark, folder).collect()
    assert len({(r.employer_name, r.grade) for r in found}) == len(found)
    for grade, row in report.items():
        own = [r for r in found if r.grade == grade]
        assert sum(r["rows"] for r in own) == row.n and {r.grade_median for r in own} == {row.median_salary}
