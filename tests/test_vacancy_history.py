"""Detail versions and skill pairs, on made-up vacancies."""

from __future__ import annotations

import datetime as dt
import json

from jobtables.plans.skills import skill_pair_counts
from jobtables.sources import vacancies as vac


def body(text, skills=()):
    return json.dumps({"description": text, "key_skills": [{"name": s} for s in skills], "experience": None})


def test_versions_hold_until_the_next_change(spark):
    fetches = [
        ("a", 200, 5, body("one")), ("a", 200, 1, body("one")), ("a", 200, 2, body("two")), ("a", 200, 2, body("two")),
        ("a", 200, 3, body("two")), ("a", 404, 4, ""), ("a", 200, 4, '{"description": "cut'), ("a", 200, 6, body("one", ["SQL"])),
        ("a", 200, 7, body("one", ["sql"])), ("b", 500, 1, ""), ("c", 200, 9, body(None)), ("c", 200, 8, body(None)),
    ]
    rows = [(i, s, dt.datetime(2024, 1, day), b) for i, s, day, b in fetches]
    schema = "id string, status int, fetched_at timestamp_ntz, body string"
    for arrived in (rows, rows[::-1]):
        table = spark.createDataFrame(arrived, schema)
        found = sorted(vac.detail_versions(table).collect())
        assert [(r.id, r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.description, r.key_skills) for r in found] == [
            ("a", 1, 1, 2, "one", []), ("a", 2, 2, 5, "two", []), ("a", 3, 5, 6, "one", []),
            ("a", 4, 6, 7, "one", ["SQL"]), ("a", 5, 7, None, "one", ["sql"]), ("c", 1, 8, None, None, []),
        ]
        columns = ["id", "description", "experience_id", "experience_name", "key_skills"]
        latest = vac.latest_details(table).select(columns)
        assert sorted(vac.detail_versions(table).where("valid_to is null").select(columns).collect()) == sorted(latest.collect())


def test_skill_pairs_and_their_lift(spark):
    vacancies = [("1", ["sql", "git"]), ("2", ["SQL", "Git ", "java", "sql"]), ("3", ["java"]), ("4", []), ("5", None), ("6", [" ", None])]
    found = skill_pair_counts(spark.createDataFrame(vacancies, "id string, key_skills array<string>"))
    assert {tuple(r) for r in found.collect()} == {
        ("git", "sql", 2, 2, 2, 1.5), ("git", "java", 1, 2, 2, 0.75), ("java", "sql", 1, 2, 2, 0.75),
    }
