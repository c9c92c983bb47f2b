"""Airport loads, skill statistics and the area tree against plain-Python versions."""

from __future__ import annotations

import csv
import os
import re
import statistics
from collections import Counter, defaultdict

import pandas as pd
import pytest

from jobtables.plans import  skills
from jobtables.plans import vacancies as V
from jobtables.sources.delimited import AIRPORT_COLUMNS


def _rows(df) -> Counter:
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def _table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


@pytest.fixture(scope="module", params=["sf01", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def brute_airports(data_dir: str) -> list[tuple]:
    """(file_name, line_no, 18 values) for every loadable airport line."""
    lines = _table(data_dir, "airport_lines").sort_values(["file_name", "line_no"])
    out = []
    for name, group in lines.groupby("file_name"):
        for line_no, line in list(zip(group["line_no"], group["line"]))[1:]:
            text = line[:-1] if line.endswith("\r") else line
            if text.strip() == "":
                continue
            fields = next(csv.reader([text]))
            if len(fields) > 18 or not re.fullmatch(r"[+-]?[0-9]+", fields[0]):
                continue
            values = [f if f != "" else None for f in fields] + [None] * (18 - len(fields))
            values[0] = int(values[0])
            out.append((name, line_no, *values))
    return out


def _normalised(skill_names) -> set[str]:
    return {s.strip().lower() for s in (skill_names or []) if s is not None and s.strip() != ""}


def test_skill_frequencies(spark, data_dir):
    expected = Counter()
    for r in V.vacancy_details(spark, data_dir).select("key_skills").collect():
        expected.update(_normalised(r[0]))
    got = {r["skill"]: r["vacancies"] for r in skills.skill_frequencies(spark, data_dir).collect()}
    assert got == dict(expected)


def test_skill_salary(spark, data_dir):
    skill_sets = {r["id"]: _normalised(r["key_skills"]) for r in V.vacancy_details(spark, data_dir).collect()}
    salaries = defaultdict(list)
    for r in V.vacancy_ingest(spark, data_dir).where("avg_salary IS NOT NULL").select("id", "avg_salary").collect():
        for s in skill_sets.get(r["id"], ()):
            salaries[s].append(float(r["avg_salary"]))
    got = {r["skill"]: r for r in skills.skill_salary(spark, data_dir).collect()}
    assert set(got) == set(salaries)
    for s, values in salaries.items():
        assert got[s]["rows"] == len(values)
        assert got[s]["mean_salary"] == pytest.approx(statistics.fmean(values), rel=1e-9)
        assert got[s]["median_salary"] == pytest.approx(statistics.median(values), rel=1e-9)


@pytest.mark.parametrize("k", [1, 5, 20])
def test_approx_top_skills_bounds(spark, data_dir, k):
    details = V.vacancy_details(spark, data_dir).select("key_skills").collect()
    exact = Counter()
    for r in details:
        exact.update(_normalised(r[0]))
    total = len(details)
    got = [(r["skill"], r["approx_vacancies"]) for r in skills.approx_top_skills(spark, data_dir, k).collect()]
    assert len(got) == min(k, len(exact))
    assert len({s for s, _ in got}) == len(got)
    kth = sorted(exact.values(), reverse=True)[min(k, len(exact)) - 1]
    for s, approx in got:
        assert abs(approx - exact[s]) <= 0.01 * total
        assert exact[s] >= kth - 0.01 * total


def _walk(area, parent, root, depth, path, out):
    here = f"{path} / {area['name']}" if path else area["name"]
    out[area["id"]] = (area["name"], parent, root or area["id"], depth, here)
    for child in area.get("areas") if area.get("areas") is not None else []:
        _walk(child, area["id"], root or area["id"], depth + 1, here, out)


def _moved_last(row: tuple, last: list[str]) -> tuple:
    named = dict(zip(AIRPORT_COLUMNS, row))
    return tuple(named[c] for c in AIRPORT_COLUMNS if c not in last) + tuple(named[c] for c in last)


def _feed(data_dir):
    return _table(data_dir, "airport_feed").astype(object).where(lambda f: f.notna(), None).to_dict("records")
