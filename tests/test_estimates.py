"""Typical salaries against a plain-Python version on made-up rows, and their error on the stored ones."""

from __future__ import annotations

import math
import os
import statistics
from collections import Counter

from jobtables.operators.estimates import typical_values
from jobtables.plans import vacancies
from tests.conftest import data_root

ROWS = [
    ("a", "x", "p", 100.0), ("a", "x", "p", 300.0), ("a", "x", None, None), ("b", "x", "p", 120.0), ("c", "x", "q", 80.0),
    ("d", None, "p", 1000.0), ("e", None, "p", None), ("e", None, "p", None), ("f", "y", "p", 0.0), (None, "x", "p", 50.0),
]


def test_means_leave_out_the_own_subject(spark):
    def mean(own, rows, keys, strength, coarser):
        logs = [math.log(max(v, 1)) for s, *k, v in rows if v is not None and s != own and k[: len(keys)] == keys]
        return (sum(logs) + strength * coarser) / (len(logs) + strength)

    table = spark.createDataFrame(ROWS, "subject string, first string, second string, value double")
    found = typical_values(table, "subject", "value", ["first", "second"], 2.0, "typical")
    expected = Counter()
    for own, first, second, value in ROWS:
        others = [math.log(max(v, 1)) for s, *_, v in ROWS if v is not None and s != own]
        step = mean(own, ROWS, [first], 2.0, sum(others) / len(others))
        expected[own, first, second, value, round(math.exp(mean(own, ROWS, [first, second], 2.0, step)), 2)] += 1
    assert Counter((r.subject, r["first"], r.second, r.value, round(r.typical, 2)) for r in found.collect()) == expected
    alone = table.where("subject = 'a'")
    assert {r.typical for r in typical_values(alone, "subject", "value", ["first"], 2.0, "typical").collect()} == {None}
    assert typical_values(table.limit(0), "subject", "value", ["first"], 2.0, "typical").count() == 0


def test_estimates_beat_the_overall_median(spark):
    data_dir = os.path.join(data_root(), "sf0.1")
    found = vacancies.salary_estimates(spark, data_dir).collect()
    assert Counter(map(tuple, found)) == Counter(map(tuple, vacancies.salary_estimates(spark, data_dir).collect()))
    assert min(r.estimated_salary for r in found) > 0
    stated = [r for r in found if r.avg_salary is not None]
    middle = statistics.median(r.avg_salary for r in stated)
    error = statistics.median(abs(r.estimated_salary - r.avg_salary) for r in stated)
    assert error <= 0.7 * statistics.median(abs(middle - r.avg_salary) for r in stated)
