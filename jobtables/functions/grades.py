"""Seniority grades read from vacancy titles.

A title is lower-cased with Unicode rules (so Cyrillic folds too) and searched
for keyword substrings.  Every matching label is kept, joined with ``/`` in
the fixed label order below, whatever the order in the title; a title with no
match, or no title, is ``not defined``.  Matching is by substring, so
"leading" counts as a team lead.  The raw labels are then recoded to five
grades.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_DEFINED = "not defined"

# Seniority labels in output order, each with the title keywords that signal it.
GRADE_KEYWORDS: list[tuple[str, tuple[str, ...]]] = [
    ("junior", ("junior", "младш")),
    ("middle", ("middle", "старш")),
    ("senior", ("senior", "ведущ")),
    ("architect", ("architect", "архитектор")),
    ("team lead", ("lead", "руководит")),
]

# Raw label to recoded grade; labels missing here recode to NULL (unmapped).
GRADE_RECODE: dict[str, str] = {
    "junior": "junior",
    "junior/middle": "junior",
    "middle": "middle",
    "middle/senior": "middle/senior",
    "senior": "senior",
    "senior/team lead": "senior",
    "senior/architect": "senior",
    "architect": "senior",
    "architect/team lead": "senior",
    "team lead": "senior",
    "middle/senior/team lead": "senior",
    "not defined": "not defined",
}

# Grades a classifier may learn and predict, in a stable order.
STATED_GRADES = ["junior", "middle", "middle/senior", "senior"]

# Where the grade of a row comes from: the title, or the text for undefined ones.
GRADE_SOURCE: dict[str, str] = {
    "junior": "name",
    "middle": "name",
    "middle/senior": "name",
    "senior": "name",
    "not defined": "description",
}


def raw_grade(title: Column, keywords: list[tuple[str, tuple[str, ...]]] | None = None) -> Column:
    """Every label whose keyword occurs in the lower-cased title, joined by ``/``."""
    keywords = GRADE_KEYWORDS if keywords is None else keywords
    low = F.lower(title)
    parts = []
    for label, words in keywords:
        hit = F.lit(False)
        for w in words:
            hit = hit | low.contains(w)
        parts.append(F.when(hit, F.lit(label)))
    joined = F.concat_ws("/", *parts)
    return F.when(joined == "", F.lit(NOT_DEFINED)).otherwise(joined)


def _lookup(key: Column, mapping: dict[str, str]) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)


def recode_grade(raw: Column, mapping: dict[str, str] | None = None) -> Column:
    """Collapse a raw label to one of five grades; unknown labels give NULL."""
    return _lookup(raw, GRADE_RECODE if mapping is None else mapping)


def grade_source(grade: Column) -> Column:
    """``name`` for stated grades, ``description`` for undefined ones, else NULL."""
    return _lookup(grade, GRADE_SOURCE)
