"""Grade a vacancy table and apply the salary rules of the stated-grade report.

The stated-grade rules, in order (strict comparisons, NULL salaries kept):

=====  ====================================================  ===============
rule   drops                                                  stage
=====  ====================================================  ===============
r1     ``avg_salary`` above 450,000                           raw labels
r2     raw label ``senior`` below 10,000                      raw labels
r3     raw label ``middle`` above 320,000                     raw labels
(-)    labels that recode to no grade (not reported)          recoding
r4     grade ``junior`` above 160,000                         after recoding
=====  ====================================================  ===============

The predicted and combined cohorts of the full salary report add their own
rules, listed in :data:`PREDICTED_RULES` and :data:`COMBINED_RULES`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtables.functions.grades import NOT_DEFINED, STATED_GRADES, grade_source, raw_grade, recode_grade
from jobtables.operators.outliers import Rule, first_rule, group_above, group_below

SALARY = "avg_salary"


def with_grades(df: DataFrame, title: str = "name") -> DataFrame:
    """Add ``raw_grade``, ``grade`` and ``grade_source`` computed from the title."""
    return (
        df.withColumn("raw_grade", raw_grade(F.col(title)))
        .withColumn("grade", recode_grade(F.col("raw_grade")))
        .withColumn("grade_source", grade_source(F.col("grade")))
    )


def raw_label_rules(value: str = SALARY) -> list[Rule]:
    """Rules r1 to r3, which act on the raw title labels."""
    return [
        ("r1", F.col(value) > F.lit(450000)),
        ("r2", group_below("raw_grade", "senior", value, 10000)),
        ("r3", group_above("raw_grade", "middle", value, 320000)),
    ]


def stated_rules(value: str = SALARY) -> list[Rule]:
    """All stated-grade rules; unmapped labels leave silently before r4."""
    return raw_label_rules(value) + [
        (None, F.col("grade").isNull()),
        ("r4", group_above("grade", "junior", value, 160000)),
    ]


PREDICTED_RULES_SPEC = [("middle", ">", 330000), ("middle", "<", 70000)]
COMBINED_RULES_SPEC = [("junior", ">", 270000), ("middle/senior", "<", 50000)]


def _spec_rules(spec, group: str, value: str) -> list[Rule]:
    out = []
    for i, (label, op, limit) in enumerate(spec):
        cond = group_above(group, label, value, limit) if op == ">" else group_below(group, label, value, limit)
        out.append((f"{label} {op} {limit}", cond))
    return out


def predicted_rules(group: str = "grade", value: str = SALARY) -> list[Rule]:
    """Rules of the predicted cohort: middle above 330,000 or below 70,000."""
    return _spec_rules(PREDICTED_RULES_SPEC, group, value)


def combined_rules(group: str = "grade", value: str = SALARY) -> list[Rule]:
    """Rules of the combined cohort: junior above 270,000, middle/senior below 50,000."""
    return _spec_rules(COMBINED_RULES_SPEC, group, value)


def rule_tag(value: str = SALARY) -> Column:
    """The stated-grade rule that removes a row: r1..r4, '' for unmapped, NULL if kept."""
    return first_rule(stated_rules(value))


def graded_kept(df: DataFrame, value: str = SALARY) -> DataFrame:
    """Graded rows that survive every stated-grade rule (salary may be NULL)."""
    return with_grades(df).where(rule_tag(value).isNull())


def stated_rows(df: DataFrame, value: str = SALARY) -> DataFrame:
    """Rows summarised by the stated-grade report: kept, graded, with a salary."""
    return graded_kept(df, value).where(
        (F.col("grade") != F.lit(NOT_DEFINED)) & F.col(value).isNotNull()
    )


def labelled_rows(df: DataFrame, value: str = SALARY) -> DataFrame:
    """Kept rows with a stated grade; salary may be NULL (the classifier's labels)."""
    return graded_kept(df, value).where(F.col("grade").isin(STATED_GRADES))


def unlabelled_rows(df: DataFrame, value: str = SALARY) -> DataFrame:
    """Kept rows whose grade is ``not defined`` (the rows to impute)."""
    return graded_kept(df, value).where(F.col("grade") == F.lit(NOT_DEFINED))


def after_raw_label_rules(df: DataFrame, value: str = SALARY) -> DataFrame:
    """Graded rows left after rules r1 to r3, before recoding drops anything."""
    return with_grades(df).where(first_rule(raw_label_rules(value)).isNull())
