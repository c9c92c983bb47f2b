"""Tables replaced whole: a failed write keeps the earlier rows readable."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobtables.operators import snapshots
from jobtables.plans import vacancies
from jobtables.session import fresh_dir
from jobtables.sources import formats


def broken(spark):
    """Rows of which one fails when it is written; made up to stop a write halfway."""
    return spark.range(100).select(F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).alias("id"))


def test_a_failed_write_keeps_the_earlier_version(spark):
    path = fresh_dir(spark, "snapshot-test")
    with pytest.raises(FileNotFoundError):
        snapshots.current(spark, path)
    snapshots.publish(spark.range(3), path)
    with pytest.raises(Exception, match="stopped"):
        snapshots.publish(broken(spark), path)
    assert snapshots.current(spark, path).count() == 3
    snapshots.publish(snapshots.current(spark, path).where("id > 0"), path)  # reads what it replaces
    assert {r.id for r in snapshots.current(spark, path).collect()} == {1, 2}


def test_vacancy_snapshot_is_replaced_whole(spark, sf001):
    path = fresh_dir(spark, "vacancy-snapshot-test")
    for _ in range(2):
        vacancies.write_analysis_table(spark, sf001, path)
    rows = vacancies.vacancy_ingest(spark, sf001)
    assert formats.same_multiset(snapshots.current(spark, path).select(*rows.columns), rows)


@pytest.mark.parametrize("fmt", formats.FORMATS)
def test_a_second_copy_replaces_the_first(spark, fmt):
    path = fresh_dir(spark, f"copy-{fmt}")
    for n in (5, 3):
        rows = spark.range(n).select("id", F.lit("a,\"b\"").alias("text"))
        formats.write_format(rows, fmt, path, mode="overwrite")
    assert formats.same_multiset(formats.read_format(spark, fmt, path, rows.schema), rows)
