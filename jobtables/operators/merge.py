"""Keyed merges: update the rows that a table holds, add those it lacks, set unclear ones aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _row(df: DataFrame) -> Column:
    return F.struct(*df.columns)


def merge_by_key(target: DataFrame, source: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Merge ``source`` into ``target``; both have the same columns.

    Returns ``(merged, unclear)``.  ``merged`` is the whole table afterwards with an
    ``action`` per row: ``updated`` (a value changed), ``added`` or ``kept``.  NULL
    source values change nothing, and all target rows of a key get the same update.
    ``unclear`` holds the source rows that were not used, with a ``reason``: no key,
    source rows that differ, or target rows that differ.  Equal source rows count
    once.  Merging the same source again changes no row.

    Rows are reduced to one per key before any join, and only keys that the source
    holds are compared within the target.
    """
    values = [c for c in target.columns if c != key]
    distinct = source.select(*target.columns).distinct()
    keyed = distinct.where(F.col(key).isNotNull())
    by_key = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("__n"), F.max(_row(target)).alias("__new"))
    met = target.join(by_key.select(key), key, "left_semi").select(*target.columns)
    differing = met.groupBy(key).agg(F.min(_row(target)).alias("__a"), F.max(_row(target)).alias("__b"))
    differing = differing.select(key, (~F.col("__a").eqNullSafe(F.col("__b"))).alias("__differs"))
    judged = by_key.join(differing, key, "left").select(
        key, "__new", F.col("__differs").isNull().alias("__absent"),
        F.when(F.col("__n") > 1, "source rows differ").when(F.col("__differs"), "target rows differ").alias("__reason"),
    )
    judged = judged.checkpoint(eager=True)  # read three times below

    clear = judged.where("__reason is null")
    updates = clear.where("not __absent").select(key, "__new")
    joined = target.join(updates, key, "left")
    merged = {c: F.coalesce(F.col("__new")[c], F.col(c)) for c in values}
    changed = F.lit(False)
    for c in values:
        changed = changed | ~merged[c].eqNullSafe(F.col(c))
    kept = joined.select(
        *(merged[c].alias(c) if c != key else F.col(key) for c in target.columns),
        F.when(changed, "updated").otherwise("kept").alias("action"),
    )
    added = clear.where("__absent").select("__new.*", F.lit("added").alias("action"))
    reasons = judged.where("__reason is not null").select(key, F.col("__reason").alias("reason"))
    unclear = keyed.join(reasons, key).select(*target.columns, "reason")
    keyless = distinct.where(F.col(key).isNull()).select("*", F.lit("no key").alias("reason"))
    return kept.unionByName(added), unclear.unionByName(keyless)
